"""Data lake with raw, prepared and serving data in the bronze, silver and gold SQL databases."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.runtime import files
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.csv import READ_OPTIONS, write_csv
from shelfcast.sources.data_folder import DataFolder
from shelfcast.sources.parquet import conform_to_schema, empty_table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# The bronze layer stores these input tables unchanged, as gzipped CSV.
_RAW_TABLES = {
    "categories": "item_categories_raw",
    "items": "items_raw",
    "shops": "shops_raw",
    "sales": "sales_raw",
    "test_keys": "test_keys",
}
# These gold datasets start empty and are populated by other jobs, so a load never overwrites them.
_DEFERRED_DATASET_SCHEMAS = {
    "feedback": schemas.FEEDBACK,
    "model_evaluation": schemas.EVALUATIONS,
    "system": schemas.SYSTEM_EVENTS,
}
# The gold dataset that each serving table is loaded from.
_SERVING_TABLE_TO_DATASET = {
    "categories": "categories_fe",
    "shops": "shops_fe",
    "items": "items_fe",
    "predictions": "predictions",
    "feedback": "feedback",
    "model_evaluation": "model_evaluation",
    "system_events": "system",
}
LAYOUT = {
    BRONZE: {
        dataset: schemas.INPUT_TABLES[table] for dataset, table in _RAW_TABLES.items()
    },
    SILVER: {
        "items_features": schemas.ITEM_CATALOG,
        "categories_features": schemas.CATEGORY_CATALOG,
        "shops_features": schemas.SHOP_CATALOG,
        "sales_prep": schemas.AUGMENTED_SALES,
        "monthly_sales": schemas.MONTHLY_FEATURES,
    },
    GOLD: {
        "items_fe": schemas.ITEM_CATALOG,
        "categories_fe": schemas.CATEGORY_CATALOG,
        "shops_fe": schemas.SHOP_CATALOG,
        "last_hist_data": schemas.MONTHLY_FEATURES,
        "predictions": schemas.PREDICTIONS,
        **_DEFERRED_DATASET_SCHEMAS,
    },
}


class Lake:
    """Manages the datasets in ``LAYOUT``, stored at ``<root>/<layer>/<dataset>``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = files.qualify_path(spark, root)
        self._state = files.join(self._root, "_state.json")

    def load(self, data: DataFolder) -> None:
        """Overwrite every layer from a data folder and register its tables."""
        raw_dfs = {dataset: data.table(table) for dataset, table in _RAW_TABLES.items()}
        placeholder_dfs = {
            dataset: empty_table(self._spark, schema)
            for dataset, schema in _DEFERRED_DATASET_SCHEMAS.items()
            if not files.exists(self._spark, self._path(GOLD, dataset))
        }
        files.write_json(self._spark, self._state, {"loaded": False})
        run_concurrently(
            self._spark,
            lambda: self._write(BRONZE, raw_dfs),
            lambda: self._write_prepared(data),
            lambda: self._write(
                GOLD, {"predictions": data.table("past_predictions"), **placeholder_dfs}
            ),
        )
        files.write_json(self._spark, self._state, {"loaded": True})
        self.register()

    def is_loaded(self) -> bool:
        """Return whether the latest load completed."""
        return files.read_json(self._spark, self._state) == {"loaded": True}

    def register(self) -> None:
        """Register each dataset as external table ``<layer>.<dataset>`` in the session catalog."""
        for layer, datasets in LAYOUT.items():
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION :folder",
                args={"folder": files.join(self._root, layer)},
            )
            for dataset in datasets:
                self._register_table(layer, dataset)

    def row_counts(self) -> DataFrame:
        """Return the row count of each dataset, queried through its registered table."""
        count_dfs = [
            self._spark.table(f"{layer}.{dataset}").agg(
                F.lit(layer).alias("layer"),
                F.lit(dataset).alias("dataset"),
                F.count("*").alias("row_count"),
            )
            for layer, datasets in LAYOUT.items()
            for dataset in datasets
        ]
        return reduce(DataFrame.unionByName, count_dfs)

    def serving_sources(self) -> dict[str, str]:
        """Return the gold-layer source path for each serving table."""
        return {
            table: self._path(GOLD, dataset)
            for table, dataset in _SERVING_TABLE_TO_DATASET.items()
        }

    def _write_prepared(self, data: DataFolder) -> None:
        silver_dfs = {
            "monthly_sales": data.monthly_features,
            "sales_prep": data.augmented_sales,
            "items_features": data.catalogs.items,
            "categories_features": data.catalogs.categories,
            "shops_features": data.catalogs.shops,
        }
        self._write(SILVER, silver_dfs)
        gold_dfs = {
            "items_fe": self._read_silver("items_features"),
            "categories_fe": self._read_silver("categories_features"),
            "shops_fe": self._read_silver("shops_features"),
            "last_hist_data": data.last_history,
        }
        self._write(GOLD, gold_dfs)

    def _write(self, layer: str, datasets: Mapping[str, DataFrame]) -> None:
        def write_dataset(dataset: str) -> None:
            df = conform_to_schema(datasets[dataset], LAYOUT[layer][dataset])
            path = self._path(layer, dataset)
            if layer == BRONZE:
                write_csv(df, path, "overwrite", compressed=True)
            else:
                df.write.mode("overwrite").parquet(path)

        run_concurrently(
            self._spark, *(partial(write_dataset, dataset) for dataset in datasets)
        )

    def _read_silver(self, dataset: str) -> DataFrame:
        return self._spark.read.schema(LAYOUT[SILVER][dataset]).parquet(
            self._path(SILVER, dataset)
        )

    def _register_table(self, layer: str, dataset: str) -> None:
        catalog = self._spark.catalog
        name = f"{layer}.{dataset}"
        if catalog.tableExists(name):
            # DROP TABLE deletes a managed table's files, but only an external table's metadata.
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            self._spark.sql(f"DROP TABLE {name}")
        options = {"source": "parquet"}
        if layer == BRONZE:
            options = {"source": "csv", "multiLine": "true", **READ_OPTIONS}
        schema = LAYOUT[layer][dataset]
        catalog.createTable(name, self._path(layer, dataset), schema=schema, **options)

    def _path(self, layer: str, dataset: str) -> str:
        return files.join(self._root, layer, dataset)
