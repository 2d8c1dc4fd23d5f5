"""Queries that run each operator on a full table, given ``(spark, data_dir)``."""

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import neighbours, personal_data, web_archives
from shelfcast.llm.decontamination import find_benchmark_leaks
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.line_dedup import remove_near_duplicate_lines
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from shelfcast.llm.sharding import assign_shards, shard_for_key
from shelfcast.llm.tokenization import ByteLevelBpe, decode_ids, encode_texts
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.runtime.scratch import intermediate_tables, scratch_path
from shelfcast.sources.parquet import table_path

# Per-document storage overhead in a shard, excluding the text.
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_tokenizer(path: str | None = None) -> ByteLevelBpe:
    """Load a tokenizer from ``path``, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return ByteLevelBpe.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence types."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    docs = read_corpus_table(spark, data_dir)
    spans_df = personal_data.find_personal_data(
        docs, personal_data.fit_personal_data_model(docs)
    )
    high_confidence_types = personal_data.HIGH_CONFIDENCE_PII_TYPES
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in high_confidence_types
        ),
        F.sha2(serialize_spans(filter_spans(*high_confidence_types)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; the ``held_out`` third is excluded from training."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _in_fold(1, folds=3)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity; the ``held_out`` quarter is excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a similarity threshold of 0.85 and flag each cluster representative."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilaritySettings(threshold=0.85)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, then read back and summarise each record and its resolved payload."""
    pages = read_corpus_table(spark, data_dir, "pages")
    with intermediate_tables(spark) as keep:
        archives = web_archives.write_archives(
            pages, scratch_path(spark, "warc"), dt.datetime.now(dt.timezone.utc)
        )
        records = web_archives.read_archives(archives).select(
            "headers",
            F.col("headers")["page-id"].cast("bigint").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
        payload_cols = ("payload_bytes", "payload_digest")
        report = web_archives.resolve_revisits(
            records, "page_id", *payload_cols
        ).select(
            "page_id",
            *(
                F.coalesce(F.col("original")[name], name).alias(name)
                for name in payload_cols
            ),
            F.col("headers")["warc-type"].alias("record_type"),
            F.col("original.page_id").alias("refers_to"),
        )
        return keep(report, "archived-pages")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    deduplicated_df = remove_near_duplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "lines_kept", "lines_removed")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_path)
    encoded_df = encode_texts(read_corpus_table(spark, data_dir), tokenizer)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the count and ids of matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_leaks(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, plus its shard after resharding to ``shards + 1``."""
    text = F.coalesce("text", F.lit(""))
    entries = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), shards + 1)
    return assign_shards(entries, shards).withColumn("grown_shard", shard_after_resize)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``folds``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
