"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage but
the last preserves its input columns, including extra columns of any name. All stages support empty
DataFrames, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_benchmark_leaks
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.line_dedup import remove_near_duplicate_lines
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import load_tokenizer, read_corpus_table
from shelfcast.llm.tokenization import decode_ids, encode_texts
from shelfcast.runtime.scratch import intermediate_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the ``lang`` column and drop the documents it rejects.

    Null and empty texts are dropped. Documents with a null ``lang`` or id are classified normally,
    and duplicate rows get the same result. If no document has a ``lang``, all are dropped.
    """
    identified_df = identify_languages(
        _pack_original_row(docs), fit_language_model(docs)
    )
    return identified_df.filter(~F.col("rejected")).select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines were all removed.

    ``n_chars`` is recomputed from the new text. Null and blank texts are unchanged. Null ids sort
    first, and duplicate rows get the same result.
    """
    deduplicated_df = remove_near_duplicate_lines(_pack_original_row(docs))
    return (
        deduplicated_df.filter(
            (F.col("lines_kept") > 0) | (F.col("lines_removed") == 0)
        )
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with the same id are collapsed into one. Rows with a null id, or with null or blank text,
    are never matched as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a passage of one.

    Partial matches are needed because line deduplication removes lines from an item quoted twice.
    Matching uses only the text, so duplicate rows get the same result. Null and empty texts are
    kept.
    """
    flagged_df = find_benchmark_leaks(
        _pack_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(F.size("leaks") == 0).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the tokens decode back to the original text. Null text is treated as
    empty and produces no tokens.
    """
    tokenizer = load_tokenizer()
    encoded_df = encode_texts(docs.select("doc_id", "text"), tokenizer)
    return decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with intermediate_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in ``row`` so they can't be overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
