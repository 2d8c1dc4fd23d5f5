"""Tests for the corpus pipeline: per-stage edge cases and an end-to-end run."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.runtime.scratch import materialize
from tests.helpers import frame
from tests.llm.corpora import assert_extra_columns_preserved, documents, words

INPUT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
OUTPUT_COLUMNS = ["score", "rejected", "lines_kept", "kept", "leaks", "token_ids"]

pytestmark = pytest.mark.usefixtures("tokenizer_path")


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(14)
    original = words(rng, 200)
    benchmark_text = " ".join(words(rng, 30))
    clean_rows = [(n, " ".join(words(rng, 60)), "xa") for n in range(100, 140)]
    clean_rows += [
        (n, " ".join(words(rng, 60, "sch ein ber ü pf")), "xb") for n in range(140, 180)
    ]
    edge_cases = [
        *[(1, None, "xa"), (2, "", None), (3, "123 456", "xa")],
        *[(4, " ".join(original), "xa")] * 2,
        (5, " ".join(original), None),
        (
            6,
            "\n".join(
                " ".join(original[start : start + 50]) for start in range(0, 200, 50)
            ),
            "xa",
        ),
        (7, " ".join([*words(rng, 40), benchmark_text]), "xa"),
        (8, " ".join(original) + "\n" + " ".join(words(rng, 100_000)), None),
        (None, " ".join(words(rng, 50)), None),
    ]
    benchmark_df = frame(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = documents(
        spark, [(*row, None, None) for row in clean_rows + edge_cases], INPUT_SCHEMA
    )
    docs_df = docs_df.withColumns(dict.fromkeys(OUTPUT_COLUMNS, F.lit("mine")))

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [None, 4, 4, 5, 6, 7, 8],
        [None, 4, 4, 6, 7, 8],
        [None, 4, 7, 8],
        [None, 4, 8],
    ]
    for (name, stage), ids in zip(filters, expected_ids_by_stage, strict=True):
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert [row.doc_id for row in docs_df.orderBy("doc_id").collect()] == [
            *ids,
            *range(100, 180),
        ]
        assert docs_df.dtypes == input_df.dtypes
    assert_extra_columns_preserved(docs_df)
    assert (
        docs_df.where("n_chars = length(text) AND NOT contains(text, '\n')").count()
        == 83
    )
    assert (
        tokenize(spark, docs_df, str(tmp_path))
        .where("lossless AND n_tokens > 0")
        .count()
        == 83
    )


def test_detects_benchmark_leak_partially_removed_by_line_dedup(spark, tmp_path):
    rng = random.Random(15)
    lines = [" ".join(words(rng, 20)) for _ in range(3)]
    benchmark_text = "\n".join(lines)
    texts = [
        " ".join([*words(rng, 60), quote, *words(rng, 60)])
        for quote in (benchmark_text, benchmark_text, "and")
    ]
    benchmark_df = frame(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = documents(
        spark,
        [(n, text, "xa", None, None) for n, text in enumerate(texts)],
        INPUT_SCHEMA,
    )

    docs_df = materialize(
        corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path)), "lines"
    )
    deduped_text = docs_df.where("doc_id = 1").first().text
    assert [line in deduped_text for line in lines] == [True, False, True]
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, docs_df, str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [2]


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
@pytest.mark.parametrize(
    "rows", [[], [(None,) * 5, (1, "", None, None, None)]], ids=["none", "blank"]
)
def test_stages_handle_empty_input_and_blank_text(spark, small_dir, name, stage, rows):
    result = stage(spark, documents(spark, rows, INPUT_SCHEMA), small_dir).collect()
    assert len(result) == (0 if name == "language_id" else len(rows))


def test_full_pipeline_keeps_most_documents_and_removes_duplicates(spark, small_dir):
    tokens_pdf = corpus_pipeline.run(spark, small_dir).toPandas()
    assert (
        0.8
        < len(tokens_pdf) / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.95
    )
    assert tokens_pdf.lossless.all() and tokens_pdf.token_ids.map(tuple).is_unique
