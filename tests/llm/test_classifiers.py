"""Tests for language ID and toxicity models, using held-out synthetic texts and insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language import Calibration, fit_language_model, identify_languages
from shelfcast.llm.sampling import SampleBounds, draw_sample, sampling_metadata
from shelfcast.llm.subwords import softmax
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import frame, to_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    words,
)

LANGUAGE_SYLLABLES = {
    "xa": "ka lo mi tu ren",
    "xb": "sch ein ber ü lo",
    "xc": "eau é oi que mi",
}
DOCUMENT_WITH_LANGUAGE_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorgface", "snivelwump", "grobnitz"]
MISSPELT_INSULTS = ["bl0rgface", "snivellwump", "GROBNIZ!!!"]


def random_sentence(rng, language, length):
    return " ".join(words(rng, length, LANGUAGE_SYLLABLES[language]))


def random_text_with_word(rng, word):
    tokens = words(rng, 30)
    tokens.insert(rng.randrange(30), word)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(9)
    languages = ["xa"] * 400 + ["xb", "xc"] * 60
    rows = [
        (1, random_sentence(rng, language, rng.randint(2, 40)), language)
        for language in languages
    ]
    edge_cases = [(None, None, "xa"), (2, "", "xd"), (3, "no language", None)]
    return fit_language_model(
        documents(spark, rows + edge_cases, DOCUMENT_WITH_LANGUAGE_SCHEMA)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(10)
    rows = [
        (n, random_text_with_word(rng, "" if n % 5 else rng.choice(INSULTS)))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(700)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "no id"), (601, None)])
    return fit_toxicity_model(docs_df, frame(spark, labels, LABEL_SCHEMA))


def test_sample_is_bounded_balanced_and_order_independent(spark):
    rows = [(f"text {n:04}", "rare" if n < 20 else "common") for n in range(2_000)]
    rows += [*rows[:1] * 500, ("x" * 10_000, "rare")]
    texts_df = frame(spark, rows, "text string, label string")

    def sample_texts(df, bounds):
        metadata_df = df.select(*sampling_metadata(df.text), "label")
        return draw_sample(metadata_df, df.select("text"), bounds)

    sample = sample_texts(texts_df, SampleBounds(rows=100, total_bytes=9 * 60))
    assert len(set(sample["text"].to_pylist())) == len(sample) == 60
    assert sample["label"].to_pylist().count("rare") == 20
    assert sample == sample_texts(
        texts_df.repartition(5), SampleBounds(rows=100, total_bytes=9 * 60)
    )
    assert len(sample_texts(texts_df, SampleBounds(rows=30))) == 30


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng = random.Random(11)
    rows = [
        (0, random_sentence(rng, language, 8), language)
        for language in [*LANGUAGE_SYLLABLES] * 100
    ]
    predictions_df = identify_languages(
        documents(spark, rows, DOCUMENT_WITH_LANGUAGE_SCHEMA), language_model
    )
    assert (
        predictions_df.filter(
            "lang = lang_pred AND NOT rejected AND score <= 1"
        ).count()
        >= 297
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4_000, 3))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    counts = np.full(4_000, 50)
    calibrated = Calibration.fit(6 * logits, counts, classes).probabilities(
        6 * logits, counts
    )
    assert np.abs(calibrated - softmax(logits)).max() < 0.06


def test_language_id_handles_edge_cases(spark, language_model):
    long_text = "ka lo " * 1_000 + "schein berü " * 200_000
    texts = [None, "", "12 + 3!", "Совсем другой язык", long_text, long_text]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "score", F.lit("old")
    )
    predictions_df = identify_languages(docs_df, language_model)
    results = to_tuples(predictions_df.select("lang_pred", "score", "rejected"))
    assert results[:3] == [("und", 0.0, True)] * 3
    assert results[3][0] in LANGUAGE_SYLLABLES and results[3][2]
    assert results[4] == results[5] and results[4][::2] == ("xb", False)
    assert_extra_columns_preserved(predictions_df)


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text", None)], DOCUMENT_WITH_LANGUAGE_SCHEMA)
    model = fit_language_model(docs_df.limit(0))
    predictions_df = identify_languages(docs_df, model).select(
        "lang_pred", "score", "rejected"
    )
    assert to_tuples(predictions_df) == [("und", 0.0, True)]
    assert identify_languages(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "added, least, most",
    [(INSULTS, 88, 90), (MISSPELT_INSULTS, 80, 90), (["a"] * 3, 0, 1)],
)
def test_detects_insults_including_misspellings(
    spark, toxicity_model, added, least, most
):
    rng = random.Random(12)
    docs_df = documents(
        spark, [(0, random_text_with_word(rng, word)) for word in added * 30]
    )
    assert (
        least
        <= score_toxicity(docs_df, toxicity_model).filter("predicted = 1").count()
        <= most
    )


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    long_text = "kalo " * 300_000 + "grobnitz " * 30_000
    texts = [None, "", " ", "x" * 500_000, long_text, long_text]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "score", F.lit("old")
    )
    scored_df = score_toxicity(docs_df, toxicity_model)
    scores, predicted = zip(*to_tuples(scored_df.select("score", "predicted")))
    assert scores[:3] == (0, 0, 0) and scores[4] == scores[5] <= 1
    assert predicted == (0, 0, 0, 0, 1, 1)
    assert_extra_columns_preserved(scored_df)


def test_toxicity_is_zero_without_training_labels(spark):
    docs_df = documents(spark, [(1, "grobnitz")])
    model = fit_toxicity_model(docs_df.limit(0), frame(spark, [], LABEL_SCHEMA))
    assert to_tuples(score_toxicity(docs_df, model).select("score", "predicted")) == [
        (0.0, 0)
    ]
    assert score_toxicity(docs_df.limit(0), model).collect() == []
