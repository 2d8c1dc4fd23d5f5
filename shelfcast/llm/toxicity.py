"""Toxicity scoring with a subword classifier that is robust to misspellings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import subwords
from shelfcast.llm.sampling import SampleBounds, draw_sample, sampling_metadata
from shelfcast.llm.subwords import SubwordClassifier, SubwordSettings, softmax
from shelfcast.llm.texts import map_texts


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier for non-toxic (0) and toxic (1) texts, with the label count of each class."""

    classifier: SubwordClassifier
    label_counts: tuple[int, int]

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        logits, word_counts = self.classifier.logits(texts)
        toxic_probs = softmax(logits + np.log1p(self.label_counts))[:, 1]
        return pa.array(toxic_probs * (word_counts > 0) * (self.label_counts[1] > 0))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    bounds: SampleBounds = SampleBounds(),
    settings: SubwordSettings = SubwordSettings(),
) -> ToxicityModel:
    """Train on a sample, limited by ``bounds``, of the documents labeled 0 or 1 in ``labels``.

    The sample is as class-balanced as the labels allow; scores are then adjusted to the class prior
    across all labels. Other label values and null ids are ignored. A document with multiple labels
    is toxic if any of them is 1. If there are no toxic labels, every score is 0.
    """
    text = F.col(text_col)
    label = F.col(label_col).try_cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label).alias("label"))
    )
    doc_metadata = docs.select(
        F.col(id_col).alias("id"), *sampling_metadata(text)
    ).join(doc_labels, "id")
    sample = draw_sample(doc_metadata, docs.select(text), bounds)
    texts = sample["text"].combine_chunks()
    sample_labels = sample["label"].to_numpy()
    label_counts = doc_labels.agg(
        *(F.count_if(F.col("label") == value) for value in (0, 1))
    ).first()
    return ToxicityModel(
        subwords.train(texts, sample_labels, 2, settings), tuple(label_counts)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) columns.

    The score depends only on the full text, so identical texts get identical scores. It reflects
    the density of toxic words. Null or blank texts score 0. Empty input gives an empty result.
    """
    score = map_texts(docs.sparkSession, F.col(text_col), model.score, "double")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
