"""Language identification using a subword classifier with calibrated confidence-based rejection."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import subwords
from shelfcast.llm.sampling import SampleBounds, draw_sample, sampling_metadata
from shelfcast.llm.subwords import SubwordClassifier, SubwordSettings, softmax
from shelfcast.llm.texts import map_texts

UNDETERMINED = "und"

_DEFAULT_SETTINGS = SubwordSettings(
    shortest=2, longest=4, dimensions=16, epochs=3, embedding_rate=0.3
)
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling (Guo et al., ICML 2017) with reduced confidence for short texts."""

    sharpness: float = 1.0
    half_trust_words: float = 0.0

    @classmethod
    def fit(
        cls, logits: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Grid-search for the calibration that minimizes log loss on held-out texts.

        Uses Platt-style label smoothing, so perfect held-out accuracy doesn't imply certainty.
        """
        num_examples, num_classes = logits.shape
        if not num_examples:
            return cls()
        targets = np.full(logits.shape, 1 / (num_examples + num_classes))
        targets[np.arange(num_examples), labels] *= num_examples + 1

        def log_loss(calibration: "Calibration") -> float:
            return -(
                targets
                * np.log(calibration.probabilities(logits, word_counts) + 1e-300)
            ).sum()

        grid = itertools.product(np.geomspace(0.03, 30, 41), (0, 1, 2, 4, 8, 16))
        return min(itertools.starmap(cls, grid), key=log_loss)

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return calibrated class probabilities for each row of logits."""
        length_weight = word_counts / np.maximum(word_counts + self.half_trust_words, 1)
        return softmax(logits * self.sharpness * length_weight[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with its language labels and calibration."""

    languages: tuple[str, ...]
    classifier: SubwordClassifier
    calibration: Calibration

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its calibrated probability."""
        probabilities = self.calibration.probabilities(*self.classifier.logits(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.languages)
        language_indices = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            language_indices
        )
        scores = pa.array(probabilities.max(axis=1) * is_classifiable)
        return pa.StructArray.from_arrays(
            [predicted_languages, scores], ["language", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    bounds: SampleBounds = SampleBounds(),
    settings: SubwordSettings = _DEFAULT_SETTINGS,
) -> LanguageModel:
    """Fit a model on a sample limited by ``bounds``, using a 3:1 training/calibration split.

    Rows with a missing text or language are skipped, and texts are deduplicated. If there is no
    training data, the returned model has no languages.
    """
    text = F.col(text_col)
    label = F.col(language_col).cast("string").alias("label")
    sample = draw_sample(
        docs.select(*sampling_metadata(text), label), docs.select(text), bounds
    )
    encoded_labels = sample["label"].combine_chunks().dictionary_encode()
    texts = sample["text"].combine_chunks()
    labels = encoded_labels.indices.to_numpy()
    languages = tuple(encoded_labels.dictionary.to_pylist())

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    num_classes = max(len(languages), 1)
    classifier = subwords.train(
        texts.filter(~is_holdout), labels[~is_holdout], num_classes, settings
    )
    calibration = Calibration.fit(
        *classifier.logits(texts.filter(is_holdout)), labels[is_holdout]
    )
    return LanguageModel(languages, classifier, calibration)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A text scoring below ``min_score`` is rejected but still labeled with its most likely language.
    This happens for an even mix of languages, or for a script not seen in training.

    Predictions depend only on the full text, so identical texts get identical results. A text that
    is null or has no letters is labeled ``und`` with score 0 and rejected, as is every text if the
    model has no languages. Ties resolve to the language listed first in the model. Empty input
    returns an empty result.
    """
    prediction = map_texts(
        docs.sparkSession,
        F.col(text_col),
        model.predict,
        "language string, score double",
    )
    score = prediction["score"]
    is_rejected = (score < min_score) | (score == 0)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": score, "rejected": is_rejected}
    )
