"""PII detection and redaction using weak supervision (Ratner et al., NIPS 2016).

Pattern matches generate candidate spans, and regex, gazetteer and context labeling functions vote
on each one. Expectation-maximisation over all votes in the corpus estimates each function's
reliability per PII type. The resulting probabilistic labels train a classifier that also uses the
span's shape and neighbouring words as features.
"""

import functools
import itertools
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.span_labelers import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    CandidateSpan,
    find_candidate_spans,
)
from shelfcast.llm.texts import map_texts
from shelfcast.llm.weak_supervision import (
    NUM_FEATURE_BUCKETS,
    HashedLogistic,
    LabelModel,
)
from shelfcast.runtime.scratch import intermediate_tables, materialize

HIGH_CONFIDENCE_PII_TYPES = [
    pii_type.name for pii_type in PII_TYPES if pii_type.certain
]

_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)
_EXAMPLES_SPARK_TYPE = (
    "array<struct<kind: string, votes: array<int>, features: array<int>>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
_SPANS_SPARK_TYPE = (
    "array<struct<kind: string, start: int, end: int, probability: double>>"
)
_SPAN_FEATURE_NAMES = ("shape", "length", "first", "last", "previous", "next")


@dataclass(frozen=True)
class PersonalDataModel:
    """A fitted label model for each PII type, plus the span classifier."""

    label_models: dict[str, LabelModel]
    classifier: HashedLogistic

    def find(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return the PII spans in each text, ordered by PII type and then start offset."""
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, group in itertools.groupby(
            find_candidate_spans(texts), key=lambda pair: pair[0]
        ):
            spans[text_idx] = self._choose(
                [candidate for _, candidate in group], threshold
            )
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    def _choose(self, candidates: list[CandidateSpan], threshold: float) -> list[tuple]:
        features = [
            _hash_features(c.kind.name, c.votes, _extract_span_features(c))
            for c in candidates
        ]
        probabilities = self.classifier.probability(np.array(features)).tolist()
        covered = np.zeros(max(c.end for c in candidates), bool)
        selected = []
        for (pii_type, start, end, span, *_), probability in zip(
            candidates, probabilities
        ):
            if pii_type.certain:
                is_accepted = pii_type.check is None or pii_type.check(span)
            else:
                is_accepted = probability >= threshold and not covered[start:end].any()
            if is_accepted:
                covered[start:end] = True
                selected.append((pii_type.name, start, end, probability))
        return selected


def fit_personal_data_model(
    docs: DataFrame, text_col: str = "text", examples_per_pattern: int = 100
) -> PersonalDataModel:
    """Fit the label models and span classifier on an unlabelled corpus.

    The label models use the votes on all spans, which Spark aggregates to one count per PII type
    and vote pattern. The classifier is fitted on at most ``examples_per_pattern`` spans per group.
    Patterns missing from the corpus, which may be empty, are classified from their votes alone.
    """
    group_cols = ["kind", "votes"]
    with intermediate_tables(docs.sparkSession):
        examples_col = map_texts(
            docs.sparkSession, F.col(text_col), _build_examples, _EXAMPLES_SPARK_TYPE
        )
        candidates_df = (
            docs.select(examples_col.alias("found"))
            .select(F.inline_outer("found"))
            .dropna()
        )
        candidates_df = materialize(
            candidates_df.groupBy(*group_cols, "features").count(), "spans"
        )
        count_rows = candidates_df.groupBy(*group_cols).sum("count").collect()
        pattern_window = Window.partitionBy(*group_cols).orderBy(F.xxhash64("features"))
        examples = (
            candidates_df.withColumn("rank", F.row_number().over(pattern_window))
            .filter(F.col("rank") <= examples_per_pattern)
            .select(*group_cols, "features")
            .collect()
        )

    vote_patterns = list(itertools.product((-1, 0, 1), repeat=len(LABELING_FUNCTIONS)))
    counts = {(pii_type, tuple(votes)): count for pii_type, votes, count in count_rows}
    label_models, posteriors = {}, {}
    for name in (pii_type.name for pii_type in PII_TYPES):
        keys = [(name, votes) for votes in vote_patterns]
        model = LabelModel.fit(
            np.array(vote_patterns), np.array([counts.get(key, 0) for key in keys])
        )
        label_models[name] = model
        posteriors.update(zip(keys, model.posterior(np.array(vote_patterns))))

    training_data = [
        (_hash_features(*key, [None] * len(_SPAN_FEATURE_NAMES)), posteriors[key])
        for key in posteriors
    ]
    training_data += sorted(
        (buckets, posteriors[pii_type, tuple(votes)])
        for pii_type, votes, buckets in examples
    )
    features, targets = map(np.array, zip(*training_data))
    return PersonalDataModel(label_models, HashedLogistic.fit(features, targets))


def find_personal_data(
    docs: DataFrame,
    model: PersonalDataModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` array of ``kind``, ``start``, ``end`` and the classifier's ``probability``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by type, in ``PII_TYPES``
    order, and then by start. Matches of ``HIGH_CONFIDENCE_PII_TYPES`` are reported if and only if
    they pass validation. Any other span needs a probability of at least ``threshold`` and must not
    overlap a previously accepted span.

    Texts are never truncated, and identical texts get identical spans. Null or empty texts have no
    spans. Empty input produces an empty result.
    """
    find_spans = functools.partial(model.find, threshold=threshold)
    spans = map_texts(docs.sparkSession, F.col(text_col), find_spans, _SPANS_SPARK_TYPE)
    return docs.withColumn("spans", spans)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[kind]`` placeholder; overlapping spans share one placeholder."""

    def make_state(output: Column, offset: Column) -> Column:
        return F.struct(output.alias("written"), offset.alias("read"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["read"] + 1, span["start"] - acc["read"])
        redacted = F.concat(acc["written"], gap, F.lit("["), span["kind"], F.lit("]"))
        output = F.when(span["start"] >= acc["read"], redacted).otherwise(
            acc["written"]
        )
        return make_state(output, F.greatest(acc["read"], span["end"]))

    return F.aggregate(
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]),
        make_state(F.lit(""), F.lit(0)),
        redact_span,
        lambda acc: F.concat(acc["written"], F.substr(text, acc["read"] + 1)),
    )


def _build_examples(texts: pa.Array) -> pa.Array:
    examples: list[list[tuple]] = [[] for _ in range(len(texts))]
    for text_idx, candidate in find_candidate_spans(texts):
        pii_type = candidate.kind.name
        votes = candidate.votes
        examples[text_idx].append(
            (
                pii_type,
                votes,
                _hash_features(pii_type, votes, _extract_span_features(candidate)),
            )
        )
    return pa.array(examples, pa.list_(_EXAMPLE_ARROW_TYPE))


def _extract_span_features(candidate: CandidateSpan) -> list:
    """Return the candidate's feature values in ``_SPAN_FEATURE_NAMES`` order."""
    shape = candidate.span
    for pattern, replacement in (
        (r"[^\W\dA-Z_]+", "a"),
        ("[A-Z]+", "A"),
        (r"\d+", "9"),
    ):
        shape = re.sub(pattern, replacement, shape)
    words = candidate.words
    length_bucket = len(candidate.span).bit_length()
    return [
        shape,
        length_bucket,
        words[:1],
        words[-1:],
        candidate.before[-1:],
        candidate.after[:1],
    ]


def _hash_features(pii_type: str, votes: list[int], span_features: list) -> list[int]:
    features = [
        ("kind", pii_type),
        *enumerate(votes),
        *zip(_SPAN_FEATURE_NAMES, span_features),
    ]
    return [
        zlib.crc32(f"{pii_type} {name} {value}".encode()) % NUM_FEATURE_BUCKETS
        for name, value in features
    ]
