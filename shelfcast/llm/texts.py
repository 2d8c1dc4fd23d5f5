"""Helpers for running NumPy code over a text column in roughly 1 MB chunks of whole texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.runtime.shipping import ship_library

CHUNK_BYTES = 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * CHUNK_BYTES

# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def map_texts(
    spark: SparkSession,
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Broadcast a kernel and its model, and apply it as an Arrow UDF with one result per text.

    The kernel receives nulls as empty strings and invalid UTF-8 as replacement characters.
    Unless the session already sets a limit, its Arrow batches are capped at a few megabytes,
    because several copies of each batch are held off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for texts in batches:
            for chunk in iter_chunks(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
                yield broadcast_kernel.value(texts[chunk])
        # Python workers outlive their tasks, so release memory the JVM needs for the next step.
        pa.system_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into one or more slices, each within the size limit excluding its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(int) - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_ngram_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield n and the hashes of all word n-grams, for each n from 1 to ``max_n``."""
    hashes = word_hashes
    for n in range(1, max_n + 1):
        yield n, hashes
        if n < max_n:
            hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[n:]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]
