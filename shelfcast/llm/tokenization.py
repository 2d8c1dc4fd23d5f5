"""Encode texts to token ids and decode them with a byte-level BPE tokenizer."""

import base64
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.merges import MergeTable
from shelfcast.llm.texts import flatten_bytes, map_texts

# The pre-tokenization pattern that byte-level tokenizers use to split text into words.
_WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a tokenizer file; the rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of the leading UTF-8 bytes of whitespace characters.
_MAY_BE_SPACE = np.isin(range(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])


class ByteLevelBpe:
    """A byte-level BPE tokenizer defined by its vocabulary, merges and added tokens."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added_tokens: dict[str, int],
    ):
        self.table = MergeTable(ids, merges)
        self._added = pa.array(list(added_tokens), pa.string())
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        longest_first = map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_bytes = {token_id: token for token, token_id in ids.items()}
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self._spellings = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_spec(spec)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = spec["model"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            added_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        segments, text_offsets = _split_at_word_boundaries(texts)
        segments = segments.dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        word_lists = pa.array(map(self._split, unique_segments), pa.list_(pa.string()))
        words = word_lists.values.dictionary_encode()

        num_words = len(words.dictionary)
        added_indices = pc.index_in(words.dictionary, self._added)
        lookup_indices = pc.coalesce(
            pc.add(added_indices, num_words), pa.array(np.arange(num_words))
        )
        ids_by_word = pa.concat_arrays(
            [self.table.encode(words.dictionary), self._added_ids]
        ).take(lookup_indices)
        ids_by_segment = _concat_lists_by_offsets(
            ids_by_word.take(words.indices), word_lists.offsets
        )
        return _concat_lists_by_offsets(
            ids_by_segment.take(segments.indices), text_offsets
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. The vocabulary is embedded in the expression as a literal."""
        vocab_json = json.dumps(
            [base64.b64encode(token).decode() for token in self._spellings]
        )
        vocab = F.from_json(F.lit(vocab_json), "array<binary>")
        tokens = F.transform(
            ids, lambda token_id: F.get(vocab, token_id).cast("string")
        )
        return F.make_valid_utf8(F.concat_ws("", tokens))

    def _split(self, text: str) -> list[str]:
        if not self._added_pattern.search(text):
            return _WORD.findall(text)
        words = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            words += [segment] if index % 2 else _WORD.findall(segment)
        return words


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each full text, matching the ``tokenizers`` library.

    Special tokens are not inserted, but any that appear in the text are encoded. Null or empty
    texts have no ids, identical texts get identical ids, and empty input gives an empty result.
    """
    ids = map_texts(docs.sparkSession, F.col(text_col), tokenizer.encode, "array<int>")
    return docs.withColumn(ids_col, ids)


def decode_ids(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    return docs.withColumn(
        text_col, tokenizer.decode(F.col(ids_col).try_cast("array<int>"))
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries: spaces followed by non-whitespace.

    This lets the regex run once per distinct segment. Also returns each text's segment offset.
    """
    data, text_offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        spaces[~_MAY_BE_SPACE[data[spaces + 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)


def _concat_lists_by_offsets(
    lists: pa.ListArray, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
        or any(" " in token["content"] for token in spec["added_tokens"])
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without a normalizer or prefix"
        )
