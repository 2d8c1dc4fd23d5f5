"""Tests for BPE tokenization.

Encoding and decoding are checked against the ``tokenizers`` library, and speculative encoding
against exact merging.
"""

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.merges import MergeTable
from shelfcast.llm.tokenization import ByteLevelBpe, decode_ids, encode_texts
from tests.helpers import frame, to_tuples
from tests.llm.corpora import assert_extra_columns_preserved, documents

SPACES = [" ", "  ", "\n", "\xa0", "\u2003", "\x1c"]
PIECES = st.sampled_from(
    [*SPACES, "'s", "'ll", "the", "a", "0", "<|endoftext|>", "<|", "é"]
)
CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return ByteLevelBpe.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(PIECES | CHARACTERS, max_size=30).map("".join), max_size=5))
def test_encoding_matches_tokenizers_library(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_unicode_characters_round_trip(spark, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = ["".join(map(chr, code_points[start::499])) for start in range(499)]
    decoded_df = decode_ids(
        encode_texts(documents(spark, enumerate(texts)), tokenizer), tokenizer
    )
    assert [row.decoded for row in decoded_df.collect()] == texts


@pytest.mark.parametrize("seed", range(20))
def test_token_pairs_are_compatible_iff_merging_reproduces_them(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = {
        token: n
        for n, token in enumerate([bytes([byte]) for byte in range(256)] + tokens[2:])
    }
    merge_table = MergeTable(vocab, merges)

    reachable_tokens = [
        token for token in tokens if merge_table.merge(token) == [vocab[token]]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    left, right = np.array([(vocab[a], vocab[b]) for a, b in pairs]).T
    assert merge_table.compatible(left, right).tolist() == [
        merge_table.merge(a + b) == [vocab[a], vocab[b]] for a, b in pairs
    ]
    words = list(map(bytes, itertools.product(b"ab", repeat=9)))
    assert merge_table.encode(pa.array(words)).to_pylist() == list(
        map(merge_table.merge, words)
    )


def test_falls_back_to_exact_merging_only_for_incorrect_proposals(
    tokenizer, monkeypatch
):
    merge_table, merged_words = tokenizer.table, []
    words = [
        b" the",
        b" tokenization",
        b" thonatingble",
        b" erheintion",
        b"aaaaaaa",
        b" unheard",
    ]
    proposals = merge_table.propose(pa.array(words)).to_pylist()
    original_merge = merge_table._merge_in_step
    mispredicted_words = [
        word
        for word, proposal in zip(words, proposals)
        if proposal != merge_table.merge(word)
    ]

    def spy_merge(fallback_words):
        merged_words.extend(fallback_words.to_pylist())
        return original_merge(fallback_words)

    with monkeypatch.context() as patch:
        patch.setattr(MergeTable, "_merge_in_step", staticmethod(spy_merge))
        merge_table.encode(pa.array(words))
    assert merged_words == mispredicted_words and 0 < len(mispredicted_words) < len(
        words
    )


def test_tokenization_handles_edge_cases(spark, tokenizer, library):
    rng = random.Random(7)
    long_word = "".join(rng.choices("etaoinshr", k=20_000))
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a\0b",
        "-" * 30_001,
        long_word,
        "so long " * 300_000,
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    encoded_df = encode_texts(docs_df.withColumn("token_ids", docs_df.text), tokenizer)
    decoded_df = decode_ids(encoded_df, tokenizer)
    assert to_tuples(decoded_df.select("token_ids", "decoded")) == [
        (library.encode(text or "").ids, text or "") for text in texts
    ]
    assert_extra_columns_preserved(decoded_df)
    assert encode_texts(docs_df.limit(0), tokenizer).collect() == []


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, tokenizer, library):
    rng = random.Random(8)
    sequences = [[rng.randrange(400) for _ in range(12)] for _ in range(200)] + [
        [50_256, 99_999, 0]
    ]
    token_ids_df = frame(
        spark, zip([*sequences, None, [None, -1, 0]]), "token_ids array<bigint>"
    )
    assert [row.decoded for row in decode_ids(token_ids_df, tokenizer).collect()] == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "!",
    ]


def test_rejects_unsupported_tokenizer_type(tokenizer_path):
    with pytest.raises(ValueError, match="only plain byte-level"):
        ByteLevelBpe.from_file(Path(tokenizer_path).with_name("word_bpe_49k.json"))
