"""Tests for byte-level BPE, using tiktoken as a reference and checking exact round trips."""

from __future__ import annotations

import itertools
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken

from skytill.llm import bpe
from skytill.llm.merge_replay import Vocabulary
from skytill.llm.queries import load_standard_vocabulary
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

BYTES = {bytes([byte]): byte for byte in range(256)}


def library_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_library_encoding(texts: list[str], vocabulary: Vocabulary) -> None:
    encoded = bpe.encode_texts(
        pa.array(texts), vocabulary, regex.compile(bpe.SPLIT_PATTERN)
    ).to_pylist()
    assert encoded == list(map(library_encoder(vocabulary), texts))


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


def test_matches_tiktoken_on_contractions_whitespace_unicode_and_long_runs(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"ab eT1²'!.\n\t\r\x1c\x85 　éß日😀́",
        "'s",
        "'ll",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert_matches_library_encoding(
        [*texts, "a" * 20_001, "the" * 5000, "=" * 999, " " * 500], vocabulary
    )


def test_matches_tiktoken_on_all_unicode_letters_and_numbers(vocabulary):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    assert_matches_library_encoding(
        [f"{character}'s" for character in characters], vocabulary
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_when_merges_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    shuffled_vocab = Vocabulary(
        BYTES | {token: rank for rank, token in enumerate(rng.sample(tokens, 35), 256)}
    )
    assert_matches_library_encoding(
        ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(200)],
        shuffled_vocab,
    )


def test_round_trip_restores_text_and_preserves_other_columns(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(1), 50_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    encoder = library_encoder(vocabulary)
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary, replay_bytes=20), vocabulary)
    assert sorted(decoded_df.columns) == sorted(docs.drop("text").columns)
    expected = [
        (doc_id, encoder(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert_rows(decoded_df.select("doc_id", "token_ids", "decoded", "size"), expected)


def test_round_trip_check_flags_invalid_utf8(spark, vocabulary):
    # The last text is deliberately invalid UTF-8.
    binary_df = spark.createDataFrame(
        [(0, None), (1, b"sound"), (2, b"cut \xc3")], "doc_id long, text binary"
    )
    docs = binary_df.selectExpr("doc_id", "cast(text AS string)", "'extra' AS same")
    round_trip_df = bpe.encode(docs, vocabulary, round_trip_col="same").select(
        "doc_id", "same"
    )
    assert_rows(round_trip_df, [(0, True), (1, True), (2, False)])


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [-1], [64, 10**6], [64, None], [], [64]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            list(enumerate(id_lists)), "id int, token_ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        None,
        None,
        None,
        b"",
        b"a",
    ]


def test_empty_input_returns_no_rows_and_incomplete_vocabulary_raises(
    spark, vocabulary
):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
