"""Byte-level BPE encoding and decoding of a corpus, with tiktoken-compatible token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType

from skytill import schemas
from skytill.llm.arrays import lengths_to_offsets, concat_ranges
from skytill.llm.merge_replay import Vocabulary, encode_words
from skytill.llm.texts import as_bytes, byte_lengths, list_lengths, batch_slices

# Pre-tokenization pattern of the common 50k vocabularies. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex module recognises them, but tiktoken treats them as unassigned.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_UNASSIGNED = "\uffff"

_DECODE_BATCH_SIZE = 1 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
    round_trip_col: str | None = None,
    pattern: str = SPLIT_PATTERN,
    replay_bytes: int = 1 << 23,
) -> DataFrame:
    """Tokenize each document in full, replacing ``text_col`` with the token ids in ``ids_col``.

    Each task processes text in chunks of ``replay_bytes`` and applies the BPE merges once to each chunk's
    distinct words. There is no shuffle, and tasks share only the vocabulary. If ``round_trip_col``
    is set, the ids are also decoded and that column records whether the result matches the input text.

    There are no special tokens, and ``pattern`` uses the Unicode 16 letter and number categories.
    Null and empty texts produce empty arrays, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows
    are kept, and empty input produces empty output. Other columns are preserved unless an output
    column has the same name.
    """
    new_fields = {ids_col: ArrayType(IntegerType())} | (
        {round_trip_col: BooleanType()} if round_trip_col else {}
    )
    docs = docs.drop(*new_fields.keys() - {text_col})
    schema = schemas.schema(docs.drop(text_col).schema, **new_fields)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_regex = regex.compile(pattern)
        for batch in batches:
            for chunk in batch_slices(byte_lengths(batch[text_col]), replay_bytes):
                texts = batch[text_col][chunk].cast(pa.binary()).fill_null(b"")
                ids = encode_texts(texts, vocabulary, split_regex)
                checks = (
                    [pc.equal(decode_token_ids(ids, vocabulary.tokens), texts)]
                    if round_trip_col
                    else []
                )
                yield pa.record_batch(
                    [*batch[chunk].drop_columns(text_col).columns, ids, *checks],
                    schema.names,
                )

    return docs.mapInArrow(encode_batches, schema)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into a binary column, ``bytes_col``.

    The result is null if the array is null or contains a null or unknown id. An existing ``bytes_col`` is overwritten.
    """
    df, tokens = df.drop(bytes_col), vocabulary.tokens

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(list_lengths(batch[ids_col]), _DECODE_BATCH_SIZE):
                yield batch[chunk].append_column(
                    bytes_col, decode_token_ids(batch[ids_col][chunk], tokens)
                )

    return df.mapInArrow(
        decode_batches, schemas.schema(df.schema, **{bytes_col: BinaryType()})
    )


def decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = lengths_to_offsets(list_lengths(id_lists)).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids), mask=id_lists.is_null()
        ),
        b"",
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, split_regex: regex.Pattern
) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    words, word_ids, text_offsets = _distinct_words(texts, split_regex)
    token_ids, lengths = encode_words(words, vocabulary)
    flat_ids = token_ids[
        concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths[word_ids])[text_offsets].astype(np.int32), flat_ids
    )


def _distinct_words(
    texts: pa.Array, split_regex: regex.Pattern
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words in ``texts``. Return the dictionary, the indices and per-text offsets into them."""
    newer_char_flags = pc.match_substring_regex(
        texts.cast(pa.string(), safe=False), _NEWER_CHARACTERS
    ).to_pylist()
    words = [
        pa.array(
            _pretokenize(text.decode(errors="replace"), split_regex, has_newer_chars),
            pa.binary(),
        )
        for text, has_newer_chars in zip(as_bytes(texts), newer_char_flags)
    ]
    encoded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.fromiter(map(len, words), np.int64)),
    )


def _pretokenize(
    text: str, split_regex: regex.Pattern, has_newer_chars: bool
) -> list[str]:
    if not has_newer_chars:
        return split_regex.findall(text, concurrent=False)
    masked_text = regex.sub(_NEWER_CHARACTERS, _UNASSIGNED, text)
    return [
        text[match.start() : match.end()] for match in split_regex.finditer(masked_text)
    ]
