"""Language model task functions that each process one block of texts or one trie shard.

A block is a single row. ``tokens`` packs each text's length, its training flag, and each token's
index in the block's local vocabulary; index 0 is the end-of-text token. ``words`` packs that local
vocabulary: initially the word hashes and their counts in the block's training text, and after
encoding, the model's global word ids and counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytill.llm.arrays import (
    group_rows,
    hash_combine,
    lengths_to_segment_ids,
    fast_mod,
    sum_by_group,
)
from skytill.llm.ngram_trie import NO_WORD, PROBABILITIES, Trie, write_trie
from skytill.llm.parcels import (
    Route,
    empty_messages,
    pack_columns,
    unpack_messages,
    get_receiver,
    unpack,
)
from skytill.llm.texts import byte_lengths, factorize_words, batch_slices, split_words
from skytill.llm.word_tables import WordTable

_END_TOKEN = 0


def make_blocks(
    batches: Iterator[pa.RecordBatch], *, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize rows of ``id``, ``text`` and ``is_training`` and pack them into blocks."""
    for batch in batches:
        for rows in batch_slices(byte_lengths(batch["text"]), block_bytes):
            words, word_counts = split_words(pc.ascii_lower(batch["text"][rows]))
            word_indices, hashes = factorize_words(words)
            tokens = np.insert(word_indices + 1, np.cumsum(word_counts), _END_TOKEN)
            lengths = word_counts + 1
            is_training = batch["is_training"][rows].to_numpy(zero_copy_only=False)
            train_counts = np.bincount(
                tokens[np.repeat(is_training, lengths)], minlength=len(hashes) + 1
            )
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(
                        [0, len(lengths)], batch["id"][rows]
                    ),
                    "train_tokens": [train_counts.sum()],
                    "tokens": [pack_columns(lengths, is_training, tokens)],
                    "words": [
                        pack_columns(np.insert(hashes, _END_TOKEN, 0), train_counts)
                    ],
                }
            )


@dataclass(frozen=True)
class ModelShape:
    """A model's hyperparameters, training token count and table partition counts."""

    order: int
    discount: float
    train_tokens: int
    word_parts: int
    shards: int


class NgramTasks:
    """Task functions for training and scoring a model over a given number of blocks."""

    def __init__(self, shape: ModelShape, blocks: int):
        self.shape, self.blocks = shape, blocks
        self.words = WordTable(shape.word_parts)
        self.route = Route(blocks, shape.shards)

    def post_word_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each block's training word counts to the vocabulary."""
        for block in _iter_rows(batches):
            hashes, counts = unpack(block["words"])
            seen = counts > 0
            yield from self.words.post(
                self.blocks, block["block"].as_py(), hashes[seen], counts[seen]
            ).to_batches()

    def encode(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Replace a block's word hashes with vocabulary ids and counts."""
        ids_and_counts = self.words.answers(responses, unpack(block["words"][0])[0], 2)
        return block.drop_columns("words").append_column(
            "words", [[pack_columns(*ids_and_counts)]]
        )

    def post_ngram_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each block's distinct training n-grams and their counts to the owning shards."""
        for block in _iter_rows(batches):
            (lengths, is_training, tokens), (word_ids, counts) = unpack(
                block["tokens"]
            ), unpack(block["words"])
            tokens = tokens[np.repeat(is_training == 1, lengths)]
            distinct_ngrams, first_indices, ngram_ids = self._ngrams(tokens, word_ids)
            records = (
                *distinct_ngrams,
                np.bincount(ngram_ids),
                counts[tokens[first_indices - 1]],
            )
            yield from self.route.post(block["block"].as_py(), *records).to_batches()

    def build_shard(self, messages: pa.Table, *, folder: str) -> pa.Table:
        """Write a shard's trie. Each task attempt uses a unique file name; only a successful attempt's is recorded."""
        shard = get_receiver(messages)
        *ngrams, counts, first_word_counts = unpack_messages(
            messages, self.shape.order + 2
        )[1:]
        file_name = f"{shard}-{uuid.uuid4().hex}.arrow"
        write_trie(
            f"{folder}/{file_name}",
            ngrams,
            counts,
            first_word_counts,
            self.shape.discount,
        )
        return pa.table({"shard": [shard], "file": [file_name]})

    def post_followers(
        self, batches: Iterator[pa.RecordBatch], *, folder: str
    ) -> Iterator[pa.RecordBatch]:
        """Send each shard's distinct successor count per word for aggregation."""
        for shard in _iter_rows(batches):
            successor_counts = Trie(f"{folder}/{shard['file'].as_py()}").followers()
            yield from self.words.post(
                self.shape.shards, shard["shard"].as_py(), *successor_counts
            ).to_batches()

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send lookup requests for each block's distinct n-grams to the owning shards."""
        for block in _iter_rows(batches):
            distinct_ngrams = self._ngrams(
                unpack(block["tokens"])[2], unpack(block["words"])[0]
            )[0]
            yield from self.route.post(
                block["block"].as_py(), *distinct_ngrams
            ).to_batches()

    def answer(self, shard: pa.Table, requests: pa.Table, *, folder: str) -> pa.Table:
        """Look up the requested n-grams in a shard's trie and respond with their probabilities and backoff weights."""
        if not requests.num_rows:
            return empty_messages()
        block_ids, *ngrams = unpack_messages(requests, self.shape.order)
        trie = Trie(f"{folder}/{shard['file'][0].as_py()}" if shard.num_rows else None)
        probabilities, backoffs = trie.look_up(ngrams)
        return self.route.back.post(
            get_receiver(requests), block_ids, *probabilities, *backoffs
        )

    def score(
        self, block: pa.Table, responses: pa.Table, *, vocabulary_size: int
    ) -> pa.Table:
        """Interpolate token probabilities from unigrams up to the highest order, and sum their logs per text."""
        (lengths, _, tokens), (word_ids, counts) = unpack(block["tokens"][0]), unpack(
            block["words"][0]
        )
        order = self.shape.order
        text_ids = lengths_to_segment_ids(lengths)
        ngram_ids = self._ngrams(tokens, word_ids)[2]
        [successor_counts] = self.words.answers(
            responses.filter(pc.invert(responses["from_trie"])), word_ids, 1
        )
        codes = unpack_messages(
            responses.filter(responses["from_trie"]), 2 * order - 3
        )[1:]

        unigram_probability = (
            (counts + 1) / (self.shape.train_tokens + vocabulary_size + 1)
        )[tokens]
        word_backoffs = np.where(
            counts > 0,
            self.shape.discount * successor_counts / np.maximum(counts, 1),
            1,
        )
        probability = (
            PROBABILITIES[codes[0][ngram_ids]]
            + word_backoffs[np.roll(tokens, 1)] * unigram_probability
        )
        for offset in range(1, order - 1):
            shifted_ngram_ids = np.roll(ngram_ids, offset)
            probability *= PROBABILITIES[codes[order - 2 + offset][shifted_ngram_ids]]
            probability += PROBABILITIES[codes[offset][shifted_ngram_ids]]
        return pa.table(
            {
                "id": block["ids"][0].values,
                "n_tokens": lengths,
                "n_known": sum_by_group(text_ids, counts[tokens] > 0, len(lengths)),
                "base_score": sum_by_group(
                    text_ids, np.log10(unigram_probability), len(lengths)
                ),
                "score": sum_by_group(
                    text_ids, np.log10(np.minimum(probability, 1)), len(lengths)
                ),
            }
        )

    def _ngrams(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> tuple[Iterator[np.ndarray], np.ndarray, np.ndarray]:
        """Return the distinct n-grams' shard and word columns, their first indices, and each token's n-gram id.

        A token's n-gram starts at the preceding token. The end-of-text token also marks the start of the next text.
        """
        words = word_ids[tokens]
        is_word = tokens != _END_TOKEN
        ngrams = [np.roll(words, 1), words]
        within_text = np.ones(len(tokens), bool)
        for offset in range(1, self.shape.order - 1):
            within_text &= np.roll(is_word, 1 - offset)
            ngrams.append(np.where(within_text, np.roll(words, -offset), NO_WORD))
        columns = [
            fast_mod(hash_combine(ngrams[0], ngrams[1]), self.shape.shards),
            *ngrams,
        ]
        first_indices, ngram_ids = group_rows(*columns)
        return (column[first_indices] for column in columns), first_indices, ngram_ids


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
