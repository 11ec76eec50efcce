"""Distributed n-gram language model training and scoring, without broadcasting any part of the model.

A text is tokenized into ASCII-lowercased words followed by one end token. Probabilities are smoothed
by interpolated absolute discounting (Ney, Essen and Kneser, 1994), down to an add-one unigram
model. Training n-grams are stored unpruned in a trie sharded by the hash of their first two words.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, ExitStack
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from skytill.llm.frames import (
    choose_partition_count,
    apply_per_cogroup,
    apply_per_group,
)
from skytill.llm.ngram_tasks import ModelShape, NgramTasks, make_blocks
from skytill.llm.parcels import MESSAGE_SCHEMA
from skytill.llm.word_tables import ID_AND_TOTAL, TOTAL
from skytill.session import materialize, scratch_folder, scratch_table, setting
from skytill.sources.files import Files

BLOCK_BYTES = 6 << 20

# One vocabulary partition serves several shards because a block has far fewer distinct words than tokens.
_SHARDS_PER_WORD_PARTITION = 4


class NgramModel:
    """An n-gram model saved to a folder by ``train_and_score``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.shape = ModelShape(**self._table("shape").first().asDict())
        self._tries = Files(spark).uri(f"{folder}/tries")

    def score(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``n_known`` counts the tokens seen in training. ``base_score`` and ``score`` are the text's
        log10 probability under the unigram model and the full model, respectively.

        Every row is scored on its full text regardless of its id, including duplicates. Null text
        is treated as empty, so it has only the end token. Empty input returns no rows. Other
        columns are ignored regardless of name.
        """
        with _shuffle_cleanup(self.spark), ExitStack() as stack:
            with scratch_table(
                _build_blocks(docs, id_col, text_col, lit(False), block_bytes)
            ) as blocks:
                tasks = NgramTasks(self.shape, blocks.count())
                encoded = stack.enter_context(
                    scratch_table(self._encode(blocks, tasks))
                )
            return self._score(encoded, tasks).withColumnRenamed("id", id_col)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _learn_words(self, blocks: DataFrame, tasks: NgramTasks) -> None:
        counts = blocks.select("block", "words").mapInArrow(
            tasks.post_word_counts, MESSAGE_SCHEMA
        )
        tasks.words.totals(counts, tasks.blocks).write.parquet(
            f"{self.folder}/vocabulary"
        )

    def _encode(self, blocks: DataFrame, tasks: NgramTasks) -> DataFrame:
        responses = self._look_up_words("vocabulary", ID_AND_TOTAL, blocks, tasks)
        return apply_per_cogroup(
            blocks.groupBy("block"),
            responses.groupBy("receiver"),
            tasks.encode,
            blocks.schema.toDDL(),
        )

    def _learn_ngrams(self, encoded: DataFrame, tasks: NgramTasks) -> None:
        counts = tasks.route.deliver(
            encoded.drop("ids").mapInArrow(tasks.post_ngram_counts, MESSAGE_SCHEMA)
        )
        shards = apply_per_group(
            counts.groupBy("receiver"),
            tasks.build_shard,
            "shard long, file string",
            folder=self._tries,
        )
        shards.write.parquet(f"{self.folder}/shards")
        # A common word's continuations span all shards, so its backoff can only be computed once they are built.
        emit_continuations = partial(tasks.post_followers, folder=self._tries)
        continuations = self._table("shards").mapInArrow(
            emit_continuations, MESSAGE_SCHEMA
        )
        tasks.words.totals(continuations, self.shape.shards).write.parquet(
            f"{self.folder}/followers"
        )

    def _score(self, encoded: DataFrame, tasks: NgramTasks) -> DataFrame:
        requests = tasks.route.deliver(
            encoded.drop("ids").mapInArrow(tasks.ask, MESSAGE_SCHEMA)
        ).groupBy("receiver")
        shards = self._table("shards").groupBy("shard")
        lookup_results = tasks.route.back.deliver(
            apply_per_cogroup(
                shards, requests, tasks.answer, MESSAGE_SCHEMA, folder=self._tries
            )
        )
        continuations = self._look_up_words(
            "followers", TOTAL, encoded, tasks
        ).withColumn("from_trie", lit(False))
        vocabulary_size = self._table("vocabulary").agg(F.sum("size")).first()[0] or 0
        id_type = encoded.schema["ids"].dataType.elementType.simpleString()
        schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
        with scratch_table(
            lookup_results.withColumn("from_trie", lit(True))
        ) as trie_responses:
            blocks = encoded.groupBy("block")
            responses = trie_responses.union(continuations).groupBy("receiver")
            return materialize(
                apply_per_cogroup(
                    blocks,
                    responses,
                    tasks.score,
                    schema,
                    vocabulary_size=vocabulary_size,
                )
            )

    def _look_up_words(
        self, table_name: str, value_slice: slice, blocks: DataFrame, tasks: NgramTasks
    ) -> DataFrame:
        return tasks.words.look_up(
            self._table(table_name),
            blocks.select("block", "words"),
            tasks.blocks,
            value_slice,
        )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    *,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[NgramModel, DataFrame]:
    """Train a model on the rows where ``is_training`` is true, and return it with the scores for all rows.

    The texts are read once. The model is written to ``folder`` (a scratch folder by default), which
    must be new and accessible to all executors. It has one shard per ``shard_tokens`` training tokens;
    neither that nor ``block_bytes`` affects the scores. Words are identified by a 64-bit hash.

    Training rows are not deduplicated. If there are no training rows, every token is
    out of vocabulary and has probability 1.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "ngram-model")
    with _shuffle_cleanup(spark), ExitStack() as stack:
        with scratch_table(
            _build_blocks(docs, id_col, text_col, is_training, block_bytes)
        ) as blocks:
            block_count, train_tokens = blocks.agg(
                count("*"), coalesce(F.sum("train_tokens"), lit(0))
            ).first()
            word_partitions = choose_partition_count(
                spark, train_tokens, _SHARDS_PER_WORD_PARTITION * shard_tokens
            )
            shape = ModelShape(
                order,
                discount,
                train_tokens,
                word_partitions,
                choose_partition_count(spark, train_tokens, shard_tokens),
            )
            shape_columns = [
                lit(value).alias(name) for name, value in asdict(shape).items()
            ]
            spark.range(1, numPartitions=1).select(*shape_columns).write.parquet(
                f"{folder}/shape"
            )

            model = NgramModel(spark, folder)
            tasks = NgramTasks(shape, block_count)
            model._learn_words(blocks, tasks)
            encoded = stack.enter_context(scratch_table(model._encode(blocks, tasks)))
        model._learn_ngrams(encoded, tasks)
        return model, model._score(encoded, tasks).withColumnRenamed("id", id_col)


def _build_blocks(
    docs: DataFrame, id_col: str, text_col: str, is_training: Column, block_bytes: int
) -> DataFrame:
    texts = docs.select(id_col, text_col, coalesce(is_training, lit(False))).toDF(
        "id", "text", "is_training"
    )
    schema = f"ids array<{dict(texts.dtypes)['id']}>, train_tokens long, tokens binary, words binary"
    blocks = texts.mapInArrow(partial(make_blocks, block_bytes=block_bytes), schema)
    return blocks.withColumn("block", monotonically_increasing_id())


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup between steps, which is safe because each step materializes its output."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
