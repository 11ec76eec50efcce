"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output, and the directory of corpus
tables. Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from skytill.llm import bpe
from skytill.llm.exact_dedup import drop_exact_duplicates
from skytill.llm.mixing import build_training_order
from skytill.llm.quality import drop_low_quality, train_quality_model
from skytill.llm.queries import read_table, plan_standard_mix, load_standard_vocabulary
from skytill.llm.simhash import drop_near_duplicates
from skytill.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored on their text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as empty. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_exact_duplicates(docs, ignore_case=True)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep the smallest id in each cluster.

    Texts with no words all share a cluster. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, sampling each up to twice according to the standard mix.

    A null source is treated as its own source. Rows with no words or a null id are dropped, and ids are deduplicated.
    """
    return build_training_order(docs, plan_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, ``n_tokens`` and ``round_trips``, treating null text as empty.

    ``round_trips`` is true if the ids decode to the original text. Existing columns with these names are overwritten.
    """
    encoded_df = bpe.encode(
        docs, load_standard_vocabulary(), round_trip_col="round_trips"
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
