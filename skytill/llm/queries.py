"""Predefined corpus jobs. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Texts and token ids are reported as SHA-256
digests so that runs are cheap to compare; the underlying operators return the full values.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    floor,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from skytill.llm import bpe
from skytill.llm.exact_dedup import exact_duplicate_groups
from skytill.llm.frames import deduplicate_by_id
from skytill.llm.language_model import train_and_score
from skytill.llm.line_dedup import remove_repeated_lines
from skytill.llm.merge_replay import Vocabulary
from skytill.llm.mixing import assign_schedules_round_robin, plan_mix
from skytill.llm.quality import score_quality, train_quality_model
from skytill.llm.simhash import near_duplicate_groups
from skytill.llm.substring_dedup import remove_repeated_passages
from skytill.llm.texts import normalize_whitespace
from skytill.llm.top_k import is_finite, search_top_k
from skytill.llm.url_filter import classify_urls, is_likely_junk
from skytill.llm.urls import ALLOW, BLOCK, UrlRule

# Source weights start equal and then diverge, averaging 5, 2 and 1 over the training run.
CURRICULUM = ((1, 9), (1, 3), (1, 1))

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named corpus table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that follows ``CURRICULUM``, with a budget of 150% of all words and at most two epochs per document."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        budget_share=1.5,
        max_epochs=2,
    )


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product matches for every 100th vector, with components floored to multiples of 1/1024."""
    quantised = when(
        is_finite(col("embedding")),
        transform("embedding", lambda x: floor(1024 * x.cast("double"))),
    )
    vectors = read_table(spark, folder, "embeddings").withColumn("embedding", quantised)
    return search_top_k(
        vectors.filter("vec_id % 100 = 0"), vectors, 10
    ).withColumnRenamed("candidate_id", "vec_id")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(3) == 1
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model. One seventh are ``held_out`` from training."""
    held_out = (_fold_id(7) == 2).alias("held_out")
    model, scores = train_and_score(
        read_table(spark, folder, "documents"), ~held_out, order=3
    )
    train_tokens = lit(model.shape.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of three or more lines from each document."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), window_lines=3)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and report word counts and a text digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=13
    )
    kept_sha256 = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The last in each group is the one to keep."""
    docs = deduplicate_by_id(read_table(spark, folder, "documents"), "doc_id", "text")
    digests = docs.select(
        "doc_id", arrow_udf(_caseless_sha256, "string")("text").alias("text_sha256")
    )
    return exact_duplicate_groups(docs, ignore_case=True).join(digests, "doc_id")


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, plus digests of its token ids and decoded bytes."""
    vocabulary = load_standard_vocabulary()
    encoded = bpe.encode(
        read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``plan_standard_mix`` takes from each document, ordered by first training position."""
    plan = plan_standard_mix(read_table(spark, folder, "documents"))
    sampled_words = (col("size") * size("positions")).alias("taken")
    result = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return result.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to its site's junk rate."""
    return classify_urls(
        read_table(spark, folder, "pages"), is_likely_junk(col("html")), rules=URL_RULES
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _caseless_sha256(texts: pa.Array) -> pa.Array:
    lowercased = ((text.as_py() or b"").lower() for text in texts.cast(pa.binary()))
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in lowercased], pa.string()
    )
