"""Tests for the Bloom filter that excludes rows with no possible match from a join's shuffle."""

from __future__ import annotations

import pytest

from skytill.operators import sieve


@pytest.mark.parametrize(
    "words, most_near", [(sieve.WORDS, 510), (4, 5000)], ids=["roomy", "overfull"]
)
def test_bloom_filter_has_no_false_negatives_and_loses_no_rows(
    spark, monkeypatch, words, most_near
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(5000).selectExpr("nullif(id, 1) AS id")
    bloom_filter = sieve.BloomFilter(spark.range(0, 5000, 10), "id")
    candidate_ids, excluded_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.near, bloom_filter.far)
    )
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_near
    )
    assert (
        len(candidate_ids + excluded_ids)
        == len({*candidate_ids, *excluded_ids})
        == 5000
    )
