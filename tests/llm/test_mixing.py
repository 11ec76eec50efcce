"""Tests for source mixing, using corpora whose targets and positions can be computed by hand."""

from __future__ import annotations

import math
import random

import numpy as np

from skytill.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from tests.llm.corpora import by_id, documents

DOCS_SCHEMA = "doc_id long, text string, source string"


def make_schedules(spark, *rows):
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def test_assigns_schedules_in_source_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(0, "", source) for source in ("b", None, "B", "￮", "😀", "", "b")],
        DOCS_SCHEMA,
    )
    actual = by_id(assign_schedules_round_robin(docs, [[5], [2], [1]]), "schedule")
    assert actual == {"": [5], "B": [2], "b": [1], "￮": [5], "😀": [2], None: [1]}


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 100, "b": 700, "c": 1000, None: 1200}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = documents(
        spark,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    schedules_df = make_schedules(
        spark, ("a", [5.0]), ("b", [1.0, 3.0]), ("c", [1.0]), (None, [0.0, 2.0, 0.0])
    )
    plan = plan_mix(docs, schedules_df, budget_share=1.5, max_epochs=2).collect()
    # Of 4,500 words, a is allocated 2,500 and then b 2,150. Both hit the max_epochs cap, leaving 2,900 for the rest.
    targets = {"a": 200, "b": 1400, "c": 1450, None: 1450}
    assert {(row.source, row.source_size, row.target) for row in plan} == {
        (s, sizes[s], targets[s]) for s in sizes
    }
    assert {
        s: sum(10 * len(row.positions) for row in plan if row.source == s)
        for s in sizes
    } == targets
    assert {len(row.positions) for row in plan} == {1, 2}


def test_positions_follow_schedules_and_determine_training_order(spark):
    docs = documents(
        spark, [(doc_id, "w", "ruv"[doc_id % 3]) for doc_id in range(300)], DOCS_SCHEMA
    )
    ramp_up = ("r", [0.0, 2.0])
    uniform = ("u", [1.0])
    u_shaped = ("v", [3.0, 0.0, 0.0, 3.0])
    plan_df = plan_mix(
        docs,
        make_schedules(spark, ramp_up, uniform, u_shaped),
        budget_share=2,
        max_epochs=2,
    )
    ordered_rows = build_training_order(
        docs, plan_df, position_col="position"
    ).collect()
    positions = {
        source: [row.position for row in ordered_rows if row.source == source]
        for source in "ruv"
    }
    quantiles = (np.arange(200) + 0.5) / 200
    first_half = (1 - np.sqrt(1 - 2 * quantiles[:100])) / 3
    assert np.allclose(positions["r"], np.sqrt(quantiles)) and np.allclose(
        positions["u"], quantiles
    )
    assert np.allclose(positions["v"], [*first_half, *(1 - first_half[::-1])])
    assert ordered_rows == sorted(
        ordered_rows, key=lambda row: (row.position, row.doc_id)
    )
    assert build_training_order(docs, plan_df).columns == docs.columns


def test_plan_approximates_targets_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [
            (doc_id, "w\n" * rng.randrange(80), rng.choice("aaabc"))
            for doc_id in range(500)
        ],
        DOCS_SCHEMA,
    )
    schedules_df = make_schedules(spark, ("a", [1.0]), ("b", [2.0]), ("c", [0.5]))
    plan, repartitioned_plan = (
        sorted(plan_mix(df, schedules_df, budget_share=0.9, max_epochs=1.5).collect())
        for df in (docs, docs.repartition(7))
    )
    assert plan == repartitioned_plan
    for source in "abc":
        rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.size * len(row.positions) for row in rows) - rows[0].target)
            <= 40
        )


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "w " * 200_000, "a"),
        (3, "", "a"),
        (None, "w", "a"),
        (7, "", "e"),
    ]
    docs = documents(
        spark,
        [*rows, (4, "w", "b"), (4, "w", "b"), (5, "w", "c"), (6, "w", "d")],
        DOCS_SCHEMA,
    )
    schedules_df = make_schedules(
        spark,
        ("a", [1.0]),
        ("a", [0.0]),
        ("b", [None, math.nan, -1.0]),
        ("c", []),
        ("e", [1.0]),
    )
    assert by_id(plan_mix(docs, schedules_df), "size", "target", "positions") == {
        1: (0, 200_000, []),
        2: (0, 200_000, []),
        3: (200_000, 200_000, [0.5]),
        **dict.fromkeys((4, 5, 6), (1, 0, [])),
        7: (0, 0, []),
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], DOCS_SCHEMA)
    assert (
        build_training_order(
            docs, plan_mix(docs, assign_schedules_round_robin(docs, [[1]]))
        ).collect()
        == []
    )
