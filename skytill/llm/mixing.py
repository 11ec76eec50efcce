"""Mix data sources using weights that vary during training. Uses only built-in Spark functions.

Training time runs from 0 to 1. A source's schedule lists its weights at evenly spaced times, with
linear interpolation in between. The schedule's integral is the source's overall weight, and the
integral up to a given time determines the fraction of its words consumed by then.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skytill.llm.frames import deduplicate_by_id
from skytill.llm.texts import count_words
from skytill.operators.ordering import add_row_number
from skytill.session import materialize


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], *, source_col: str = "source"
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, with sources in code point order and nulls last."""
    sources = (
        docs.select(col(source_col).alias("source"))
        .distinct()
        .withColumn("is_null", isnull("source"))
    )
    schedule_array = array(
        *[array(*[lit(float(weight)) for weight in schedule]) for schedule in schedules]
    )
    index = ((col("place") - 1) % len(schedules)).cast("int")
    return add_row_number(sources, ["is_null", "source"], "place").select(
        "source", schedule_array[index].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each document's id, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``positions``.

    The budget, ``budget_share`` of all words, is split among sources by overall weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed. A source's documents
    are shuffled using ``seed`` and concatenated once per epoch. Each copy whose midpoint falls below
    the target is sampled in full, so a source misses its target by at most half a document.
    ``positions`` holds the training time at which the midpoint of each sampled copy is reached.

    Null is treated as a regular source. Sources without a schedule are not sampled. If a source has
    several schedules, the greatest is used, and weights that are not finite positive numbers count as 0.
    Null texts and texts without words are never sampled. Null or duplicate ids are handled as in
    ``deduplicate_by_id``. Empty input returns no rows. Other columns are ignored regardless of name.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    word_counts = deduplicate_by_id(docs, id_col, text_col).select(
        id_col, source_col, count_words(col(text_col))
    )
    doc_sizes = materialize(word_counts.toDF("id", "source", "size"))

    # Compute running totals in range buckets of the sort order, so no single task reads all of a large source.
    bucket_bits = (
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    sort_key = xxhash64("id", lit(seed))
    doc_sizes = doc_sizes.withColumns(
        {
            "key": array("source"),
            "lot": sort_key,
            "stretch": shiftright(sort_key, 64 - bucket_bits),
        }
    )
    buckets = doc_sizes.groupBy("key", "stretch").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "key",
        "stretch",
        _cumulative_size_before(["key"], ["stretch"]).alias("stretch_offset"),
    )
    doc_offsets = doc_sizes.withColumn(
        "offset", _cumulative_size_before(["key", "stretch"], ["lot", "id"])
    )

    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "key", "left")
    )
    sources = _with_targets(
        materialize(sources.fillna({"weight": 0.0})), budget_share, max_epochs
    )
    doc_offsets = doc_offsets.join(buckets.join(sources, "key"), ["key", "stretch"])

    midpoint = col("stretch_offset") + col("offset") + col("size") / 2
    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    midpoints = transform(epochs, lambda epoch: midpoint + epoch * col("source_size"))
    sampled = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled,
        lambda offset: _invert_schedule_integral(
            offset / col("target") * col("weight")
        ),
    )
    plan = doc_offsets.select(
        "id", "source", "size", "source_size", "target", positions.alias("positions")
    )
    return plan.withColumnRenamed("id", id_col)


def build_training_order(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    position_col: str | None = None,
) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, range-sorted by position and then id.

    The input columns are preserved. If ``position_col`` is set, the position is included under that name.
    """
    wrapped = deduplicate_by_id(docs, id_col, text_col).select(
        col(id_col).alias("id"), struct("*").alias("row")
    )
    sampled = materialize(
        plan.select(col(id_col).alias("id"), "positions").filter(size("positions") > 0)
    )
    copies = (
        wrapped.join(sampled, "id")
        .withColumn("position", explode("positions"))
        .orderBy("position", "id")
    )
    if position_col:
        copies = copies.withColumn(
            "row", col("row").withField(position_col, col("position"))
        )
    return copies.select("row.*")


def _cumulative_size_before(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window_spec) - col("size")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``knots``, the cumulative ``areas`` at those knots, and the total area as ``weight``."""
    raw_weights = col("schedule").cast("array<double>")
    knots = transform(
        raw_weights,
        lambda weight: when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    knots = when(size(raw_weights) == 1, concat(knots, knots)).otherwise(knots)
    valid_schedules = (
        schedules.filter(size(raw_weights) > 0)
        .groupBy(array("source").alias("key"))
        .agg(F.max(knots).alias("knots"))
    )

    num_segments = size("knots") - 1
    trapezoids = zip_with(
        F.slice("knots", 1, num_segments),
        F.slice("knots", 2, num_segments),
        lambda a, b: (a + b) / 2 / num_segments,
    )
    initial = array(lit(0.0)).cast("array<double>")
    areas = aggregate(
        trapezoids,
        initial,
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    return valid_schedules.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1)
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time when the schedule's integral reaches ``area``: find the segment, then solve its quadratic."""
    knots = col("knots")
    areas = col("areas")
    num_segments = size("knots") - 1
    segment = (
        least(
            size(F.filter(areas, lambda cumulative_area: cumulative_area <= area)),
            num_segments,
        )
        - 1
    )
    remaining_area = (area - areas[segment]) * num_segments
    start_weight = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    interpolated_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        segment
        + coalesce(
            try_divide(2 * remaining_area, start_weight + interpolated_weight), lit(0.0)
        )
    ) / num_segments


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level
