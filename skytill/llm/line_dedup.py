"""Line-level deduplication of repeated text, such as boilerplate and copied paragraphs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skytill.llm.frames import deduplicate_by_id, salted_join
from skytill.session import materialize, scratch_table

_WINDOW_KEY = ["hash", "check"]


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_lines: int = 3,
) -> DataFrame:
    """Remove every window of ``window_lines`` consecutive lines that duplicates an earlier one.

    Windows are ordered by document id, then line number. Lines are split on line feeds and
    compared with surrounding whitespace stripped. Blank lines are skipped when forming windows,
    and are removed only if they fall inside a removed window. Duplicates are detected on the
    original input, using a 128-bit hash of each window's line hashes.

    Returns each document's id, its remaining text, ``n_lines``, ``n_removed`` and ``removed_spans``,
    the merged zero-based line ranges from ``start`` (inclusive) to ``end`` (exclusive).

    Null and empty texts have no lines and are returned unchanged, as is any text with nothing to remove.
    Texts are never truncated. Null or duplicate ids are handled as in ``deduplicate_by_id``.
    Empty input returns no rows. Other columns are ignored regardless of name.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    texts = deduplicate_by_id(
        docs.select(id_col, text_col).toDF("id", "text"), "id", "text"
    )
    with scratch_table(_hash_line_windows(texts, window_lines)) as windows:
        position = struct("id", "start")
        window_stats = windows.groupBy(*_WINDOW_KEY).agg(
            F.min(position).alias("first"), count("*").alias("count")
        )
        with scratch_table(window_stats.filter("count > 1")) as duplicates:
            matched = salted_join(
                windows,
                duplicates,
                _WINDOW_KEY,
                "inner",
                size="count",
                spread_by=["id", "start"],
            )
            spans = materialize(_merge_spans(matched.filter(position != col("first"))))

    texts_with_spans = texts.join(spans, "id", "left").withColumn(
        "lines", _split_lines(col("text"))
    )
    removed_spans = coalesce("spans", array())
    n_removed = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return texts_with_spans.select(
        col("id").alias(id_col),
        when(col("spans").isNull(), col("text"))
        .otherwise(_remove_spans(col("lines"), removed_spans))
        .alias(text_col),
        size("lines").cast("long").alias("n_lines"),
        n_removed.alias("n_removed"),
        removed_spans.alias("removed_spans"),
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return the document id, line range and hashes of each sliding window."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(string.whitespace))
        return when(
            content != "",
            struct(line_number.alias("number"), xxhash64(content).alias("hash")),
        )

    lines = texts.select(
        "id",
        array_compact(transform(_split_lines(col("text")), hash_line)).alias("lines"),
    )
    starts = when(
        size("lines") >= window_lines,
        sequence(lit(1), size("lines") - window_lines + 1),
    )
    window = F.slice("lines", col("first"), window_lines)
    return lines.withColumn("first", explode(starts)).select(
        "id",
        window[0].number.alias("start"),
        (window[window_lines - 1].number + 1).alias("end"),
        xxhash64(window.hash).alias("hash"),
        xxhash64(lit(1), window.hash).alias("check"),
    )


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into a sorted ``spans`` array per document."""
    window_spec = Window.partitionBy("id").orderBy("start")
    is_span_start = coalesce(
        col("start") > lag("end").over(window_spec), lit(True)
    ).cast("int")
    with_span_ids = windows.withColumn("opens", is_span_start).withColumn(
        "span", F.sum("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy("id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, size(lines))
    gaps = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(gaps), "\n")
