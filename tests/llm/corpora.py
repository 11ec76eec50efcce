"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "count",
    "key",
    "size",
    "score",
    "rank",
    "kept",
    "keep_id",
    "fingerprint",
    "component_id",
    "strength",
    "positions",
    "position",
    "target",
    "shard",
    "block",
    "lines",
    "start",
    "host",
    "path",
    "verdict",
    "token_ids",
    "decoded",
    "n_tokens",
    "label",
    "vector",
    "rows",
    "unwanted",
    "_salt",
    "_place",
    "_pieces",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    " lead and trail \n",
    "É é İ ß 日本語 😀 a\x00b\x1cc",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("ta ne ri so mu la ke do pi gu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a documents DataFrame, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def with_edge_case_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return rows for the same logical documents, adding exact duplicates, a null ID and a reused ID with null text."""
    rows = list(texts.items())
    return [*rows, *rows[:3], (None, rows[-1][1]), (rows[-1][0], None)]
