"""Column expressions for parsing URLs and matching them against allow and block rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from skytill.llm.texts import lower_ascii

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Callers can pass the full Public Suffix List instead.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs with a given path prefix on a host or any of its subdomains."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_site(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_suffix(
    site: Column, multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Extract a site's longest listed suffix, falling back to its last label; empty for an IP address."""
    candidates = [
        substring_index(site, ".", -num_labels)
        for num_labels in sorted({s.count(".") + 1 for s in multi_label_suffixes})
    ]
    matches = [
        when(candidate.isin(*multi_label_suffixes), candidate)
        for candidate in reversed(candidates)
    ]
    return when(site.rlike(r"^(\[|[0-9.]+\z)"), "").otherwise(
        coalesce(*matches, substring_index(site, ".", -1))
    )


def extract_domain(site: Column, suffix: Column) -> Column:
    """Extract the registered domain (the suffix plus one label), or the site itself if it has no suffix."""
    num_labels = size(split(suffix, r"\.")) + 1
    return when(suffix == "", site).otherwise(
        call_function("substring_index", site, lit("."), -num_labels)
    )


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first listed."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
