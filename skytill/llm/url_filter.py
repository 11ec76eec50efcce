"""URL filtering by host reputation, estimated with empirical Bayes. Uses only built-in Spark functions.

Each site's bad-page rate is drawn from a beta distribution centred on the rate of its registered
domain. Domain rates are likewise centred on the suffix rate, and suffix rates on the crawl-wide rate.
The prior strength at each level is estimated from the labelled pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sin,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from skytill.llm.frames import salted_join
from skytill.llm.texts import WORD_PATTERN
from skytill.llm.urls import (
    ALLOW,
    BLOCK,
    MULTI_LABEL_SUFFIXES,
    UrlRule,
    extract_domain,
    extract_host,
    matching_rule,
    extract_path,
    extract_site,
    extract_suffix,
)
from skytill.session import materialize

_HIERARCHY = ["crawl", "suffix", "domain", "site"]
# Prior strength as a pseudo-count of pages: the default when it cannot be estimated, the minimum and the maximum.
_DEFAULT_STRENGTH = 10.0
_LEAST_STRENGTH = 2.0
_MOST_STRENGTH = 1000.0

_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w{1,10};"
# Junk thresholds: maximum fractions of words with symbols and of uppercase words, and minimum lexical diversity.
_MOST_SYMBOLS = 0.25
_MOST_CAPITALS = 0.5
_LEAST_VARIETY = 0.75


def is_likely_junk(html: Column) -> Column:
    """Return a weak junk label for crawls without better labels, or null for a null page.

    A page is junk if its visible text is empty, symbol-heavy, mostly uppercase, or so
    repetitive that n words contain fewer than n^0.75 distinct ones.
    """

    def is_junk(words: Column) -> Column:
        def match_ratio(pattern: str) -> Column:
            return size(F.filter(words, lambda word: word.rlike(pattern))) / size(words)

        is_repetitive = size(array_distinct(words)) < F.pow(size(words), _LEAST_VARIETY)
        is_noisy = (match_ratio(r"[#$%&*|^~]") > _MOST_SYMBOLS) | (
            match_ratio(r"^\p{Lu}{2}") > _MOST_CAPITALS
        )
        return when(size(words) == 0, True).when(
            words.isNotNull(), is_repetitive | is_noisy
        )

    # Bind the words to a lambda variable so they are evaluated once, however Spark optimizes the plan.
    return transform(
        array(
            regexp_extract_all(
                regexp_replace(html, _MARKUP_PATTERN, " "), lit(WORD_PATTERN), 0
            )
        ),
        is_junk,
    )[0]


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    *,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule`` and ``verdict``, and its site's ``bad_rate`` and ``bad_rate_bound``.

    ``is_bad`` is the page's label, or null if unlabelled. The longest match in ``rules`` takes
    precedence. If none matches, a page is blocked when its site's bad-page rate exceeds
    ``max_bad_rate`` at the given ``confidence``. A bound equal to the threshold is allowed.

    A null URL, or one without ``://``, has an empty host and path; such pages are grouped as one site.
    Every row is classified and counted, including duplicates and rows with null ids. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    url = col(url_col)
    parsed = pages.select(id_col, extract_host(url), extract_path(url), is_bad).toDF(
        "id", "host", "path", "is_bad"
    )
    parsed = materialize(parsed.withColumn("site", extract_site(col("host"))))
    sites = site_reputations(parsed, confidence, multi_label_suffixes)
    scored_pages = salted_join(
        parsed, sites, ["site"], "inner", size="members", spread_by=["id", "path"]
    )
    rule = matching_rule(col("host"), col("path"), rules)
    verdict = coalesce(
        rule["verdict"], when(col("bad_rate_bound") > max_bad_rate, BLOCK), lit(ALLOW)
    )
    columns = (
        col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
    )
    return scored_pages.select(*columns, "bad_rate", "bad_rate_bound")


def site_reputations(
    pages: DataFrame,
    confidence: float,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute each site's page count (``members``), posterior rate and lower bound from ``site`` and ``is_bad``.

    Counts are first aggregated up the hierarchy. In the top-down pass, each node's prior is centred on
    its parent's posterior excluding the node's own evidence, so no page is counted twice.
    """
    site = col("site")
    labelled = col("labelled")
    bad = col("bad")
    weight = col("trust")
    counts = (
        count("*").alias("members"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    level_df = (
        pages.groupBy("site")
        .agg(*counts)
        .withColumn("suffix", extract_suffix(site, multi_label_suffixes))
    )
    level_df = level_df.withColumns(
        {"domain": extract_domain(site, col("suffix")), "crawl": lit(True)}
    )

    levels = []
    for depth in reversed(range(1, len(_HIERARCHY))):
        level_df = materialize(level_df)
        parent_keys = _HIERARCHY[:depth]
        prior_strength = _estimate_prior_strength(level_df, parent_keys)
        # A node is a single draw from its parent however many pages it has, so the prior strength caps its effective sample size.
        level_df = level_df.withColumn(
            "trust", prior_strength / (prior_strength + labelled)
        )
        levels.append((level_df, depth, prior_strength))
        weighted_counts = F.sum(weight * labelled).alias("labelled"), F.sum(
            weight * bad
        ).alias("bad")
        level_df = level_df.groupBy(*parent_keys).agg(
            count("*").alias("members"), *weighted_counts
        )

    # The crawl-level prior is uniform: pseudo-counts of one good and one bad page.
    posterior = level_df.withColumns(
        {"posterior_bad": bad + 1, "posterior_pages": labelled + 2}
    )
    for level_df, depth, prior_strength in reversed(levels):
        *parent_keys, level_key = _HIERARCHY[: depth + 1]
        parents = posterior.select(
            *parent_keys,
            col("members").alias("family"),
            "posterior_bad",
            "posterior_pages",
        )
        joined = salted_join(
            level_df,
            parents,
            parent_keys,
            "inner",
            size="family",
            spread_by=[level_key],
        )
        prior_mean = (col("posterior_bad") - weight * bad) / (
            col("posterior_pages") - weight * labelled
        )
        posterior_cols = {
            "posterior_bad": prior_strength * prior_mean + bad,
            "posterior_pages": prior_strength + labelled,
        }
        posterior = materialize(joined.withColumns(posterior_cols))

    rate = col("posterior_bad") / col("posterior_pages")
    lower_bound = _beta_lower_bound(
        col("posterior_bad"), col("posterior_pages"), NormalDist().inv_cdf(confidence)
    )
    return posterior.select(
        "site", "members", rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def _estimate_prior_strength(level_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate a level's prior strength, as a pseudo-count of pages, by the method of moments.

    Under a beta-binomial of strength s, two pages of one node disagree s / (s + 1) times as often as
    pages of two sibling nodes. Nodes with at least two labelled pages are weighted equally, regardless of size.
    """
    rate = col("bad") / col("labelled")
    labelled = col("labelled")
    num_siblings = count("*")
    variance = rate * (1 - rate)
    within = F.sum(variance * labelled / (labelled - 1)).alias("within")
    between = try_divide(
        F.sum(rate) * F.sum(1 - rate) - F.sum(variance), num_siblings - 1
    ).alias("between")
    parent_stats = (
        level_df.filter(labelled > 1)
        .groupBy(*parent_keys)
        .agg(within, between)
        .dropna(subset="between")
    )
    within, between = parent_stats.agg(F.sum("within"), F.sum("between")).first()
    if not between:
        return _DEFAULT_STRENGTH
    if within >= between:
        return _MOST_STRENGTH
    return min(max(within / (between - within), _LEAST_STRENGTH), _MOST_STRENGTH)


def _beta_lower_bound(bad: Column, total: Column, z_score: float) -> Column:
    """Approximate a lower quantile of Beta(bad, total - bad) via its near-normal arcsine square root transform."""
    centre = asin(
        sqrt(least(greatest((bad - 0.25) / (total - 0.5), lit(0.0)), lit(1.0)))
    )
    return sin(greatest(centre - z_score / (2 * sqrt(total - 0.5)), lit(0.0))) ** 2
