"""Tests for URL rules and host reputation. All URLs and pages are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, count_if

from skytill.llm.queries import URL_RULES
from skytill.llm.url_filter import classify_urls, is_likely_junk, site_reputations
from skytill.llm.urls import extract_domain, extract_site, extract_suffix
from tests.compare import assert_rows
from tests.llm.corpora import by_id, documents, random_text

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://WWW.Example.com/en/A?x=/b#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?q=://x.net/es/", "example.com", "", None, "allow"),
        ("://É.net/fr/\n1#/", "É.net", "/fr/\n1", "net/fr/", "block"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (
            "http://net/es/" + "x" * 500_000,
            "net",
            "/es/" + "x" * 500_000,
            "net/es/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/")],
    ]
    keyed_cases = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    pages = documents(
        spark, [(key, case[0], None) for key, case in keyed_cases], PAGES_SCHEMA
    )
    classified = classify_urls(pages, col("spam"), rules=URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_rows(classified, [(key, *case[1:]) for key, case in keyed_cases])


def test_extracts_site_domain_and_suffix(spark):
    expected = [
        ("me@a.b.example.co.uk.:8080", "a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("a.example.org", "a.example.org", "example.org", "org"),
        ("192.0.2.1:80", "192.0.2.1", "192.0.2.1", ""),
        ("[::1]", "[::1]", "[::1]", ""),
        ("localhost", "localhost", "localhost", "localhost"),
    ]
    site = extract_site(col("host"))
    hosts = spark.createDataFrame([row[:1] for row in expected], "host string")
    assert_rows(
        hosts.select(
            "host",
            site,
            extract_domain(site, extract_suffix(site)),
            extract_suffix(site),
        ),
        expected,
    )


def test_hosts_with_few_labels_fall_back_to_domain_then_suffix_prior(spark):
    label_counts = {
        f"{host}.good{n}.example": (0, 20) for host in "abc" for n in range(6)
    }
    label_counts |= {
        f"{host}.farm{n}.test": (19, 20) for host in "abc" for n in range(4)
    }
    label_counts |= {
        "hacked.good0.example": (390, 400),
        "unlucky.good0.example": (1, 1),
        "lucky.farm0.test": (0, 1),
    }
    rows = [
        (host, page < bad_count)
        for host, (bad_count, total) in label_counts.items()
        for page in range(total)
    ]
    rows += [
        (host, None)
        for host in (
            "new.good0.example",
            "new.farm0.test",
            "new.example",
            "new.test",
            "new.invalid",
        )
    ]
    pages = documents(
        spark,
        [(key, f"http://{host}/", spam) for key, (host, spam) in enumerate(rows)],
        PAGES_SCHEMA,
    )
    classified = (
        classify_urls(pages, col("spam"), confidence=0.8)
        .select("host", "verdict", "bad_rate")
        .distinct()
    )
    verdicts = by_id(classified, "verdict")
    rates = by_id(classified, "bad_rate")
    assert [
        verdicts[f"{host}.good0.example"] for host in ("a", "unlucky", "hacked")
    ] == ["allow", "allow", "block"]
    assert {verdicts[f"{host}.farm0.test"] for host in ("a", "new")} == {"block"}
    assert (
        rates["new.example"] < rates["new.invalid"] < rates["new.test"]
        and rates["lucky.farm0.test"] > 0.5
    )


def test_estimates_prior_strength_from_page_labels(spark):
    rng = random.Random(0)
    true_rates = {f"h{n}.hosting.example": rng.betavariate(2, 6) for n in range(1500)}
    rows = [
        (site, rng.random() < rate)
        for site, rate in true_rates.items()
        for _ in range(8)
    ]
    pages = spark.createDataFrame(rows, "site string, is_bad boolean")
    estimates = by_id(site_reputations(pages, 0.95), "bad_rate", "bad_rate_bound")
    bad_counts = by_id(
        pages.groupBy("site").agg(count_if("is_bad").alias("bad")), "bad"
    )
    assert all(
        estimates[site][0] == pytest.approx((2 + count) / 16, abs=0.04)
        for site, count in bad_counts.items()
    )
    assert (
        0.9
        < sum(estimates[site][1] < rate for site, rate in true_rates.items())
        / len(true_rates)
        < 0.98
    )


def test_detects_junk_from_visible_text(spark):
    text = random_text(random.Random(0), 300)
    clean_page = f"<script>{'$ = 1; ' * 900}</script><!-- <b> {'X% ' * 900}--><p class='a'>{text} &amp; more</p>"
    junk_pages = [
        f"<p>{body}"
        for body in (
            text.upper(),
            text.replace(" ", "### "),
            "buy " * 300,
            "",
            "<!--" * 50_000,
        )
    ]
    pages = spark.createDataFrame(
        list(enumerate([None, clean_page, *junk_pages])), "id int, html string"
    )
    actual = by_id(pages.withColumn("junk", is_likely_junk(col("html"))), "junk")
    assert actual == dict(enumerate([None, False, *[True] * len(junk_pages)]))


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(documents(spark, [], PAGES_SCHEMA), col("spam")).collect() == []
    )
