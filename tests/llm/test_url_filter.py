"""URL verdicts: the parts of odd URLs, rules, and hosts judged by what is known of their pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perpflow.llm import url_filter

SCHEMA = "page_id long, url string, host string, rows string"


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(urls)], SCHEMA)


def test_rules_and_parts_of_odd_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?b=/c": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "http://example.org/en/12#x/y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?q=http://b.com/de/": ("a.org", "", None, "allow"),
        "http://ÄB.net/\n/x": ("Äb.net", "/\n/x", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages(spark, cases)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_domains_and_suffixes(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"), "me@a.io:80": ("a.io", "io"),
             "10.0.0.1:8080": ("10.0.0.1", ""), "localhost": ("localhost", ""), "": ("", "")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string").withColumn("domain", url_filter.domain_of(F.col("host")))
    assert {r[0]: (r[1], r[2]) for r in table.withColumn("suffix", url_filter.suffix_of(F.col("domain"))).collect()} == hosts


def test_hosts_are_shrunk_towards_their_domain(spark):
    # made-up outcomes: every page of farm.net is bad, other domains are good; new.farm.net has none of its own
    bad = [(f"http://h{i % 8}.farm.net/{i}", False) for i in range(80)]
    good = [(f"http://h{i % 8}.d{i % 5}.net/{i}", True) for i in range(200)]
    once = [("http://once.d1.net/", False)]
    outcomes = spark.createDataFrame(bad + good + once, "url string, good boolean")
    asked = ["http://new.farm.net/", "http://once.d1.net/", "http://h1.d1.net/", "http://unknown.io/"]
    got = {r["page_id"]: r for r in url_filter.judge(pages(spark, asked), outcomes, rules=()).collect()}
    assert [got[i]["verdict"] for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert got[0]["rate"] < got[1]["rate"] < got[2]["rate"]


def test_rates_equal_the_beta_means_worked_out_by_hand(spark):
    level = spark.createDataFrame([("a", 4, 3, 0.5), ("b", 0, 0, 0.5), ("c", 4, 1, 0.5)], "host string, seen long, good long, prior double")
    # surplus (1 - 1) + 0 + (1 - 1) = 0 of a possible 6: groups do not differ, so the prior counts most
    assert url_filter.prior_weight(level) == pytest.approx(999)
    assert [r[0] for r in level.select(url_filter.shrunk(level, 4.0)).collect()] == [5 / 8, 0.5, 3 / 8]


def test_common_and_rare_hosts_get_the_same_facts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "COMMON", 3)
    table = pages(spark, ["http://hot.org/a"] * 50 + [f"http://h{i}.org/a" for i in range(20)] + [None])
    assert url_filter.judge(table).count() == 71


def test_no_pages_have_no_verdicts(spark):
    assert url_filter.judge(pages(spark, ["x"]).limit(0)).count() == 0
