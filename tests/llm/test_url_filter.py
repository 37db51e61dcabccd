"""Judging addresses, against rules applied one by one and a plain set of listed addresses."""

import pytest

from tablelens.llm import url_filter
from tablelens.llm.url_filter import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x"), Rule("allow", "b.a.org", "/x/y")]
URLS = {
    "http://A.org/x/1": ("a.org", "/x/1", "a.org/x", "block"),
    "https://b.a.org/x/y?q=1": ("b.a.org", "/x/y", "b.a.org/x/y", "allow"),
    "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
    "http://a.org": ("a.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://farm.com/page?b=2&a=1&utm_source=x#top": ("farm.com", "/page", None, "block"),
    "https://www.Farm.com:443/page/?a=1&b=2": ("www.farm.com:443", "/page/", None, "block"),
    "http://farm.com/page": ("farm.com", "/page", None, "allow"),
    "http://farm.com/Page?a=1&b=2": ("farm.com", "/Page", None, "allow"),
    "http://x.com/a://b.org/": ("x.com", "/a://b.org/", None, "allow"),
}
LISTED = ["http://farm.com/page?a=1&b=2", "http://farm.com/page?a=1&b=2", None, "nothing", "http://a.org/listed"]


@pytest.mark.parametrize("max_blocks", [1 << 20, 1])
def test_verdicts_do_not_depend_on_the_size_of_the_filter(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", max_blocks)
    rows = [(i, u, "clash", True) for i, u in enumerate(URLS)] + [(0, "http://A.org/x/1", None, None), (None, "http://farm.com/page?a=1&b=2", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, canonical string, listed boolean").repartition(3)
    listed = spark.createDataFrame([(u,) for u in LISTED + [f"http://other.com/{i}" for i in range(500)]], "url string")
    found = url_filter.judge_urls(pages, listed, RULES).collect()
    expected = [(i, *want) for i, want in enumerate(URLS.values())] + [(0, *URLS["http://A.org/x/1"]), (None, "farm.com", "/page", None, "block")]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://farm.com/")], "page_id long, url string")
    listed = pages.select("url")
    assert url_filter.judge_urls(pages.limit(0), listed, RULES).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(pages, listed.limit(0)).collect()] == ["allow"]


def test_the_filter_keeps_every_address_and_few_others(spark):
    addresses = spark.range(20_000).selectExpr("concat('host/', id) AS canonical")
    own = url_filter.BlockedFilter.of(addresses.where("length(canonical) % 2 = 0"))
    hashed = addresses.select("canonical", *url_filter.BlockedFilter.hashes(addresses["canonical"])).toPandas()
    held = own.may_hold(hashed.iloc[:, 1].to_numpy(), hashed.iloc[:, 2].to_numpy())
    inside = hashed["canonical"].str.len() % 2 == 0
    assert held[inside].all() and held[~inside].mean() < 0.01
