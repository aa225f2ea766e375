from txscreen.llm import url_filter
from txscreen.llm.url_filter import BLOCK, PatternRule, SiteRule

# Made-up addresses.
URLS = [
    None, "", "no scheme.org/fr/", "http://A.Example.ORG/es/x?y#z", "http://example.org/en/1", "http://example.org/en/12/", "http://example.org/en?1",
    "http://notexample.org/es/", "http://x.com/fr/a", "http://x.com/fr", "http://x.com?/fr/", "http://org", "http://org/", "ftp://a.b.com/de/#://org/",
    "http://shop.net/ads/1", "http://shop.net/loads/1", "http://shop.net/x?sessionid=4", "http://a.net/search?q=abc", "http://é.com/de/\n2",
]


def test_site_rules_equal_a_plain_search(spark, scratch):
    spark.createDataFrame([*enumerate(URLS), (0, URLS[3])], "page_id int, url string").write.parquet(f"{scratch}/pages.parquet")
    rows = url_filter.judge_pages(spark, scratch).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        fits = [s for s in url_filter.SITE_RULES if (r.host == s.host or r.host.endswith("." + s.host)) and r.path.startswith(s.path)]
        best = max(fits, key=lambda s: len(s.host + s.path), default=None)
        assert r.rule == (best and best.host + best.path), r
        if best:
            assert r.verdict == best.verdict
    verdicts = {r.page_id: r.verdict for r in rows}
    assert [verdicts[i] for i in (14, 15, 16, 17)] == ["block", "allow", "block", "block"]


def test_no_rule_is_missed_whatever_its_tokens(spark):
    """Rules that start or end inside a token, or have none, still fit."""
    rules = [PatternRule(BLOCK, p) for p in ("ell", "-", "a*z", "/b/", "\\E.")] + [SiteRule(BLOCK, "h.io", "/pa")]
    addresses = ["x.io/hello", "x.io/q-r", "x.io/a/b/z", "h.io/path", "x.io/\\E.", "x.io/none"]
    got = url_filter.judge_addresses(spark.createDataFrame([(a,) for a in addresses], "address string"), rules)
    assert {r.address for r in got.collect()} == set(addresses[:-1])
