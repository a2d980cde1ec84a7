"""Address rules against a plain reading of them."""

import itertools

from sanctionlens.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/d", "block"), ("b.org", "", "block")]


def expected(host, path):
    fits = [
        (len(h + p), len(h), action == "block", h + p, action)
        for h, p, action in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[3:] if fits else (None, "allow")


def test_every_combination(spark):
    hosts = ["net", "a.net", "example.net", "w.Example.NET", "notexample.net", "example.com", "b.org", "x.b.org", "", "org.b"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/de/", "/de#/x", "/x/en/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no address", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, action string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.rule, r.verdict) == expected(r.host, r.path), urls[r.page_id]
    by_id = {r.page_id: (r.host, r.path) for r in found}
    assert by_id[urls.index(None)] == ("", "") and by_id[len(urls) - 1] == ("b:", "//c/d")
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
