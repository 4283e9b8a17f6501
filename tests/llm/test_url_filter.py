from __future__ import annotations

import re

from tessera.llm.url_filter import DEFAULT_RULES, match_rules

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1", "http://example.com/en/", "http://example.com",
    "http://example.com?x=/en/", "https://shop.example.com/en/a/b#c?d", "http://xexample.com/en/2", "http://a.net/es/",
    "http://a.net/es", "http://net/fr/x", "http://a.org/en/", "http://a.com//en/", "x://y://example.com/en/",
    "http://a.net/es/\n/x", "http://.com/", "http://a.net/english", "http://a.net/ES/", "http://" + "s." * 300 + "com/" + "p/" * 300,
    "http://a.net" + "/" * 50_000, "http://" + "a." * 20_000 + "net/es/", "http://example.com/en/", "http://a.org/pre", "http://a.org/prefix/x", "http://b.a.org/abc/",
]
MORE_RULES = (("block", "a.org", "/pre"), ("allow", "b.a.org", "/a"), ("block", "a.org", "/abc"), ("allow", "a.org", ""), ("block", None, "/"))


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h) + len(p), len(h), a == "block", h + p, a)
        for a, h, p in rules
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_every_url_gets_its_longest_rule(spark):
    urls = spark.createDataFrame([(i, u, "mine", i) for i, u in enumerate(URLS)], "id long, url string, rule string, short int")
    for rules in (DEFAULT_RULES, DEFAULT_RULES + MORE_RULES):
        table = spark.createDataFrame(rules, "action string, host string, path string")
        got = match_rules(urls, table)
        assert sorted(got.columns) == sorted(["id", "url", "short", "host", "path", "rule", "verdict"])
        rows = {r.id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
        assert rows == {i: expected(u, rules) for i, u in enumerate(URLS)}
    assert match_rules(urls.limit(0), table).count() == 0
    assert {r.verdict for r in match_rules(urls, table.limit(0)).collect()} == {"allow"}
