import random
import re

from cardwatch.llm.urls import SITE_RULES, WILDCARD_RULES, filter_urls

MADE_UP = [
    None, "", "no scheme", "http://", "https://Example.NET", "https://example.net/", "http://a.example.net/en/1",
    "http://example.net?x=/en/", "http://badexample.net/en/", "http://x.org/fr/a", "http://org/fr/", "http://x.org/en/net/",
    "http://example.com/de/1#a", "http://www.example.com/de", "http://notnet/", "a://b://c.net/x", "http://a.com/x.net/y",
    "http://spam-farm.example.org/a", "http://x.spam-farm.example.com/a", "http://mycasinos.example.com/a",
    "http://a.com/x/ads/y", "http://a.com/user/login", "http://a.com/é/cart?x", "http://ads.a.com/", "http://heads.a.com/",
]


def parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")


def fits(rule, host, path):
    site, _, rest = rule.pattern.partition("/")
    host_pattern = r"(?:.*\.)?" + ".*".join(map(re.escape, site.split("*"))) + "$"
    path_pattern = "/" + ".*".join(map(re.escape, rest.split("*")))
    return bool(re.match(host_pattern, host, re.S) and re.match(path_pattern, path, re.S))


def expected(url):
    host, path = parts(url)
    for rules in (SITE_RULES, WILDCARD_RULES):
        if fitting := [r for r in rules if fits(r, host, path)]:
            best = max(fitting, key=lambda r: len(r.pattern))
            return host, path, best.pattern if rules is SITE_RULES else None, best.verdict
    return host, path, None, "allow"


def test_rules_match_regular_expressions(spark):
    rng = random.Random(3)
    pieces = ["a.", "example", ".net", ".com", ".org", "/en/", "/de/", "/fr/", "net", "/", "spam-", "ads", "casino", "login", "?", "é"]
    urls = MADE_UP + ["http://" + "".join(rng.choices(pieces, k=rng.randrange(1, 9))) for _ in range(2000)]
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert got == {n: expected(u) for n, u in enumerate(urls)}
    assert filter_urls(pages.where("false")).count() == 0
