"""URL rules against trying every rule on every URL."""

from itertools import product

from ratingscope.llm.url_filters import judge_urls

RULES = [("net/", "block"), ("a.net/en/", "allow"), ("b.a.net/", "block"), ("a.net/e", "block"), ("org", "block"),
         ("x.org/p/q", "allow"), ("x.org/p/q", "block"), ("A.Com/", "block"), ("t.com/ab/", "allow"), ("at.com/b/", "block")]


def expected(url):
    """(host, path, rule, verdict), from trying all rules."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(rest.find(c) if c in rest else len(rest) for c in "/?#")
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in RULES:
        name, slash, start = rule.partition("/")
        if host and (host == name.lower() or host.endswith("." + name.lower())) and path.startswith(slash + start):
            fits.append((-len(rule), -len(name), verdict != "block", rule, verdict))
    return (host, path, *(min(fits)[3:] if fits else (None, "allow")))


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["net", "a.net", "b.a.net", "c.b.a.net", "ba.net", "X.org", "y.x.ORG", "a.com", "at.com", "t.com", ".net", "net.",
             "É.net", "a.net:80", ""]
    paths = ["", "/", "/en", "/en/", "/english/en/", "//en/", "/p/q/r", "/p/quick", "/ab/c", "/b/", "?q=/en/", "/#/en/", "/e\n/"]
    urls = [f"https://{h}{p}" for h, p in product(hosts, paths)]
    urls += ["a.net/en/", None, "", "://a.net/", "x://net/://a.net/en/", "http://net/" + "deep/" * 3000, "http://" + "w." * 3000 + "net/"]
    urls += ["https://a.net/en/"] * 50
    pages = spark.createDataFrame([(u, None, "old") for u in urls], "url string, page_id long, rule string")
    rules = spark.createDataFrame([*RULES, (None, "block"), ("com/", None)], "rule string, verdict string")
    found = judge_urls(pages, rules)
    assert found.columns == ["url", "page_id", "host", "path", "rule", "verdict"]
    got = sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in found.collect()), key=repr)
    assert got == sorted(((u, *expected(u)) for u in urls), key=repr)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules, otherwise="block").collect()] == [
        ("http://a.net/", "a.net", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).collect() == []
