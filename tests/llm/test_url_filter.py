from feedloom.llm.url_filter import RULES, Rule, filter_urls

# Addresses made up for the test, with the host, path, rule and verdict they must get.
CASES = [
    ("http://A.Example.COM/en/1?x=/y", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/2#top", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
    ("https://x.www.example.com/en/", "x.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/3", "notexample.com", "/en/3", "com/", "allow"),
    ("http://b.net/es/1", "b.net", "/es/1", "net/es/", "block"),
    ("http://b.net/en/1", "b.net", "/en/1", None, "allow"),
    ("http://b.org?q=http://c.com/", "b.org", "", None, "allow"),
    ("ftp://com", "com", "", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("://ÄB.net/fr/é", "Äb.net", "/fr/é", "net/fr/", "block"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules).collect()}
    return [found[i] for i in range(len(urls))]


def test_rules(spark):
    urls = [case[0] for case in CASES] * 2
    assert judged(spark, urls) == [case[1:] for case in CASES] * 2
    assert judged(spark, []) == []


def test_a_blocked_branch_takes_its_like_along(spark):
    bad = [f"http://site.org/spam/offer{i}/view/{i}" for i in range(40)]
    good = [f"http://site.org/news/story-{chr(97 + i % 26)}" for i in range(60)]
    rules = tuple(Rule(True, "site.org", f"/spam/offer{i}/") for i in range(38))
    found = judged(spark, [*bad, *good], rules)
    assert found[39][2:] == (None, "block") and {x[3] for x in found[40:]} == {"allow"}
