from tidemark.llm import urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
URLS = [None, "", "no scheme", "http://example.org", "http://Example.ORG/es/5?a=/x", "https://m.example.org/en/19#top", "x://notexample.org/es/1",
        "http://a.com/fr/", "http://a.com/fr", "http://com/de/1", "http://a.com?x=/de/", "http://é.com/de/é b", "http://casino-win.net/a",
        "http://casinos.net/", "http://my.ads.org/x", "a://b://c.org/d", "http://a.com/FR/1", "http://a.com/de/x\ny", "http:///es/", "http://example.org/en/1"]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest
    for mark in "/?#":
        host = host.split(mark)[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fitting, key=len, default=None)


def test_the_longest_fitting_rule_decides(spark, folder):
    pages = list(enumerate(URLS)) + [(0, None), (4, URLS[4])]
    rows = urls.judged_pages(spark, folder(pages=pages)).collect()
    assert len(rows) == len(pages)
    for row in rows:
        assert (row.host, row.path, row.rule) == expected(URLS[row.page_id])
        assert row.verdict == (RULES[row.rule] if row.rule else "block" if row.host == "casino-win.net" else "allow")


def test_rules_are_found_by_tokens_they_need_whole():
    assert urls.site_rule("example.org/en/1", "block").tokens == ["example", "org", "en"]


def test_an_empty_table(spark, folder):
    assert urls.judged_pages(spark, folder(pages=[])).count() == 0
