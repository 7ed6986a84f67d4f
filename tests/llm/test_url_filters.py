from domusight.llm import url_filters
from domusight.llm.url_filters import Rule


def judged(spark, urls, links=(), **options):
    rows = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    edges = spark.createDataFrame(list(links), "source string, target string")
    return {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filters.filter_urls(rows, edges, **options).collect()}


def test_longest_rule_wins(spark):
    found = judged(spark, [
        "http://a.Example.COM/en/1?x=/es/", "https://www.example.com/en/", "https://x.com", "https://x.com/", "http://b.net/es/#t", "http://bnet/es/",
        "http://b.net/de/", None, "no address", "x://y://z.net/fr/", "http://example.com#/en/"])
    assert found == {
        "http://a.Example.COM/en/1?x=/es/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://x.com": ("x.com", "", None, "allow"), "https://x.com/": ("x.com", "/", "com/", "allow"),
        "http://b.net/es/#t": ("b.net", "/es/", "net/es/", "block"), "http://bnet/es/": ("bnet", "/es/", None, "allow"),
        "http://b.net/de/": ("b.net", "/de/", None, "allow"), None: ("", "", None, "allow"), "no address": ("", "", None, "allow"),
        "x://y://z.net/fr/": ("y:", "//z.net/fr/", None, "allow"), "http://example.com#/en/": ("example.com", "", None, "allow"),
    }


def test_blocks_follow_links_unless_allowed(spark):
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "good.org", "/")]
    urls = [f"http://{n}.info/" for n in "abcdefg"]
    a, b, c, d, e, f, g = urls
    links = [(a, b), (b, c), (c, "http://bad.org/1"), (d, "http://bad.org/2"), ("http://good.org/", d), (e, f), (None, a), (g, g)]
    found = judged(spark, [*urls, "http://bad.org/2"], links, rules=rules)
    assert [found[u][3] for u in urls] == ["block"] * 3 + ["allow"] * 4
    assert found["http://bad.org/2"][2:] == ("bad.org/", "block")


def test_links_of_pages(spark):
    rows = [
        ("http://m.a.org/1.html?x=1", "<link rel='canonical' href='https://a.org/one'>"), ("https://b.org/2", '<META http-equiv="refresh" content="0; URL=https://c.org/">'),
        (None, "<p>"), ("nothing", None), ("https://d.org/3", None)]
    found = url_filters.page_links(spark.createDataFrame(rows, "url string, html string"))
    assert sorted((r.source, r.target) for r in found.collect()) == [
        ("http://m.a.org/1.html?x=1", "https://a.org/1?x=1"), ("http://m.a.org/1.html?x=1", "https://a.org/one"), ("https://b.org/2", "https://c.org/")]
    assert judged(spark, []) == {}


def test_stated_links_in_any_form(spark):
    page = "https://a.org/x/y.html?q=1"
    cases = {
        "<link href='https://b.org/?a=1&amp;b=2' data-x='>' rel=canonical>": "https://b.org/?a=1&b=2",
        '<LINK REL="nofollow Canonical"\nHREF = "/top">': "https://a.org/top", "<link rel=canonical href=z/../w.html#t />": "https://a.org/x/w.html#t",
        "<link rel=canonical href='../..'>": "https://a.org/", "<link rel=canonical href='//c.org/1'>": "https://c.org/1",
        "<link rel=canonical href='?p=2'>": "https://a.org/x/y.html?p=2", "<link rel=canonical href='#top'>": None,
        """<meta content="0; url='https://d.org/a b'" http-equiv=refresh>""": "https://d.org/a b",
        "<meta http-equiv='Refresh' content='5;next'>": "https://a.org/x/next", "<meta http-equiv=refresh content=30>": None,
        "<base href='/deep/er/'><link rel=canonical href=one>": "https://a.org/deep/er/one",
        "<link rel=stylesheet href=/s.css><meta name=description content='rel=canonical href=/no'>": None,
    }
    for k, (html, target) in enumerate(cases.items()):
        cases[html] = (f"{page}&k={k}", target)
    rows = [(url, f"<head>{html}</head>") for html, (url, _) in cases.items()]
    found = url_filters.page_links(spark.createDataFrame(rows, "url string, html string")).where("target NOT LIKE 'https://a.org/x/y?q=1&k=%'")
    assert {r.source: r.target for r in found.collect()} == {url: target for url, target in cases.values() if target}


def test_tags_with_many_attributes_and_addresses_with_queries(spark):
    many = " ".join(f'data-{n}="{n}>"' for n in range(5000))
    pages = spark.createDataFrame([("https://forum.org/view?id=1", f'<link {many} rel="canonical" href="https://bad.org/1">'),
                                   ("https://forum.org/view?id=2", ""), ("https://forum.org/view?id=3", None)], "url string, html string")
    rules = [Rule("block", "bad.org", "/")]
    found = url_filters.filter_urls(pages.select("url"), url_filters.page_links(pages), rules)
    assert {r.url[-1]: r.verdict for r in found.collect()} == {"1": "block", "2": "allow", "3": "allow"}
