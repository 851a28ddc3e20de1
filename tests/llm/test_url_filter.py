import pytest

from orderlens.llm.url_filter import UrlRule, judge, training_sample, with_parts


def test_rules_parts_and_verdicts(spark):
    urls = {
        "http://Shop.COM/x?y": ("shop.com", "/x", "com/", "allow"),
        "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/?://b": ("a.net", "/es/", "net/es/", "block"),
        "x://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://shop.com": ("shop.com", "", None, None),
        "http://shop.com#/a": ("shop.com", "", None, None),
        "no scheme.com/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://É.ORG\n/p": ("É.org\n", "/p", None, None),
    }
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: r for r in judge(pages).collect()}
    assert len(found) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge(pages.limit(0)).count() == 0


def test_trees_learn_from_the_rules(spark):
    """URLs without a rule are judged like the labelled ones that look like them."""
    blocked = [f"http://s{i}.net/es/{i}?a={i}&b={i}&c={i * 77777}" for i in range(300)]
    allowed = [f"http://site.com/page-{'abc'[i % 3]}" for i in range(300)]
    new = [f"http://q{i}.org/es/{i}?a={i}&b={i}&c={i * 77777}" for i in range(50)]
    new += [f"http://site.org/page-{'abc'[i % 3]}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed + new)), "page_id long, url string")
    judged = {r.page_id: r.verdict for r in judge(pages).where("rule is null").collect()}
    right = sum(judged[600 + i] == ("block" if i < 50 else "allow") for i in range(100))
    assert right >= 95


def test_domains_outside_the_training_sample_keep_their_share(spark):
    """Only the domain tells these URLs apart, and few of the domains are in the sample."""
    rules = (UrlRule("net", "/ab/", False), UrlRule("net", "/ba/", True))
    hosts = [f"d{1000 + i}.net" for i in range(600)]
    labelled = [f"http://{h}/{'ab' if i % 2 else 'ba'}/{k}" for i, h in enumerate(hosts) for k in range(8)]
    pages = spark.createDataFrame(list(enumerate([f"http://{h}/cc/1" for h in hosts] + labelled)), "page_id long, url string")
    judged = {r.page_id: r.verdict for r in judge(pages, rules, 400).where("rule is null").collect()}
    assert sum(judged[i] == ("block" if i % 2 else "allow") for i in range(600)) >= 590


def test_frequent_urls_and_rare_labels_keep_the_trees(spark):
    """One URL makes up most rows, and only one in 200 of the others is blocked."""
    rows = ["http://hot.com/same"] * 3000 + [f"http://s{i}.com/{i}" for i in range(1000)]
    rows += [f"http://n{i}.net/es/?a={i}&b={i}&c={i}" for i in range(5)]
    new = ["http://new.org/es/?a=1&b=2&c=3", "http://new.org/12"]
    pages = spark.createDataFrame(list(enumerate(rows + new)), "page_id long, url string")
    for most in (100, 50_000):
        judged = {r.page_id: r for r in judge(pages, training_rows=most).where("rule is null").collect()}
        assert [judged[len(rows) + k].verdict for k in (0, 1)] == ["block", "allow"]
    labelled = with_parts(pages.where("page_id < 4005")).selectExpr("*", "double(url like '%.net/%') label")
    sample = [(r.label, r.weight) for r in training_sample(labelled, 100).collect()]
    assert sorted(sample) == [(0.0, pytest.approx(1001 / 50))] * 50 + [(1.0, 1.0)] * 5
