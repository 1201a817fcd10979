from datetime import datetime, timedelta

from reelkit.llm.url_filter import filter_urls

# Hosts, URLs and lists are made up for the tests.
DAY_0 = datetime(2024, 1, 1)


def day(n):
    return DAY_0 + timedelta(days=n)


def judged(spark, captures, entries):
    rows = [(i, url, None if at is None else day(at)) for i, (url, at) in enumerate(captures)]
    entries = [(rule, action, None if at is None else day(at)) for rule, action, at in entries]
    out = filter_urls(
        spark.createDataFrame(rows, "n int, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "rule string, action string, listed_at timestamp"),
    )
    return [(r.blocked, r.rule) for r in sorted(out.collect(), key=lambda r: r.n)]


def test_rule_in_force_at_fetch_time_decides(spark):
    entries = [
        ("Bad.example", "block", 10),
        ("bad.example", "remove", 100),
        ("bad.example", "block", 400),
        ("good.bad.example", "allow", 20),
        ("site.example/ads", "block", 0),
        (None, "block", 0),
        ("x.example", "block", None),
    ]
    captures = [
        ("http://bad.example/", 9),
        ("http://bad.example/", 10),
        ("https://www.BAD.example/a?b=c", 99),
        ("http://bad.example/", 100),
        ("http://bad.example/", 900),
        ("http://good.bad.example/", 15),
        ("http://good.bad.example/", 30),
        ("http://site.example/ads/1", 3),
        ("http://site.example/adsense", 3),
        ("http://notbad.example/", 50),
        ("http://bad.example/", None),
        (None, 50),
        ("not a url", 50),
        ("http://bad.example/", 10),
    ]
    assert judged(spark, captures, entries) == [
        (False, None),
        (True, "bad.example"),
        (True, "bad.example"),
        (False, None),
        (True, "bad.example"),
        (True, "bad.example"),
        (False, "good.bad.example"),
        (True, "site.example/ads"),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (True, "bad.example"),
    ]


def test_greatest_action_wins_at_one_time(spark):
    entries = [("a.example", "allow", 1), ("a.example", "block", 1), ("b.example", "block", 1), ("b.example", "remove", 1)]
    captures = [("http://a.example", 2), ("http://b.example", 2)]
    assert judged(spark, captures, entries) == [(True, "a.example"), (False, None)]


def test_empty_tables(spark):
    assert judged(spark, [], [("a.example", "block", 1)]) == []
    assert judged(spark, [("http://a.example", 2)], []) == [(False, None)]


def test_urls_that_are_not_strictly_valid_are_judged(spark):
    entries = [("bad.example", "block", 0), ("a_b.example", "block", 0), ("bücher.example/x", "block", 0)]
    urls = ["http://bad.example/a b", "http://u@bad.example:80/a|b?c", "http://a_b.example/", "http://bücher.example/x/y"]
    assert all(blocked for blocked, _ in judged(spark, [(url, 1) for url in urls], entries))
