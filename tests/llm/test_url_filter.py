"""Rules and learned verdicts for urls. All urls are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationflow.llm import url_filter

ODD = [None, "", "no scheme", "HTTP://WWW.Example.COM/Path?x#y", "a://b://c/d", "http://h", "http://h?q=/x", "http://h#f", "http:///x", "x://h/\n/y?z",
       "http://ÄÖ.Test/é", "http://h/" + "long/" * 50_000]


def slow_parts(url: str | None) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    cut = min([path.find(c) for c in "?#" if c in path], default=len(path))
    return ("".join(c.lower() if c.isascii() else c for c in rest[:end]), path[:cut]) if found else ("", "")


def test_host_and_path_match_a_slow_version(spark):
    rows = spark.createDataFrame([(u,) for u in ODD], "url string")
    found = rows.select("url", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path")).collect()
    assert [(r["host"], r["path"]) for r in found] == [slow_parts(u) for u in ODD]


def test_longest_fitting_rule_wins(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "a.net/en/x": "block"}
    asked = {"net": ("/", "net/"), "a.net": ("/en/y", "a.net/en/"), "b.a.net": ("/en/xy", "a.net/en/x"), "ba.net": ("/en/", "net/"), "a.net.org": ("/", None), "c.net": ("", None)}
    rows = spark.createDataFrame([(h, p) for h, (p, _) in asked.items()], "host string, path string")
    found = rows.select("host", url_filter.longest_rule(F.col("host"), F.col("path"), rules)["rule"].alias("rule")).collect()
    assert {r["host"]: r["rule"] for r in found} == {h: rule for h, (_, rule) in asked.items()}


def test_classifier_judges_hosts_it_has_not_seen(spark):
    bad = ["casino-play", "casino-bonus", "free-casino", "play-poker", "poker-bonus", "free-poker"]
    good = ["library", "gardening", "museum", "university", "weather", "recipes"]
    labelled = spark.createDataFrame([(f"http://{h}{n}.test/en/{n}", h in bad) for h in bad + good for n in range(3)] + [("http://unknown.test/", None)],
                                     "url string, blocked boolean")
    asked = [(1, "http://casino-poker.test/en/9"), (2, "http://garden-library.test/en/9"), (3, None), (4, ""), (4, "")]
    # Extra columns named like those of the result.
    urls = spark.createDataFrame([(i, u, "x", "y", 3.0) for i, u in asked], "page_id long, url string, verdict string, host string, score double")
    found = sorted((r["page_id"], r["verdict"]) for r in url_filter.judge_urls(urls, labelled, {}).collect())
    assert found[:2] == [(1, "block"), (2, "allow")] and len(found) == 5
    assert url_filter.judge_urls(urls.limit(0), labelled, {}).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(urls, labelled.limit(0), {}).collect()} == {"allow"}
