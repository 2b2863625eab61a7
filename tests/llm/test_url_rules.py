"""Rules for web addresses against trying every rule on every address."""

from __future__ import annotations

import random
import re

from routeseq.llm import corpus_tables, url_rules
from tests.conftest import data_dir, spark


def plain_parts(url):
    _, mark, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0]
    return (re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match("[^?#]*", rest[len(host) :])[0]) if mark else ("", "")


def expected(url, rules):
    host, path = plain_parts(url)
    fitting = []
    for of_host, of_path, verdict in rules:
        of_host, of_path = (of_host or "").lower(), of_path or ""
        if verdict and (not of_host or host == of_host or host.endswith(f".{of_host}")) and path.startswith(of_path):
            fitting.append((len(of_host + of_path), len(of_host), verdict == "block", of_host + of_path, verdict))
    return (host, path, *max(fitting)[3:]) if fitting else (host, path, None, "allow")


def test_every_address_gets_its_longest_rule(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SAMPLES", 3)  # with few addresses, cuts are still many
    rng = random.Random(7)
    labels, ways = ["net", "com", "a", "b", "A", "net-x", "a-b", "é", ""], ["", "/", "/en", "/en/", "/en/x", "/EN/", "//", "/de/é"]

    def host(most):
        return ".".join(rng.choice(labels) for _ in range(rng.randint(1, most)))

    urls = [None, "", "no address", "://", "https://", "http://A.net?x=/en/", "x://a.net#/en/", "http://a.net:80/en/", "http://u@a.net/en/", "http://a://b/en/"]
    urls += [f"http://{host(4)}{rng.choice(ways)}{rng.choice(['', '?q', '#f', 'more'])}" for _ in range(600)]
    urls += ["http://big.a.net/en/page"] * 400  # one host with most rows
    rules = [(host(3), rng.choice(ways), rng.choice(["allow", "block"])) for _ in range(80)]
    rules += [("net", "/", "block"), ("net", "/", "allow"), ("a.net", None, "allow"), ("com", "/", None)]
    pages = spark.createDataFrame([(i % 900 or None, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string").repartition(5)
    for chosen in (rules, [*rules, (None, "/de/", "block")], []):
        got = url_rules.judge(pages, spark.createDataFrame(chosen, "host string, path string, verdict string"))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(((i % 900 or None, *expected(u, chosen)) for i, u in enumerate(urls)), key=str)
    assert url_rules.judge(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_all_pages_are_judged(spark):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_dir(folder)}/pages.parquet").select("page_id", "url").collect()
        got = sorted(map(tuple, corpus_tables.judged_urls(spark, data_dir(folder)).collect()), key=str)
        assert got == sorted(((p.page_id, *expected(p.url, corpus_tables.URL_RULES)) for p in pages), key=str)
        assert {v for *_, v in got} == {"allow", "block"}
