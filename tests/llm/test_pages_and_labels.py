"""Web archives, URL verdicts and the toxicity model, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

from fleetgap.llm import queries, toxicity, url_filter, web_archive


def test_archives_give_payloads_back(spark, scratch):
    long = "é<p>\r\n\r\nWARC/1.1\r\n</p>" * 2000
    rows = [(1, "http://a/", long), (2, None, long), (3, "x\ny", None), (4, "u", "short"), (5, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/archives", segment=1000, chunk=300)
    got = {int(r.record_id): r for r in web_archive.read_archives(spark, f"{scratch}/archives").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", "1"), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    for key, _, html in rows:
        data = (html or "").encode()
        assert got[key].valid
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert bytes(got[1].payload) == long.encode()


def test_archives_keep_pages_with_repeated_or_missing_keys(spark, scratch):
    rows = [(key, "u", letter * 5000) for key, letter in ((1, "a"), (1, "b"), (1, "b"), (None, "c"), (None, "d"), (None, "d"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch}/archives", segment=1000, chunk=300)
    got = web_archive.read_archives(spark, f"{scratch}/archives").collect()
    assert all(r.valid for r in got)
    stored = [(r.record_id, r.record_type, r.refers_to, r.payload_digest) for r in got]
    expected = [
        (key and str(key), kind, refers_to, hashlib.sha256(html.encode()).hexdigest())
        for (key, _, html), kind, refers_to in zip(
            rows, ["response", "response", "revisit"] * 2, [None, None, "1", None, None, None], strict=True
        )
    ]
    assert sorted(stored, key=str) == sorted(expected, key=str)


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    rules = (url_filter.Rule("block", "net"), url_filter.Rule("allow", "good.net", "/en/"))
    rows = [(i, f"http://spam{i}.NET/win/{i}") for i in range(30)] + [(100 + i, f"http://good.net/en/{i}?q") for i in range(30)]
    rows += [(200, "http://other.org/en/5"), (201, "http://spam77.org/win/7"), (202, None), (203, "no address")]
    got = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert (got[3].host, got[3].path, got[3].rule, got[3].verdict) == ("spam3.net", "/win/3", "net/", "block")
    assert (got[101].rule, got[101].verdict) == ("good.net/en/", "allow")
    assert (got[200].verdict, got[201].verdict) == ("allow", "block")
    assert (got[202].host, got[203].path) == ("", "") and got[202].verdict == got[203].verdict


def test_many_rules_equal_a_search_through_all(spark):
    rng = random.Random(9)
    labels, parts = ["a", "b", "ab", "net"], ["/", "a", "/a", "/ab/", "b"]

    def host() -> str:
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def path() -> str:
        return "/" + "".join(rng.choices(parts, k=rng.randint(0, 4)))

    rules = [url_filter.Rule(rng.choice(["allow", "block"]), host(), path()) for _ in range(600)]
    rules += [url_filter.Rule("block", f"host{i}.net", f"/{i}") for i in range(100_000)]
    rows = {(host(), path()) for _ in range(300)} | {("", ""), ("a.net", ""), ("x.host77.net", "/777"), ("net.", "/")}
    got = url_filter.with_rules(spark.createDataFrame(sorted(rows), "host string, path string"), rules)
    got = {(r.host, r.path): (r.rule, r.verdict) for r in got.collect()}
    assert got.keys() == rows
    rules = [rule for rule in rules if not rule.host.startswith("host") or rule.host == "host77.net"]
    for at, found in got.items():
        fits = [
            (len(r.host + r.path), len(r.host), i)
            for i, r in enumerate(rules)
            if f".{at[0]}".endswith(f".{r.host}") and at[1].startswith(r.path)
        ]
        rule = rules[max(fits)[2]] if fits else None
        assert found == ((rule.host + rule.path, rule.verdict) if rule else (None, None))
    assert sum(rule is not None for rule, _ in got.values()) > 100


def test_penalty_keeps_group_names_neutral(spark):
    texts = [(i, "those women are vile people", 1) for i in range(40)]
    texts += [(100 + i, "those men are kind people", 0) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts], "doc_id long, toxic int")
    gap = {}
    for fairness in (0.0, 10.0):
        score = toxicity.fit(docs, labels, fairness=fairness).scorer()
        gap[fairness] = abs(score("women") - score("men"))
        assert score("vile") > 0.5 > score("kind")
    assert gap[10.0] < gap[0.0] / 4
    assert toxicity.fit(docs, labels.limit(0)).scorer()(None) < 0.5


def test_toxicity_of_texts_never_learnt_from(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    judged = queries.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in judged if r.toxic == kind] for kind in (1, 0))
    assert sum(toxic) / len(toxic) > 0.8
    assert sum(clean) / len(clean) < 0.01
