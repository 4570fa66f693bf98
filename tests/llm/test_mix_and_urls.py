"""Source mixes and URL verdicts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsmill.llm import mixing, urls


def level_targets(sizes, weights, most=3):
    """Shares by weight, the excess over each source's limit shared again until there is none."""
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in capped}
        capped |= over


@pytest.fixture()
def corpus(docs):
    rng = random.Random(9)
    sizes = {"a": 900, "b": 40, "c": 1, "é": 200, None: 60}
    rows, n = [], 0
    for source, many in sizes.items():
        for _ in range(many):
            n += 1
            rows.append((n, "word " * rng.randint(0, 40), "en", source))
    return docs(rows).withColumn("n_words", mixing.word_count("text"))


def test_sources_come_near_their_targets(spark, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 16)
    weights = {"a": 1, "b": 2, "c": 3, "é": 1, None: 2}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    rows = mixing.mix_sources(corpus, table, "n_words", shard_levels=3).collect()
    assert len(rows) == corpus.count()
    sizes, taken, shards = Counter(), Counter(), defaultdict(Counter)
    for r in rows:
        sizes[r["source"]] += r["n_words"]
        taken[r["source"]] += r["n_words"] * len(r["shards"])
        assert len(r["shards"]) <= 3 and all(0 <= s < 8 for s in r["shards"])
        for s in r["shards"]:
            shards[s][r["source"]] += r["n_words"]
    targets = level_targets(sizes, weights)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - targets[r["source"]]) < 1e-6
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 40
    # Every shard is a fair sample of the mix.
    total = sum(taken.values())
    assert all(0.6 < sum(c.values()) * 8 / total < 1.4 and c["a"] > 0 for c in shards.values()) and len(shards) == 8
    again = mixing.mix_sources(corpus.repartition(7), table, "n_words", shard_levels=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_many_small_sources_come_near_their_targets(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "id % 300 AS source", "pmod(hash(id), 200) + 200L AS size")
    weights = docs.select("source").distinct().withColumn("weight", F.col("source") % 2 + 1)
    mixed = mixing.mix_sources(docs, weights, "size")
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max("target").alias("target"))
    assert taken.where("abs(taken - target) > 0.05 * target").collect() == []


def test_quota_splits_keep_every_draw(spark):
    quotas = spark.createDataFrame([(1, 1000), (2, 10), (3, 0)], "place int, n long")
    rows = {r["place"]: r["upto"] for r in mixing.split_quotas(quotas, 2, seed=1).collect()}
    assert [rows[p][-1] for p in (1, 2, 3)] == [1000, 10, 0]
    assert all(x <= y for upto in rows.values() for x, y in zip(upto, upto[1:]))
    ends = [sum(upto[i] for upto in rows.values()) for i in range(4)]
    assert max(abs(end - 1010 * (i + 1) / 4) for i, end in enumerate(ends)) <= 2


def test_written_shards_hold_every_draw(spark, corpus):
    table = spark.createDataFrame([("a", 1), ("é", 5)], "source string, weight int")
    mixed = mixing.mix_sources(corpus, table, "n_words")
    written = mixing.shuffled_shards(mixed)
    assert written.count() == mixed.agg(F.sum(F.size("shards"))).first()[0]
    assert {r["source"] for r in written.select("source").distinct().collect()} == {"a", "é"}


def test_mix_of_odd_rows(spark, odd, none):
    table = spark.createDataFrame([("s", 1), (None, 2)], "source string, weight int")
    for rows in (odd, none):
        rows = rows.withColumn("n_words", mixing.word_count("text"))
        mixed = mixing.mix_sources(rows, table, "n_words").collect()
        assert len(mixed) == rows.count() and all(len(r["shards"]) <= 3 for r in mixed)


@pytest.mark.parametrize(
    ("url", "host", "path"),
    [
        ("https://A.Example.COM/De/x?q=/y#z", "a.example.com", "/De/x"),
        ("http://h?x=1", "h", ""),
        ("x://y://z/a", "y:", "//z/a"),
        ("no scheme/a", "", ""),
        (None, "", ""),
        ("a\nb://É.org/é\n#", "É.org", "/é\n"),
    ],
)
def test_url_parts(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(urls.url_host("url"), urls.url_path("url")).first()
    assert tuple(row) == (host, path)


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow")]


@pytest.fixture()
def suffixes(spark):
    return spark.createDataFrame([("co.uk",), ("*.ck",), ("!www.ck",), (None,)], "suffix string")


def test_registered_domains(spark, suffixes):
    hosts = {
        "a.b.example.co.uk": ("co.uk", "example.co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "x.y.shop.ck": ("shop.ck", "y.shop.ck"),
        "x.www.ck": ("ck", "www.ck"),
        "a.b.org": ("org", "b.org"),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    for rules, expected in ((suffixes, hosts), (suffixes.limit(0), {"a.example.co.uk": ("uk", "co.uk"), "": ("", "")})):
        found = urls.with_domain(spark.createDataFrame([(h,) for h in expected], "host string"), rules).collect()
        assert {r["host"]: (r["suffix"], r["domain"]) for r in found} == expected


def test_verdicts_follow_the_labels(spark, suffixes):
    pages = spark.createDataFrame([(f"http://{h}/new",) for h in ("a.one.co.uk", "b.one.co.uk", "a.two.co.uk")], "url string")
    verdicts = []
    for bad_domain in ("one", "two"):
        labels = [(f"http://{h}.{d}.co.uk/{i}", d == bad_domain) for d in ("one", "two") for h in "ac" for i in range(200)]
        labels = spark.createDataFrame(labels, "url string, bad boolean")
        judged = urls.judge_urls(pages, [], labels, suffixes).collect()
        verdicts.append({r["host"]: r["verdict"] for r in judged})
    # The second host has no labels of its own: it follows its domain.
    assert verdicts[0] == {"a.one.co.uk": "block", "b.one.co.uk": "block", "a.two.co.uk": "allow"}
    assert verdicts[1] == {"a.one.co.uk": "allow", "b.one.co.uk": "allow", "a.two.co.uk": "block"}


def test_rules_come_first_and_reputation_decides_the_rest(spark, suffixes):
    rows = [(f"http://www.example.net/en/{i}", True) for i in range(3)] + [("http://notexample.net/en/", None)]
    rows += [(f"http://bad.farm.org/{i}", i % 10 > 0) for i in range(60)] + [("http://new.farm.org/", None)]
    rows += [(f"http://good{i}.site.com/", i == 0) for i in range(80)] + [("http://net/", False), (None, None)]
    pages = spark.createDataFrame([(*r, "kept") for r in rows], "url string, bad boolean, domain string")
    found = {r["url"]: r for r in urls.judge_urls(pages, RULES, pages, suffixes).collect()}
    assert found["http://www.example.net/en/1"][-2:] == ("example.net/en/", "allow")
    assert found["http://notexample.net/en/"][-2:] == found["http://net/"][-2:] == ("net/", "block")
    assert found["http://bad.farm.org/0"][-2:] == (None, "block")
    assert found["http://good0.site.com/"][-2:] == (None, "allow")  # one bad page is not enough
    assert found[None]["verdict"] == "allow" and found[None]["domain"] == "kept"


def test_hosts_shrink_towards_their_domain(spark, suffixes):
    rows = [("a.one.org", True)] * 50 + [("b.one.org", True)] + [("c.two.org", False)] * 50 + [("d.two.org", True)]
    found = {r["host"]: r for r in urls.host_reputation(spark.createDataFrame(rows, "host string, bad boolean"), suffixes).collect()}
    assert found["b.one.org"]["bad_share"] > found["d.two.org"]["bad_share"]
    assert all(0 <= r["bad_at_least"] <= r["bad_share"] <= 1 for r in found.values())


def test_page_outcomes(spark):
    pages = ["<p>Plain text, as usual.</p>", "<b>THIS IS ALL SHOUTING</b>", "a$$$ b%%% c***", "<script>x$$$</script> fine", "<p>1</p>", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    assert [r[0] for r in rows.orderBy("i").select(urls.bad_page("html")).collect()] == [False, True, True, False, None, None]


def test_no_pages(spark, suffixes):
    none = spark.createDataFrame([], "url string, bad boolean")
    assert urls.judge_urls(none, RULES, none, suffixes).collect() == []
