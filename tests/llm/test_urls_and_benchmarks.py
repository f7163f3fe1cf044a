"""URL rules and benchmark passages against plain Python versions."""

import re

import pytest
from pyspark.sql import functions as F

from terrastar.llm import decontamination, url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("Site.net", "", "block")]


def _judge(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"


def test_rules_match_a_plain_lookup(spark):
    urls = [None, "", "no scheme.org/", "http://org/", "http://ORG", "https://a.Example.org/es/1?x=/fr/", "http://example.org/en/12",
            "http://example.org/en/2#://com/de/", "http://notexample.com/de/", "x://.com/fr/", "ftp://a.b.c.com/fr/é", "http://com?/de/",
            "http://site.net", "http://my.site.net:80/", "http://a.site.net/de/", "://com/de/x", "http://É.com/fr/", "http://" + "a." * 3000 + "org/x"]
    urls += [f"http://h{i}.com/{'de' if i % 3 else 'en'}/{i}" for i in range(500)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(spark, pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [_judge(u) for u in urls]
    assert url_filter.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(spark, pages, rules.limit(0), default="block").collect()} == {"block"}


def test_cascade_is_exact_over_a_large_list(spark):
    keys = spark.range(6000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.filter(F.xxhash64("key") % 4 == 0)
    cascade = url_filter.build_cascade(spark, listed, keys)
    assert len(cascade.levels) > 2
    wrong = keys.filter(cascade.contains(F.col("key")) != (F.xxhash64("key") % 4 == 0))
    assert wrong.count() == 0


def _brute(text, items, size):
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    words, hit, found = fold(text), set(), set()
    for item, other in items:
        own = fold(other)
        for w in [own[i:i + size] for i in range(max(1, len(own) - size + 1))] if own else []:
            for at in range(len(words) - len(w) + 1):
                if words[at:at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])  # one block, and several
def test_hits_match_a_plain_search(spark, block_bytes):
    items = [(1, "One two, THREE four five"), (2, "été où"), (3, ""), (4, None), (5, "--"), (6, "two three four"), (1, "six 7 eight"), (7, "a a a a")]
    texts = ["x one two three four y", "ONE-TWO three", "Été... où été où", "one two three four five six 7 eight", None, "", "!!", "a a a a a",
             "étés où", "one two three" * 2000 + " two three four", "six\x007\neight", "two three four"]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, items int")
    hits = decontamination.benchmark_hits(spark, bench, docs, window=3, block_bytes=block_bytes)
    got = hits.select("doc_id", "text", F.col("hits").alias("h")).orderBy("doc_id").collect()
    assert [(r["h"]["n_words"], r["h"]["n_hit"], r["h"]["items"]) for r in got] == [_brute(t, items, 3) for t in texts]
    spans = [(r["text"].encode()[s["start"]:s["end"]].decode()) for r in got[:3] for s in r["h"]["spans"]]
    assert spans == ["one two three four", "ONE-TWO three", "été où"]
    none = decontamination.benchmark_hits(spark, bench.limit(0), docs)
    assert none.count() == len(texts) and none.filter("hits.n_hit > 0").count() == 0
