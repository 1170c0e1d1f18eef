"""URL verdicts against a direct version; all addresses are made up for the test."""

import random
import re

import pytest

from eddyline.llm.urls import Rule, bloom_blocks, canonical, judge_urls, possible
from pyspark.sql import functions as F

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
SAME = [
    "http://shop.example/a?b=2&a=1", "https://www.shop.example/a/?a=1&b=2#top", "HTTP://SHOP.example:80/a?utm_source=x&b=2&a=1", "https://shop.example.:443/a//?a=1&&b=2&gclid=7",
]
ODD = [None, "", "no scheme", "://", "http://", "http://net", "http://net/", "http://xnet/", "http://a.net?x/", "http://A.B.example.NET/en/x", "http://example.net/eng", "x://y://z.net/en/",
       "http://example.com/de/", "http://badexample.com/de/", "http://é.org/fr/\nline", "http://shop.example/A?b=2&a=1"]


def expected(url, listed):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    site, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (site == r.host or site.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return site, path, best and best.name, best.verdict if best else "block" if url in listed else "allow"


def test_spellings_of_one_url(spark):
    made = spark.createDataFrame([(u,) for u in [*SAME, *ODD]], "url string").select(canonical(F.col("url")).alias("c")).collect()
    assert {r.c for r in made[:len(SAME)]} == {"shop.example/a?a=1&b=2"}
    assert [r.c for r in made[len(SAME):len(SAME) + 4]] == [None, None, None, ""]


@pytest.mark.parametrize("most_blocks", [1, 1 << 20])
def test_verdicts(spark, most_blocks):
    """With a single block nearly all pages are possible hits, and the verdicts stay the same."""
    draw = random.Random(2)
    urls = [f"https://{draw.choice('ab')}.{draw.choice(['example.net', 'example.com', 'site.org', 'shop.example'])}/{draw.choice(['en', 'de', 'fr'])}/{i}" for i in range(1500)]
    listed = set(urls[::3]) | set(SAME)
    rows = [(i, u, "x") for i, u in enumerate([*urls, *ODD, *SAME, *[SAME[0]] * 300])] + [(None, urls[0], ""), (1, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    names = spark.createDataFrame([(u,) for u in [*urls[::3], SAME[1], SAME[1], None, "nothing"]], "listed string")
    got = judge_urls(pages, names, RULES, most_blocks=most_blocks).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((k, *expected(u, listed)) for k, u, _ in rows), key=repr)
    none = judge_urls(pages, names.limit(0), [])
    assert none.where("verdict = 'allow'").count() == len(rows)
    assert judge_urls(pages.limit(0), names, RULES).collect() == []


def test_the_filter_misses_no_key_and_few_others_pass(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("site/"), "id").alias("key"))
    bloom = bloom_blocks(keys.where("id < 10000"), 640)
    passed = possible(keys, "key", bloom, 640).where("listed")
    assert passed.where("cast(substring(key, 6) as int) < 10000").count() == 10_000
    assert passed.count() < 10_200
