"""URL rules against a plain search through the whole list; URLs and rules are made up."""

import random

import pytest

from cobuy.llm import url_rules

RULE_SCHEMA = "verdict string, host string, path string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[cut:].split("?")[0].split("#")[0]
    return lower(rest[:cut]), path


def judge(url, rules):
    host, path = split(url)
    fitting = [
        (len(h + p), len(h), v, lower(h) + p)
        for v, h, p in rules
        if None not in (v, h, p) and (host == lower(h) or host.endswith("." + lower(h)) or h == "") and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


URLS = [
    None, "", "no scheme", "http://", "http://a.B.c/X/y/z?q#f", "x://a.b.c", "https://b.c/x?http://d", "http://b.c/x/yy/zz", "http://ab.c/x/",
    "http://b.c?x/", "HTTP://u@b.c:80/x/", "http://b.c/x//y", "a\nb://É.c/ü/\n/x", "http://" + "a." * 500 + "c/" + "x/" * 3000, "http://..c/x/", "://c/x/y",
]
RULES = [
    ("block", "c", "/"), ("allow", "b.c", "/x"), ("block", "B.c", "/x/y"), ("block", "b.c", "/x/"), ("allow", "b.c", "/x/"), ("allow", "a.b.c", ""),
    ("block", "", "/ü/"), ("allow", "É.c", "/"), ("block", None, "/"), (None, "c", "/x/"), ("block", "c", None), ("block", "c", "/x/x/x/x"), ("block", "c", "/"),
]


def random_cases(seed=5):
    rng = random.Random(seed)
    part = lambda n: "".join(rng.choices("ab", k=rng.randint(1, n)))
    host = lambda: ".".join(part(2) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "/".join(part(3) for _ in range(rng.randint(0, 3)))
    urls = [f"http://{host()}{path()}" for _ in range(400)]
    return urls, [(rng.choice(["allow", "block"]), host(), path()) for _ in range(120)]


@pytest.mark.parametrize("limit", [url_rules.BROADCAST_ROWS, 0])
def test_longest_rule_decides(spark, monkeypatch, limit):
    monkeypatch.setattr(url_rules, "BROADCAST_ROWS", limit)
    urls, rules = random_cases()
    urls, rules = urls + URLS + URLS[:5], rules + RULES
    rows = [(None if i % 50 == 3 else i // 2, u, "own column") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)
    got = url_rules.judged_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()
    as_key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=as_key) == sorted([(p, *judge(u, rules)) for p, u, _ in rows], key=as_key)


def test_allowed_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(i, u, "own column") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = url_rules.allowed_pages(pages, spark.createDataFrame(RULES, RULE_SCHEMA))
    assert got.columns == pages.columns
    assert sorted(r.page_id for r in got.collect()) == [i for i, u in enumerate(URLS) if judge(u, RULES)[3] == "allow"]


def test_empty_tables(spark):
    none, pages = spark.createDataFrame([], RULE_SCHEMA), spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judged_urls(pages, none, default="block").collect()] == [(1, "a", "/b", None, "block")]
    assert url_rules.judged_urls(pages.limit(0), spark.createDataFrame(RULES, RULE_SCHEMA)).count() == 0
