"""Boilerplate lines against a direct count of each site's pages; all pages are made up for the test."""

import random

from eddyline.llm.linededup import drop_boilerplate


def expected(rows, max_ratio, min_pages):
    pages = {}
    for _, text, host in rows:
        if text is not None:
            pages.setdefault(host, set()).add(text)

    def bad(line, host):
        line = line.strip(" ")
        n = sum(line in [x.strip(" ") for x in page.split("\n")] for page in pages[host])
        return line != "" and n >= min_pages and n / len(pages[host]) > max_ratio

    for key, text, host in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if text is None or not bad(x, host)]
        yield key, None if text is None else "\n".join(kept), host, len(lines) - len(kept)


def test_lines_are_dropped_by_their_share_of_a_sites_pages(spark):
    draw = random.Random(8)
    rows = []
    for i in range(400):
        lines = [f"{draw.choice(['', ' '])}line {int(draw.paretovariate(0.6)) % 300}{draw.choice(['', '  '])}" for _ in range(draw.randint(0, 8))]
        rows.append((i, "\n".join([*lines, *draw.choices(["", " "], k=draw.randint(0, 2))]), draw.choice(["big", "big", "big", "small", None])))
    rows += [(None, "line 1\nown", "small"), (7, "line 1", "big"), (7, "line 1", "big"), (500, None, "big"), (501, "alone\nalone", "one page")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for max_ratio, min_pages in ((0.05, 2), (0.3, 1)):
        got = drop_boilerplate(docs, max_ratio=max_ratio, min_pages=min_pages).collect()
        want = list(expected(rows, max_ratio, min_pages))
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
        assert sum(r[3] for r in want) > 100
