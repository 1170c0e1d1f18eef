"""Fill-in-the-middle texts against a direct version, row by row; all texts are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from eddyline.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t ", "a", " a", "a ", "ends in <", "<P", "has <M> inside", "é ü\x85 ñ\x00 \x0b漢字 ", "<S<P >", "x " * 60_000]


def expected(key, text):
    text, digest = text or "", hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab é\n\t<P>SM漢", k=draw.randint(0, 60))) for _ in range(400)]
    rows = [(i, t, "kept out") for i, t in enumerate(ODD * 12 + texts)] + [(None, "no id here", ""), (3, "same id", ""), (3, "same id", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, output string")


def test_parts_are_those_of_a_direct_version(docs):
    got = sorted(map(tuple, infill.infill(docs).collect()), key=repr)
    assert got == sorted(((r.doc_id, *expected(r.doc_id, r.text)) for r in docs.collect()), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_every_text_comes_back_from_its_output(spark, docs):
    back = infill.infill(docs).select("doc_id", infill.restored(F.col("output"), F.col("form")).alias("text"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()))


def test_other_markers_and_an_empty_table(spark, docs):
    marks = ("[pre]", "[suf]", "[mid]")
    all_cut = infill.infill(docs.where("text = 'a'"), rate=100, suffix_first=0, markers=marks)
    assert {r.output for r in all_cut.collect()} <= {"[pre]a[suf][mid]", "[pre][suf]a[mid]", "[pre][suf][mid]a"}
    assert infill.infill(spark.createDataFrame([], docs.schema)).collect() == []
