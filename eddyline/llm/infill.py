"""Fill-in-the-middle texts: a model learns to write a passage from what stands around it.

A text is cut into units (a word with the white space before it; white space at the
end is a unit of its own) and two random cuts part it into prefix, middle and suffix.
They are joined in another order, with a marker before each, so that the middle comes
last.  The parts are made for whole Arrow batches: units become list arrays, are
flattened beside the number of their text, get their ordinal in it, are filtered by
part, rebuilt as lists and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import table
from eddyline.session import ship_package

SPACES = rb"[\t-\r ]+"
CUT = b"\xff"  # a byte that no UTF-8 text holds
MARKERS = ("<P>", "<S>", "<M>")
SLICE = 1 << 22
PARTS = "units long, form string, prefix_chars long, middle_chars long, output string"
ARROW = pa.struct([("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def units(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """All units of ``texts`` in a row, the text number of each, and how many each text has."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts, SPACES, CUT + rb"\0"), CUT)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(flat), 0)  # a text that starts with white space begins with an empty piece
    parent = pc.filter(parent, real)
    return pc.filter(flat, real), parent, np.bincount(parent.to_numpy(), minlength=len(texts))


def rearrange(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int, markers: tuple[str, str, str]) -> pa.StructArray:
    """The fields of ``PARTS`` for every text, from four random numbers for each."""
    flat, parent, n = units(texts)
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(n) - n, n)
    role = pa.array((ordinal[None, :] >= cuts[:, parent.to_numpy()]).sum(axis=0))

    def part(k: int, sizes: np.ndarray) -> pa.Array:
        edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(edges, pc.filter(flat, pc.equal(role, k))), b"")

    prefix, middle, suffix = part(0, cuts[0]), part(1, cuts[1] - cuts[0]), part(2, n - cuts[1])
    p, s, m = (pa.scalar(x.encode()) for x in markers)
    marked = pc.or_kleene(pc.match_substring(texts, markers[0]), pc.or_kleene(pc.match_substring(texts, markers[1]), pc.match_substring(texts, markers[2])))
    plain = pc.or_(marked, pa.array((n == 0) | (draws[2] % 100 >= rate)))
    spm = pa.array(draws[3] % 100 < suffix_first)
    output = pc.case_when(
        pc.make_struct(plain, spm), texts,
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b""),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b""),
    )
    form = pc.case_when(pc.make_struct(plain, spm), "plain", "spm", "psm")
    chars = [pc.if_else(plain, None, pc.cast(pc.utf8_length(x.cast(pa.string())), pa.int64())) for x in (prefix, middle)]
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), form, *chars, output.cast(pa.string())], fields=list(ARROW))


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Ranges of rows that hold about ``SLICE`` bytes each; a longer text comes alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
        yield slice(at, to)
        at = to


def draw(seed: int, id: Column) -> list[Column]:
    """Four numbers below 2**32 that only ``seed`` and the row's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def infill(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80,
           markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One row for each row of ``docs``: ``id``, then the fields of ``PARTS``.

    ``rate`` per cent of the texts are rearranged, and of these ``suffix_first`` per
    cent with the suffix before the prefix (``spm``, else ``psm``).  Null counts as an
    empty text.  Empty texts and those that hold a marker stay ``plain``: their output
    is the text and their lengths are null.  The cuts depend on ``seed`` and the id
    alone, so rows with equal ids (or none) and equal texts get equal outputs.  Other
    columns are left out.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            texts = texts.cast(pa.binary())
            numbers = [d.to_numpy(zero_copy_only=False) for d in draws]
            done = [rearrange(texts[at], [d[at] for d in numbers], rate, suffix_first, markers) for at in _slices(texts)]
            yield pa.concat_arrays(done) if done else pa.array([], ARROW)

    made = F.arrow_udf(run, PARTS).asNondeterministic()
    key = F.col(f"`{id}`")
    rows = docs.select(key, made(F.coalesce(F.col(f"`{text}`"), F.lit("")), *draw(seed, key)).alias("_made"))
    return rows.select(key, "_made.*")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and form of every document, with digests of the new text and of the text restored from it."""
    made = infill(table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
