"""Exact removal of byte strings that occur more than once, by a Burrows-Wheeler transform.

A string of ``length`` bytes (400) is repeated if it starts at two places of the
corpus.  Only places that can be repeated reach the transform:

1. The least hash of a short string inside each ``length``-byte string picks an anchor,
   the same one wherever the string occurs.  Start places with the same anchor form a
   stretch, and a hash of the bytes that all strings of a stretch share is its key.
   Equal strings thus meet under one key.
2. Stretches whose whole surroundings are equal are repeated throughout.  Only keys with
   surroundings that differ go on, each different one once.
3. Their bytes are put together, many keys at a time, and sorted into a Burrows-Wheeler
   transform.  Breadth-first backward extension splits its intervals: step by step it
   yields the boundaries where neighbours share 0, 1, 2... bytes, and stops at ``length``.
   Suffixes that still lie in one interval start with the same string.

A key with very many different surroundings, such as the end of a passage that a large
part of all texts quote, would make one task large.  Its places are told apart one by
one instead, by a hash of the whole string, and counted like any other group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.llm.frames import arrow_map, fresh, saved, table
from eddyline.llm.words import BASE, UNBASE, blocks, mix, powers
from eddyline.session import ship_package

LENGTH = 400
GRAM = 32
SPLIT = 185
BATCH = 1 << 19
HOT = 4000
PLACE_BITS = 28


def stretches(texts: list[bytes], length: int = LENGTH, gram: int = GRAM, split: int = SPLIT) -> tuple[np.ndarray, ...]:
    """Text number, first start place, number of places, key and surroundings' hash of each stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    n, w = len(data), length - gram + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 5
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    back = powers(UNBASE, n + 1)
    low = np.uint64((1 << PLACE_BITS) - 1)
    order = (sums[gram:] - sums[:-gram]) * back[:n - gram + 1]
    order = (order ^ (order >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) & ~low | np.arange(len(order), dtype=np.uint64)
    full = np.full(-(-len(order) // w) * w, ~np.uint64(0))
    full[:len(order)] = order
    rows = full.reshape(-1, w)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    anchor = (np.minimum(after[:count], before[w - 1:w - 1 + count]) & low).astype(np.int64)
    place = np.arange(count)
    part = (anchor - place) // split
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:count]
    whole = place + length <= ends[owner]
    new = np.ones(count + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    edge = np.flatnonzero(new)
    first, stop = edge[:-1], edge[1:]
    some = whole[first]
    first, stop = first[some], stop[some]
    at, part = anchor[first], part[first]
    span = lambda a, b: (sums[b] - sums[a]) * back[a]
    key = mix(span(at - part * split, at - (part + 1) * split + 1 + length) + part.astype(np.uint64))
    around = mix(mix(span(first, stop + length - 1) + (first - at).astype(np.uint64)) + (stop - first).astype(np.uint64))
    of = owner[first]
    return of, first - np.concatenate([[0], ends])[of], stop - first, key.view(np.int64), around.view(np.int64)


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Start places of all suffixes, sorted by at least their first ``length`` bytes."""
    known = 7  # as many bytes, with a digit for "past the end", fit into one number
    digits = np.concatenate([data.astype(np.int64) + 1, np.zeros(known, np.int64)])
    rank = np.zeros(len(data), np.int64)
    for k in range(known):
        rank = rank * 257 + digits[k:k + len(data)]
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        place = np.concatenate([[1], 1 + np.cumsum(ranked[1:] != ranked[:-1])])
        if known >= length or place[-1] == len(data):
            return order
        rank[order] = place
        after = np.concatenate([rank[known:], np.zeros(min(known, len(data)), np.int64)])
        rank = (rank << 31) | after
        known *= 2


def same_start(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each place, equal where the next ``length`` bytes are equal."""
    n = len(data)
    order = suffix_order(data, length)
    last = data[order - 1]  # the transform: the byte before each suffix
    step = np.argsort(last, kind="stable")  # the suffix that backward extension leads to each rank
    to = np.empty(n, np.int64)
    to[step] = np.arange(n)
    left, right = np.full(n, -1), np.full(n, -1)  # neighbours before the same byte
    same = last[step[1:]] == last[step[:-1]]
    left[step[1:][same]], right[step[:-1][same]] = step[:-1][same], step[1:][same]
    group = np.zeros(n, np.int64)
    begin, end = np.zeros(n + 1, np.int64), np.full(n + 1, n)
    split = np.zeros(n + 1, bool)
    split[[0, n]] = True
    groups = 1
    cuts = np.flatnonzero(data[order[1:]] != data[order[:-1]]) + 1
    for _ in range(length):
        if not len(cuts):
            break
        # Each cut interval keeps its number in its largest piece; the other pieces get new ones.
        split[cuts] = True
        of = group[cuts]
        head = np.concatenate([[True], of[1:] != of[:-1]])
        starts = np.insert(cuts, np.flatnonzero(head), begin[of[head]])
        owner = np.insert(of, np.flatnonzero(head), of[head])
        final = np.concatenate([owner[1:] != owner[:-1], [True]])
        stops = np.where(final, end[owner], np.concatenate([starts[1:], [n]]))
        size = stops - starts
        largest = np.lexsort((size, np.cumsum(final) - final))[np.flatnonzero(final)]
        begin[owner[largest]], end[owner[largest]] = starts[largest], stops[largest]
        moved = np.ones(len(starts), bool)
        moved[largest] = False
        starts, stops, size, owner = starts[moved], stops[moved], size[moved], owner[moved]
        number = np.arange(groups, groups + len(starts))
        begin[number], end[number] = starts, stops
        groups += len(starts)
        places = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
        old, now = np.repeat(owner, size), np.repeat(number, size)
        group[places] = now
        found = []
        for near, shift in ((left[places], 0), (right[places], 1)):
            there = group[near]
            # Both followed the same byte and lay in one interval until this step.
            was = np.where(there >= number[0], owner[np.maximum(there - number[0], 0)], there)
            hit = (near >= 0) & (there != now) & (was == old)
            found.append(to[places[hit]] + shift)
        cuts = np.concatenate(found)
        cuts = np.unique(cuts[~split[cuts]])
    out = np.empty(n, np.int64)
    out[order] = group
    return out


def repeated(pieces: list[bytes], places: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, which of its first ``places`` start places are repeated among all of these."""
    edges = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    data[edges[1:] - 1] = 0  # a mark that no text contains ends each piece
    group, first = same_start(data, length), edges[:-1]
    own = [group[a:a + n] for a, n in zip(first, places)]
    count = np.bincount(np.concatenate(own), minlength=len(data) + 1)
    return [count[g] > 1 for g in own]


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0).to_numpy(), 0
        for block in blocks((t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()), 1 << 18):
            of, first, places, key, around = stretches(block)
            own = ids[at + of]
            # Of equal stretches in a block, one stands for all under their key.  The others
            # are known to be repeated and need not meet there, so each gets a key of its own.
            copies = np.full(len(of), 2)
            _, lead, n = np.unique(around, return_index=True, return_counts=True)
            copies[lead] = n
            more = np.ones(len(of), bool)
            more[lead] = False
            key = np.where(more, mix(mix(own.astype(np.uint64)) + first.astype(np.uint64)).view(np.int64), key)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (own, first, places, key, around, copies))], ["id", "first", "places", "key", "around", "copies"])
            at += len(block)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted stretch."""
    for batch in batches:
        ids, texts, wanted = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)
        for i, text, some in zip(ids, texts, wanted):
            text, some = text.as_py(), some.as_py()
            rows = [(w["key"], i, w["first"], w["places"], w["times"], text[w["first"]:w["first"] + w["places"] + LENGTH - 1]) for w in some]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "id", "first", "places", "times", "piece"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every start place of the wanted stretches with a hash of its string."""
    for batch in _cut(batches):
        for _, i, first, places, times, piece in zip(*(c.to_pylist() for c in batch.columns)):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)) * powers(BASE, len(piece)))])
            key = mix((sums[LENGTH:] - sums[:-LENGTH]) * powers(UNBASE, places)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array([i] * places), pa.array(np.arange(first, first + places)), pa.array([times] * places)], ["key", "id", "start", "times"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of places among the pieces of each key; many keys share one transform."""
    held, size = [], 0

    def give() -> Iterator[pa.RecordBatch]:
        rows = []
        for (_, i, first, _, times, _), flags in zip(held, repeated([r[5] for r in held], [r[3] for r in held])):
            if times == 1:  # the others are repeated throughout and known to be
                rows += [(i, first + int(a), first + int(b)) for a, b in zip(*_ranges(flags))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "start", "stop"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > BATCH and row[0] != held[-1][0]:
                yield from give()
                held, size = [], 0
            held.append(row)
            size += len(row[5])
    if held:
        yield from give()


def repeats(docs: DataFrame, id: str, text: str = "text") -> DataFrame:
    """``id``, ``start`` and ``stop`` of runs of places where a repeated string of 400 bytes starts.

    Places count UTF-8 bytes.  ``id`` is a number that each row has for itself, never null,
    and that stays the same whenever ``docs`` is read.
    """
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).where(F.octet_length("text") >= LENGTH)
    rows = arrow_map(texts, _find_stretches, "id long, first long, places long, key long, around long, copies long")
    key, same = Window.partitionBy("key"), Window.partitionBy("key", "around")
    met = rows.withColumn("all", F.sum("copies").over(key)).where("all > 1").withColumn("times", F.sum("copies").over(same))
    met = met.withColumn("pick", F.row_number().over(same.orderBy("id", "first")))
    met = met.withColumn("least", F.min("times").over(key)).withColumn("kinds", F.sum(F.when(F.col("pick") == 1, 1)).over(key))
    met = saved(met.drop("around", "copies"), "stretches")

    wanted = met.where("pick = 1 and kinds > 1 and least = 1")
    each = F.collect_list(F.struct("key", "first", "places", "times")).alias("wanted")
    with_text = lambda some: texts.join(some.groupBy("id").agg(each), "id").select("id", "text", "wanted")
    shape = "key long, id long, first long, places long, times long, piece binary"
    pieces = arrow_map(with_text(wanted.where(F.col("kinds") <= HOT)), _cut, shape)
    compared = arrow_map(pieces.repartition("key").sortWithinPartitions("key"), _compare, "id long, start long, stop long")

    single = arrow_map(with_text(wanted.where(F.col("kinds") > HOT)), _single, "key long, id long, start long, times long")
    twice = single.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1").select("key")
    alone = single.where("times = 1").join(twice, "key").select("id", "start", (F.col("start") + 1).alias("stop"))

    whole = met.where("times > 1").select("id", F.col("first").alias("start"), (F.col("first") + F.col("places")).alias("stop"))
    return whole.union(compared).union(alone).withColumnRenamed("id", id)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a last column, a struct of ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Every byte that a repeated string covers goes, in all its copies.  Null texts are
    empty, and texts shorter than 400 bytes stay whole.  Rows are numbered and written
    once, so that it does not matter whether they have ids.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            out = []
            for t, r in zip(texts.cast(pa.binary()), runs):
                if not r.is_valid:
                    out.append(None)
                    continue
                data = np.frombuffer(t.as_py(), np.uint8)
                step = np.zeros(len(data) + 1, np.int64)
                edges = np.array([(x["start"], x["stop"]) for x in r.as_py()])
                np.add.at(step, edges[:, 0], 1)
                np.add.at(step, edges[:, 1] + LENGTH - 1, -1)
                gone = np.cumsum(step)[:-1] > 0
                out.append({"n_removed": int(gone.sum()), "n_spans": len(_ranges(gone)[0]), "kept": data[~gone].tobytes()})
            yield pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    number, key, runs, result = fresh(docs, "row_number", "text_row", "runs", "passages")
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-texts")
    found = repeats(rows, number, text).groupBy(number).agg(F.collect_list(F.struct("start", "stop")).alias(runs)).withColumnRenamed(number, key)
    met = rows.join(found, rows[number] == found[key], "left")
    shape = "n_removed long, n_spans long, kept binary"
    made = F.arrow_udf(cut, shape)(F.when(F.col(runs).isNotNull(), F.col(f"`{text}`")), F.col(runs))
    nothing = F.struct(F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("kept"))
    return met.withColumn(result, F.coalesce(made, nothing)).drop(number, key, runs)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in ``documents`` repeats elsewhere, a digest of the rest, and the rest as text.

    Where a cut parts a character, the text holds a replacement character; the digest is of the bytes.
    """
    docs = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("passages.kept").cast("string")).alias("text"),
    )
