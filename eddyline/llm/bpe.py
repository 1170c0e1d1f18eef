"""Byte-pair encoding and decoding of whole texts of any length.

A text longer than a piece is cut into pieces, which are encoded each for itself, and
neighbours are then joined as a tree.  At each join a window around the cut is encoded
anew and widened until it meets a token of the left part and a token of the right part
exactly, in place and id; outside these tokens both parts stand as they are.  Places are
counted in the bytes that tokens stand for, so they follow from the token ids alone.
Texts are joined in the task that holds them; the pieces of huge ones are encoded all
over the cluster first.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddyline.llm.frames import arrow_map, table, text_function
from eddyline.session import ship_package

TOKENIZER = "word_bpe_49k.json"
PIECE = 4096
HUGE = 1 << 20
WINDOW = 32
# Bytes of words and ids that a worker keeps, with about 160 bytes for each word's objects.
HELD_BYTES, WORD_BYTES = 24 << 20, 160
WORD_AND_MARKS = re.compile(r"(\w+)(\W+)")
LATIN_END = "\u0250"  # below it letters have simple lower-case forms and there are no combining marks
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_LOADED: dict[str, Coder] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default of ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def coder(source: str) -> Coder:
    """The coder of a tokenizer file's content, kept by the worker process."""
    if source not in _LOADED:
        _LOADED[source] = Coder(source)
    return _LOADED[source]


def cut(text: str, size: int = PIECE) -> list[str]:
    """Pieces of about ``size`` characters, never cut where both sides compose to one character."""
    pieces, at = [], 0
    while len(text) - at > size:
        to = at + size
        while to < min(len(text), at + 2 * size) and (unicodedata.combining(text[to]) or not unicodedata.is_normalized("NFC", text[to - 1:to + 1])):
            to += 1
        pieces.append(text[at:to])
        at = to
    return [*pieces, text[at:]]


def byte_names() -> dict[int, int]:
    """The character that stands for each byte in token names: itself if it can be printed, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class Coder:
    """Encodes texts as the tokenizers library does, special strings included, and decodes ids."""

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.made = Tokenizer.from_str(source)
        self.made.no_truncation()
        self.made.no_padding()
        spec = json.loads(source)
        if '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("only byte-level tokenizer files are supported: token sizes follow from their names")
        added = {t["id"]: t["content"] for t in spec["added_tokens"]}
        names = [self.made.id_to_token(i) or "" for i in range(self.made.get_vocab_size())]
        self.names = np.array(names, object)
        self.digits = np.array([str(i) for i in range(len(names))], object)
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.size = np.array([len(added[i].encode()) if i in added else len(t.removesuffix(suffix)) for i, t in enumerate(names)])
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        found = regex.compile(splits[0].get("pattern", {}).get("Regex", "(?s:.)"))
        # A file that drops white space between words lets them be encoded one by one.
        self.by_word = splits[0].get("behavior") == "Removed" and splits[0].get("invert") and not found.search(" \t\n\r\x0b\x0c\x85\xa0　")
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        self.letters = self.by_word and found.findall("ABé,!é?") == ["ABé", ",!", "é", "?"]
        self.alphabet = byte_names()
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.held = 0

    def _find(self, word: str) -> bytes:
        """The ids of a word, kept for as long as it comes up now and then."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.before.get(word)
            ids = self.known[word] = self._encode_word(word) if ids is None else ids
            self.held += len(word) + len(ids) + WORD_BYTES
        return ids

    def _encode_word(self, word: str) -> bytes:
        """Letters need only the merges, and marks after them are encoded alike on their own.

        Apostrophes may belong to a contraction and ``<`` to a special token: words with
        them, with digits or with letters beyond Latin take all steps of the tokenizer.
        """
        if word and self.letters and max(word) < LATIN_END:
            if word.isalpha():
                low = word.lower() if self.lower else word
                if low != word:
                    return self._find(low)
                name = word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
                return array("i", [t.id for t in self.made.model.tokenize(name)]).tobytes()
            m = WORD_AND_MARKS.fullmatch(word)
            if m and m[1].isalpha() and "'" not in word and "<" not in word:
                return self._find(m[1]) + self._find(m[2])
        return array("i", self.made.encode(word, add_special_tokens=False).ids).tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """The token ids of texts that are short enough to be encoded at once."""
        if not self.by_word:
            return [np.array(e.ids, np.int32) for e in self.made.encode_batch(pieces, add_special_tokens=False)]
        # The separator controls are not white space to the tokenizer.
        runs = [p.split(" ") if any(c in p for c in _SEPARATORS) else p.split() for p in pieces]
        if self.held > HELD_BYTES:
            self.known, self.before, self.held = {}, self.known, 0
        for w in set().union(*runs).difference(self.known):
            self._find(w)
        return [np.frombuffer(b"".join([self.known[w] for w in words]), np.int32) for words in runs]

    def encode(self, texts: list[str], piece: int = PIECE) -> list[np.ndarray]:
        """The token ids of each whole text."""
        pieces = [cut(t, piece) for t in texts]
        ids = iter(self.encode_pieces([p for some in pieces for p in some]))
        return [self.join_all([(p, next(ids)) for p in some])[1] for some in pieces]

    def join_all(self, parts: list[tuple[str, np.ndarray]]) -> tuple[str, np.ndarray]:
        """Join neighbours until one part is left; each is a text with its ids."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray], window: int = WINDOW) -> tuple[str, np.ndarray]:
        """The ids of both texts together, from the ids of each."""
        (a, ids_a), (b, ids_b) = left, right
        while True:
            whole_a, whole_b = window >= len(a), window >= len(b)
            near_a, near_b = a[-window:], b[:window]
            alone, middle = self.encode_pieces([near_a, near_a + near_b])
            # Places of tokens from the cut; what the window's own ends distort lies outside the first and last token met.
            places = np.cumsum(self.size[middle]) - self.size[middle] - self.size[alone].sum()
            tail, head = ids_a[-4 * window:], ids_b[:4 * window]
            place_a = -np.cumsum(self.size[tail][::-1])[::-1]
            place_b = np.cumsum(self.size[head]) - self.size[head]
            first = (0, 0) if whole_a else self._meet(middle, places, tail, place_a, 0)
            last = (len(middle), 0) if whole_b else self._meet(middle, places, head, place_b, -1)
            if first and last and first[0] <= last[0]:
                start = ids_a[:0] if whole_a else ids_a[:len(ids_a) - len(tail) + first[1]]
                end = ids_b[:0] if whole_b else ids_b[last[1]:]
                return a + b, np.concatenate([start, middle[first[0]:last[0]], end])
            window *= 2

    @staticmethod
    def _meet(middle: np.ndarray, places: np.ndarray, ids: np.ndarray, at: np.ndarray, which: int) -> tuple[int, int] | None:
        """Numbers of the first (0) or last (-1) token that the window shares with a part."""
        k = np.searchsorted(at, places)
        k[k == len(at)] = 0
        same = np.flatnonzero((at[k] == places) & (ids[k] == middle)) if len(at) else []
        return (int(same[which]), int(k[same[which]])) if len(same) else None

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for, special tokens included."""
        return self.made.decode(ids.tolist(), skip_special_tokens=False) if self.made.decoder else " ".join(self.names[ids])


FIELDS = "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"


def described(made: Coder, ids: list[np.ndarray]) -> dict[str, list]:
    """Token ids with their number, the digest of their decimal forms, and that of the text they decode to."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return {
        "ids": ids, "n_tokens": list(map(len, ids)),
        "ids_sha256": [sha(" ".join(made.digits[i])) for i in ids],
        "decoded_sha256": [sha(made.decode(i)) for i in ids],
    }


def _encode_huge(texts: DataFrame, source: str) -> DataFrame:
    """``key`` and ``FIELDS`` of each ``text``, by pieces spread over the cluster."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for i, piece in enumerate(cut(text, HUGE // 8)):
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([i]), pa.array([piece])], ["key", "piece", "text"])

    def encode_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = coder(source).encode(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], ["key", "piece", "text", "ids"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        whole = coder(source).join_all([(t, np.asarray(i, np.int32)) for t, i in zip(rows.text, rows.ids)])
        return pd.DataFrame({"key": rows.key.iloc[:1], **{k: [v[0]] for k, v in described(coder(source), [whole[1]]).items()}})

    shape = "key string, piece long, text string"
    spread = arrow_map(texts, pieces, shape).repartition(max(texts.sparkSession.sparkContext.defaultParallelism, 8), "key", "piece")
    return arrow_map(spread, encode_some, f"{shape}, ids array<int>").groupBy("key").applyInPandas(merge, f"key string, {FIELDS}")


def encode(docs: DataFrame, source: str, id: str = "doc_id", text: str = "text", huge: int = HUGE) -> DataFrame:
    """``id`` of any type and the ``FIELDS`` of every row's whole text; null counts as an empty text.

    ``source`` is the content of a byte-level tokenizer file.  Special strings in a text
    become special tokens, as the tokenizer does by default; none are added.  Texts of
    more than ``huge`` characters are spread over the cluster, equal ones once.
    Repeated rows and ids stay; other columns are left out.
    """
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    coded = text_function(docs.sparkSession, lambda texts: described(coder(source), coder(source).encode([t.decode() for t in texts])), FIELDS)
    usual = rows.where(F.length("text") <= huge).select("id", coded(F.col("text")).alias("coded")).select("id", "coded.*")
    long = rows.where(F.length("text") > huge).withColumn("key", F.sha2("text", 256))
    merged = _encode_huge(long.groupBy("key").agg(F.any_value("text").alias("text")), source)
    return usual.union(long.select("id", "key").join(merged, "key").drop("key")).withColumnRenamed("id", id)


def decoded(ids: Column, source: str, spark: SparkSession) -> Column:
    """Column of the text that the token ids in column ``ids`` stand for."""
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            values, edges = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0))])
            yield pa.array([coder(source).decode(values[a:b]) for a, b in zip(edges, edges[1:])], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document in ``documents``."""
    return encode(table(spark, folder, "documents"), tokenizer_json()).drop("ids")


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every row of ``docs``, with their digests."""
    return encode(docs, tokenizer_json())
