"""Secret scan: keyword automaton, anchored patterns at its hits, checksums where a format has one.

An Aho-Corasick automaton finds the keywords of all kinds in one pass; a pattern is
tried only where its keyword stands.  Runs of hexadecimal digits have no keyword and
are searched for directly.  Access tokens that end in a checksum of their own count
only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import table, text_function

# The kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """The six base-62 digits of a token body's CRC-32."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, r = divmod(n, 62)
        out = DIGITS[r] + out
    return out


def _valid(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[2]) >= 8
    if kind == "access":
        return len(m[0]) >= 16
    return m[2] == checksum(m[1])


_PATTERNS = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM}


def automaton() -> ahocorasick.Automaton:
    """Finds every keyword; each carries its kind and length."""
    out = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for w in words:
            out.add_word(w, (kind, len(w)))
    out.make_automaton()
    return out


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def find(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets, leftmost and without overlap within a kind."""
    starts: dict[str, list[int]] = {}
    for end, (kind, n) in keywords.iter(_lower(text)):
        starts.setdefault(kind, []).append(end - n + 1)
    out = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for kind, at in starts.items():
        free = 0
        for start in sorted(at):
            if start >= free and (m := _PATTERNS[kind].match(text, start)):
                free = m.end()
                if _valid(kind, m):
                    out.append((start, KINDS.index(kind), m.end()))
    return sorted(out)


def secrets(docs: DataFrame, text: str = "text") -> Column:
    """Array of (kind, start, end) spans in code points, end exclusive; empty for null and empty texts."""
    made: list[ahocorasick.Automaton] = []

    def scan(texts: list[bytes]) -> dict[str, list]:
        if not made:
            made.append(automaton())
        return {"spans": [[{"kind": KINDS[k], "start": i, "end": j} for i, k, j in find(t.decode(), made[0])] for t in texts]}

    return text_function(docs.sparkSession, scan, "spans array<struct<kind:string,start:int,end:int>>")(F.col(text)).getField("spans")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document of ``documents``, counted by kind and listed by place."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", secrets(docs).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
