"""Ingest parsers for landed text lines, bus envelopes and binary frames.

Each parser keeps every input row and adds typed columns plus ``reject_reason``
(null when the row is accepted; the typed columns are null when it is not), so a
job can route rejects to quarantine with :func:`quarantine` instead of losing or
failing on them.  All parsing is column expressions, so it runs the same on
tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions import codec, envelope
from eddyline.functions.text import (
    field, fields, strict_double, strict_int, strict_long, whitespace_tokens, word_tokens,
)


def _with_reason(df: DataFrame, tmp: dict[str, Column], reason: Column, out: dict[str, Column]) -> DataFrame:
    """Add helper columns, then typed columns nulled on reject, then drop helpers."""
    staged = df.withColumns(tmp).withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.withColumns({k: F.when(ok, v) for k, v in out.items()}).drop(*tmp.keys())


def quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a parsed frame into (accepted, rejected) by ``reject_reason``."""
    return parsed.where(F.col("reject_reason").isNull()), parsed.where(F.col("reject_reason").isNotNull())


def line_tokens(df: DataFrame, line: str = "line") -> DataFrame:
    """One row per whitespace token: ``pos`` (0-based) and ``token``; other columns kept."""
    return df.select("*", F.posexplode(whitespace_tokens(line)).alias("pos", "token"))


def parse_word_time(df: DataFrame, line: str = "line") -> DataFrame:
    """``word time`` lines: word (first token), count 1, event_ms (second token)."""
    toks = F.col("_toks")
    ms = strict_long(field(toks, 1), signed=False)
    reason = (
        F.when(F.size(toks) < 2, F.lit("fewer than two word tokens"))
        .when(F.col("_ms").isNull(), F.lit("time is not ASCII digits fitting a long"))
    )
    staged = df.withColumn("_toks", word_tokens(line)).withColumn("_ms", ms)
    return _with_reason(
        staged, {}, reason,
        {"word": field(toks, 0), "count": F.lit(1).cast("bigint"), "event_ms": F.col("_ms")},
    ).drop("_toks", "_ms")


def parse_amount_key(df: DataFrame, line: str = "line") -> DataFrame:
    """``amount key [extra]`` lines: a signed long amount and the second token as key."""
    toks = F.col("_toks")
    reason = (
        F.when(F.size(toks) < 2, F.lit("fewer than two tokens"))
        .when(F.col("_amount").isNull(), F.lit("amount is not a long"))
    )
    staged = df.withColumn("_toks", whitespace_tokens(line)).withColumn("_amount", strict_long(field(toks, 0)))
    return _with_reason(staged, {}, reason, {"amount": F.col("_amount"), "key": field(toks, 1)}).drop("_toks", "_amount")


def parse_key_value(df: DataFrame, line: str = "line") -> DataFrame:
    """``key,value`` lines: exactly two fields, a non-empty key, a digits-only long value."""
    parts = F.col("_parts")
    reason = (
        F.when(F.size(parts) != 2, F.lit("needs exactly two comma-separated fields"))
        .when(field(parts, 0) == "", F.lit("key is empty"))
        .when(F.col("_value").isNull(), F.lit("value is not ASCII digits fitting a long"))
    )
    staged = df.withColumn("_parts", fields(line)).withColumn("_value", strict_long(field(parts, 1), signed=False))
    return _with_reason(staged, {}, reason, {"key": field(parts, 0), "value": F.col("_value")}).drop("_parts", "_value")


def parse_car(df: DataFrame, line: str = "line") -> DataFrame:
    """``(car,speed,distance,ms)`` telemetry: strip the first and last character, split on commas."""
    inner = F.when(F.length(F.col(line)) >= 2, F.expr(f"substring(`{line}`, 2, length(`{line}`) - 2)")).otherwise(F.lit(""))
    parts = F.col("_parts")
    typed = {
        "car": strict_int(field(parts, 0)),
        "speed": strict_int(field(parts, 1)),
        "distance": strict_double(field(parts, 2)),
        "ms": strict_long(field(parts, 3), signed=False),
    }
    staged = df.withColumn("_parts", fields(inner)).withColumns({f"_{k}": v for k, v in typed.items()})
    reason = (
        F.when(F.size(parts) != 4, F.lit("needs exactly four fields"))
        .when(F.col("_car").isNull(), F.lit("car is not an int"))
        .when(F.col("_speed").isNull(), F.lit("speed is not an int"))
        .when(F.col("_distance").isNull(), F.lit("distance is not a number"))
        .when(F.col("_ms").isNull(), F.lit("time is not ASCII digits fitting a long"))
    )
    return _with_reason(staged, {}, reason, {k: F.col(f"_{k}") for k in typed}).drop("_parts", *[f"_{k}" for k in typed])


def parse_word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """``word,count,ms[,extra]`` lines with signed long count and time."""
    parts = F.col("_parts")
    staged = (
        df.withColumn("_parts", fields(line))
        .withColumn("_count", strict_long(field(parts, 1)))
        .withColumn("_ms", strict_long(field(parts, 2)))
    )
    reason = (
        F.when(F.size(parts) < 3, F.lit("fewer than three fields"))
        .when(F.col("_count").isNull(), F.lit("count is not a long"))
        .when(F.col("_ms").isNull(), F.lit("time is not a long"))
    )
    return _with_reason(
        staged, {}, reason, {"word": field(parts, 0), "count": F.col("_count"), "ms": F.col("_ms")}
    ).drop("_parts", "_count", "_ms")


def parse_asset(df: DataFrame, line: str = "line") -> DataFrame:
    """``type,area,sku[,extra]`` asset writes; fields kept exactly as written."""
    parts = F.col("_parts")
    reason = (
        F.when(F.col(line).isNull() | (F.col(line) == ""), F.lit("line is null or empty"))
        .when(F.size(parts) < 3, F.lit("fewer than three fields"))
    )
    staged = df.withColumn("_parts", fields(line))
    return _with_reason(
        staged, {}, reason, {"type": field(parts, 0), "area": field(parts, 1), "sku": field(parts, 2)}
    ).drop("_parts")


def decode_word_envelopes(df: DataFrame, value: str = "value") -> DataFrame:
    """Header fields, word, count and reject_reason of word-count envelopes."""
    env, body = F.col("_env"), F.col("_body")
    # Parse the envelope and its body once each; later expressions read the columns.
    staged = df.withColumn("_env", envelope.parse(value)).withColumn("_body", envelope.parse(envelope.body_text(env)))
    cols = {**envelope.header_columns(env), **envelope.word_count_columns(env, body)}
    return staged.withColumns(cols).drop("_env", "_body")


def decode_tally_envelopes(df: DataFrame, value: str = "value") -> DataFrame:
    """key, tag, amount and reject_reason of ``key|tag|amount`` envelopes."""
    staged = df.withColumn("_env", envelope.parse(value))
    return staged.withColumns(envelope.tally_columns(F.col("_env"))).drop("_env")


def decode_frames(df: DataFrame, payload: str = "payload") -> DataFrame:
    """address, ip, type, label and reject_reason of binary event frames."""
    return df.withColumns(codec.decode_columns(F.col(payload)))


def encode_frames(df: DataFrame, address: str = "address", type_: str = "type", out: str = "frame") -> DataFrame:
    """Add the 8-byte frame of each (address, type) row."""
    return df.withColumn(out, codec.encode_frame(F.col(address), F.col(type_)))
