"""The 8-byte binary event codec as column expressions.

A frame is a little-endian int32 IPv4 address followed by a little-endian int32
event-type ordinal.  Decoding works on the hex text of the bytes (all JVM-side):
byte pairs are reordered to big-endian, converted with ``conv`` and shifted back
into the signed 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type letters, in ordinal order (ordinal 0 is "a").
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]

TWO_32 = 1 << 32
TWO_31 = 1 << 31


def _hex_byte(h: Column, i: int) -> Column:
    return F.substring(h, 2 * i + 1, 2)


def _byte(h: Column, i: int) -> Column:
    return F.conv(_hex_byte(h, i), 16, 10).cast("int")


def le_int32(payload: Column, offset: int) -> Column:
    """Signed int32 stored little-endian at byte ``offset`` of a binary column."""
    h = F.hex(F.substring(payload, offset + 1, 4))
    be = F.concat(_hex_byte(h, 3), _hex_byte(h, 2), _hex_byte(h, 1), _hex_byte(h, 0))
    unsigned = F.conv(be, 16, 10).cast("bigint")
    return F.when(unsigned >= TWO_31, unsigned - F.lit(TWO_32)).otherwise(unsigned).cast("int")


def dotted_ip(payload: Column) -> Column:
    """Dotted text of the address bytes, most significant first."""
    h = F.hex(F.substring(payload, 1, 4))
    return F.concat_ws(".", _byte(h, 3), _byte(h, 2), _byte(h, 1), _byte(h, 0))


def type_letter(ordinal: Column) -> Column:
    letters = F.array(*[F.lit(t) for t in EVENT_TYPES])
    return F.when(ordinal.between(0, len(EVENT_TYPES) - 1), F.element_at(letters, ordinal + 1))


def type_ordinal(letter: Column) -> Column:
    return F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), letter).cast("int") - 1


def decode_columns(payload: Column) -> dict[str, Column]:
    """address, ip, type, label and reject_reason of one frame."""
    n = F.octet_length(payload)
    ordinal = le_int32(payload, 4)
    reason = (
        F.when(payload.isNull(), F.lit("payload is null"))
        .when(n < 8, F.concat(F.lit("payload has "), n.cast("string"), F.lit(" bytes, needs 8")))
        .when(~ordinal.between(0, len(EVENT_TYPES) - 1), F.concat(F.lit("bad type ordinal "), ordinal.cast("string")))
    )
    ok = reason.isNull()
    ip = dotted_ip(payload)
    letter = type_letter(ordinal)
    return {
        "address": F.when(ok, le_int32(payload, 0)),
        "ip": F.when(ok, ip),
        "type": F.when(ok, letter),
        "label": F.when(ok, F.concat(F.lit("Event "), ip, F.lit(" : "), letter)),
        "reject_reason": reason,
    }


def _le_hex(x: Column) -> Column:
    h = F.lpad(F.hex(x.cast("bigint").bitwiseAND(F.lit(TWO_32 - 1))), 8, "0")
    return F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))


def encode_frame(address: Column, letter: Column) -> Column:
    """8-byte frame of an address and a type letter."""
    return F.unhex(F.concat(_le_hex(address), _le_hex(type_ordinal(letter))))
