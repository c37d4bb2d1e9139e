"""Column expressions used across jobs.  All are built-in Spark functions so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layer types as stored in doc_layers.layer_type.
NORMAL, DIVIDER, FOLDER, ADJUSTMENT, FILL, TEXT = 0, 1, 2, 3, 4, 5


def display_name() -> Column:
    """The Unicode name unless it is null or empty, else the legacy name."""
    return F.coalesce(F.nullif(F.col("name_unicode"), F.lit("")), F.col("name_legacy"))


def simple_lower(text: Column | str) -> Column:
    """Lower case, one character for one: ``lower`` alone makes a final sigma
    of some capital sigmas, and two characters of a dotted capital I."""
    return F.lower(F.translate(text, "Σİ", "σi"))


def path_form(name: Column) -> Column:
    """A name as it appears in a virtual path: '/' becomes '_', lower-cased."""
    return simple_lower(F.replace(name, F.lit("/"), F.lit("_")))


def bit_set(col: Column | str, bit: int) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.shiftright(col, bit).bitwiseAND(F.lit(1)) == 1


def width() -> Column:
    return (F.col("right") - F.col("left")).cast("int")


def height() -> Column:
    return (F.col("bottom") - F.col("top")).cast("int")


def be_uint(data: Column, offset: int, nbytes: int) -> Column:
    """Big-endian unsigned integer of ``nbytes`` bytes at 0-based ``offset``.

    Null when the binary value is too short.
    """
    part = F.substring(data, offset + 1, nbytes)
    return F.when(F.octet_length(data) >= offset + nbytes,
                  F.conv(F.hex(part), 16, 10).cast("long"))


def be_int32(data: Column, offset: int) -> Column:
    """Big-endian signed 32-bit integer at 0-based ``offset``."""
    u = be_uint(data, offset, 4)
    return F.when(u >= 1 << 31, u - (1 << 32)).otherwise(u).cast("int")


def utf16_units(text: Column) -> Column:
    """Length in UTF-16 code units (a character above U+FFFF counts 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def utf16_slice(text: Column, offset: Column, length: Column) -> Column:
    """Part of ``text`` from UTF-16 unit ``offset`` spanning ``length`` units,
    cut at the end of the text; a surrogate half cut off at either edge is
    dropped."""
    raw = F.encode(text, "UTF-16BE")
    total = F.octet_length(raw) / 2
    start = offset
    end = F.least(offset + length, total)

    def unit_hi(pos: Column) -> Column:
        # high byte of the unit at pos, as an integer
        return F.conv(F.hex(F.substring(raw, pos * 2 + 1, 1)), 16, 10).cast("int")

    # a low surrogate (DC00-DFFF) at the start belongs to a cut pair
    start = F.when((start < end) & (unit_hi(start) >= 0xDC) & (unit_hi(start) <= 0xDF), start + 1) \
        .otherwise(start)
    # a high surrogate (D800-DBFF) as the last unit lost its partner
    end = F.when((end > start) & (unit_hi(end - 1) >= 0xD8) & (unit_hi(end - 1) <= 0xDB), end - 1) \
        .otherwise(end)
    nbytes = F.greatest((end - start) * 2, F.lit(0))
    return F.when(start >= total, F.lit("")).otherwise(
        F.decode(F.substring(raw, (start * 2 + 1).cast("int"), nbytes.cast("int")), "UTF-16BE"))
