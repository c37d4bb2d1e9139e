"""Pixel plane codecs used inside Arrow-batched tasks.

Planes are stored one channel at a time, rows top first.  Compression 0 is
raw, 1 is PackBits with a big-endian 16-bit byte count per row first, 2 is
zlib and 3 is zlib over row-wise deltas.  Samples of 16-bit documents are
big-endian; 32-bit samples are floats in 0..1.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

RAW, PACKBITS, ZIP, ZIP_PREDICT = 0, 1, 2, 3


def row_bytes(width: int, depth: int) -> int:
    return (width * depth + 7) // 8


def unpack_bits(src: bytes) -> bytes:
    """Decode one PackBits run sequence; raises ValueError when it overruns."""
    out = bytearray()
    i, n = 0, len(src)
    while i < n:
        h = src[i]
        i += 1
        if h < 128:
            cnt = h + 1
            if i + cnt > n:
                raise ValueError("literal run past the end")
            out += src[i:i + cnt]
            i += cnt
        elif h > 128:
            if i >= n:
                raise ValueError("repeat run past the end")
            out += bytes([src[i]]) * (257 - h)
            i += 1
    return bytes(out)


def pack_bits(row: bytes) -> bytes:
    """Encode one row with PackBits (runs of 3+ repeat, literals up to 128)."""
    out = bytearray()
    i, n = 0, len(row)
    while i < n:
        j = i
        while j + 1 < n and row[j + 1] == row[i] and j - i < 127:
            j += 1
        if j - i >= 2:
            out.append(257 - (j - i + 1))
            out.append(row[i])
            i = j + 1
            continue
        start = i
        while i < n and i - start < 128:
            if i + 2 < n and row[i] == row[i + 1] == row[i + 2]:
                break
            i += 1
        out.append(i - start - 1)
        out += row[start:i]
    return bytes(out)


def packbits_rows(data: bytes, height: int) -> list[bytes]:
    """Split PackBits plane data into decoded rows; ValueError when the
    counts do not describe the data exactly."""
    head = 2 * height
    if len(data) < head:
        raise ValueError("row counts truncated")
    counts = struct.unpack(f">{height}H", data[:head]) if height else ()
    if sum(counts) != len(data) - head:
        raise ValueError("row counts do not match the data")
    rows, pos = [], head
    for c in counts:
        rows.append(unpack_bits(data[pos:pos + c]))
        pos += c
    return rows


def encode_packbits(plane: bytes, width: int, height: int, depth: int = 8) -> bytes:
    r = row_bytes(width, depth)
    rows = [pack_bits(plane[y * r:(y + 1) * r]) for y in range(height)]
    return struct.pack(f">{height}H", *[len(x) for x in rows]) + b"".join(rows)


def undo_prediction(raw: bytes, width: int, height: int, depth: int) -> bytes:
    """Reverse zlib-with-prediction deltas (8/16-bit: per sample; 32-bit: the
    bytes of each row are split into planes, then deltas per byte)."""
    if depth == 8:
        a = np.frombuffer(raw, np.uint8).reshape(height, width)
        return np.cumsum(a, axis=1, dtype=np.uint8).tobytes()
    if depth == 16:
        a = np.frombuffer(raw, ">u2").reshape(height, width)
        return np.cumsum(a, axis=1, dtype=np.uint16).astype(">u2").tobytes()
    if depth == 32:
        a = np.frombuffer(raw, np.uint8).reshape(height, width * 4)
        a = np.cumsum(a, axis=1, dtype=np.uint8)
        a = a.reshape(height, 4, width).transpose(0, 2, 1)
        return np.ascontiguousarray(a).tobytes()
    return raw


def decode_plane(compression: int, data: bytes, width: int, height: int, depth: int) -> bytes:
    """Decompress one plane to raw samples; raises ValueError on bad data."""
    if compression == RAW:
        return bytes(data)
    if compression == PACKBITS:
        return b"".join(packbits_rows(bytes(data), height))
    if compression in (ZIP, ZIP_PREDICT):
        try:
            raw = zlib.decompress(bytes(data))
        except zlib.error as exc:
            raise ValueError(str(exc)) from exc
        if compression == ZIP_PREDICT and len(raw) == row_bytes(width, depth) * height:
            return undo_prediction(raw, width, height, depth)
        return raw
    raise ValueError(f"unknown compression {compression}")


def decoded_size(compression: int, data: bytes, height: int) -> tuple[int | None, int | None, int | None]:
    """(decoded bytes, shortest row, longest row) of one stored plane, without
    knowing its depth; rows are only known for PackBits.  None when the
    bytes cannot be decoded."""
    try:
        if compression == RAW:
            return len(data), None, None
        if compression == PACKBITS:
            rows = packbits_rows(bytes(data), height)
            sizes = [len(x) for x in rows]
            return sum(sizes), min(sizes, default=0), max(sizes, default=0)
        if compression in (ZIP, ZIP_PREDICT):
            return len(zlib.decompress(bytes(data))), None, None
    except (ValueError, zlib.error, struct.error):
        return None, None, None
    return None, None, None


def plane_soundness(compression: int, data: bytes, width: int, height: int, depth: int) -> tuple[int | None, bool]:
    """(decoded byte count or None, sound) for one stored plane."""
    r = row_bytes(width, depth)
    expected = r * height
    if (width == 0 or height == 0) and len(data) == 0:
        return 0, True
    try:
        if compression == RAW:
            return len(data), len(data) == expected
        if compression == PACKBITS:
            rows = packbits_rows(bytes(data), height)
            total = sum(len(x) for x in rows)
            return total, all(len(x) == r for x in rows) and total == expected
        if compression in (ZIP, ZIP_PREDICT):
            n = len(zlib.decompress(bytes(data)))
            return n, n == expected
    except (ValueError, zlib.error, struct.error):
        return None, False
    return None, False


def to_8bit(raw: bytes, width: int, height: int, depth: int) -> np.ndarray:
    """Samples as an (height, width) uint8 array: 16-bit keeps the high
    byte, 32-bit floats are clamped to 0..1 and scaled, 1-bit is expanded
    (1 is black)."""
    if depth == 8:
        return np.frombuffer(raw, np.uint8, count=width * height).reshape(height, width)
    if depth == 16:
        return (np.frombuffer(raw, ">u2", count=width * height) >> 8).astype(np.uint8).reshape(height, width)
    if depth == 32:
        f = np.frombuffer(raw, ">f4", count=width * height).astype(np.float64)
        return np.round(np.clip(np.nan_to_num(f), 0.0, 1.0) * 255).astype(np.uint8).reshape(height, width)
    if depth == 1:
        bits = np.unpackbits(np.frombuffer(raw, np.uint8).reshape(height, row_bytes(width, 1)), axis=1)
        return np.where(bits[:, :width] == 1, 0, 255).astype(np.uint8)
    raise ValueError(f"unsupported depth {depth}")


def split_bgra(bgra: bytes, width: int, height: int) -> dict[int, bytes]:
    """Raw 8-bit planes (channel -1 alpha, 0 red, 1 green, 2 blue) of a BGRA raster."""
    a = np.frombuffer(bgra, np.uint8).reshape(height * width, 4)
    return {-1: a[:, 3].tobytes(), 0: a[:, 2].tobytes(), 1: a[:, 1].tobytes(), 2: a[:, 0].tobytes()}


def bmp32(bgra: bytes, width: int, height: int) -> bytes:
    """An uncompressed 32-bit BMP (bottom row first) from top-first BGRA."""
    rows = np.frombuffer(bgra, np.uint8).reshape(height, width * 4)[::-1]
    body = rows.tobytes()
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 32, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body
