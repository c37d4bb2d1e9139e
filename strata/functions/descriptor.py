"""Parse and patch descriptor blocks (the typed key/value trees inside
effect and fill blocks), following the published big-endian layout.

``parse`` walks one block's bytes and returns its items in pre-order, each
with its path, kind, value and the byte range of its value, so a patch can
splice new value bytes in without rebuilding anything else.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

# Bytes before the descriptor body, by block key; other keys have none.
PREFIX_BYTES = {"SoCo": 4, "GdFl": 4, "PtFl": 4, "vstk": 4, "CgEd": 4,
                "lfx2": 8, "vscg": 8, "vogk": 8, "SoLd": 12, "SoLE": 12}

# Unit codes of unit floats and their names.
UNITS = {"#Pnt": "points", "#Mlm": "millimeters", "#Ang": "angle", "#Rsl": "density", "#Rlt": "distance",
         "#Nne": "none", "#Prc": "percent", "#Pxl": "pixels"}

KINDS = {"long": "long", "comp": "long", "doub": "double", "UntF": "unit_float", "bool": "bool",
         "TEXT": "text", "enum": "enum", "Objc": "object", "GlbO": "object", "VlLs": "list",
         "tdta": "raw", "type": "class", "GlbC": "class", "alis": "alias", "obj ": "reference"}


class Truncated(Exception):
    pass


class _R:
    def __init__(self, data: bytes, pos: int):
        self.d, self.p = data, pos

    def take(self, n: int) -> bytes:
        if n < 0 or self.p + n > len(self.d):
            raise Truncated()
        b = self.d[self.p:self.p + n]
        self.p += n
        return b

    def u32(self) -> int:
        return struct.unpack(">I", self.take(4))[0]

    def ident(self) -> str:
        n = self.u32()
        return self.take(4 if n == 0 else n).decode("latin-1")

    def ustr(self) -> str:
        n = self.u32()
        return self.take(2 * n).decode("utf-16-be", "replace")


def _skip_reference(r: _R) -> None:
    for _ in range(r.u32()):
        form = r.take(4)
        if form == b"prop":
            r.ustr(), r.ident(), r.ident()
        elif form == b"Clss":
            r.ustr(), r.ident()
        elif form == b"Enmr":
            r.ustr(), r.ident(), r.ident(), r.ident()
        elif form == b"rele":
            r.ustr(), r.ident(), r.u32()
        elif form == b"Idnt" or form == b"indx":
            r.u32()
        elif form == b"name":
            r.ustr(), r.ident(), r.ustr()
        else:
            raise Truncated()


def _value(r: _R, ostype: str, path: list[str], out: list[dict]) -> Iterator:
    """A step of ``_run``: yields what lies inside, returns the node."""
    kind = KINDS.get(ostype)
    node = {"path": path, "kind": kind, "int_val": None, "double_val": None, "str_val": None, "unit": None,
            "enum_type": None, "start": r.p, "end": None}
    if kind is None:
        raise Truncated()
    if ostype == "long":
        node["int_val"] = struct.unpack(">i", r.take(4))[0]
    elif ostype == "comp":
        node["int_val"] = struct.unpack(">q", r.take(8))[0]
    elif ostype == "doub":
        node["double_val"] = struct.unpack(">d", r.take(8))[0]
    elif ostype == "UntF":
        u = r.take(4).decode("latin-1")
        node["start"] = r.p
        node["double_val"] = struct.unpack(">d", r.take(8))[0]
        node["unit"] = UNITS.get(u, "unknown")
    elif ostype == "bool":
        node["int_val"] = r.take(1)[0]
    elif ostype == "TEXT":
        s = r.ustr()
        node["str_val"] = s[:-1] if s.endswith("\0") else s
    elif ostype == "enum":
        node["enum_type"] = r.ident()
        node["start"] = r.p
        node["str_val"] = r.ident()
    elif ostype in ("Objc", "GlbO"):
        yield _descriptor(r, path, out)
    elif ostype == "VlLs":
        n = r.u32()
        for i in range(n):
            t = r.take(4).decode("latin-1")
            placeholder = len(out)
            out.append(None)
            out[placeholder] = yield _value(r, t, path + [str(i)], out)
    elif ostype == "tdta" or ostype == "alis":
        r.take(r.u32())
    elif ostype in ("type", "GlbC"):
        r.ustr()
        node["str_val"] = r.ident()
    elif ostype == "obj ":
        _skip_reference(r)
    node["end"] = r.p
    return node


def _descriptor(r: _R, path: list[str], out: list[dict]) -> Iterator:
    r.ustr()
    r.ident()
    for _ in range(r.u32()):
        key = r.ident()
        t = r.take(4).decode("latin-1")
        placeholder = len(out)
        out.append(None)
        out[placeholder] = yield _value(r, t, path + [key], out)


def _run(step: Iterator) -> None:
    """Parse with a stack of its own, so that nesting has no limit."""
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as end:
            stack.pop()
            result = end.value


def parse(data: bytes, skip: int) -> tuple[list[dict], bool]:
    """Items of the descriptor after ``skip`` prefix bytes, in pre-order, and
    whether the whole block parsed.  Items cut short are left out."""
    out: list[dict] = []
    r = _R(bytes(data), skip)
    try:
        _run(_descriptor(r, [], out))
        complete = True
    except (Truncated, UnicodeDecodeError, struct.error):
        complete = False
    return [n for n in out if n is not None and n.get("end") is not None], complete


def encode(kind: str, size: int, value: str) -> tuple[bytes, int | None, float | None, str | None] | None:
    """The bytes that give a leaf of ``size`` bytes a new value, and that value as
    integer, double or string; None if ``value`` does not convert.

    Doubles and unit floats keep their unit, bools take 'true' or 'false', enums
    their value id.  Raw, class, alias and reference leaves take nothing."""
    try:
        if kind == "long":
            number = int(value.strip())
            return (struct.pack(">q" if size == 8 else ">i", number), number, None, None) \
                if -(1 << 31) <= number < (1 << 31) else None
        if kind in ("double", "unit_float"):
            return struct.pack(">d", float(value)), None, float(value), None
        if kind == "bool" and value in ("true", "false"):
            return bytes([value == "true"]), int(value == "true"), None, None
        if kind == "text":
            return _text(value + "\0"), None, None, value
        if kind == "enum":
            return _ident(value), None, None, value
    except (ValueError, UnicodeEncodeError):
        pass
    return None


def splice(data: bytes, pieces: list[tuple[int, int, bytes]]) -> bytes:
    """A block with new bytes in the given ranges (which do not overlap), padded
    to a multiple of 4."""
    out, at = bytearray(), 0
    for start, end, new in sorted(pieces):
        out += data[at:start] + new
        at = end
    out += data[at:]
    return bytes(out) + b"\0" * (-len(out) % 4)


def _text(value: str) -> bytes:
    raw = value.encode("utf-16-be", "surrogatepass")
    return struct.pack(">I", len(raw) // 2) + raw


def _ident(value: str) -> bytes:
    raw = value.encode("latin-1")
    return struct.pack(">I", 0 if len(raw) == 4 else len(raw)) + raw


def _typed(value) -> bytes:
    if isinstance(value, bool):
        return b"bool" + bytes([value])
    if isinstance(value, int):
        return b"long" + struct.pack(">i", value)
    if isinstance(value, float):
        return b"doub" + struct.pack(">d", value)
    if isinstance(value, str):
        return b"TEXT" + _text(value + "\0")
    if isinstance(value, bytes):
        return b"tdta" + struct.pack(">I", len(value)) + value
    if isinstance(value, list):
        return b"VlLs" + struct.pack(">I", len(value)) + b"".join(map(_typed, value))
    if isinstance(value, tuple):
        return b"enum" + _ident(value[0]) + _ident(value[1])
    return b"Objc" + build(value)


def build(items: dict, class_id: str = "null") -> bytes:
    """A new descriptor.  Values are Python values; a pair of strings is an
    enum's type and value."""
    return _text("\0") + _ident(class_id) + struct.pack(">I", len(items)) + b"".join(
        _ident(key) + _typed(value) for key, value in items.items())
