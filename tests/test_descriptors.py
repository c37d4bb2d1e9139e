import struct

import pytest

from strata.functions import descriptor


def _id(s: str) -> bytes:
    raw = s.encode("latin-1")
    return struct.pack(">I", 0) + raw if len(raw) == 4 else struct.pack(">I", len(raw)) + raw


def _ustr(s: str) -> bytes:
    raw = s.encode("utf-16-be")
    return struct.pack(">I", len(raw) // 2) + raw


def _desc(items: list[bytes], cls: str = "null") -> bytes:
    return _ustr("") + _id(cls) + struct.pack(">I", len(items)) + b"".join(items)


def effects_block() -> bytes:
    """A made-up effects descriptor: scale, a drop shadow and a list."""
    shadow = _desc([_id("enab") + b"bool" + b"\1",
                    _id("Md  ") + b"enum" + _id("BlnM") + _id("Mltp"),
                    _id("Opct") + b"UntF" + b"#Prc" + struct.pack(">d", 75.0),
                    _id("Dstn") + b"long" + struct.pack(">i", 5),
                    _id("Nm  ") + b"TEXT" + _ustr("shadow\0")])
    lst = struct.pack(">I", 2) + b"long" + struct.pack(">i", 7) + b"doub" + struct.pack(">d", 2.5)
    body = _desc([_id("Scl ") + b"UntF" + b"#Prc" + struct.pack(">d", 100.0),
                  _id("DrSh") + b"Objc" + shadow,
                  _id("Lst ") + b"VlLs" + lst])
    return b"\0" * 8 + body


def test_parse_nodes():
    nodes, complete = descriptor.parse(effects_block(), 8)
    assert complete
    got = [("/".join(n["path"]), n["kind"]) for n in nodes]
    assert got == [("Scl ", "unit_float"), ("DrSh", "object"), ("DrSh/enab", "bool"), ("DrSh/Md  ", "enum"),
                   ("DrSh/Opct", "unit_float"), ("DrSh/Dstn", "long"), ("DrSh/Nm  ", "text"), ("Lst ", "list"),
                   ("Lst /0", "long"), ("Lst /1", "double")]
    by = {"/".join(n["path"]): n for n in nodes}
    assert by["DrSh/Opct"]["unit"] == "percent" and by["DrSh/Opct"]["double_val"] == 75.0
    assert by["DrSh/Nm  "]["str_val"] == "shadow"
    assert (by["DrSh/Md  "]["enum_type"], by["DrSh/Md  "]["str_val"]) == ("BlnM", "Mltp")


def test_cut_short_block_keeps_read_items():
    block = effects_block()
    nodes, complete = descriptor.parse(block[:-5], 8)
    assert not complete
    paths = ["/".join(n["path"]) for n in nodes]
    assert "Scl " in paths and "DrSh/Dstn" in paths and "Lst /1" not in paths
