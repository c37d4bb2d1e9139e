import random
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq

from strata.functions import pixels


def test_packbits_round_trip():
    rng = random.Random(3)
    for _ in range(200):
        row = bytes(rng.choice([0, 0, 0, 7, rng.randrange(256)]) for _ in range(rng.randrange(0, 300)))
        assert pixels.unpack_bits(pixels.pack_bits(row)) == row


def test_plane_codecs_round_trip():
    plane = bytes(range(256)) * 3
    w, h = 64, 12
    enc = pixels.encode_packbits(plane, w, h)
    assert pixels.decode_plane(pixels.PACKBITS, enc, w, h, 8) == plane
    assert pixels.decode_plane(pixels.ZIP, zlib.compress(plane), w, h, 8) == plane
    deltas = np.diff(np.frombuffer(plane, np.uint8).reshape(h, w), axis=1, prepend=0).astype(np.uint8)
    assert pixels.decode_plane(pixels.ZIP_PREDICT, zlib.compress(deltas.tobytes()), w, h, 8) == plane


def test_bmp_layout():
    bgra = bytes(range(16))
    bmp = pixels.bmp32(bgra, 2, 2)
    assert len(bmp) == 70 and bmp[:2] == b"BM"
    assert struct.unpack("<I", bmp[10:14])[0] == 54
    assert bmp[54:62] == bgra[8:16] and bmp[62:70] == bgra[:8]


def test_deep_planes_decode_to_8bit():
    w, h = 5, 3
    vals16 = (np.arange(w * h, dtype=np.uint32) * 4000).astype(">u2").reshape(h, w)
    deltas = np.diff(vals16.astype(np.int64), axis=1, prepend=0).astype(np.uint16).astype(">u2")
    raw = pixels.decode_plane(pixels.ZIP_PREDICT, zlib.compress(deltas.tobytes()), w, h, 16)
    assert raw == vals16.tobytes()
    assert (pixels.to_8bit(raw, w, h, 16) == (vals16 >> 8).astype(np.uint8)).all()
    f = np.linspace(-0.5, 1.5, w * h).astype(">f4").reshape(h, w)
    planar = np.frombuffer(f.tobytes(), np.uint8).reshape(h, w, 4).transpose(0, 2, 1).reshape(h, 4 * w)
    d32 = np.diff(planar.astype(np.int64), axis=1, prepend=0).astype(np.uint8)
    raw32 = pixels.decode_plane(pixels.ZIP_PREDICT, zlib.compress(d32.tobytes()), w, h, 32)
    assert raw32 == f.tobytes()
    got = pixels.to_8bit(raw32, w, h, 32)
    assert (got == np.round(np.clip(f.astype(np.float64), 0, 1) * 255).astype(np.uint8)).all()
