"""Shape facts read from hand-built WKB polygons."""

import struct

from urna.functions.wkb import shape_facts


def ring(n, endian="<"):
    pts = [(float(i), float(i * i)) for i in range(n - 1)] + [(0.0, 0.0)]
    return struct.pack(endian + "I", n) + b"".join(struct.pack(endian + "dd", *p) for p in pts)


def polygon(rings, endian="<"):
    order = b"\x01" if endian == "<" else b"\x00"
    return order + struct.pack(endian + "II", 3, len(rings)) + b"".join(ring(r, endian) for r in rings)


def test_square():
    assert shape_facts(polygon([5])) == ("Polygon", 1, 1, 5)


def test_polygon_with_hole_big_endian():
    assert shape_facts(polygon([5, 4], ">")) == ("Polygon", 1, 2, 9)


def test_two_part_multipolygon():
    body = b"\x01" + struct.pack("<II", 6, 2) + polygon([5]) + polygon([6, 4])
    assert shape_facts(body) == ("MultiPolygon", 2, 3, 15)


def test_null_geometry():
    assert shape_facts(None) is None
