"""Shape facts from well-known binary (WKB) polygons, as an Arrow-batched pandas UDF.

Spark has no geometry accessors, so the few header fields we need (type,
parts, rings, points) are read straight from the bytes. Only the counts are
read; coordinates are skipped by offset.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WKB geometry type codes (OGC simple features).
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
GEOMETRY_NAMES = {WKB_POLYGON: "Polygon", WKB_MULTIPOLYGON: "MultiPolygon"}

# Extended WKB flag bits for Z, M and an embedded SRID.
EWKB_Z = 0x80000000
EWKB_M = 0x40000000
EWKB_SRID = 0x20000000

SHAPE_FACTS = T.StructType([
    T.StructField("geom_type", T.StringType()),
    T.StructField("n_polygons", T.IntegerType()),
    T.StructField("n_rings", T.IntegerType()),
    T.StructField("n_points", T.IntegerType()),
])


def _header(buf: bytes, pos: int) -> tuple[str, int, int, int]:
    """Byte order prefix, base type, coordinate size and the offset after the header."""
    endian = "<" if buf[pos] == 1 else ">"
    (code,) = struct.unpack_from(endian + "I", buf, pos + 1)
    pos += 5
    dims = 2
    if code & (EWKB_Z | EWKB_M | EWKB_SRID):
        dims += bool(code & EWKB_Z) + bool(code & EWKB_M)
        if code & EWKB_SRID:
            pos += 4
        code &= 0x0FFFFFFF
    elif code >= 1000:
        dims += {1: 1, 2: 1, 3: 2}.get(code // 1000, 0)
        code %= 1000
    return endian, code, dims * 8, pos


def _polygon(buf: bytes, pos: int, endian: str, point_size: int) -> tuple[int, int, int]:
    """Rings, points and the end offset of a polygon body starting at ``pos``."""
    (n_rings,) = struct.unpack_from(endian + "I", buf, pos)
    pos += 4
    n_points = 0
    for _ in range(n_rings):
        (k,) = struct.unpack_from(endian + "I", buf, pos)
        n_points += k
        pos += 4 + k * point_size
    return n_rings, n_points, pos


def shape_facts(buf: bytes | None) -> tuple | None:
    """(geom_type, n_polygons, n_rings, n_points) for a polygon or multipolygon WKB value."""
    if buf is None:
        return None
    buf = bytes(buf)
    endian, code, point_size, pos = _header(buf, 0)
    if code == WKB_POLYGON:
        rings, points, _ = _polygon(buf, pos, endian, point_size)
        return ("Polygon", 1, rings, points)
    if code == WKB_MULTIPOLYGON:
        (n_parts,) = struct.unpack_from(endian + "I", buf, pos)
        pos += 4
        rings = points = 0
        for _ in range(n_parts):
            part_endian, _, part_point_size, pos = _header(buf, pos)
            r, p, pos = _polygon(buf, pos, part_endian, part_point_size)
            rings += r
            points += p
        return ("MultiPolygon", n_parts, rings, points)
    raise ValueError(f"unsupported WKB geometry type {code}")


@F.pandas_udf(SHAPE_FACTS)
def wkb_shape_facts(geometry: pd.Series) -> pd.DataFrame:
    """Vectorised wrapper: one struct of shape facts per WKB value, nulls for null input."""
    rows = [shape_facts(g) if g is not None else None for g in geometry]
    out = pd.DataFrame([r if r is not None else (None, None, None, None) for r in rows],
                       columns=[f.name for f in SHAPE_FACTS.fields])
    for name in ("n_polygons", "n_rings", "n_points"):
        out[name] = out[name].astype("Int32")
    return out
