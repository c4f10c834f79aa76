"""Near-duplicate documents by SimHash fingerprints.

Documents are reduced to distinct fingerprints first, so exact copies never
meet in a join. Fingerprints within ``max_distance`` bits are linked and the
links are followed to connected components.

Links come from pigeonhole blocks: with ``blocks`` equal slices of the 64 bits,
two fingerprints that differ in at most ``d`` bits agree on at least
``blocks - d`` slices, so joining on every choice of ``blocks - d`` slices finds
every close pair, and the Hamming distance of each candidate is verified.

A slice choice shared by very many fingerprints would compare them all with one
another. Such crowded blocks go another way, which is exact too and linear in
their size: two fingerprints lie within ``2 * r`` bits exactly if the balls of
radius ``r`` around them meet, so each fingerprint is joined to the points of
its ball and the points tie the close ones together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urna.operators.components import connected_components
from urna.session import checkpointed

HASH_SEED = 42
BITS = 64
# Fingerprints in one block beyond which the block's pairs are not compared one by one.
CROWDED = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint: each bit is the majority of that bit over the hashes of all word shingles.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A text shorter than one shingle is hashed whole; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and its ``fingerprint`` (the 64 bits as a signed long) for every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _slice_masks(blocks: int) -> list[int]:
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _block_keys(fingerprint: Column, max_distance: int, blocks: int) -> Column:
    """One key for each choice of slices: the choice's number and the bits under it."""
    masks = _slice_masks(blocks)
    chosen = [sum(masks[i] for i in pick) for pick in combinations(range(blocks), blocks - max_distance)]
    return F.array(*[F.struct(F.lit(k).alias("choice"), fingerprint.bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for k, m in enumerate(chosen)])


def _ball(fingerprint: Column, radius: int) -> Column:
    """All 64-bit values within ``radius`` bits of the fingerprint."""
    flips = [sum(1 << i for i in pick) for r in range(radius + 1) for pick in combinations(range(BITS), r)]
    masks = F.array(*[F.lit(_signed(f)) for f in flips])
    return F.transform(masks, lambda m: fingerprint.bitwiseXOR(m))


def close_links(prints: DataFrame, max_distance: int, blocks: int | None = None,
                crowded: int = CROWDED) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints differing in up to ``max_distance`` bits.

    ``prints`` holds each ``fingerprint`` once. In ordinary blocks the links are
    all verified pairs; in blocks of more than ``crowded`` fingerprints they are
    enough pairs to connect what lies within the distance, and no others.
    """
    if max_distance % 2:
        raise ValueError("the bit distance must be even, for the balls of crowded blocks")
    blocks = blocks or max_distance + 2
    keyed = prints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_distance, blocks))
                          .alias("block"))
    sizes = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    sized = checkpointed(keyed.join(sizes, "block"), "blocks")
    left = sized.filter(F.col("size") <= crowded).select("block", F.col("fingerprint").alias("src"))
    right = left.withColumnRenamed("src", "dst")
    pairs = left.join(right, "block").filter(
        (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)) \
        .select("src", "dst")
    points = sized.filter(F.col("size") > crowded).select("fingerprint").distinct() \
        .select("fingerprint", F.explode(_ball(F.col("fingerprint"), max_distance // 2)).alias("point"))
    hubs = points.groupBy("point").agg(F.min("fingerprint").alias("src"), F.count(F.lit(1)).alias("size")) \
        .filter("size > 1").select("point", "src")
    tied = points.join(hubs, "point").filter(F.col("src") < F.col("fingerprint")) \
        .select("src", F.col("fingerprint").alias("dst"))
    return pairs.unionByName(tied).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's fingerprint and component: ``id_col``, ``fingerprint`` (long), ``component_id``.

    ``component_id`` is the smallest id reachable over links of up to
    ``max_distance`` differing bits. Null and empty texts have fingerprint 0 and
    are linked like any other; a repeated row is returned as often as it occurs;
    columns beyond id and text are ignored. An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    links = close_links(distinct.select("fingerprint"), max_distance)
    linked = connected_components(links)
    # Fingerprints without links stand for themselves; components are named by their smallest document.
    member = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = member.join(named, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(id_col, "fingerprint", "component_id")
