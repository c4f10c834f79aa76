"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with HyperMinHash.

A document's shingle hashes are dealt over buckets by their leading bits. Of each
bucket's smallest hash a register keeps only the number of leading zeros and the
first bits after them (the mantissa): 16 bits where MinHash keeps 64. An empty
bucket borrows the hash of another one, so that short texts fill all registers
too. Documents that agree on all registers of a band are candidates. The share of
equal registers, less what agrees by accident, estimates their similarity.
Full shingle sets are large to move, so each also has a row of parity bits, about
a tenth of its size, that tells how many shingles two sets differ in at least.
Only pairs that both let pass are verified on the full sets.

Only the connected groups of links matter, so a crowded band is not compared pair
by pair. Each member first meets its neighbours in a random order of each band it
is in, which ties groups of copies together with a linear number of pairs. What
is left are pairs of one band in different groups. Small bands list them. The
members of a crowded band are described by how they differ from one set, the
pivot. Two similar sets that share none of these differences are both similar to
the pivot, so only sets that share enough of them are compared, and no link
between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urna.operators.components import connected_components
from urna.session import checkpointed

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# A pair at a similarity of 0.8 shares none of the 32 bands once in 20 million times.
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS
# Estimates err by 0.035 on average; pairs this far below the wanted similarity are not verified.
MARGIN = 0.2
# Parity bits for each shingle, at least; they are rounded up to a power of two.
PARITY_BITS = 4
# Members of a crowded band that are ordered in one piece, the most members of a band whose pairs are all listed,
# and the bands whose neighbours are verified first.
PIECE = 1000
LISTED = 16
FIRST_BANDS = 3
# Distinct words whose hashes a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hash of every word seen, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _A
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct pairs of neighbouring words; one word counts as a shingle, no word gives none.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    """
    if len(known) > REMEMBERED:
        known.clear()
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return np.unique(_mix(hashes[:-1] * _A + hashes[1:] if len(hashes) > 1 else hashes * _B))


# For each bucket the order in which it tries the others when it is empty; row t holds everyone's t-th choice.
_LENDERS = np.array([np.random.default_rng(i).permutation(BUCKETS) for i in range(BUCKETS)]).T


def registers(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of registers for each shingle set: leading zeros and mantissa of the least hash per bucket."""
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    for i, hashes in enumerate(sets):
        first = np.searchsorted(hashes, edges)
        own = first < np.append(first[1:], len(hashes))
        filled[i], least[i, own] = own, hashes[first[own]] << np.uint64(BUCKET_BITS)
    row, bucket = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for choice in _LENDERS:
        lender = choice[bucket]
        lent = filled[row, lender]
        least[row[lent], bucket[lent]] = least[row[lent], lender[lent]]
        row, bucket = row[~lent], bucket[~lent]
        if not len(row):
            break
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(float))  # 53 bits, exact in a double
    mantissa = np.maximum((fraction - 0.5) * 2 * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    return ((53 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One key per band and row of registers; different bands never share a key on purpose."""
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
    for i in range(BAND_REGISTERS):
        key = _mix(key * _A + rows[:, i::BAND_REGISTERS].astype(np.uint64) + np.uint64(1))
    return key.view(np.int64)


def parity_bits(hashes: np.ndarray) -> bytes:
    """One bit for each residue of the hashes, set where an odd number of them has it."""
    size = max(64, 1 << (PARITY_BITS * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(left: bytes, right: bytes) -> int:
    """Number of shingles that are in one of two sets only, at least, by their parity bits.

    What both sets hold cancels out, and every bit that is left takes a shingle of its own.
    """
    short, long = sorted((left, right), key=len)
    bits, folded = 8 * len(short), int.from_bytes(long, "little")
    for half in (bits << i for i in reversed(range((len(long) // len(short)).bit_length() - 1))):
        folded = folded >> half ^ folded & ((1 << half) - 1)
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def estimated_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of register rows, corrected for registers that agree by accident.

    Two different hashes get equal registers if they have as many leading zeros,
    which depends on the sizes of the sets, and then equal mantissas.
    """
    equal = (left == right).mean(axis=1)
    steps = 2.0 ** -np.arange(54)

    def zeros(size: np.ndarray) -> np.ndarray:
        beyond = np.exp(-np.maximum(size / BUCKETS, 1)[:, None] * steps)
        return np.diff(beyond, axis=1)

    accident = (zeros(left_size) * zeros(right_size)).sum(axis=1) / (1 << MANTISSA_BITS)
    return (equal - accident) / (1 - accident)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` of every row of ``docs(doc_id, text)``; equal sets have equal digests."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                sets = [shingle_set(t, known) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                    "registers": [r.tobytes() for r in registers(sets)]})

    return docs.mapInPandas(run, "doc_id long, n_shingles long, digest binary, registers binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``digest``, the full ``shingles`` and their ``parity`` bits of every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                sets = [shingle_set(t, known) for t in batch["text"].iloc[at:at + 256]]
                yield pd.DataFrame({"digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                    "shingles": [s.view(np.int64) for s in sets],
                                    "parity": [parity_bits(s) for s in sets]})

    return docs.mapInPandas(run, "digest binary, shingles array<long>, parity binary")


def _comparable(percent: int) -> Column:
    """Sets whose sizes differ by more than this can't reach the similarity."""
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def band_members(distinct: DataFrame) -> DataFrame:
    """``band, digest, n, first, size`` for every band that several distinct sets share.

    ``first`` tells the bands whose pairs are verified first; ``size`` is the
    band's number of members.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["registers"]), np.uint16).reshape(-1, BUCKETS)
            yield pd.DataFrame({"digest": batch["digest"], "n": batch["n_shingles"], "bands": list(band_keys(rows))})

    keyed = distinct.select("digest", "n_shingles", "registers") \
        .mapInPandas(run, "digest binary, n long, bands array<long>") \
        .select("digest", "n", F.posexplode("bands").alias("place", "band"))
    sizes = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return keyed.join(sizes, "band").select("band", "digest", "n", (F.col("place") < FIRST_BANDS).alias("first"), "size")


def neighbour_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that follow each other in a random order of a band: at most one per member and band."""
    mixed = members.withColumn("order", F.xxhash64("digest", "band")) \
        .withColumn("piece", F.pmod(F.shiftrightunsigned("order", 32), F.ceil(F.col("size") / PIECE)))
    order = Window.partitionBy("band", "piece").orderBy("order", "digest")
    return mixed.select("digest", "n", "first", F.lag("digest").over(order).alias("other"), F.lag("n").over(order).alias("other_n")) \
        .filter(F.col("other").isNotNull() & _comparable(percent)) \
        .groupBy(F.least("digest", "other").alias("src"), F.greatest("digest", "other").alias("dst")).agg(F.max("first").alias("first"))


def divided_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``band, digest, n, size, component`` of the bands whose members are in several ``groups(node, component)``."""
    named = checkpointed(members.join(groups, members["digest"] == groups["node"], "left").select(
        "band", "digest", "n", "size", F.coalesce("component", "digest").alias("component")), "members")
    divided = named.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("greatest")) \
        .filter("least != greatest").select("band")
    return checkpointed(named.join(divided, "band"), "divided")


def listed_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that share a band of at most ``LISTED`` members but are in different groups."""
    small = members.filter(F.col("size") <= LISTED)
    other = small.select("band", F.col("digest").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component"))
    return small.join(other, "band") \
        .filter((F.col("digest") < F.col("other")) & (F.col("component") != F.col("other_component")) & _comparable(percent)) \
        .select(F.col("digest").alias("src"), F.col("other").alias("dst")).distinct()


def band_pivots(crowded: DataFrame) -> DataFrame:
    """``band, pivot, pivot_component``: the set that a band's members are described by; it need not be one of them.

    Bands with much the same members get the same pivot, so that a set is
    described about once and not for every band: each member votes for the most
    connected set among all that it shares a band with.
    """
    weights = crowded.groupBy("digest").agg(F.sum("size").alias("weight"))
    leaders = crowded.join(weights, "digest").groupBy("band").agg(F.max(F.struct("weight", "digest", "component")).alias("leader"))
    votes = crowded.join(leaders, "band").groupBy("digest").agg(F.max("leader").alias("leader"))
    return crowded.select("band", "digest").join(votes, "digest").groupBy("band", "leader").agg(F.count(F.lit(1)).alias("votes")) \
        .groupBy("band").agg(F.max(F.struct("votes", "leader"))["leader"].alias("leader")) \
        .select("band", F.col("leader.digest").alias("pivot"), F.col("leader.component").alias("pivot_component"))


def pivot_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the members of crowded bands differ from their band's pivot.

    One row per pivot and set: ``pivot, digest, n, pivot_n, component``, the
    shingles that only one of the two has (``differences``), whether they are
    ``similar``, and whether the set is ``inside`` the pivot's group, by then.
    """
    crowded = members.filter(F.col("size") > LISTED)
    visits = checkpointed(crowded.join(band_pivots(crowded), "band").select("pivot", "pivot_component", "digest", "component").distinct(), "visits")
    pivot_sets = visits.select("pivot").distinct().join(sets.select(F.col("digest").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    differences = F.concat(F.array_except("shingles", "pivot_shingles"), F.array_except("pivot_shingles", "shingles"))
    n, pivot_n = F.size("shingles"), F.size("pivot_shingles")
    return visits.join(sets, "digest").join(pivot_sets, "pivot") \
        .select("pivot", "digest", "component", "pivot_component", n.alias("n"), pivot_n.alias("pivot_n"), differences.alias("differences")) \
        .withColumn("similar", (100 + percent) * F.size("differences") <= (100 - percent) * (F.col("n") + F.col("pivot_n"))) \
        .withColumn("inside", F.col("similar") | (F.col("component") == F.col("pivot_component"))).drop("pivot_component")


def pairs_by_differences(found: DataFrame, percent: int) -> DataFrame:
    """``src, dst, pivot`` of the pairs in different groups that may be similar, by the differences from a pivot that they share.

    Sets of a and b shingles are similar if at most r(a + b) shingles are in one of
    them only, where r = (100 - percent) / (100 + percent). With x and y differences
    from the pivot, of which they share s, that number is x + y - 2s. At least one
    of the pair is outside the pivot's group, so it has more than r(b + p)
    differences from the pivot's p shingles. This gives each set a least s. A pair
    that shares as many must meet before the last s - 1 of either's differences,
    rarest first, so only those before are compared.
    """
    alike, apart = 100 - percent, 100 + percent
    n, p, x = F.col("n"), F.col("pivot_n"), F.size("differences")
    least = F.floor((apart * x + alike * (p - n)) / (2 * apart)) + 1
    least_with_inside = F.ceil((apart * x - alike * (n + p)) / (apart + alike))
    each = found.select("pivot", "digest", "component", "inside", F.explode("differences").alias("shingle"))
    outside = F.when(~F.col("inside"), F.col("component"))
    holders = each.groupBy("pivot", "shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.max("inside").alias("within"), F.min(outside).alias("one"), F.max(outside).alias("another")) \
        .filter("one is not null and (within or one != another)") \
        .select("pivot", "shingle", "holders", "within", (F.col("one") != F.col("another")).alias("several"))
    # Sets outside the pivot's group meet those inside it, and one another.
    meetings = F.array_compact(F.array(F.when(F.col("within"), F.lit(True)), F.when(~F.col("inside") & F.col("several"), F.lit(False))))
    shared = each.select("pivot", "digest", "inside", "shingle").join(holders, ["pivot", "shingle"]) \
        .select("pivot", "digest", "shingle", "holders", F.explode(meetings).alias("with_inside")) \
        .groupBy("pivot", "digest", "with_inside").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle")))["shingle"].alias("shared"))
    needed = F.when(F.col("with_inside") & ~F.col("inside"), F.col("least_with_inside")).otherwise(F.col("least"))
    ends = found.select("pivot", "digest", "component", "inside", "n", x.alias("x"), least.alias("least"), least_with_inside.alias("least_with_inside")) \
        .join(shared, ["pivot", "digest"]).withColumn("most", F.size("shared")) \
        .withColumn("meets", F.explode(F.slice("shared", 1, F.greatest(F.lit(0), F.col("most") - needed + 1).cast("int"))))
    ends = checkpointed(ends.select("pivot", "with_inside", "meets", "digest", "component", "inside", "n", "x", "most"), "ends")
    other = ends.filter("not inside").select("pivot", "with_inside", "meets", *[F.col(c).alias(f"other_{c}") for c in ("digest", "component", "n", "x", "most")])
    enough = 2 * apart * F.least("most", "other_most") >= apart * (F.col("x") + F.col("other_x")) - alike * (F.col("n") + F.col("other_n"))
    return ends.join(other, ["pivot", "with_inside", "meets"]) \
        .filter((F.col("inside") | ~F.col("with_inside") & (F.col("digest") < F.col("other_digest")))
                & (F.col("component") != F.col("other_component")) & _comparable(percent) & enough) \
        .groupBy(F.least("digest", "other_digest").alias("src"), F.greatest("digest", "other_digest").alias("dst")).agg(F.min("pivot").alias("pivot"))


def similar_in_crowded_bands(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the members of crowded bands to their pivots, and all between sets that these leave in different groups."""
    found = checkpointed(pivot_differences(members, sets, percent), "differences")
    pairs = _with_both(checkpointed(pairs_by_differences(found, percent), "pairs"), found, ["n", "differences"], ["pivot"])
    x, y = F.size("differences"), F.size("other_differences")
    apart = x + y - 2 * F.size(F.array_intersect("differences", "other_differences"))
    return pairs.filter((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("other_n"))).select("src", "dst") \
        .unionByName(found.filter("similar and digest != pivot").select(F.col("digest").alias("src"), F.col("pivot").alias("dst")))


def _with_both(pairs: DataFrame, table: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pairs with the given columns of both members, those of ``dst`` under names starting with ``other_``.

    Where the table has several rows for a digest, ``keys`` names the columns that tell which belongs to a pair.
    """
    own = table.select(F.col("digest").alias("src"), *keys, *columns)
    other = table.select(F.col("digest").alias("dst"), *keys, *[F.col(c).alias(f"other_{c}") for c in columns])
    return pairs.join(own, ["src", *keys]).join(other, ["dst", *keys])


def promising(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers put them near the wanted similarity or above, and whose parity bits don't rule it out."""
    least, names = percent / 100 - MARGIN, pairs.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, BUCKETS) for c in ("registers", "other_registers"))
            n, other_n = batch["n_shingles"].to_numpy(), batch["other_n_shingles"].to_numpy()
            apart = np.fromiter(map(least_difference, batch["parity"], batch["other_parity"]), np.int64, len(batch))
            near = (estimated_similarity(left, right, n, other_n) >= least) & ((100 + percent) * apart <= (100 - percent) * (n + other_n))
            yield batch.loc[near, names]

    return _with_both(pairs, distinct, ["registers", "n_shingles", "parity"]).mapInPandas(run, pairs.schema)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union. One set of each pair moves to the other."""
    both = checkpointed(pairs, "pairs").join(sets.select(F.col("digest").alias("src"), F.col("shingles").alias("a")), "src") \
        .join(sets.select(F.col("digest").alias("dst"), F.col("shingles").alias("b")), "dst")
    shared = F.size(F.array_intersect("a", "b"))
    return both.withColumn("shared", shared) \
        .filter(100 * F.col("shared") >= percent * (F.size("a") + F.size("b") - F.col("shared"))).select("src", "dst")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Each row's ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of distinct two-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest id reachable
    over links; ``kept`` marks its document. Null and empty texts have no shingles
    and are linked with nothing. A repeated row is returned as often as it occurs;
    rows without an id belong to the component of their text, and are kept only
    where no row of it has an id. Other columns are ignored; an empty table gives
    no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = checkpointed(sketches(docs), "sketches")
    distinct = checkpointed(rows.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "distinct")
    members = checkpointed(band_members(distinct), "bands")
    wanted = checkpointed(distinct.select("digest", F.col("first_id").alias("doc_id")).join(members.select("digest").distinct(), "digest")
                          .select("doc_id"), "wanted")
    sets = checkpointed(shingle_sets(docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi"))
                        .dropDuplicates(["digest"]), "shingles")
    sharing = checkpointed(distinct.join(sets.select("digest", "parity"), "digest"), "sharing")

    near = checkpointed(promising(neighbour_pairs(members, percent), sharing, percent), "neighbours")
    links = checkpointed(verified(near.filter("first").drop("first"), sets, percent), "similar")
    groups = connected_components(links)
    more = checkpointed(verified(_between(near.drop("first"), groups), sets, percent), "similar")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_components(links)
    divided = divided_bands(members, groups)
    more = checkpointed(verified(promising(listed_pairs(divided, percent), sharing, percent), sets, percent)
                        .unionByName(similar_in_crowded_bands(divided, sets, percent)), "similar")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    member = distinct.join(groups, distinct["digest"] == groups["node"], "left") \
        .select("digest", "first_id", F.coalesce("component", "digest").alias("component"))
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = rows.join(member.join(named, "component").select("digest", "component_id"), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of the pairs whose members are in different groups."""
    def group_of(end: str) -> DataFrame:
        return groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))

    return pairs.join(group_of("src"), "src", "left").join(group_of("dst"), "dst", "left") \
        .filter(~F.col("src_group").eqNullSafe(F.col("dst_group")) | F.col("src_group").isNull()).select("src", "dst")
