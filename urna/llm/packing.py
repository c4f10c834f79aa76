"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized, cut into pieces no longer than a sequence, and grouped
by a genetic algorithm whose individuals are groupings of pieces into sequences.
The pieces are dealt evenly over islands, each small enough for one task. An
island breeds groupings of its own pieces: crossover injects whole well-filled
sequences of one parent into the other, the sequences that held the same pieces
are dissolved, and the displaced pieces go where they fit best. Between epochs
the best-filled sequences of each island migrate to the next one as patterns of
piece lengths, which the host fills with its own pieces of those lengths.
"""

from __future__ import annotations

import json
import random
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urna.session import checkpointed

CAPACITY = 4096
END_ID = 1
ISLAND_PIECES = 20_000
# Patterns that leave an island at each migration.
ELITE = 256
# Word strings whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Remembered(dict):
    """What a function gives for every string seen, computed once."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, string: str) -> bytes:
        self[string] = found = self.compute(string)
        return found


class WordEncoder:
    """Token ids under a lower-casing byte-level BPE vocabulary with word ends.

    Such a vocabulary drops white space and never joins characters across it, so
    the ids of a text are those of its blank-separated strings in order, and each
    distinct string needs encoding once. Strings of Latin letters, digits and marks
    are split into words here and merged by tiktoken, which ranks merges the same
    way and is several times faster; all others go to the tokenizers library.
    """

    _PLAIN = re.compile(r"[!-~\xa1-\u024f]*")
    _PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+")
    # Stands for the end of a word; this byte never occurs in UTF-8.
    _END = b"\xff"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = [token["content"] for token in stored["added_tokens"]]
        self.reserved = re.compile("|".join(map(re.escape, self.special)) or "(?!)").search
        suffix = stored["model"]["end_of_word_suffix"]
        printed = _printed_bytes()
        ranks = {}
        for token, number in stored["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(suffix)
                ranks[bytes(printed[c] for c in word) + (self._END if word != token else b"")] = number
        # A byte that ends a word is the first thing to be merged, as its number is low.
        self.merge = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={}) \
            ._core_bpe.encode_single_piece
        self.strings, self.words = _Remembered(self._string), _Remembered(self._word)

    def _word(self, word: str) -> bytes:
        ids = self.merge(word.encode() + self._END)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _string(self, string: str) -> bytes:
        if self._PLAIN.fullmatch(string) and not self.reserved(string):
            lower = string.lower()
            if lower.isalpha():  # most strings are a word as they stand
                return self.words[lower]
            return b"".join(map(self.words.__getitem__, self._PIECE.findall(lower)))
        ids = self.library.encode(string, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.strings) > REMEMBERED:
            self.strings.clear()
            self.words.clear()
        return b"".join(map(self.strings.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


def _printed_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are those of its text (null: empty) and ``end_id``. Only a
    document longer than ``capacity`` is cut. ``tokenizer_file`` must be readable
    where the tasks run.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(tokenizer_file), struct.pack("<I", end_id)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(run, PIECES)


class Grouping:
    """One individual: sequences (lists of piece numbers) and the room each has left."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: dict[int, list[int]] = {}
        self.room: dict[int, int] = {}
        self.with_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set if some sequence may have r places left
        self.next = 0

    def add(self, pieces: list[int]) -> None:
        name, self.next = self.next, self.next + 1
        self.bins[name] = list(pieces)
        self._note(name, self.capacity - sum(self.lengths[i] for i in pieces))

    def _note(self, name: int, room: int) -> None:
        self.room[name] = room
        if room:
            self.with_room[room].append(name)
            self.rooms |= 1 << room

    def best_fit(self, piece: int) -> None:
        """Put the piece where the least room stays, or into a sequence of its own."""
        need = self.lengths[piece]
        while fitting := self.rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            names = self.with_room[room]
            while names:
                name = names.pop()
                if self.room.get(name) == room:  # else it was dissolved or filled meanwhile
                    self.bins[name].append(piece)
                    self._note(name, room - need)
                    return
            self.rooms &= ~(1 << room)
        self.add([piece])

    def inject(self, groups: list[list[int]]) -> None:
        """Take over whole sequences, dissolve those holding the same pieces, refit what they displaced."""
        taken = {i for group in groups for i in group}
        holder = {i: name for name, pieces in self.bins.items() for i in pieces if i in taken}
        displaced = []
        for name in set(holder.values()):
            displaced += [i for i in self.bins.pop(name) if i not in taken]
            del self.room[name]
        for group in groups:
            self.add(group)
        for i in sorted(displaced, key=lambda i: -self.lengths[i]):
            self.best_fit(i)

    def copy(self) -> Grouping:
        twin = Grouping(self.lengths, self.capacity)
        for pieces in self.bins.values():
            twin.add(pieces)
        return twin

    def rank(self) -> tuple[int, int]:
        """Fewer sequences first, then fuller ones beside emptier ones."""
        return len(self.bins), -sum((self.capacity - r) ** 2 for r in self.room.values())

    def well_filled(self) -> list[list[int]]:
        names = sorted(self.bins, key=lambda n: self.room[n])
        return [self.bins[n] for n in names[:max(1, len(names) // 2)]]


def evolve(lengths: Sequence[int], capacity: int, seed: int, start: list[list[int]] | None = None,
           migrants: Sequence[Sequence[int]] = (), population: int = 4, generations: int = 8) -> list[list[int]]:
    """A grouping of all pieces into few sequences, as lists of piece numbers.

    Breeding ends early when no grouping could have fewer sequences.
    """
    draw, least = random.Random(seed), -(-sum(lengths) // capacity)
    people = []
    for k in range(population):
        one = Grouping(lengths, capacity)
        if start and k == 0:
            for pieces in start:
                one.add(pieces)
        else:  # longest first; all but the first individual with some disorder
            for i in sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + k * draw.random() / 20)):
                one.best_fit(i)
        people.append(one)
        if len(one.bins) <= least:
            return list(one.bins.values())
    if migrants:
        free = defaultdict(list)
        for i, n in enumerate(lengths):
            free[n].append(i)
        groups = []
        for pattern in migrants:
            need = {n: pattern.count(n) for n in pattern}
            if all(len(free[n]) >= c for n, c in need.items()):
                groups.append([free[n].pop() for n in pattern])
        host = min(people, key=Grouping.rank).copy()
        host.inject(groups)
        people.append(host)
    for _ in range(generations):
        people.sort(key=Grouping.rank)
        if len(people[0].bins) <= least:
            break
        children = []
        for _ in range(population // 2):
            giver, host = draw.sample(people[:population], 2)
            child = host.copy()
            good = giver.well_filled()
            child.inject(draw.sample(good, max(1, len(good) // 3)))
            children.append(child)
        people = people[:population] + children
    return list(min(people, key=Grouping.rank).bins.values())


def pack(pieces: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES,
         epochs: int = 2) -> DataFrame:
    """The pieces with ``sequence_id`` and their ``offset`` in the sequence, gapless from 0.

    Sequences hold at most ``capacity`` tokens. Pieces are dealt over islands by
    their place in the input, so repeated documents spread evenly. A repeated
    row is packed as often as it occurs.
    """
    pieces = checkpointed(pieces, "pieces")
    islands = max(1, -(-pieces.count() // island_pieces))
    dealt = F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(islands))
    packed = pieces.withColumns({"island": dealt, "sequence_id": F.lit(None).cast("long"),
                                 "offset": F.lit(0).cast("long")})
    schema = packed.schema
    elite_schema = "island long, room long, pattern array<long>"
    no_elite = pieces.sparkSession.createDataFrame([], elite_schema)

    def breed(key, rows: pd.DataFrame, elite: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows
        rows = rows.sort_values(["doc_id", "piece", "start", "ids_crc32"], ignore_index=True)
        start = None
        if rows["sequence_id"].notna().all():
            start = [list(g) for g in rows.groupby("sequence_id").indices.values()]
        migrants = [tuple(p) for p in elite.sort_values("room")["pattern"]] if len(elite) else []
        island = int(key[0])
        groups = evolve(rows["length"].tolist(), capacity, island, start, migrants)
        order = np.concatenate(groups)
        sizes = rows["length"].to_numpy()[order]
        sequence = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        ends = np.cumsum(sizes)
        before = ends - sizes
        first = np.concatenate(([0], np.cumsum([len(g) for g in groups])[:-1]))
        out = rows.iloc[order].copy()
        out["sequence_id"] = (island << 32) + sequence
        out["offset"] = before - before[first][sequence]
        return out

    for epoch in range(epochs):
        elite = _elite(packed, capacity, islands) if epoch and islands > 1 else no_elite
        if epoch and islands == 1:
            break
        bred = packed.groupBy("island").cogroup(elite.groupBy("island")).applyInPandas(breed, schema)
        packed = checkpointed(bred, "packed")
    return packed.drop("island")


def _elite(packed: DataFrame, capacity: int, islands: int) -> DataFrame:
    """The best-filled sequences of several pieces of each island, addressed to the next island."""
    full = packed.filter(F.col("length") < capacity).groupBy("island", "sequence_id").agg(
        (F.lit(capacity) - F.sum("length")).alias("room"), F.sort_array(F.collect_list("length")).alias("pattern"))
    best = Window.partitionBy("island").orderBy("room", "sequence_id")
    return full.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= ELITE) \
        .select(((F.col("island") + 1) % islands).alias("island"), "room", "pattern")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack all documents into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A
    null or empty text gives one piece holding only the end id; an empty table
    gives no rows; columns beyond ``doc_id`` and ``text`` are ignored.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity)
