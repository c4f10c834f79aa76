"""HyperMinHash estimates, and near-duplicate groups against comparing all pairs."""

import random

import numpy as np

from urna.llm import hyperminhash

# Made-up texts: copies, near copies, case and white-space variants, and odd rows.
BASE = [f"word{i}" for i in range(120)]
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join(BASE).upper(), "\t\n".join(BASE), " ".join(BASE[:100]), " ".join(BASE[:97]), " ".join(BASE[20:]),
    None, None, "", " \n ", "one", "One", "one two", "one two one", "one two one two", "a b c d e f", "a b c d e", "é è ê", "É è ê",
    "nb sp x", "a b c " * 30_000, " ".join(str(i) for i in range(40_000)), " ".join(str(i) for i in range(36_000)),
]


def plain_set(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c
                                for c in text or "").split(" ") if w]
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def plain_groups(texts, percent=80):
    """Smallest id reachable, for ``[(id, text)]``."""
    sets = [(i, plain_set(t)) for i, t in texts]
    low = {i: i for i, _ in sets}
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b))
             and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(low[i], low[j])
            if low[i] != least or low[j] != least:
                low[i] = low[j] = least
                changed = True
    return low


def made_up_rows():
    """Odd rows; copies of one text with a few words changed; a chain whose ends differ; a passage that many texts share."""
    draw, rows = random.Random(7), [(i * 7 % 101, t) for i, t in enumerate(TEXTS)]
    for i in range(250):
        words = list(BASE)
        for at in draw.sample(range(len(words)), draw.randint(0, 9)):
            words[at] = f"new{draw.randrange(10 ** 6)}"
        rows.append((1000 + i, " ".join(words)))
    rows += [(500 + i, " ".join(f"w{k}" for k in range(4 * i, 4 * i + 60))) for i in range(15)]
    return rows + [(2000 + i, " ".join(BASE[:40] + [f"own{i}-{k}" for k in range(20 + i % 50)])) for i in range(150)]


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hyperminhash, "PIECE", 7)
    rows = made_up_rows()
    expected = plain_groups(rows)
    # Repeated rows, and rows without an id: one text that others have, and one that none has.
    given = rows + rows[:12] + [(None, TEXTS[0]), (None, "nobody else says this")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in given], "doc_id long, text string, registers string")
    got = [tuple(r) for r in hyperminhash.near_duplicates(docs).collect()]
    wanted = [(i, len(plain_set(t)), expected[i], expected[i] == i) for i, t in rows + rows[:12]]
    wanted += [(None, len(BASE) - 1, expected[0], False), (None, 3, None, True)]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Texts just too different from a group's centre don't meet the whole group, and none of their links is lost."""
    draw, rows = random.Random(3), []
    # Made-up near copies of one text: most with few words changed or left out, some with too many to be similar to it.
    for i in range(500):
        words = list(BASE)
        for at in draw.sample(range(len(words)), draw.randint(7, 11) if i % 5 == 0 else draw.randint(1, 4)):
            words[at] = draw.choice(["", f"new{i}-{at}"])
        rows.append((i, " ".join(words)))
    # Each of these is similar to one text outside the group only.
    rows += [(1000 + i, f"{rows[i][1]} and {i} more") for i in range(0, 500, 25)]
    compared, with_both = [], hyperminhash._with_both

    def counted(pairs, *args):
        compared.append(pairs.count())
        return with_both(pairs, *args)

    monkeypatch.setattr(hyperminhash, "_with_both", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in hyperminhash.near_duplicates(docs).collect()}
    assert got == plain_groups(rows)
    assert len(set(got.values())) > 20
    # The first are neighbours within a band, at most one for each text and band.
    assert compared[0] <= hyperminhash.BANDS * len(rows)
    assert sum(compared[1:]) < 20 * len(rows), compared


def test_full_sets_move_for_similar_pairs_only(spark, monkeypatch):
    """Near misses are told by their parity bits, and a text in many crowded bands is described by about one pivot."""
    draw, rows = random.Random(5), []
    # Made-up copies of two texts, half of them with too many words changed to be similar to any other.
    for i in range(400):
        words = [f"{'ab'[i % 2]}{k}" for k in range(120)]
        for at in draw.sample(range(len(words)), draw.randint(9, 12) if i % 4 < 2 else draw.randint(1, 4)):
            words[at] = f"new{i}-{at}"
        rows.append((i, " ".join(words)))
    moved, similar, described = [], [], []
    verified, pivot_differences = hyperminhash.verified, hyperminhash.pivot_differences

    def counted(pairs, *args):
        found = verified(pairs, *args)
        moved.append(pairs.count())
        similar.append(found.count())
        return found

    def described_sets(*args):
        found = pivot_differences(*args)
        described.append((found.count(), found.select("digest").distinct().count()))
        return found

    monkeypatch.setattr(hyperminhash, "verified", counted)
    monkeypatch.setattr(hyperminhash, "pivot_differences", described_sets)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in hyperminhash.near_duplicates(docs).collect()}
    assert got == plain_groups(rows)
    assert 0 < sum(moved) < 1.2 * sum(similar), (moved, similar)
    assert 0 < described[0][0] < 1.2 * described[0][1], described


def test_parity_bits_never_overstate_a_difference():
    draw = np.random.default_rng(6)
    for size, other, common in ((1, 1, 0), (1, 1, 1), (20, 16, 16), (129, 128, 120), (300, 300, 270), (5000, 4000, 4000), (3000, 100, 50)):
        hashes = draw.integers(0, 2 ** 64, size + other - common, dtype=np.uint64)
        left, right = (hyperminhash.parity_bits(np.sort(h)) for h in (hashes[:size], hashes[size - common:]))
        least, true = hyperminhash.least_difference(left, right), size + other - 2 * common
        assert least == hyperminhash.least_difference(right, left) <= true
        assert least >= 0.85 * true or size > 2 * other, (size, other, common)


def test_empty_table(spark):
    assert hyperminhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimates_are_close():
    draw, known = random.Random(4), hyperminhash.WordHashes()
    for size, common in ((30, 25), (300, 150), (300, 270), (20_000, 16_000), (5000, 0)):
        errors = []
        for _ in range(20):
            words = [f"{draw.random()}" for _ in range(2 * size - common)]
            sets = [hyperminhash.shingle_set(" ".join(w), known) for w in (words[:size], words[size - common:])]
            left, right = hyperminhash.registers(sets)
            true = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
            errors.append(hyperminhash.estimated_similarity(left[None], right[None], *[np.array([len(s)]) for s in sets])[0] - true)
        assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.08, (size, common)
