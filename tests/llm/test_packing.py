"""Packing: every token once, no sequence too long, and few sequences."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from urna.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary folder")

# Made-up texts with odd characters, special tokens and long strings.
TEXTS = [
    "", "Hello, World! It's 2024.", "don't can'T I'LL we've", "<|endoftext|> a<|startoftext|>b", "naïve Ünïcode ĲSSELMEER ǅ",
    "日本語 テキスト 漢字kana", "😀👍🏽 é  nb sp　x​z", "x²³ ¼ ½ 10¹ _under_score__", "a" * 3000, "é" * 999,
    "tabs\tand\nlines\r\nand\x0bmore\x0c\x1c\x85end", "İstanbul ẞ ſ K Å", "$%&/()=?`´^°§\"'''s 's't 'tis", "\x00\x01\x7f control",
]


def check_places(pieces, capacity):
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@needs_tokenizer
def test_encoder_equals_the_library(spark, sf01):
    library, encoder = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER)
    draw = random.Random(2)
    pool = "".join(TEXTS) + "".join(chr(draw.choice([draw.randrange(32, 0x250), draw.randrange(0x250, 0xD7FF)])) for _ in range(500))
    made = ["".join(draw.choice(pool) for _ in range(draw.randint(1, 60))) for _ in range(3000)]
    table = [r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("text").collect()]
    for text in TEXTS + made + table:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text or "") == struct.pack(f"<{len(ids)}I", *ids), repr(text[:80])


@needs_tokenizer
def test_pieces_hold_every_token_once(spark):
    texts = TEXTS + [None, "word " * 9000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(TOKENIZER)
    got = packing.pack_documents(docs.unionAll(docs.filter("doc_id = 1")), TOKENIZER).collect()
    check_places(got, 4096)
    by_doc = {}
    for p in sorted(got, key=lambda p: (p.doc_id, p.piece)):
        by_doc.setdefault(p.doc_id, []).append((p.piece, p.start, p.length, p.ids_crc32))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        cut = [ids[a:a + 4096] for a in range(0, len(ids), 4096)]
        expected = [(n, n * 4096, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for n, c in enumerate(cut)]
        assert by_doc[i] == [e for e in expected for _ in range(2 if i == 1 else 1)]
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("island_pieces", [300, 100_000])
def test_few_sequences(spark, island_pieces):
    draw = random.Random(4)
    lengths = [min(4096, int(draw.lognormvariate(6.3, 1.0)) + 1) for _ in range(2000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 7) for i, n in enumerate(lengths)], packing.PIECES)
    got = packing.pack(pieces, island_pieces=island_pieces).collect()
    assert sorted(p.doc_id for p in got) == list(range(2000))
    assert check_places(got, 4096) <= 1.01 * sum(lengths) / 4096 + 7 * (island_pieces < 2000) + 1


def test_breeding_beats_best_fit_alone():
    # Triples that fill a sequence exactly; best fit by falling length misses many of them.
    draw, lengths = random.Random(6), []
    for _ in range(60):
        a, b = draw.randint(250, 400), draw.randint(250, 350)
        lengths += [a, b, 1000 - a - b]
    alone = packing.Grouping(lengths, 1000)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        alone.best_fit(i)
    bred = packing.evolve(lengths, 1000, 0, generations=60)
    assert sorted(i for g in bred for i in g) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in g) <= 1000 for g in bred)
    assert len(bred) <= len(alone.bins)
