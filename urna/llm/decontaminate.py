"""Finding benchmark passages in a training corpus with a positional inverted index.

The index stores a posting (document, position, term) for every corpus word that
also occurs in the benchmark, and one for each document's end, which carries its
length. Benchmark items are cut into windows of consecutive words. For each
window the posting lists of its rarest terms are shifted by the terms' offsets
and intersected; what remains are the places where the window can begin. There
its words are compared with the document's: all equal is a phrase match, nearly
all a proximity match. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urna.session import checkpointed

WINDOW = 13
# Of a window's words, how many must be in place for a proximity match.
NEAR_SHARE = 0.75
# A document is contaminated if at least one word in so many lies in a phrase match.
ONE_WORD_IN = 20
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END = ""  # the term under which a document's length is filed


def _words(folded: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), _GAP), "")


def words(text: Column) -> Column:
    """Words of ASCII letters (lower-cased), digits and all non-ASCII characters."""
    return _words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _term(word: Column) -> Column:
    """Index terms fold the case of all letters, which Spark does fastest; comparisons are exact later."""
    return F.xxhash64(F.lower(word))


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows: ``phrase`` (a key), ``terms`` (the words) and ``items`` holding them.

    An item of fewer than ``size`` words is one window; without words it has none.
    """
    cut = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))).alias("at")
    return cut.select("item", "w", at).select("item", F.slice("w", F.col("at"), F.lit(size)).alias("terms")) \
        .groupBy("terms").agg(F.collect_set("item").alias("items")) \
        .select(F.xxhash64("terms").alias("phrase"), "terms", "items")


def build_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Postings ``doc_id, pos, term`` of all windows' terms, and each document's length as the position of its end."""
    wanted = windows.select(F.explode("terms").alias("word")).select(_term(F.col("word")).alias("term")) \
        .unionByName(windows.sparkSession.range(1).select(F.xxhash64(F.lit(_END)).alias("term"))).distinct()
    listed = F.concat(_words(F.lower(F.col("text").cast("string"))), F.array(F.lit(_END)))
    postings = docs.select("doc_id", F.posexplode(listed).alias("pos", "word")) \
        .select("doc_id", "pos", F.xxhash64("word").alias("term"))
    return checkpointed(postings.join(wanted, "term", "left_semi").select("doc_id", "pos", "term"), "postings")


def candidate_places(index: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, phrase, start`` where the two rarest terms of a window stand at their places."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = windows.select("phrase", F.posexplode("terms").alias("offset", "word"), F.size("terms").alias("size")) \
        .select("phrase", "offset", "size", _term(F.col("word")).alias("term"))
    rare = terms.join(frequency, "term").groupBy("phrase", "size").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))), 1, 2).alias("rare"),
        F.count(F.lit(1)).alias("present")) \
        .filter(F.col("present") >= F.ceil(F.col("size") * NEAR_SHARE))
    # Written first, the anchors have a known size: while they are few, Spark broadcasts them and the index isn't shuffled.
    anchors = checkpointed(rare.select("phrase", F.size("rare").alias("needed"), F.posexplode("rare").alias("which", "r"))
                           .select("phrase", "needed", "which", "r.offset", "r.term"), "anchors")
    return index.join(anchors, "term") \
        .select("doc_id", "phrase", "needed", (F.col("pos") - F.col("offset")).alias("start"),
                "which") \
        .filter("start >= 0").groupBy("doc_id", "phrase", "start", "needed") \
        .agg(F.bit_or(F.when(F.col("which") == 0, 1).otherwise(2)).alias("seen")) \
        .filter(F.col("seen") == F.when(F.col("needed") == 1, 1).otherwise(3)).select("doc_id", "phrase", "start")


def _covered(matches: Column) -> Column:
    """Number of word positions inside any of the matches, which are sorted by start."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(matches, start, lambda seen, m: F.struct(
        (seen["n"] + F.greatest(m["start"] + m["size"] - F.greatest(seen["end"], m["start"]), F.lit(0))).alias("n"),
        F.greatest(seen["end"], m["start"] + m["size"]).alias("end")))["n"]


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items, near_items, contaminated``.

    ``n_hit`` counts words inside occurrences of a benchmark window, ``items`` lists
    the items with such windows (sorted as text), ``near_items`` those with only
    proximity matches. Null texts have no words; rows with one ``doc_id`` are taken
    for copies of a document. Without items or documents nothing is hit.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    windows = checkpointed(benchmark_windows(items, size), "windows")
    index = build_index(docs, windows)
    places = candidate_places(index, windows).join(windows, "phrase").groupBy("doc_id") \
        .agg(F.sort_array(F.collect_list(F.struct("start", "terms", "items"))).alias("places"))

    def compare(w: Column) -> Column:
        return F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), F.size(p["terms"]).alias("size"), p["items"].alias("items"),
            F.size(F.filter(F.zip_with(F.slice(w, p["start"] + 1, F.size(p["terms"])), p["terms"],
                                       lambda a, b: a.eqNullSafe(b)), lambda same: same)).alias("equal")))

    # The words are bound once per document, so that they aren't split anew for each place.
    compared = docs.join(places, "doc_id").select(
        "doc_id", F.transform(F.array(words(F.col("text"))), compare)[0].alias("m"))
    exact = F.filter("m", lambda m: m["equal"] == m["size"])
    near = F.filter("m", lambda m: m["equal"] >= F.ceil(m["size"] * NEAR_SHARE))

    def named(matches: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"]))))

    hits = compared.select("doc_id", _covered(exact).alias("n_hit"), named(exact).alias("items"),
                           F.array_except(named(near), named(exact)).alias("near_items")) \
        .groupBy("doc_id").agg(*[F.max(c).alias(c) for c in ("n_hit", "items", "near_items")])
    lengths = index.filter(F.col("term") == F.xxhash64(F.lit(_END))).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words")))
