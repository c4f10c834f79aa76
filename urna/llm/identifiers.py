"""Finding personal identifiers: known formats, and others by the contexts they share.

Four formats are matched by pattern (e-mail addresses, IP addresses, payment
cards, phone numbers). They seed a search for identifiers of unknown format:
every word with a digit is a candidate, as are short groups of digits and
letters in a row and whatever is assigned to a password or the like, and what
stands before it is its context. Contexts that mostly introduce known identifiers gain confidence,
candidates gain score from confident contexts, and both are updated in turn over
the graph of contexts and candidates. Candidates that end with a high score are
identifiers as well. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urna.session import checkpointed

# Runs are possessive and start only where a run can start, so long texts take linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this string holds no match of the format.
_NEEDS = {"email": "@", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
OTHER = "other"
_START = r"(?<![\w@%+/.-])"
_GROUP = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{1,5}+"
# Numbers printed in groups, such as bank accounts; a group of four capitals may stand between those with digits.
GROUPS = rf"{_START}{_GROUP}(?:\x20(?:[A-Z]{{4}}\x20)?{_GROUP}(?![\w@%+/-]|\.\w))++"
CANDIDATE = rf"{GROUPS}|{_START}[A-Za-z_@%+/.-]*+[0-9][\w@%+/.-]*+"
MIN_CHARS = 6
# Contexts that introduce secrets by their wording; they start with full confidence.
SEED = r"(?i:password|passwd|secret|token|api[_-]?key|iban)\s*+[=:]\s*+[\"']?+"
SEED_CONTEXT = rf"{SEED}$"
# What follows them: all between quotes, groups, or one word without the punctuation after it.
SECRET = rf"{SEED}(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|{GROUPS}|[^\s\"'<>]*[^\s\"'<>,;:.)\]}}])"
# The last word of what stands before a candidate, with an assignment or quote mark.
LAST_WORD = r"\S+\s*[=:]?\s*[\"'(]?$"
# Elements that are looked back on one by one in a running sum.
BLOCK = 1024
# Characters of a text that are searched for a place in it.
CHUNK = 512
ROUNDS = 3
MIN_SCORE = 0.8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 3) -> Column:
    """Each element combined with all before it, as a running sum or maximum.

    Blocks of elements are combined first, and what they give is run up the same
    way, so that no element looks back further than its own block. The levels
    allow for more elements than a text can have matches.
    """
    if levels == 0:
        return values

    def total(part: Column) -> Column:
        return F.reduce(F.slice(part, F.lit(2), F.size(part)), F.get(part, F.lit(0)), combine)

    def run(v: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")), lambda b: total(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        return _let(running(blocks, combine, levels - 1), lambda done: F.transform(v, lambda x, i: up_to(v, done, i)))

    def up_to(v: Column, done: Column, i: Column) -> Column:
        own = total(F.slice(v, i - i % BLOCK + 1, i % BLOCK + 1))
        return F.when(i < BLOCK, own).otherwise(combine(F.get(done, F.floor(i / BLOCK).cast("int") - 1), own))

    return _let(values, lambda v: F.when(F.size(v) > 1, run(v)).otherwise(v))


def reached(candidates: Column, place: Callable[[Column], Column], spans: Column) -> Column:
    """``candidate, reach``: each candidate with the furthest end of all spans that start at its place or before (0: none).

    Both are sorted together and followed by a running maximum, which takes
    linear time where comparing all of both would not.
    """
    def merged() -> Column:
        nobody = F.lit(None).cast("struct<start:int,end:int,value:string,context:string>")
        marks = F.array_sort(F.concat(
            F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(0).alias("later"), s["end"].alias("reach"), nobody.alias("candidate"))),
            F.transform(candidates, lambda c: F.struct(place(c).alias("at"), F.lit(1).alias("later"), F.lit(0).alias("reach"), c.alias("candidate")))))
        return _let(marks, lambda m: F.filter(
            F.zip_with(m, running(F.transform(m, lambda x: x["reach"]), lambda a, b: F.greatest(a, b)), lambda x, reach: F.struct(
                x["candidate"].alias("candidate"), reach.alias("reach"))), lambda x: x["candidate"].isNotNull()))

    return F.when((F.size(spans) > 0) & (F.size(candidates) > 0), merged()).otherwise(
        F.transform(candidates, lambda c: F.struct(c.alias("candidate"), F.lit(0).alias("reach"))))


def _before(gap: Column) -> Column:
    """The end of a gap, with the last word in it whole."""
    end = F.substring(gap, -48, 48)
    return F.when((F.length(gap) > 48) & end.rlike(f"^{LAST_WORD}"), gap).otherwise(end)


def spans(text: Column, pattern: str) -> Column:
    """``start, end, value, gap`` of all matches, in code points; ``gap`` is the end of the text before the match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda g, m: F.struct(
            (F.length(g) + F.length(m)).alias("skip"), F.length(m).alias("size"), m.alias("value"), _before(g).alias("gap")))
        return _let(pieces, lambda p: F.zip_with(p, running(F.transform(p, lambda x: x["skip"]), lambda a, b: a + b), lambda x, end: F.struct(
            (end - x["size"]).alias("start"), end.alias("end"), x["value"].alias("value"), x["gap"].alias("gap"))))

    return _let(matches, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,gap:string>>")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if the digits end in the right check digit."""
    back = F.split(F.reverse(digits), "")
    worth = F.transform(back, lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        (2 * d.try_cast("int")) % 10 + F.floor(d.try_cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """``start, end`` of all valid matches of one format."""
    needed = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike(FORMATS[kind])
    valid = F.filter(spans(text, FORMATS[kind]), lambda s: _valid(kind, s["value"]))
    plain = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.when(needed, plain).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _candidates(text: Column, likely: str, introduced: str) -> Column:
    """Possible identifiers and what introduces them: the last word before, with an assignment or quote mark.

    ``likely`` and ``introduced`` are columns with the spans of CANDIDATE and of SECRET.
    """
    def candidate(start: Column, end: Column, value: Column, before: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"),
                        F.regexp_replace(F.lower(before), "[0-9]+", "9").alias("context"))

    def secret(s: Column) -> Column:
        before = F.regexp_extract(s["value"], f"^{SEED}", 0)
        return candidate(s["start"] + F.length(before), s["end"], F.substring(s["value"], F.length(before) + 1, F.length(s["value"])), before)

    none = F.array().cast("array<struct<start:int,end:int,value:string,context:string>>")
    sized = F.filter(likely, lambda s: F.length(s["value"]) >= MIN_CHARS)
    words = F.when(text.rlike("[0-9]"), F.transform(sized, lambda s: candidate(
        s["start"], s["end"], s["value"], F.regexp_extract(s["gap"], LAST_WORD, 0)))).otherwise(none)
    secrets = F.transform(introduced, secret)
    # A word that overlaps a secret is part of it.
    both = _let(secrets, lambda found: _let(words, lambda w: F.concat(found, F.transform(
        F.filter(reached(w, lambda c: c["end"] - 1, found), lambda r: r["reach"] <= r["candidate"]["start"]), lambda r: r["candidate"]))))
    return F.when(text.rlike(SEED), both).otherwise(words)


def confident_candidates(graph: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE) -> DataFrame:
    """Unknown ``context, value`` pairs that score high on ``graph(context, value, known)`` of distinct pairs.

    A context's confidence is the mean score of its values, drawn towards zero
    where they are few; a value scores 1 if its format is known, else the chance
    that at least one of its contexts is right.
    """
    scored = graph.withColumn("score", F.col("known").cast("double"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg((F.sum("score") / (F.count(F.lit(1)) + 2)).alias("confidence")) \
            .withColumn("confidence", F.when(F.col("context").rlike(SEED_CONTEXT), 0.99).otherwise(F.col("confidence")))
        edges = scored.drop("score", "confidence").join(contexts, "context")
        values = edges.groupBy("value").agg(
            (1 - F.exp(F.sum(F.log1p(-F.least("confidence", F.lit(0.99)))))).alias("reached"), F.max("known").alias("any_known"))
        scored = checkpointed(edges.join(values, "value").select(
            "context", "value", "known", "confidence",
            F.when(F.col("any_known"), 1.0).otherwise(F.col("reached")).alias("score")), "scores")
    return scored.filter(~F.col("known") & (F.col("score") >= min_score) & (F.col("confidence") >= min_score)) \
        .select("context", "value")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, an array of ``start, end`` for each known format, and one for ``other`` identifiers.

    Offsets are code points, ends exclusive. Null texts count as empty. Rows with
    one ``doc_id`` are taken for copies of a document. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select("doc_id", text.alias("text"), *[known_spans(text, kind).alias(kind) for kind in FORMATS],
                         spans(text, CANDIDATE).alias("likely"), spans(text, SECRET).alias("introduced"))
    found = checkpointed(placed.select("doc_id", *FORMATS, _candidates(F.col("text"), "likely", "introduced").alias("c")), "identifiers")
    known = F.concat(*FORMATS)
    mentions = found.filter(F.size("c") > 0) \
        .select("doc_id", F.explode(_let(known, lambda k: reached(F.col("c"), lambda c: c["start"], k))).alias("m")) \
        .select("doc_id", "m.candidate.*", (F.col("m.reach") >= F.col("m.candidate.end")).alias("known")).filter("context != ''")
    graph = checkpointed(mentions.groupBy("context", "value").agg(F.max("known").alias("known")), "contexts")
    unseen = mentions.filter(~F.col("known")).join(confident_candidates(graph), ["context", "value"], "left_semi") \
        .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias(OTHER))
    return found.drop("c").join(unseen, "doc_id", "left") \
        .withColumn(OTHER, F.coalesce(OTHER, F.array().cast("array<struct<start:int,end:int>>")))


def span_list(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, by kind in the given order, comma-joined."""
    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(written, kinds)), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in brackets; other columns stay.

    Of overlapping identifiers the first to start gives the name. Rows without a ``doc_id``,
    and different texts under one, are each searched for themselves.
    """
    rows = docs.withColumn("__row", F.concat_ws("/", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))))
    found = find_identifiers(rows.select(F.col("__row").alias("doc_id"), "text"))

    def marks(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind.upper()).alias("kind")))

    marked = found.select(F.col("doc_id").alias("__row"), F.array_sort(F.concat(*map(marks, [*FORMATS, OTHER]))).alias("__marks")) \
        .filter(F.size("__marks") > 0).dropDuplicates(["__row"])
    text = F.col("text")

    def between(chunks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        near = F.array_join(F.slice(chunks, first + 1, F.ceil(end / CHUNK).cast("int") - first), "")
        return F.when(end > start, F.substring(near, start - first * CHUNK + 1, end - start)).otherwise("")

    def cut(chunks: Column, ends: Column) -> Column:
        # A mark inside an earlier one vanishes; one that begins there only takes the rest of its text away.
        def part(m: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(m["start"] >= done, F.concat(between(chunks, done, m["start"]), F.lit("["), m["kind"], F.lit("]"))).otherwise("")

        return F.concat(F.array_join(F.transform("__marks", part), ""), between(chunks, F.element_at(ends, -1), F.length(text)))

    # The text is cut into chunks once, so that a place in it is found without counting from its start.
    ends = running(F.transform("__marks", lambda m: m["end"]), lambda a, b: F.greatest(a, b))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    whole = _let(chunks, lambda c: _let(ends, lambda e: cut(c, e)))
    return rows.join(marked, "__row", "left") \
        .withColumn("text", F.when(F.col("__marks").isNull(), text).otherwise(whole)).select(*docs.columns)
