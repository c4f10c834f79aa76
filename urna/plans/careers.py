"""Following people over elections by their names, as candidacy ids change every time.

Names of one locality that are equal or differ by one character belong to the same
person, unless the registry calls one a woman and the other a man. Names one edit
apart share their first or their last half, so they are brought together by halves.
There each is filed under its other half, and under that half without any one of its
characters. Whoever is filed alike is tied to one name, not to each other, so the
links don't outgrow the names. Everything connected by links is one person.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.operators.components import connected_components
from urna.session import checkpointed
from urna.sources.lake import REGISTRY, read_table

WOMAN, MAN = "FEMININO", "MASCULINO"
MAYOR, ELECTED = "PREFEITO", "ELEITO"
# Names that one task files at a time; each takes some 40 forms.
TASK_NAMES = 25_000
CANDIDACY = ["year", "id_tse_loca", "SQ_CANDIDATO"]

# Latin letters with accents, and the letters below them.
_ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)
             if len(unicodedata.normalize("NFD", chr(c))) > 1}


def plain_name(name: Column) -> Column:
    """Upper case without accents or surplus white space; null if nothing is left."""
    letters = F.translate(F.regexp_replace(name, r"\p{M}", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.nullif(F.trim(F.regexp_replace(F.upper(letters), r"[\s\p{Z}]+", " ")), F.lit(""))


def _halves(name: Column) -> Column:
    """The ways to cut a name into a half that stays as it is and the ``rest``, in which an edit is looked for.

    A name is also cut as if it were one character shorter, to meet names that lack one.
    """
    size = F.length(name)

    def cut(length: Column) -> list[Column]:
        first, last = F.floor(length / 2).cast("int"), F.ceil(length / 2).cast("int")
        return [F.struct(F.lit(True).alias("starts"), F.substring(name, F.lit(1), first).alias("half"), F.substring(name, first + 1, size).alias("rest")),
                F.struct(F.lit(False).alias("starts"), F.substring(name, size - last + 1, last).alias("half"), F.substring(name, F.lit(1), size - last).alias("rest"))]

    return F.array_distinct(F.array(*cut(size), *cut(size - 1)))


def similar_names(names: DataFrame, tasks: int = 1) -> DataFrame:
    """Links ``(src, dst)`` that connect the ``names(id_tse_loca, name, gender)`` that mean the same person.

    Names are linked by their ``name_node``. The work is spread over ``tasks`` tasks.
    """
    block = ["id_tse_loca", "starts", "half"]
    halves = names.select("id_tse_loca", "gender", F.inline(_halves(F.col("name")))).repartition(tasks, *block) \
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy(*block))).filter("size > 1")
    # Place 0 is the whole rest; the others tell which character is missing.
    forms = F.transform(F.sequence(F.lit(0), F.length("rest")), lambda i: F.struct(i.alias("place"), F.when(i == 0, F.col("rest")).otherwise(
        F.concat(F.substring(F.col("rest"), F.lit(1), i - 1), F.substring(F.col("rest"), i + 1, F.length("rest")))).alias("form")))
    name = F.when(F.col("starts"), F.concat("half", "rest")).otherwise(F.concat("rest", "half"))
    filed = halves.withColumn("node", name_node(F.col("id_tse_loca"), name, F.col("gender"))) \
        .select(*block, "node", "gender", F.inline(forms))
    woman, man, unknown = F.col("gender") == WOMAN, F.col("gender") == MAN, F.col("gender").isNull()
    # Names that lack the same character differ in it alone. A name that lacks one may equal a whole one.
    same_place, same_form = Window.partitionBy(*block, "form", "place"), Window.partitionBy(*block, "form")
    kinds = {"woman": woman, "man": man, "unknown": unknown}
    alike = filed.withColumns({f"{k}_alike": F.min(F.when(is_kind, F.col("node"))).over(same_place) for k, is_kind in kinds.items()}) \
        .withColumns({f"{k}_whole": F.min(F.when(is_kind & (F.col("place") == 0), F.col("node"))).over(same_form) for k, is_kind in kinds.items()})
    others = F.array("unknown_alike", "unknown_whole", *[F.when(is_kind, F.col(f"{k}_alike")) for k, is_kind in kinds.items() if k != "unknown"],
                     *[F.when(is_kind | unknown, F.col(f"{k}_whole")) for k, is_kind in kinds.items() if k != "unknown"])
    return alike.select("node", F.explode(F.array_distinct(others)).alias("other")).filter("node != other") \
        .select(F.least("node", "other").alias("src"), F.greatest("node", "other").alias("dst")).distinct()


def name_node(place: Column, name: Column, gender: Column) -> Column:
    """What stands for everyone of this name and gender in a locality."""
    return F.concat_ws("\n", place, name, gender)


def candidate_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidacy with its person, the person's elections, and whether they had been mayor before.

    ``person`` is the smallest year and candidacy id of the person, ``run`` tells
    which of the person's election years this is.
    """
    gender = F.when(F.col("DS_GENERO").isin(WOMAN, MAN), F.col("DS_GENERO"))
    won = (F.col("DS_CARGO") == MAYOR) & (F.col("DS_SIT_TOT_TURNO") == ELECTED)
    rows = read_table(spark, base_dir, REGISTRY).select(
        F.col("ANO_ELEICAO").alias("year"), F.col("SG_UE").alias("id_tse_loca"), "SQ_CANDIDATO",
        plain_name(F.col("NM_CANDIDATO")).alias("name"), gender.alias("gender"), F.coalesce(won, F.lit(False)).cast("int").alias("won"))
    # Copies and further rounds of a candidacy add nothing, so each way it is written counts once.
    written = checkpointed(rows.groupBy(*CANDIDACY, "name", "gender").agg(F.max("won").alias("won"))
                           .withColumn("node", F.when(F.col("name").isNotNull(), name_node(F.col("id_tse_loca"), F.col("name"), F.col("gender")))
                                       .otherwise(F.concat_ws("\n", *CANDIDACY, F.lit("")))), "names")
    names = written.filter("name is not null").select("id_tse_loca", "name", "gender").distinct()
    one = written.groupBy(*CANDIDACY).agg(F.min("node").alias("src"), F.max("won").alias("won"))
    same_candidacy = written.join(one.drop("won"), CANDIDACY).select("src", F.col("node").alias("dst")).filter("src != dst").distinct()
    groups = connected_components(similar_names(names, written.count() // TASK_NAMES + 1).unionByName(same_candidacy))
    candidacies = checkpointed(one.join(groups, one["src"] == groups["node"], "left")
                               .select(*CANDIDACY, "won", F.coalesce("component", "src").alias("who")), "candidacies")
    people = candidacies.groupBy("who").agg(F.min(F.concat_ws("_", "year", "SQ_CANDIDATO")).alias("person"), F.count_distinct("year").alias("n_elections"))
    order = Window.partitionBy("who").orderBy("year")
    years = candidacies.groupBy("who", "year").agg(F.max("won").alias("won")).select(
        "who", "year", F.row_number().over(order).cast("long").alias("run"),
        F.coalesce(F.max("won").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("was_mayor"))
    return candidacies.drop("won").join(people, "who").join(years, ["who", "year"]) \
        .select(*CANDIDACY, "person", "n_elections", "run", "was_mayor")
