"""Geography: census codes, regions and municipal boundaries for the electoral codes.

The crosswalk and the boundary table hold one row per municipality. No join
here forces a broadcast: Spark broadcasts a side only when its size, from the
file statistics at planning or from the shuffled bytes at run time (adaptive
execution), is under ``spark.sql.autoBroadcastJoinThreshold``, and uses a
shuffle join beyond it. Boundaries are attached last because polygons are wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.text import first_char, numeric_code
from urna.functions.wkb import wkb_shape_facts
from urna.plans.ingest import load_votes
from urna.plans.panel import panel_literal
from urna.session import scratch_dir
from urna.sources.lake import MUNI_CODES, MUNI_SHAPES, read_table


def crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality code -> census code and region (first digit of the census code)."""
    codes = read_table(spark, base_dir, MUNI_CODES)
    return codes.select("codigo_tse", "codigo_ibge",
                        first_char(F.col("codigo_ibge")).alias("region"))


def locality_regions_from(votes: DataFrame, xwalk: DataFrame) -> DataFrame:
    codes = votes.select(numeric_code("id_tse_muni").alias("codigo_tse")).distinct()
    return codes.join(xwalk, "codigo_tse", "left") \
        .select("codigo_tse", "codigo_ibge", "region")


def locality_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census code and region for every municipality code seen in mayor vote rows."""
    return locality_regions_from(load_votes(spark, base_dir), crosswalk(spark, base_dir))


def boundaries_from(shapes: DataFrame) -> DataFrame:
    facts = wkb_shape_facts(F.col("geometry"))
    return shapes.select(
        numeric_code("CD_MUN").alias("codigo_ibge"),
        facts.alias("__facts"), "geometry", "crs",
    ).select("codigo_ibge", "__facts.geom_type", "__facts.n_polygons", "__facts.n_rings",
             "__facts.n_points", "geometry", "crs")


def boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal boundaries keyed by census code, with polygon, ring and point counts."""
    return boundaries_from(read_table(spark, base_dir, MUNI_SHAPES))


def write_boundaries(df: DataFrame, path: str) -> None:
    """Write the decoded boundary table."""
    df.write.mode("overwrite").parquet(path)


def boundary_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the boundaries, write them as a table and return the table as written.

    ``out_dir`` defaults to a fresh folder under the session's checkpoint directory.
    """
    path = out_dir or scratch_dir(spark, "boundaries")
    write_boundaries(boundaries(spark, base_dir), path)
    return spark.read.parquet(path)


def boundary_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boundary geometry for every municipality code of the mayor vote rows."""
    regions = locality_regions(spark, base_dir)
    bounds = boundaries(spark, base_dir).select("codigo_ibge", "geom_type", "geometry", "crs")
    return regions.join(bounds, "codigo_ibge", "left") \
        .select("codigo_tse", "codigo_ibge", "region", "geom_type", "geometry", "crs")


def crosswalk_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality codes in the vote rows lacking a census code or a boundary."""
    regions = locality_regions(spark, base_dir).filter(F.col("codigo_tse").isNotNull())
    shapes = read_table(spark, base_dir, MUNI_SHAPES) \
        .select(numeric_code("CD_MUN").alias("codigo_ibge")) \
        .filter(F.col("codigo_ibge").isNotNull()).distinct() \
        .withColumn("__has_shape", F.lit(True))
    joined = regions.join(shapes, "codigo_ibge", "left")
    out = joined.select(
        "codigo_tse",
        F.col("codigo_ibge").isNotNull().alias("has_crosswalk"),
        F.coalesce(F.col("__has_shape"), F.lit(False)).alias("has_boundary"))
    return out.filter(~F.col("has_crosswalk") | ~F.col("has_boundary"))


def attach_geography(panel: DataFrame, xwalk: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Add census code and region (by municipality code), then optionally boundaries."""
    keyed = panel.withColumn("codigo_tse", numeric_code("id_tse_muni"))
    out = keyed.join(xwalk, "codigo_tse", "left")
    if bounds is not None:
        out = out.join(bounds.drop("geom_type", "n_polygons", "n_rings",
                                                      "n_points"),
                       "codigo_ibge", "left")
    return out


def panel_with_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The literal panel with census code, region and municipal boundary geometry."""
    return attach_geography(panel_literal(spark, base_dir), crosswalk(spark, base_dir),
                            boundaries(spark, base_dir))
