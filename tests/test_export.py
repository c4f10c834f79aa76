"""The exported files hold the panel and the comparison table, and an export never replaces another."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import diff
from urna.plans import export, geo, panel


def test_exported_files_hold_the_panel_and_the_model_table(spark, sf001, tmp_path):
    paths = export.export_panel(spark, sf001, str(tmp_path / "out"))
    expected = geo.attach_geography(panel.panel_literal(spark, sf001), geo.crosswalk(spark, sf001))
    stored = spark.read.parquet(paths["panel"]).withColumn("year", F.col("year").cast("string"))
    assert set(stored.columns) == set(expected.columns)
    assert diff(stored.select(expected.columns), expected.toPandas()) is None
    table = spark.read.parquet(paths["model_comparison"])
    text = spark.read.option("header", True).csv(paths["model_comparison_csv"])
    assert text.columns == table.columns
    assert sorted(map(str, text.collect())) == sorted(map(str, table.collect()))
    with pytest.raises(AnalysisException):
        export.export_panel(spark, sf001, str(tmp_path / "out"))
