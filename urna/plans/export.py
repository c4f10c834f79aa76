"""Export: the panel and the model comparison table as files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urna.plans.geo import attach_geography, crosswalk
from urna.plans.models import model_frame, model_suite_from
from urna.plans.panel import panel
from urna.session import scratch_dir


def export_panel(spark: SparkSession, base_dir: str, out_dir: str,
                 mode: str = "literal") -> dict[str, str]:
    """Write the panel (with census code and region) partitioned by year, and the model table.

    The panel goes to ``<out_dir>/panel`` as Parquet partitioned by year; the
    comparison table goes to ``<out_dir>/model_comparison`` as Parquet and as a
    single CSV file with a header, the form a word processor or spreadsheet
    reads. Returns the written paths. An export never replaces an earlier one:
    it fails if a path exists.
    """
    out = out_dir.rstrip("/")
    enriched = attach_geography(panel(spark, base_dir, mode), crosswalk(spark, base_dir))
    paths = {"panel": f"{out}/panel", "model_comparison": f"{out}/model_comparison",
             "model_comparison_csv": f"{out}/model_comparison_csv"}
    # Sorting within tasks keeps one open file per task and year without
    # sending each year to a single writer.
    enriched.sortWithinPartitions("year").write.partitionBy("year").parquet(paths["panel"])
    table = model_suite_from(spark, model_frame(spark, base_dir))
    table.write.parquet(paths["model_comparison"])
    # The comparison table has a few dozen rows, so one CSV file is fine.
    table.coalesce(1).write.option("header", True).csv(paths["model_comparison_csv"])
    return paths


def panel_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export to a fresh folder under the checkpoint directory and return the panel as written."""
    paths = export_panel(spark, base_dir, scratch_dir(spark, "export"))
    return spark.read.parquet(paths["panel"])
