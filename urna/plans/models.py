"""Models: does a woman's win in the previous election relate to women running now?

``model_frame`` holds one row per mayoral candidate and year with the model
variables. Nine specifications are fitted on it (linear probability and logit,
with year, region and party fixed effects), and ``model_suite`` lays the four
reported ones side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.indicators import female_known
from urna.functions.text import numeric_code
from urna.operators.keys import join_on_keys
from urna.operators.regression import (COEFFICIENT_SCHEMA, FIT_STAT_SCHEMA, INTERCEPT,
                                       FitResult, ModelSpec, coefficient_rows, fit,
                                       fit_many, fit_stat_row)
from urna.operators.within import fit_within
from urna.plans.geo import locality_regions
from urna.plans.ingest import load_registry
from urna.plans.panel import mixed_gender_races, panel_literal, period_lag_from, registry_one_per_key
from urna.session import checkpointed, scratch_dir

LAG = "lag_elected_female"
MIXED_ONLY = {"mixed_gender": 1}

# The nine specifications, named by what they estimate.
SPECS = {
    "ols_female_lag_mixed": ModelSpec("ols_female_lag_mixed", "gaussian", "female", [LAG],
                                      [], MIXED_ONLY),
    "ols_female_lag_year_mixed": ModelSpec("ols_female_lag_year_mixed", "gaussian", "female",
                                           [LAG], ["year"], MIXED_ONLY),
    "ols_female_lag_all": ModelSpec("ols_female_lag_all", "gaussian", "female", [LAG]),
    "ols_female_lag_year_all": ModelSpec("ols_female_lag_year_all", "gaussian", "female",
                                         [LAG], ["year"]),
    "ols_female_region": ModelSpec("ols_female_region", "gaussian", "female", [], ["region"]),
    "logit_mixed_lag": ModelSpec("logit_mixed_lag", "binomial", "mixed_gender", [LAG]),
    "logit_mixed_lag_year_region": ModelSpec("logit_mixed_lag_year_region", "binomial",
                                             "mixed_gender", [LAG], ["year", "region"]),
    "logit_mixed_full_effects": ModelSpec("logit_mixed_full_effects", "binomial", "mixed_gender",
                                          [LAG], ["year", "region", "ballot_num"]),
    "ols_mixed_full_effects": ModelSpec("ols_mixed_full_effects", "gaussian", "mixed_gender",
                                        [LAG], ["year", "region", "ballot_num"]),
}

# The comparison table: four models, which fixed effects each one has.
REPORTED = ["logit_mixed_lag", "logit_mixed_lag_year_region", "logit_mixed_full_effects",
            "ols_mixed_full_effects"]
EFFECT_ROWS = {
    "Year FE": ["No", "Yes", "Yes", "Yes"],
    "Region FE": ["No", "Yes", "Yes", "Yes"],
    "Party FE": ["No", "No", "Yes", "Yes"],
}
HIDDEN_FACTORS = ("year", "region", "ballot_num")
# Registry columns the model frame uses.
MODEL_REGISTRY_COLUMNS = ["id_cand", "year", "round", "id_tse_loca", "ballot_num", "cand_status2",
                          "gender", "cand_status4", "src_file", "src_row"]


def candidate_genders(registry: DataFrame) -> DataFrame:
    """``year, id_tse_loca, ballot_num, female``: one row per candidate of a locality's race, as in its last round."""
    one = registry_one_per_key(registry)
    # After one row per candidate key, a (year, locality, ballot) group holds at
    # most one row per round and election code, so a plain window is bounded.
    w = Window.partitionBy("year", "id_tse_loca", "ballot_num") \
        .orderBy(F.col("round").desc_nulls_last(), "src_file", "src_row")
    last = one.withColumn("__pos", F.row_number().over(w)).filter(F.col("__pos") == 1)
    return last.select("year", "id_tse_loca", "ballot_num", female_known("gender").alias("female"))


def model_frame_from(registry: DataFrame, races: DataFrame, lags: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """The model variables per candidate; ``lags`` has a row for every year and locality of ``registry``."""
    reg = regions.filter(F.col("codigo_tse").isNotNull()) \
        .select(F.col("codigo_tse").alias("__code"), "region")
    # What holds for a whole race is joined once per race, before the candidates.
    race = lags.select("year", "id_tse_loca", LAG) \
        .join(races.select("year", "id_tse_loca", "mixed_gender"), ["year", "id_tse_loca"], "left") \
        .withColumn("__code", numeric_code("id_tse_loca")).join(reg, "__code", "left").drop("__code")
    frame = join_on_keys(candidate_genders(registry), race, ["year", "id_tse_loca"], "left")
    return frame.select("year", "id_tse_loca", "ballot_num", F.col("female").cast("int"),
                        F.col("mixed_gender").cast("int"), F.col(LAG).cast("int"), "region")


def model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per mayoral candidate and year: female, mixed race, lagged woman win, region."""
    # Only the columns the frame and the lag read are written.
    registry = checkpointed(load_registry(spark, base_dir).select(*MODEL_REGISTRY_COLUMNS))
    return model_frame_from(registry, mixed_gender_races(spark, base_dir),
                            period_lag_from(registry), locality_regions(spark, base_dir))


def persisted_model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model frame written once to the checkpoint directory, for repeated use."""
    return checkpointed(model_frame(spark, base_dir))


def fit_named(frame: DataFrame, name: str) -> FitResult:
    return fit(frame, SPECS[name])


def coefficients(spark: SparkSession, result: FitResult) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(result), COEFFICIENT_SCHEMA)


def _model_query(name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return coefficients(spark, fit_named(model_frame(spark, base_dir), name))
    run.__name__ = name
    run.__doc__ = f"Coefficient table of the {name.replace('_', ' ')} model."
    return run


ols_female_lag_mixed = _model_query("ols_female_lag_mixed")
ols_female_lag_year_mixed = _model_query("ols_female_lag_year_mixed")
ols_female_lag_all = _model_query("ols_female_lag_all")
ols_female_lag_year_all = _model_query("ols_female_lag_year_all")
ols_female_region = _model_query("ols_female_region")
logit_mixed_lag = _model_query("logit_mixed_lag")
logit_mixed_lag_year_region = _model_query("logit_mixed_lag_year_region")
logit_mixed_full_effects = _model_query("logit_mixed_full_effects")
ols_mixed_full_effects = _model_query("ols_mixed_full_effects")


def fit_all(frame: DataFrame, names=None) -> dict[str, FitResult]:
    """Fit the named specifications from one pass over the frame (its covariate cells)."""
    names = list(names or SPECS)
    return dict(zip(names, fit_many(frame, [SPECS[n] for n in names])))


def model_fit_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit statistics of all nine specifications, each on its own sample."""
    results = fit_all(model_frame(spark, base_dir))
    return spark.createDataFrame([fit_stat_row(r) for r in results.values()], FIT_STAT_SCHEMA)


def stars(p: float | None) -> str:
    if p is None:
        return ""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""


def _fmt(v: float | None, digits: int = 3) -> str | None:
    return None if v is None else f"{v:.{digits}f}"


def comparison_rows(results: list[FitResult]) -> list[tuple]:
    """Long rows (position, row label, model, text) of the side-by-side table."""
    rows = []
    shown = [INTERCEPT, LAG]
    for i, term in enumerate(shown):
        for r in results:
            if term not in r.terms:
                continue
            k = r.terms.index(term)
            est = r.estimate[k]
            rows.append((2 * i, term, r.name,
                         None if est is None else _fmt(est) + stars(r.p_value[k])))
            se = r.std_error[k]
            rows.append((2 * i + 1, f"{term} (s.e.)", r.name,
                         None if se is None else f"({_fmt(se)})"))
    base = 2 * len(shown)
    for j, (label, flags) in enumerate(EFFECT_ROWS.items()):
        for r, flag in zip(results, flags):
            rows.append((base + j, label, r.name, flag))
    base += len(EFFECT_ROWS)
    stat_rows = [("Observations", lambda r: str(r.n)),
                 ("R2", lambda r: _fmt(r.stats["r_squared"])),
                 ("Adjusted R2", lambda r: _fmt(r.stats["adj_r_squared"])),
                 ("Residual SE", lambda r: _fmt(r.stats["residual_se"])),
                 ("F statistic", lambda r: _fmt(r.stats["f_statistic"])),
                 ("Log likelihood", lambda r: _fmt(r.stats["log_likelihood"])),
                 ("Akaike Inf. Crit.", lambda r: _fmt(r.stats["aic"]))]
    for j, (label, get) in enumerate(stat_rows):
        for r in results:
            rows.append((base + j, label, r.name, get(r)))
    return rows


def model_suite_from(spark: SparkSession, frame: DataFrame) -> DataFrame:
    results = list(fit_all(frame, REPORTED).values())
    # The table has a few dozen cells: lay it out directly, one row per label.
    labels: dict[tuple[int, str], dict[str, str | None]] = {}
    for position, label, model, value in comparison_rows(results):
        labels.setdefault((position, label), {})[model] = value
    rows = [(label, *[cells.get(name) for name in REPORTED])
            for (position, label), cells in sorted(labels.items())]
    schema = "row string, " + ", ".join(f"`({i + 1}) {name}` string"
                                        for i, name in enumerate(REPORTED))
    return spark.createDataFrame(rows, schema)


def model_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four reported models side by side: lag coefficient, effect rows, stars and fit."""
    return model_suite_from(spark, model_frame(spark, base_dir))


def _rounded(value: float | None) -> str:
    """Three decimals; empty for null, and no minus sign on what rounds to zero."""
    text = _fmt(value) or ""
    return text.lstrip("-") if text == "-0.000" else text


def published_rows(results: list[FitResult]) -> list[tuple]:
    """``position, label`` and a cell per model: coefficients with stars, effects, size, and the linear model's fit."""
    def cells(term: str) -> list[list[str]]:
        at = [r.terms.index(term) if term in r.terms else None for r in results]
        return [["" if k is None or r.estimate[k] is None else _rounded(r.estimate[k]) + stars(r.p_value[k])
                 for r, k in zip(results, at)],
                ["" if k is None or r.std_error[k] is None else f"({_rounded(r.std_error[k])})"
                 for r, k in zip(results, at)]]

    def linear_only(statistic: str) -> list[str]:
        return [_rounded(r.stats[statistic]) if r.family == "gaussian" else "" for r in results]

    lag, constant = cells(LAG), cells(INTERCEPT)
    lines = [(LAG, lag[0]), ("", lag[1]), ("Constant", constant[0]), ("", constant[1]), *EFFECT_ROWS.items(),
             ("Observations", [f"{r.n:,}" for r in results]), ("Adjusted R2", linear_only("adj_r_squared")),
             ("Residual Std. Error", linear_only("residual_se")), ("F Statistic", linear_only("f_statistic"))]
    return [(position, label, *line) for position, (label, line) in enumerate(lines, 1)]


def model_suite_layout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four reported models as the published comparison table, written to one CSV file with a header.

    ``out_dir`` must not exist yet; by default the file lasts as long as the process.
    """
    results = list(fit_all(model_frame(spark, base_dir), REPORTED).values())
    schema = "position int, label string, " + ", ".join(f"model_{i} string" for i in range(1, len(REPORTED) + 1))
    table = spark.createDataFrame(published_rows(results), schema)
    # The table has eleven lines, so one file is enough.
    table.coalesce(1).write.option("header", True).csv(out_dir or scratch_dir(spark, "model-table"))
    return table


def model_suite_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four reported models fitted on the literal panel: one row per model (1 to 4) and coefficient."""
    regions = locality_regions(spark, base_dir).filter(F.col("codigo_tse").isNotNull()).select("codigo_tse", "region")
    frame = panel_literal(spark, base_dir).withColumn("codigo_tse", numeric_code("id_tse_muni")) \
        .join(regions, "codigo_tse", "left") \
        .select("year", "ballot_num", "region", F.col("mixed_gender").cast("int"), F.col(LAG).cast("int"))
    rows = [(str(number), *row) for number, result in enumerate(fit_all(frame, REPORTED).values(), 1)
            for row in coefficient_rows(result)]
    return spark.createDataFrame(rows, "model string, " + COEFFICIENT_SCHEMA)


def locality_effects_from(frame: DataFrame) -> DataFrame:
    """Coefficients of the mixed-race model that compares each locality with itself; no rows without data."""
    found = fit_within(frame, "id_tse_loca", "mixed_gender", [LAG], ["year", "ballot_num"])
    rows = [(term, *row, found.n, found.n_groups) for term, row in zip(found.terms, found.rows)] if found else []
    return frame.sparkSession.createDataFrame(rows, COEFFICIENT_SCHEMA + ", n_localities bigint")


def locality_effects_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does a woman's win make the same locality's next race mixed? With year and party effects, errors clustered by locality."""
    return locality_effects_from(model_frame(spark, base_dir))


def factor_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted levels of year, ballot number and region over the model rows; first is the baseline."""
    frame = model_frame(spark, base_dir).dropna(subset=["female", LAG, "region"])
    parts = [frame.select(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
             .filter(F.col("level").isNotNull()).distinct()
             for f in ("year", "ballot_num", "region")]
    levels = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # One row per level: windows per factor hold at most the number of levels.
    w = Window.partitionBy("factor").orderBy("level")
    return levels.withColumn("position", F.row_number().over(w)) \
        .withColumn("baseline", F.col("position") == 1)


def lag_mixed_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates by lagged woman-won indicator and mixed-race flag."""
    frame = model_frame(spark, base_dir).dropna(subset=[LAG, "mixed_gender"])
    return frame.groupBy(LAG, "mixed_gender").agg(F.count(F.lit(1)).alias("n"))


def women_candidacy_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of female mayoral candidates per year and region."""
    frame = model_frame(spark, base_dir)
    out = frame.groupBy("year", "region").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count("female").alias("n_known"),
        F.sum("female").alias("__female"))
    return out.select("year", "region", "n_candidates", "n_known",
                      F.when(F.col("n_known") > 0, F.col("__female") / F.col("n_known"))
                      .alias("female_share"))
