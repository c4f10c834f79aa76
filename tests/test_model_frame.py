"""The model variables per candidate, also where a race's keys are missing."""

import pytest

from plans import large_tables, moves, node_names
from urna.plans.models import MODEL_REGISTRY_COLUMNS, model_frame_from
from urna.plans.panel import mixed_gender_races, period_lag_from

# Made-up candidacies: year, locality, ballot number, gender, outcome; one locality and one year are unknown.
CANDIDACIES = [("2000", "00101", "13", "FEMININO", "ELEITO"), ("2000", "00101", "45", "MASCULINO", "NÃO ELEITO"),
               ("2004", "00101", "13", "MASCULINO", "ELEITO"), ("2008", "00101", "15", "#NE", "ELEITO"),
               ("2000", None, "11", "FEMININO", "ELEITO"), ("2004", None, "12", "FEMININO", "NÃO ELEITO"),
               (None, "00101", "22", "MASCULINO", "ELEITO"), ("2004", "00202", "11", "FEMININO", "ELEITO")]


@pytest.fixture
def registry(spark):
    rows = [(f"{year}_{place}_{ballot}", year, "1", place, ballot, "DEFERIDO", gender, outcome, "f", i)
            for i, (year, place, ballot, gender, outcome) in enumerate(CANDIDACIES)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'src_row' else 'string'}" for c in MODEL_REGISTRY_COLUMNS))


def test_lag_needs_no_join(registry):
    lags = period_lag_from(registry)
    assert not [n for n in node_names(lags) if "Join" in n]
    assert {(r.year, r.id_tse_loca): (r.elected_female, r.lag_elected_female) for r in lags.collect()} == {
        ("2000", "00101"): (1, None), ("2004", "00101"): (0, 1), ("2008", "00101"): (0, 0), (None, "00101"): (0, None),
        ("2000", None): (1, None), ("2004", None): (0, None), ("2004", "00202"): (1, None)}


def test_candidates_join_their_race_once(spark, registry):
    races = spark.createDataFrame([("2000", "00101", 1), ("2004", "00101", 0), ("2000", None, 1)],
                                  "year string, id_tse_loca string, mixed_gender int")
    regions = spark.createDataFrame([(101, "3"), (None, "9")], "codigo_tse long, region string")
    with large_tables(spark):
        frame = model_frame_from(registry, races, period_lag_from(registry), regions)
        # To number candidacies, then candidates, and for the race's variables.
        assert moves(frame, "ballot_num") == 3
        assert {(r.year, r.id_tse_loca, r.ballot_num): tuple(r)[3:] for r in frame.collect()} == {
            ("2000", "00101", "13"): (1, 1, None, "3"), ("2000", "00101", "45"): (0, 1, None, "3"),
            ("2004", "00101", "13"): (0, 0, 1, "3"), ("2008", "00101", "15"): (None, None, 0, "3"),
            ("2000", None, "11"): (1, None, None, None), ("2004", None, "12"): (1, None, None, None),
            (None, "00101", "22"): (0, None, None, "3"), ("2004", "00202", "11"): (1, None, None, None)}


def test_mixed_races_count_ballot_numbers_once(spark, tmp_path):
    # Made-up candidacies: number 13 was given to a woman after a man, and one number is missing.
    rows = [("2000", "00101", n, "PREFEITO", g) for n, g in
            [("13", "MASCULINO"), ("13", "FEMININO"), ("13", "FEMININO"), ("45", "#NE"), (None, "MASCULINO")]]
    spark.createDataFrame(rows, "ANO_ELEICAO string, SG_UE string, NR_CANDIDATO string, DS_CARGO string, DS_GENERO string") \
        .write.parquet(str(tmp_path / "candidacies.parquet"))
    races = mixed_gender_races(spark, str(tmp_path))
    assert "Expand" not in node_names(races)
    assert [tuple(r) for r in races.collect()] == [("2000", "00101", 2, 1, 1, 1)]
