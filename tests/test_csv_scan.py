"""Raw ';'-separated Latin-1 files come back as landed rows with their line numbers."""

import os

import pytest
from pyspark.sql import functions as F

from urna.plans.ingest import (
    DEFAULT_TURNOUT_LAYOUT,
    DEFAULT_VOTE_LAYOUT,
    TURNOUT_COLUMNS,
    TURNOUT_LAYOUTS,
    VOTE_COLUMNS,
    VOTE_LAYOUTS,
    check_layouts,
    harmonise_votes,
)
from urna.sources.csv_scan import read_family_csv
from urna.sources.lake import TURNOUT, VOTES, read_table


def _write(path, header, rows):
    with open(path, "w", encoding="latin-1", newline="") as fh:
        fh.write(";".join(header) + "\n")
        for r in rows:
            fh.write(";".join(r) + "\n")


def test_vintages_with_different_layouts(spark, tmp_path):
    # Made-up vote files: 2000 and 2004 layouts with a shuffled header, accents,
    # a quoted ';', a doubled quote, an empty field and a null token.
    base = ["ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "CD_MUNICIPIO", "NR_ZONA",
            "DS_CARGO", "NR_CANDIDATO", "DS_SIT_TOT_TURNO"]
    h2000 = base + ["DS_SITUACAO_CANDIDATURA", "DS_DETALHE_SITUACAO_CAND",
                    "QT_VOTOS_NOMINAIS_VALIDOS", "QT_VOTOS_NOMINAIS", "NM_CANDIDATO"]
    _write(tmp_path / "votacao_candidato_munzona_2000_AC.csv", h2000, [
        ["2000", "1", "14", "00101", "101", "1", "Prefeito", "13", "ELEITO", "DEFERIDO",
         "APTO", "60", "61", '"JOÃO ""ZÉ"" SILVA"'],
        ["2000", "1", "14", "00101", "101", "1", "Vereador", "13123", "ELEITO", "DEFERIDO",
         "APTO", "5", "5", '"A;B"'],
        ["2000", "1", "14", "00101", "101", "2", "Prefeito", "45", "NÃO ELEITO", "#NULO",
         "APTO", "#NULO", "3", ""],
    ])
    h2004 = list(reversed(base)) + ["DS_SITUACAO_CANDIDATURA", "DS_DETALHE_SITUACAO_CAND",
                                    "QT_VOTOS_NOMINAIS_VALIDOS", "QT_VOTOS_NOMINAIS"]
    row2004 = list(reversed(["2004", "1", "15", "00101", "101", "1", "Prefeito", "13",
                             "ELEITO"])) + ["APTO", "DEFERIDO", "", "70"]
    _write(tmp_path / "votacao_candidato_munzona_2004_AC.csv", h2004, [row2004])
    _write(tmp_path / "notes.csv", ["a"], [["b"]])

    raw = read_family_csv(spark, str(tmp_path), "votes")
    got = {(r.src_file, r.src_row): r for r in raw.collect()}
    assert sorted(got) == [("votacao_candidato_munzona_2000_AC.csv", 2),
                           ("votacao_candidato_munzona_2000_AC.csv", 3),
                           ("votacao_candidato_munzona_2000_AC.csv", 4),
                           ("votacao_candidato_munzona_2004_AC.csv", 2)]
    first = got[("votacao_candidato_munzona_2000_AC.csv", 2)]
    assert first.NM_CANDIDATO == 'JOÃO "ZÉ" SILVA'
    assert got[("votacao_candidato_munzona_2000_AC.csv", 3)].NM_CANDIDATO == "A;B"
    # An unquoted empty field reads as null.
    assert got[("votacao_candidato_munzona_2000_AC.csv", 4)].NM_CANDIDATO is None
    assert got[("votacao_candidato_munzona_2004_AC.csv", 2)].SG_UE == "00101"

    votes = {r.id_total: r for r in harmonise_votes(raw).collect()}
    assert votes["2000_1_14_00101_1_13"].votes_won_z == 60
    assert votes["2000_1_14_00101_2_45"].votes_won_z is None
    assert votes["2000_1_14_00101_2_45"].cand_status1 is None
    assert votes["2004_1_15_00101_1_13"].votes_won_z == 70
    assert votes["2004_1_15_00101_1_13"].cand_status1 == "DEFERIDO"
    assert len(votes) == 3


def test_each_year_needs_its_own_columns_only(spark, tmp_path):
    # Made-up vote files: the 2000 one lacks the column that holds its votes; 2004 has no column of other years.
    common = ["ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "CD_MUNICIPIO", "NR_ZONA", "DS_CARGO",
              "NR_CANDIDATO", "DS_SIT_TOT_TURNO"]
    values = ["1", "15", "00101", "101", "1", "Prefeito", "13", "ELEITO"]
    later = tmp_path / "later"
    later.mkdir()
    for folder in (tmp_path, later):
        _write(folder / "votacao_candidato_munzona_2004_AC.csv",
               common + ["DS_DETALHE_SITUACAO_CAND", "QT_VOTOS_NOMINAIS"], [["2004", *values, "DEFERIDO", "70"]])
    _write(tmp_path / "votacao_candidato_munzona_2000_AC.csv",
           common + ["DS_SITUACAO_CANDIDATURA", "QT_VOTOS_NOMINAIS"], [["2000", *values, "DEFERIDO", "60"]])
    alone = read_family_csv(spark, str(later), "votes")
    check_layouts(alone, VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, VOTE_COLUMNS, "votes")
    assert [r.votes_won_z for r in harmonise_votes(alone).collect()] == [70]
    with pytest.raises(ValueError, match="2000.*QT_VOTOS_NOMINAIS_VALIDOS"):
        check_layouts(read_family_csv(spark, str(tmp_path), "votes"), VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, VOTE_COLUMNS, "votes")


def test_columns_of_every_year_are_needed_in_every_year(spark, sf001):
    for table, year, column, *layouts in (
            (VOTES, "2008", "DS_SIT_TOT_TURNO", VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, VOTE_COLUMNS),
            (TURNOUT, "2016", "QT_APTOS", TURNOUT_LAYOUTS, DEFAULT_TURNOUT_LAYOUT, TURNOUT_COLUMNS)):
        rows = read_table(spark, sf001, table)
        check_layouts(rows, *layouts, table)
        lacking = rows.withColumn(column, F.when(F.col("ANO_ELEICAO") != year, F.col(column)))
        with pytest.raises(ValueError, match=f"'{year}', '{column}'"):
            check_layouts(lacking, *layouts, table)
