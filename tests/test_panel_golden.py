"""A hand-checked election set: both panel readings give the expected candidate rows."""

import pytest

from plans import large_tables, moves
from urna.plans.ingest import harmonise_turnout, harmonise_votes, registry_from, registry_mayor_rows
from urna.plans.panel import panel_corrected_from, panel_literal_from

# Made-up election rows: five localities exercising inflated totals, an
# all-women runoff, a replaced candidate, a null count and a zero denominator.
VOTES = """1;2004;1;104;00101;1;13;60
2;2004;1;104;00101;1;45;30
3;2004;1;104;00101;2;13;30
4;2004;1;104;00101;2;45;30
5;2008;1;108;00101;1;15;40
6;2008;1;108;00101;1;45;60
7;2008;1;108;00202;1;11;45
8;2008;1;108;00202;1;12;35
9;2008;1;108;00202;1;13;20
10;2008;2;108;00202;1;11;55
11;2008;2;108;00202;1;12;45
12;2008;1;108;00303;1;22;70
13;2008;1;108;00303;1;99;10
14;2008;1;108;00404;1;40;#NULO
15;2008;1;108;00404;2;40;25
16;2008;1;108;00505;1;50;0"""

TURNOUT = """2004;1;104;00101;1;120;100;20;90;4;6
2004;1;104;00101;2;80;70;10;60;5;5
2008;1;108;00101;1;130;110;20;100;5;5
2008;1;108;00202;1;150;110;40;100;4;6
2008;2;108;00202;1;150;105;45;100;2;3
2008;1;108;00303;1;100;90;10;80;5;5
2008;1;108;00404;2;40;30;10;25;2;3
2008;1;108;00505;1;10;0;10;0;0;0"""

REGISTRY = """1;2004;1;104;00101;13;DEFERIDO;FEMININO;ELEITO;N
2;2004;1;104;00101;45;DEFERIDO;MASCULINO;NÃO ELEITO;S
3;2008;1;108;00101;15;DEFERIDO;MASCULINO;NÃO ELEITO;N
4;2008;1;108;00101;45;DEFERIDO;MASCULINO;ELEITO;N
5;2008;1;108;00202;11;DEFERIDO;FEMININO;2º TURNO;N
6;2008;1;108;00202;12;DEFERIDO;FEMININO;2º TURNO;N
7;2008;1;108;00202;13;DEFERIDO;FEMININO;NÃO ELEITO;N
8;2008;2;108;00202;11;DEFERIDO;FEMININO;ELEITO;N
9;2008;2;108;00202;12;DEFERIDO;FEMININO;NÃO ELEITO;N
10;2008;1;108;00303;22;RENÚNCIA;MASCULINO;NÃO ELEITO;N
11;2008;1;108;00303;22;DEFERIDO;FEMININO;ELEITO;N
12;2008;1;108;00303;99;INDEFERIDO;MASCULINO;#NULO#;N
13;2008;1;108;00404;40;DEFERIDO;#NE;ELEITO;#NE
14;2008;1;108;00505;50;DEFERIDO;MASCULINO;NÃO ELEITO;N"""

# (year, locality, ballot): female, mixed_gender, elected_female, lag, votes_won_m, valid_votes_m
LITERAL = {
    ("2004", "00101", "13"): (1, 1, 1, None, 90, 300),
    ("2004", "00101", "45"): (0, 1, 0, 1, 60, 300),
    ("2008", "00101", "15"): (0, 0, 0, None, 40, 200),
    ("2008", "00101", "45"): (0, 0, 0, 0, 60, 200),
    ("2008", "00202", "11"): (1, 1, 1, 0, 100, 500),
    ("2008", "00202", "12"): (1, 1, 0, 1, 80, 500),
    ("2008", "00202", "13"): (1, 1, 0, 0, 20, 500),
    ("2008", "00303", "22"): (0, 1, 0, 0, 140, 240),
    ("2008", "00404", "40"): (0, 0, 0, 0, None, None),
    ("2008", "00505", "50"): (0, 0, 0, 0, 0, 0),
}
CORRECTED = {
    ("2004", "00101", "13"): (1, 1, 1, None, 90, 150),
    ("2004", "00101", "45"): (0, 1, 0, None, 60, 150),
    ("2008", "00101", "15"): (0, 0, 0, 1, 40, 100),
    ("2008", "00101", "45"): (0, 0, 0, 1, 60, 100),
    ("2008", "00202", "11"): (1, 0, 1, None, 55, 100),
    ("2008", "00202", "12"): (1, 0, 0, None, 45, 100),
    ("2008", "00202", "13"): (1, 0, 0, None, 20, 100),
    ("2008", "00303", "22"): (1, 1, 1, None, 70, 80),
    ("2008", "00404", "40"): (None, 0, 0, None, None, 25),
    ("2008", "00505", "50"): (0, 0, 0, None, 0, 0),
}


def _tables(spark):
    votes = []
    for line in VOTES.splitlines():
        o, yr, rnd, elec, loc, zn, ballot, v = line.split(";")
        votes.append((yr, rnd, elec, loc, loc, zn, "Prefeito", ballot, "DEFERIDO", None,
                      "NÃO ELEITO", v, None, f"votacao_candidato_munzona_{yr}_XX.csv", int(o)))
    vdf = spark.createDataFrame(votes, "ANO_ELEICAO string, NR_TURNO string, CD_ELEICAO string, "
                                "SG_UE string, CD_MUNICIPIO string, NR_ZONA string, DS_CARGO string, "
                                "NR_CANDIDATO string, DS_DETALHE_SITUACAO_CAND string, "
                                "DS_SITUACAO_CANDIDATURA string, DS_SIT_TOT_TURNO string, "
                                "QT_VOTOS_NOMINAIS string, QT_VOTOS_NOMINAIS_VALIDOS string, "
                                "src_file string, src_row long")
    turnout = []
    for i, line in enumerate(TURNOUT.splitlines()):
        yr, rnd, elec, loc, zn, el, tu, ab, nom, bl, sp = line.split(";")
        turnout.append((yr, rnd, elec, loc, loc, zn, "Prefeito", el, tu, ab, nom, None, bl, sp,
                        f"detalhe_votacao_munzona_{yr}_XX.csv", i + 2))
    tdf = spark.createDataFrame(turnout, "ANO_ELEICAO string, NR_TURNO string, CD_ELEICAO string, "
                                "SG_UE string, CD_MUNICIPIO string, NR_ZONA string, DS_CARGO string, "
                                "QT_APTOS string, QT_COMPARECIMENTO string, QT_ABSTENCOES string, "
                                "QT_VOTOS_NOMINAIS string, QT_VOTOS_NOMINAIS_VALIDOS string, "
                                "QT_VOTOS_BRANCOS string, QT_VOTOS_NULOS string, src_file string, "
                                "src_row long")
    registry = []
    for line in REGISTRY.splitlines():
        o, yr, rnd, elec, loc, ballot, status, gender, outcome, reelect = line.split(";")
        registry.append((yr, rnd, elec, loc, ballot, "PREFEITO", status, gender, "X", "Y", "Z",
                         outcome, reelect, f"consulta_cand_{yr}_XX.csv", int(o)))
    rdf = spark.createDataFrame(registry, "ANO_ELEICAO string, NR_TURNO string, CD_ELEICAO string, "
                                "SG_UE string, NR_CANDIDATO string, DS_CARGO string, "
                                "DS_DETALHE_SITUACAO_CAND string, DS_GENERO string, "
                                "DS_GRAU_INSTRUCAO string, DS_ESTADO_CIVIL string, DS_OCUPACAO string, "
                                "DS_SIT_TOT_TURNO string, ST_REELEICAO string, src_file string, "
                                "src_row long")
    return vdf, tdf, rdf


def _check(panel, expected):
    got = {(r.year, r.id_tse_loca, r.ballot_num):
           (r.female, r.mixed_gender, r.elected_female, r.lag_elected_female, r.votes_won_m,
            r.valid_votes_m) for r in panel.collect()}
    assert got == expected


def test_literal_panel(spark):
    vdf, tdf, rdf = _tables(spark)
    panel = panel_literal_from(harmonise_votes(vdf), registry_from(rdf), harmonise_turnout(tdf))
    _check(panel, LITERAL)
    shares = {(r.id_tse_loca, r.ballot_num): r.p_cand_votes_m for r in panel.collect()}
    assert shares[("00404", "40")] is None and shares[("00505", "50")] is None
    assert shares[("00101", "13")] == pytest.approx(0.3)


def test_corrected_panel(spark):
    vdf, tdf, rdf = _tables(spark)
    panel = panel_corrected_from(harmonise_votes(vdf), registry_mayor_rows(rdf),
                                 harmonise_turnout(tdf))
    _check(panel, CORRECTED)


def test_missing_locality_keeps_its_totals(spark, monkeypatch):
    # Made-up rows: one more race whose locality each family publishes as its
    # null token; its totals and flags must survive the grouped joins.
    module = __import__(__name__)
    monkeypatch.setattr(module, "VOTES", VOTES + "\n17;2012;1;112;#NULO;1;60;80")
    monkeypatch.setattr(module, "TURNOUT", TURNOUT + "\n2012;1;112;NA;1;100;90;10;80;5;5")
    monkeypatch.setattr(module, "REGISTRY",
                        REGISTRY + "\n15;2012;1;112;#NE;60;DEFERIDO;FEMININO;ELEITO;N")
    vdf, tdf, rdf = _tables(spark)
    panel = panel_literal_from(harmonise_votes(vdf), registry_from(rdf), harmonise_turnout(tdf))
    _check(panel, {**LITERAL, ("2012", None, "60"): (1, 0, 1, None, 80, 80)})


def test_first_copy_keeps_the_lag_of_the_row_before(spark, monkeypatch):
    # Made-up rows: vote line 18 landed twice right after a woman's win. In row
    # order the first copy lags the win (1) and the second copy lags the first
    # (0); the panel keeps the first copy. Both copies inflate the totals.
    module = __import__(__name__)
    monkeypatch.setattr(module, "VOTES", VOTES + "\n17;2012;1;112;00606;1;70;50"
                        "\n18;2012;1;112;00606;1;71;40\n18;2012;1;112;00606;1;71;40")
    monkeypatch.setattr(module, "TURNOUT", TURNOUT + "\n2012;1;112;00606;1;100;90;10;80;5;5")
    monkeypatch.setattr(module, "REGISTRY", REGISTRY
                        + "\n16;2012;1;112;00606;70;DEFERIDO;FEMININO;ELEITO;N"
                        + "\n17;2012;1;112;00606;71;DEFERIDO;MASCULINO;NÃO ELEITO;N")
    vdf, tdf, rdf = _tables(spark)
    panel = panel_literal_from(harmonise_votes(vdf), registry_from(rdf), harmonise_turnout(tdf))
    _check(panel, {**LITERAL, ("2012", "00606", "70"): (1, 1, 1, None, 50, 240),
                   ("2012", "00606", "71"): (0, 1, 0, 1, 80, 240)})


def test_wide_rows_move_seldom(spark):
    vdf, tdf, rdf = _tables(spark)
    with large_tables(spark):
        literal = panel_literal_from(harmonise_votes(vdf), registry_from(rdf), harmonise_turnout(tdf))
        # To keep one row per candidate, for the candidate's and the race's tables, and to sort.
        assert moves(literal, "cand_educ") == 4
        _check(literal, LITERAL)


def test_wide_rows_of_the_corrected_panel_move_seldom(spark):
    vdf, tdf, rdf = _tables(spark)
    with large_tables(spark):
        corrected = panel_corrected_from(harmonise_votes(vdf), registry_mayor_rows(rdf), harmonise_turnout(tdf))
        # To keep one row per candidate, for the joined totals, and to sort.
        assert moves(corrected, "cand_educ") == 3
        _check(corrected, CORRECTED)
