"""Electorate-profile files of both header generations read into one layout."""

from urna.plans import electorate
from urna.plans.electorate import electorate_by_municipality, read_electorate_profiles


def _write(path, header, rows):
    with open(path, "w", encoding="latin-1", newline="") as fh:
        fh.write(";".join(header) + "\n")
        for r in rows:
            fh.write(";".join(r) + "\n")


def test_both_layouts_fold_into_one(spark, tmp_path):
    # Made-up profile files: a current-layout year with a null token, an
    # unparsable count and a repeated line, and an older-layout year whose
    # columns come in another order.
    current = ["ANO_ELEICAO", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "DS_GENERO",
               "DS_FAIXA_ETARIA", "DS_GRAU_ESCOLARIDADE", "QT_ELEITORES_PERFIL"]
    _write(tmp_path / "perfil_eleitorado_2016.csv", current, [
        ["2016", "AC", "1120", "ACRELÂNDIA", "8", "FEMININO", "25 a 29 anos", "SUPERIOR", "40"],
        ["2016", "AC", "1120", "ACRELÂNDIA", "8", "MASCULINO", "25 a 29 anos", "SUPERIOR", "35"],
        ["2016", "AC", "1120", "ACRELÂNDIA", "8", "#NULO#", "#NE#", "SUPERIOR", "7"],
        ["2016", "AC", "1120", "ACRELÂNDIA", "8", "FEMININO", "60 a 64 anos", "LÊ E ESCREVE",
         "1.5"],
        ["2016", "AC", "1120", "ACRELÂNDIA", "8", "MASCULINO", "25 a 29 anos", "SUPERIOR", "35"],
        ["2016", "AM", "2070", "MANAUS", "1", "FEMININO", "70 a 74 anos", "ANALFABETO", "3"],
    ])
    older = ["PERIODO", "UF", "MUNICIPIO", "COD_MUNICIPIO_TSE", "NR_ZONA", "SEXO",
             "FAIXA_ETARIA", "GRAU_DE_ESCOLARIDADE", "QTD_ELEITORES_NO_PERFIL"]
    _write(tmp_path / "perfil_eleitorado_2008.csv", older, [
        ["2008", "AC", "ACRELANDIA", "1120", "8", "FEMININO", "25 A 34 ANOS", "SUPERIOR", "30"],
    ])
    _write(tmp_path / "detalhe_votacao_munzona_2016_AC.csv", ["a"], [["b"]])

    profiles = read_electorate_profiles(spark, str(tmp_path))
    rows = {(r.src_file, r.src_row): r for r in profiles.collect()}
    assert len(rows) == 7
    old = rows[("perfil_eleitorado_2008.csv", 2)]
    assert (old.year, old.id_tse_state, old.id_tse_muni, old.muni_name, old.gender,
            old.n_voters) == ("2008", "AC", "1120", "ACRELANDIA", "FEMININO", 30)
    tokens = rows[("perfil_eleitorado_2016.csv", 4)]
    assert tokens.gender is None and tokens.age_band is None and tokens.n_voters == 7
    bad = rows[("perfil_eleitorado_2016.csv", 5)]
    assert bad.n_voters is None and bad.count_text == "1.5"
    assert rows[("perfil_eleitorado_2016.csv", 2)].muni_name == "ACRELÂNDIA"

    # The roll-up equals a plain Python sum over the same rows.
    expected = {}
    for r in rows.values():
        key = (r.year, r.id_tse_muni)
        e = expected.setdefault(key, [0, 0, 0, 0, 0])
        e[0] += r.n_voters or 0
        e[1] += (r.n_voters or 0) if r.gender == "FEMININO" else 0
        e[2] += (r.n_voters or 0) if r.gender == "MASCULINO" else 0
        e[3] += 1
        e[4] += r.n_voters is None
    got = {(r.year, r.id_tse_muni): [r.n_voters, r.n_voters_female or 0, r.n_voters_male or 0,
                                     r.n_profile_rows, r.n_unparsed_counts]
           for r in electorate_by_municipality(profiles).collect()}
    assert got == expected
    assert got[("2016", "1120")] == [117, 40, 70, 5, 1]


def test_tasks_of_the_municipality_profile_follow_the_rows(spark, tmp_path, monkeypatch):
    # Made-up profiles that compress to almost nothing; every row landed twice.
    spark.range(4000).selectExpr(
        "'a.csv' AS src_file", "id % 2000 AS src_row", "'2016' AS ANO_ELEICAO", "cast(id % 100 AS string) AS CD_MUNICIPIO",
        "'FEMININO' AS DS_GENERO", "'25 a 29 anos' AS DS_FAIXA_ETARIA", "'SUPERIOR' AS DS_GRAU_ESCOLARIDADE",
        "'3' AS QT_ELEITORES_PERFIL").write.parquet(str(tmp_path / "electorate_profiles.parquet"))
    monkeypatch.setattr(electorate, "TASK_ROWS", 200, raising=False)
    found = electorate.electorate_municipality_profile(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 20
    assert sorted((r.codigo_tse, r.trait, r.voters, r.share) for r in found.collect()) == \
        [(place, trait, 60, 1.0) for place in range(100) for trait in ("age", "gender", "schooling")]
