"""Whole published files against a reading of the same bytes with Python's csv module."""

import csv
import io
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from urna.plans import published


def _files(folder, start):
    table = pq.read_table(os.path.join(folder, "published_files.parquet")).to_pylist()
    return {r["file_name"]: r["content"] for r in table if r["file_name"].startswith(start)}


def test_rows_of_every_family(spark, sf001):
    got = Counter(tuple(r) for r in published.published_files_load(spark, sf001).collect())
    votes, turnout = Counter(), Counter()
    for name, content in _files(sf001, "votacao_candidato_munzona_").items():
        for r in csv.DictReader(io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"):
            if r["DS_CARGO"] == "Prefeito":
                old = r["ANO_ELEICAO"] == "2000"
                n = r["QT_VOTOS_NOMINAIS_VALIDOS" if old else "QT_VOTOS_NOMINAIS"]
                status = r["DS_SITUACAO_CANDIDATURA" if old else "DS_DETALHE_SITUACAO_CAND"]
                key = "_".join(r[c] for c in ("ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "NR_ZONA", "NR_CANDIDATO"))
                votes["votes", name, key, r["NM_URNA_CANDIDATO"], None if status == "#NULO" else status,
                      int(n) if n.isdigit() else None] += 1
    for name, content in _files(sf001, "detalhe_votacao_munzona_").items():
        for r in csv.DictReader(io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"):
            if r["DS_CARGO"] == "Prefeito":
                n = r["QT_COMPARECIMENTO"]
                key = "_".join(r[c] for c in ("ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "NR_ZONA"))
                turnout["turnout", name, key, None, None, int(n) if n.isdigit() else None] += 1
    assert votes and Counter({k: n for k, n in got.items() if k[0] == "votes"}) == votes
    assert turnout and Counter({k: n for k, n in got.items() if k[0] == "turnout"}) == turnout
    assert any(k[0] == "registry" for k in got)


def test_missing_column_fails(spark, tmp_path):
    # A made-up vote file without its columns.
    spark.createDataFrame([("votacao_candidato_munzona_2004_AC.csv", bytearray(b"ANO_ELEICAO;SG_UE\n2004;1\n"))],
                          "file_name string, content binary").write.parquet(str(tmp_path / "published_files.parquet"))
    with pytest.raises(ValueError, match="QT_VOTOS_NOMINAIS"):
        published.published_files_load(spark, str(tmp_path))


def test_map_layer_has_the_published_names(spark, sf001):
    names = {}
    for _, content in sorted(_files(sf001, "municipios_brasileiros_tse").items()):
        for r in csv.DictReader(io.StringIO(content.decode("utf-8"), newline="")):
            names.setdefault(int(r["codigo_tse"]), (r["nome_municipio"], r["uf"], int(r["codigo_ibge"])))
    rows = published.municipal_map_layer(spark, sf001).drop("geometry").collect()
    assert rows and all((r.nome_municipio, r.uf, r.codigo_ibge) == names.get(r.codigo_tse, (None,) * 3) for r in rows)
    assert any(r.area_km2 for r in rows)
