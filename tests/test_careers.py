"""People followed over elections, against comparing all names of a locality."""

import os
import unicodedata
from collections import defaultdict

from urna.plans.careers import candidate_careers, similar_names


def plain_name(name):
    letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c))
    return " ".join(letters.upper().split())


def one_edit(a, b):
    """True if the texts are equal or differ by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_careers(rows):
    places = defaultdict(list)
    for r in rows:
        places[r.SG_UE].append((f"{r.ANO_ELEICAO}_{r.SQ_CANDIDATO}", r.ANO_ELEICAO, plain_name(r.NM_CANDIDATO), r.DS_GENERO,
                                r.DS_CARGO == "PREFEITO" and r.DS_SIT_TOT_TURNO == "ELEITO"))
    out = {}
    for place, found in places.items():
        found = list(dict.fromkeys(found))
        person = {r[0]: r[0] for r in found}
        links = [(a[0], b[0]) for i, a in enumerate(found) for b in found[:i]
                 if a[2] and b[2] and {a[3], b[3]} != {"FEMININO", "MASCULINO"} and one_edit(a[2], b[2])]
        changed = True
        while changed:
            changed = False
            for a, b in links:
                least = min(person[a], person[b])
                changed |= person[a] != least or person[b] != least
                person[a] = person[b] = least
        own = defaultdict(list)
        for r in found:
            own[person[r[0]]].append(r)
        for who, year, *_ in found:
            years = {r[1] for r in own[person[who]]}
            out[place, who] = (person[who], len(years), len({y for y in years if y <= year}),
                               int(any(r[4] and r[1] < year for r in own[person[who]])))
    return out


def test_careers_equal_comparing_all_names(spark, odd, tmp_path):
    table = spark.read.parquet(os.path.join(odd, "candidacies.parquet"))
    # Made-up names: one edit apart, a chain, accents and white space, woman and man, blank.
    made = [("José da Silva", "MASCULINO"), ("JOSE  DA SILVA ", "MASCULINO"), ("JOSE DA SILVAS", None), ("JOSA DA SILVAS", "FEMININO"),
            ("ANA LIMA", "FEMININO"), ("ANA LIMO", "MASCULINO"), ("ANA  LIM", "#NE"), (" ", "FEMININO"), (None, None), (" ", "FEMININO")]
    people = spark.createDataFrame([(str(2000 + 4 * i), "1", "9", "99999", "PREFEITO", f"new{i}", n, g, "ELEITO") for i, (n, g) in enumerate(made)],
                                   "ANO_ELEICAO string, NR_TURNO string, CD_ELEICAO string, SG_UE string, DS_CARGO string, "
                                   "SQ_CANDIDATO string, NM_CANDIDATO string, DS_GENERO string, DS_SIT_TOT_TURNO string")
    people.unionByName(table.select(*people.columns)).write.parquet(str(tmp_path / "candidacies.parquet"))
    got = candidate_careers(spark, str(tmp_path)).collect()
    expected = plain_careers(spark.read.parquet(str(tmp_path / "candidacies.parquet")).collect())
    assert len(got) == len(expected)
    assert {(r.id_tse_loca, f"{r.year}_{r.SQ_CANDIDATO}"): (r.person, r.n_elections, r.run, r.was_mayor) for r in got} == expected


def test_links_of_many_similar_names_grow_with_the_names(spark):
    # Made-up names that all differ in their last two letters.
    letters = "ABCDEFGHIJKLMNOPQRST"
    people = [("1", f"ANA LIMA {a}{b}", "FEMININO") for a in letters for b in letters]
    names = spark.createDataFrame(people, "id_tse_loca string, name string, gender string") \
        .selectExpr("*", "concat_ws('\n', id_tse_loca, name, gender) AS node")
    links = similar_names(names).collect()
    assert len(links) <= 4 * len(people)
    group = {"\n".join(p): i for i, p in enumerate(people)}
    for _ in people:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert set(group.values()) == {0}
