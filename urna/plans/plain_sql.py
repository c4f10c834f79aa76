"""Plain-SQL statements of what the jobs compute, for checking them with another engine.

Each ``<QUERY>_SQL`` constant states the result of the job of that name in
standard SQL over the landed tables
(registered as views named like the tables). They are written independently
of the DataFrame code, straight from the definitions, and the test suite runs
them in DuckDB and compares the rows with the Spark results.
"""

from __future__ import annotations


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _tok(col: str, tokens) -> str:
    return f"(CASE WHEN {col} IN ({_q(tokens)}) THEN NULL ELSE {col} END)"


def _key(cols, tokens) -> str:
    return "concat_ws('_', " + ", ".join(f"coalesce({_tok(c, tokens)}, 'NA')" for c in cols) + ")"


def _whole(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def _strict_sum(col: str) -> str:
    return f"(CASE WHEN count({col}) = count(*) THEN sum({col}) END)"


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


VT = ("#NULO",)
TT = ("NA",)
RT = ("#NE", "#NULO#")
VALID = ("DEFERIDO", "DEFERIDO COM RECURSO", "SUB JUDICE")

LOAD_VOTES_SQL = f"""
SELECT
  {_key(['ANO_ELEICAO', 'NR_TURNO', 'CD_ELEICAO', 'SG_UE', 'NR_ZONA', 'NR_CANDIDATO'], VT)} AS id_total,
  {_key(['ANO_ELEICAO', 'NR_TURNO', 'CD_ELEICAO', 'SG_UE', 'NR_CANDIDATO'], VT)} AS id_cand,
  {_key(['ANO_ELEICAO', 'NR_TURNO', 'CD_ELEICAO', 'SG_UE', 'NR_ZONA'], VT)} AS id_area,
  {_tok('ANO_ELEICAO', VT)} AS year, {_tok('NR_TURNO', VT)} AS round,
  {_tok('CD_ELEICAO', VT)} AS id_tse_elet, {_tok('SG_UE', VT)} AS id_tse_loca,
  {_tok('CD_MUNICIPIO', VT)} AS id_tse_muni, {_tok('NR_ZONA', VT)} AS id_tse_zone,
  {_tok('NR_CANDIDATO', VT)} AS ballot_num,
  {_tok("CASE WHEN ANO_ELEICAO = '2000' THEN DS_SITUACAO_CANDIDATURA ELSE DS_DETALHE_SITUACAO_CAND END", VT)} AS cand_status1,
  {_tok('DS_SIT_TOT_TURNO', VT)} AS cand_status3,
  {_whole(_tok("CASE WHEN ANO_ELEICAO = '2000' THEN QT_VOTOS_NOMINAIS_VALIDOS ELSE QT_VOTOS_NOMINAIS END", VT))} AS votes_won_z,
  src_file, CAST(src_row AS BIGINT) AS src_row
FROM cand_zone_votes WHERE DS_CARGO = 'Prefeito'
"""

LOAD_TURNOUT_SQL = f"""
SELECT
  {_key(['ANO_ELEICAO', 'NR_TURNO', 'CD_ELEICAO', 'SG_UE', 'NR_ZONA'], TT)} AS id_area,
  {_tok('ANO_ELEICAO', TT)} AS year, {_tok('NR_TURNO', TT)} AS round,
  {_tok('CD_ELEICAO', TT)} AS id_tse_elet, {_tok('SG_UE', TT)} AS id_tse_loca,
  {_tok('CD_MUNICIPIO', TT)} AS id_tse_muni, {_tok('NR_ZONA', TT)} AS id_tse_zone,
  {_whole(_tok('QT_APTOS', TT))} AS t_electorate_z,
  {_whole(_tok('QT_COMPARECIMENTO', TT))} AS t_turnoff_z,
  {_whole(_tok('QT_ABSTENCOES', TT))} AS t_abstention_z,
  {_whole(_tok("CASE WHEN ANO_ELEICAO = '2020' THEN QT_VOTOS_NOMINAIS_VALIDOS ELSE QT_VOTOS_NOMINAIS END", TT))} AS t_nomi_votes_z,
  {_whole(_tok('QT_VOTOS_BRANCOS', TT))} AS t_whit_votes_z,
  {_whole(_tok('QT_VOTOS_NULOS', TT))} AS t_null_votes_z,
  src_file, CAST(src_row AS BIGINT) AS src_row
FROM zone_turnout WHERE DS_CARGO = 'Prefeito'
"""

_REGISTRY_ROWS = f"""
SELECT
  {_key(['ANO_ELEICAO', 'NR_TURNO', 'CD_ELEICAO', 'SG_UE', 'NR_CANDIDATO'], RT)} AS id_cand,
  {_tok('ANO_ELEICAO', RT)} AS year, {_tok('NR_TURNO', RT)} AS round,
  {_tok('CD_ELEICAO', RT)} AS id_tse_elet, {_tok('SG_UE', RT)} AS id_tse_loca,
  {_tok('NR_CANDIDATO', RT)} AS ballot_num,
  {_tok('DS_DETALHE_SITUACAO_CAND', RT)} AS cand_status2, {_tok('DS_GENERO', RT)} AS gender,
  {_tok('DS_GRAU_INSTRUCAO', RT)} AS cand_educ, {_tok('DS_ESTADO_CIVIL', RT)} AS cand_mari,
  {_tok('DS_OCUPACAO', RT)} AS cand_prof, {_tok('DS_SIT_TOT_TURNO', RT)} AS cand_status4,
  {_tok('ST_REELEICAO', RT)} AS reelect,
  src_file, CAST(src_row AS BIGINT) AS src_row
FROM candidacies WHERE DS_CARGO = 'PREFEITO'
"""

_REGISTRY_FLAGGED = f"""
SELECT *, CASE WHEN n_null_rounds = 0 THEN CAST(round = max_round AS INTEGER) END AS last_run
FROM (SELECT *, max(round) OVER w AS max_round,
             count(*) OVER w - count(round) OVER w AS n_null_rounds
      FROM ({_REGISTRY_ROWS}) r
      WINDOW w AS (PARTITION BY year, id_tse_loca, ballot_num))
"""

LOAD_REGISTRY_SQL = f"""
SELECT id_cand, year, round, id_tse_elet, id_tse_loca, ballot_num, cand_status2, gender,
       cand_educ, cand_mari, cand_prof, cand_status4, reelect, src_file, src_row
FROM ({_REGISTRY_FLAGGED}) WHERE last_run = 1 AND cand_status4 IS NOT NULL
"""

LAST_ROUND_FLAG_SQL = f"SELECT src_file, src_row, id_cand, last_run FROM ({_REGISTRY_FLAGGED})"

_BASE = f"""
WITH votes AS ({LOAD_VOTES_SQL}),
     turnout AS ({LOAD_TURNOUT_SQL}),
     registry AS ({LOAD_REGISTRY_SQL})
"""


def _surplus(table: str, key: str) -> str:
    return f"""{_BASE}
SELECT {key}, src_file, src_row, CAST(occ AS INTEGER) AS occurrence FROM (
  SELECT {key}, src_file, src_row,
         row_number() OVER (PARTITION BY {key} ORDER BY src_file, src_row) AS occ
  FROM {table}) WHERE occ > 1
"""


SURPLUS_DUPLICATES_VOTES_SQL = _surplus("votes", "id_total")
SURPLUS_DUPLICATES_TURNOUT_SQL = _surplus("turnout", "id_area")
SURPLUS_DUPLICATES_REGISTRY_SQL = _surplus("registry", "id_cand")

DUPLICATE_GROUPS_REGISTRY_SQL = f"""{_BASE}
SELECT id_cand, src_file, src_row, cand_status2, n_in_group FROM (
  SELECT *, count(*) OVER (PARTITION BY id_cand) AS n_in_group FROM registry)
WHERE n_in_group > 1
"""

ORPHAN_VOTES_REGISTRY_SQL = f"""{_BASE}
SELECT id_total, id_cand, src_file, src_row FROM votes v
WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.id_cand = v.id_cand)
"""

ORPHAN_VOTES_TURNOUT_SQL = f"""{_BASE}
SELECT id_total, id_area, src_file, src_row FROM votes v
WHERE NOT EXISTS (SELECT 1 FROM turnout t WHERE t.id_area = v.id_area)
"""

STATUS_MISMATCH_SQL = f"""{_BASE}
SELECT v.id_total, v.src_row AS vote_src_row, r.src_row AS registry_src_row,
       v.cand_status1, r.cand_status2
FROM votes v LEFT JOIN registry r ON v.id_cand = r.id_cand
             LEFT JOIN turnout t ON v.id_area = t.id_area
WHERE v.cand_status1 <> r.cand_status2
"""

OUTCOME_MISMATCH_SQL = f"""{_BASE}
SELECT v.id_total, v.src_row AS vote_src_row, r.src_row AS registry_src_row,
       v.cand_status3, r.cand_status4
FROM votes v LEFT JOIN registry r ON v.id_cand = r.id_cand
WHERE v.cand_status3 <> r.cand_status4
"""

MATCHED_FACTS_SQL = f"""{_BASE}
SELECT v.id_total, v.src_row AS vote_src_row, r.src_row AS registry_src_row,
       t.src_row AS turnout_src_row, v.votes_won_z, r.gender, t.t_nomi_votes_z
FROM votes v JOIN registry r ON v.id_cand = r.id_cand JOIN turnout t ON v.id_area = t.id_area
"""

TURNOUT_CONSISTENCY_SQL = f"""{_BASE}
SELECT id_area, src_file, src_row, problem FROM (
  SELECT id_area, src_file, src_row, concat_ws(',',
    CASE WHEN t_electorate_z IS NULL OR t_turnoff_z IS NULL OR t_abstention_z IS NULL
           OR t_nomi_votes_z IS NULL OR t_whit_votes_z IS NULL OR t_null_votes_z IS NULL
         THEN 'missing' END,
    CASE WHEN t_turnoff_z <> t_nomi_votes_z + t_whit_votes_z + t_null_votes_z THEN 'present_sum' END,
    CASE WHEN t_electorate_z <> t_turnoff_z + t_abstention_z THEN 'electorate_sum' END) AS problem
  FROM turnout) WHERE problem <> ''
"""

JOIN_AUDIT_SQL = f"""{_BASE}
SELECT 'surplus_vote_keys' AS "check", count(*) - count(DISTINCT id_total) AS n_rows FROM votes
UNION ALL SELECT 'surplus_turnout_keys', count(*) - count(DISTINCT id_area) FROM turnout
UNION ALL SELECT 'surplus_registry_keys', count(*) - count(DISTINCT id_cand) FROM registry
UNION ALL SELECT 'votes_without_registry', count(*) FROM votes v
  WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.id_cand = v.id_cand)
UNION ALL SELECT 'votes_without_turnout', count(*) FROM votes v
  WHERE NOT EXISTS (SELECT 1 FROM turnout t WHERE t.id_area = v.id_area)
UNION ALL SELECT 'rows_in_duplicate_registry_groups', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM registry GROUP BY id_cand HAVING count(*) > 1)
UNION ALL SELECT 'status_mismatch', count(*) FROM votes v
  LEFT JOIN registry r ON v.id_cand = r.id_cand LEFT JOIN turnout t ON v.id_area = t.id_area
  WHERE v.cand_status1 <> r.cand_status2
"""

CANDIDATE_TOTALS_SQL = f"""{_BASE}
SELECT v.year, v.id_tse_loca, v.ballot_num, v.id_tse_elet,
       {_strict_sum('v.votes_won_z')} AS votes_won_m, count(*) AS n_rows
FROM votes v LEFT JOIN registry r ON v.id_cand = r.id_cand
GROUP BY v.year, v.id_tse_loca, v.ballot_num, v.id_tse_elet
"""

MUNICIPALITY_TOTALS_LITERAL_SQL = f"""{_BASE}
SELECT *, t_turnoff_m - t_whit_votes_m - t_null_votes_m AS valid_votes_m FROM (
  SELECT v.year, v.id_tse_loca, v.id_tse_elet,
         {_strict_sum('t.t_electorate_z')} AS t_electorate_m,
         {_strict_sum('t.t_turnoff_z')} AS t_turnoff_m,
         {_strict_sum('t.t_abstention_z')} AS t_abstention_m,
         {_strict_sum('t.t_nomi_votes_z')} AS t_nomi_votes_m,
         {_strict_sum('t.t_whit_votes_z')} AS t_whit_votes_m,
         {_strict_sum('t.t_null_votes_z')} AS t_null_votes_m
  FROM votes v LEFT JOIN registry r ON v.id_cand = r.id_cand
               LEFT JOIN turnout t ON v.id_area = t.id_area
  GROUP BY v.year, v.id_tse_loca, v.id_tse_elet)
"""

_TOTALS = f"""
SELECT *, t_turnoff_m - t_whit_votes_m - t_null_votes_m AS valid_votes_m FROM (
  SELECT year, round, id_tse_elet, id_tse_loca,
         {_strict_sum('t_electorate_z')} AS t_electorate_m,
         {_strict_sum('t_turnoff_z')} AS t_turnoff_m,
         {_strict_sum('t_abstention_z')} AS t_abstention_m,
         {_strict_sum('t_nomi_votes_z')} AS t_nomi_votes_m,
         {_strict_sum('t_whit_votes_z')} AS t_whit_votes_m,
         {_strict_sum('t_null_votes_z')} AS t_null_votes_m,
         count(*) AS n_zones
  FROM (SELECT *, row_number() OVER (PARTITION BY id_area ORDER BY src_file, src_row) AS rn
        FROM turnout) WHERE rn = 1
  GROUP BY year, round, id_tse_elet, id_tse_loca)
"""

MUNICIPALITY_TOTALS_SQL = f"""{_BASE}
SELECT year, round, id_tse_elet, id_tse_loca, t_electorate_m, t_turnoff_m, t_abstention_m,
       t_nomi_votes_m, t_whit_votes_m, t_null_votes_m, valid_votes_m, n_zones
FROM ({_TOTALS})
"""

_FIRST_VOTES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_total
                   ORDER BY src_file, src_row) AS rn FROM votes) WHERE rn = 1)"""

_SHARES = f"""
SELECT c.year, c.round, c.id_tse_elet, c.id_tse_loca, c.ballot_num, c.votes_won_m,
       m.valid_votes_m,
       {_ratio('c.votes_won_m', 'm.valid_votes_m')} AS p_cand_votes_m,
       {_ratio('m.t_turnoff_m', 'm.t_electorate_m')} AS p_turnoff_m,
       {_ratio('m.t_nomi_votes_m', 'm.t_turnoff_m')} AS p_nomi_votes_m
FROM (SELECT year, round, id_tse_elet, id_tse_loca, ballot_num,
             {_strict_sum('votes_won_z')} AS votes_won_m
      FROM {_FIRST_VOTES} GROUP BY year, round, id_tse_elet, id_tse_loca, ballot_num) c
LEFT JOIN ({_TOTALS}) m
  ON c.year = m.year AND c.round = m.round AND c.id_tse_elet = m.id_tse_elet
 AND c.id_tse_loca = m.id_tse_loca
"""

VOTE_SHARES_SQL = f"{_BASE} {_SHARES}"

_MAJORITY = f"""
SELECT s.year, s.round, s.id_tse_elet, s.id_tse_loca, s.ballot_num, r.cand_status4,
       CASE WHEN s.round = '1' AND r.cand_status4 = 'ELEITO' AND s.p_cand_votes_m IS NOT NULL
            THEN s.p_cand_votes_m >= 0.5 END AS test1
FROM ({_SHARES}) s LEFT JOIN registry r
  ON r.id_cand = concat_ws('_', s.year, s.round, s.id_tse_elet, s.id_tse_loca, s.ballot_num)
"""

MAJORITY_CHECK_SQL = f"{_BASE} {_MAJORITY}"
MAJORITY_COUNTS_SQL = f"{_BASE} SELECT test1, count(*) AS n FROM ({_MAJORITY}) GROUP BY test1"

FIRST_ROUND_WINNERS_BELOW_HALF_SQL = f"""{_BASE}
SELECT s.year, s.round, s.id_tse_elet, s.id_tse_loca, s.ballot_num, s.p_cand_votes_m
FROM ({_SHARES}) s
WHERE s.round = '1' AND s.p_cand_votes_m < 0.5 AND EXISTS (
  SELECT 1 FROM votes v WHERE v.round = '1' AND v.cand_status3 = 'ELEITO'
    AND v.year = s.year AND v.id_tse_elet = s.id_tse_elet AND v.id_tse_loca = s.id_tse_loca
    AND v.ballot_num = s.ballot_num)
"""

_MIXED = f"""
SELECT ANO_ELEICAO AS year, SG_UE AS id_tse_loca,
       count(DISTINCT NR_CANDIDATO) AS n_candidates,
       count(DISTINCT CASE WHEN {_tok('DS_GENERO', RT)} = 'FEMININO' THEN NR_CANDIDATO END) AS n_female,
       count(DISTINCT CASE WHEN {_tok('DS_GENERO', RT)} = 'MASCULINO' THEN NR_CANDIDATO END) AS n_male
FROM candidacies WHERE DS_CARGO = 'PREFEITO' GROUP BY ANO_ELEICAO, SG_UE
"""

MIXED_GENDER_RACES_SQL = f"""
SELECT *, CAST(n_female > 0 AND n_male > 0 AS INTEGER) AS mixed_gender FROM ({_MIXED})
"""

ROW_LAG_SQL = f"""{_BASE}
SELECT id_total, vote_src_row, registry_src_row, elected_female,
       lag(elected_female) OVER (PARTITION BY year ORDER BY vf, vote_src_row,
           rf NULLS FIRST, registry_src_row NULLS FIRST) AS lag_elected_female
FROM (SELECT v.id_total, v.year, v.src_file AS vf, v.src_row AS vote_src_row,
             r.src_file AS rf, r.src_row AS registry_src_row,
             CASE WHEN r.gender = 'FEMININO' AND r.cand_status4 = 'ELEITO' THEN 1 ELSE 0 END
               AS elected_female
      FROM votes v LEFT JOIN registry r ON v.id_cand = r.id_cand)
"""

_PERIOD = """
SELECT f.year, f.id_tse_loca, f.elected_female, p.elected_female AS lag_elected_female
FROM (SELECT year, id_tse_loca,
             max(CASE WHEN gender = 'FEMININO' AND cand_status4 = 'ELEITO' THEN 1 ELSE 0 END)
               AS elected_female
      FROM registry GROUP BY year, id_tse_loca) f
LEFT JOIN (SELECT year, id_tse_loca,
             max(CASE WHEN gender = 'FEMININO' AND cand_status4 = 'ELEITO' THEN 1 ELSE 0 END)
               AS elected_female
      FROM registry GROUP BY year, id_tse_loca) p
  ON p.id_tse_loca = f.id_tse_loca AND TRY_CAST(p.year AS INTEGER) = TRY_CAST(f.year AS INTEGER) - 4
"""

PERIOD_LAG_SQL = f"{_BASE} {_PERIOD}"

_RECODES = """
SELECT id_cand, src_file, src_row,
       CASE WHEN gender = 'FEMININO' THEN 1 ELSE 0 END AS female,
       CASE WHEN reelect = 'S' THEN 1 WHEN reelect = 'N' THEN 0 END AS reelection,
       CASE WHEN gender = 'FEMININO' AND cand_status4 = 'ELEITO' THEN 1 ELSE 0 END AS elected_female
FROM registry
"""

CANDIDATE_RECODES_SQL = f"{_BASE} {_RECODES}"

INDICATOR_SUMMARY_SQL = f"""{_BASE}
SELECT 'female' AS indicator, count(female) AS n, avg(female) AS mean,
       CASE WHEN count(female) >= 2 THEN stddev_samp(female) END AS sd,
       min(female) AS min, max(female) AS max FROM ({_RECODES})
UNION ALL
SELECT 'elected_female', count(elected_female), avg(elected_female),
       CASE WHEN count(elected_female) >= 2 THEN stddev_samp(elected_female) END,
       min(elected_female), max(elected_female) FROM ({_RECODES})
"""

MIXED_RACES_BY_YEAR_SQL = f"""{_BASE}
SELECT year, count(*) AS n_races, avg(mixed) AS share_mixed, avg(won) AS share_female_win
FROM (SELECT v.year, v.id_tse_loca,
             CASE WHEN min(CASE WHEN r.gender = 'FEMININO' THEN 1 ELSE 0 END)
                    <> max(CASE WHEN r.gender = 'FEMININO' THEN 1 ELSE 0 END) THEN 1 ELSE 0 END AS mixed,
             max(CASE WHEN r.gender = 'FEMININO' AND r.cand_status4 = 'ELEITO' THEN 1 ELSE 0 END) AS won
      FROM votes v LEFT JOIN registry r ON v.id_cand = r.id_cand
      GROUP BY v.year, v.id_tse_loca)
GROUP BY year
"""

_NUMERIC_CODE = ("(CASE WHEN TRY_CAST({c} AS DOUBLE) = floor(TRY_CAST({c} AS DOUBLE)) "
                 "THEN TRY_CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) END)")

_REGIONS = f"""
SELECT c.codigo_tse, m.codigo_ibge, substr(CAST(m.codigo_ibge AS VARCHAR), 1, 1) AS region
FROM (SELECT DISTINCT {_NUMERIC_CODE.format(c='id_tse_muni')} AS codigo_tse FROM votes) c
LEFT JOIN muni_codes m ON m.codigo_tse = c.codigo_tse
"""

LOCALITY_REGIONS_SQL = f"{_BASE} {_REGIONS}"

CROSSWALK_COVERAGE_SQL = f"""{_BASE}
SELECT codigo_tse, has_crosswalk, has_boundary FROM (
  SELECT g.codigo_tse, g.codigo_ibge IS NOT NULL AS has_crosswalk,
         EXISTS (SELECT 1 FROM muni_shapes s
                 WHERE {_NUMERIC_CODE.format(c='s.CD_MUN')} = g.codigo_ibge) AS has_boundary
  FROM ({_REGIONS}) g WHERE g.codigo_tse IS NOT NULL)
WHERE NOT has_crosswalk OR NOT has_boundary
"""

_MODEL_FRAME = f"""
SELECT l.year, l.id_tse_loca, l.ballot_num,
       CASE WHEN l.gender = 'FEMININO' THEN 1 WHEN l.gender = 'MASCULINO' THEN 0 END AS female,
       mx.mixed_gender, pl.lag_elected_female, rg.region
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY year, id_tse_loca, ballot_num
                                     ORDER BY round DESC NULLS LAST, src_file, src_row) AS pos
        FROM (SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY id_cand ORDER BY
                    CASE WHEN cand_status2 IN ({_q(VALID)}) THEN 0 ELSE 1 END, src_file, src_row) AS k
                FROM registry) WHERE k = 1)) WHERE pos = 1) l
LEFT JOIN ({MIXED_GENDER_RACES_SQL}) mx ON mx.year = l.year AND mx.id_tse_loca = l.id_tse_loca
LEFT JOIN ({_PERIOD}) pl ON pl.year = l.year AND pl.id_tse_loca = l.id_tse_loca
LEFT JOIN ({_REGIONS}) rg ON rg.codigo_tse = {_NUMERIC_CODE.format(c='l.id_tse_loca')}
"""

MODEL_FRAME_SQL = f"{_BASE} {_MODEL_FRAME}"

FACTOR_LEVELS_SQL = f"""{_BASE}
SELECT factor, level, CAST(row_number() OVER (PARTITION BY factor ORDER BY level) AS INTEGER) AS position,
       row_number() OVER (PARTITION BY factor ORDER BY level) = 1 AS baseline
FROM (SELECT DISTINCT 'year' AS factor, year AS level FROM ({_MODEL_FRAME}) f
        WHERE female IS NOT NULL AND lag_elected_female IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL
      UNION SELECT DISTINCT 'ballot_num', ballot_num FROM ({_MODEL_FRAME}) f
        WHERE female IS NOT NULL AND lag_elected_female IS NOT NULL AND region IS NOT NULL AND ballot_num IS NOT NULL
      UNION SELECT DISTINCT 'region', region FROM ({_MODEL_FRAME}) f
        WHERE female IS NOT NULL AND lag_elected_female IS NOT NULL AND region IS NOT NULL)
"""

LAG_MIXED_CROSSTAB_SQL = f"""{_BASE}
SELECT lag_elected_female, mixed_gender, count(*) AS n FROM ({_MODEL_FRAME})
WHERE lag_elected_female IS NOT NULL AND mixed_gender IS NOT NULL
GROUP BY lag_elected_female, mixed_gender
"""

WOMEN_CANDIDACY_SHARE_SQL = f"""{_BASE}
SELECT year, region, count(*) AS n_candidates, count(female) AS n_known,
       CASE WHEN count(female) > 0 THEN sum(female) / count(female) END AS female_share
FROM ({_MODEL_FRAME}) GROUP BY year, region
"""

_RACES = f"""
SELECT c.year, c.round, c.id_tse_elet, c.id_tse_loca, c.n_candidates,
       w.ballot_num AS winner_ballot, w.v AS winner_votes,
       ru.ballot_num AS runner_up_ballot, ru.v AS runner_up_votes,
       CASE WHEN ru.ballot_num IS NOT NULL THEN {_ratio('w.v - ru.v', 'm.valid_votes_m')} END
         AS margin_share
FROM (SELECT year, round, id_tse_elet, id_tse_loca, count(DISTINCT ballot_num) AS n_candidates
      FROM {_FIRST_VOTES} GROUP BY ALL) c
JOIN (SELECT *, row_number() OVER (PARTITION BY year, round, id_tse_elet, id_tse_loca
                                   ORDER BY v DESC NULLS LAST, ballot_num) AS pos
      FROM (SELECT year, round, id_tse_elet, id_tse_loca, ballot_num, sum(votes_won_z) AS v
            FROM {_FIRST_VOTES} GROUP BY ALL)) w
  ON w.pos = 1 AND w.year = c.year AND w.round = c.round AND w.id_tse_elet = c.id_tse_elet
 AND w.id_tse_loca = c.id_tse_loca
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY year, round, id_tse_elet, id_tse_loca
                                   ORDER BY v DESC NULLS LAST, ballot_num) AS pos
      FROM (SELECT year, round, id_tse_elet, id_tse_loca, ballot_num, sum(votes_won_z) AS v
            FROM {_FIRST_VOTES} GROUP BY ALL)) ru
  ON ru.pos = 2 AND ru.year = c.year AND ru.round = c.round AND ru.id_tse_elet = c.id_tse_elet
 AND ru.id_tse_loca = c.id_tse_loca
LEFT JOIN ({_TOTALS}) m ON m.year = c.year AND m.round = c.round
 AND m.id_tse_elet = c.id_tse_elet AND m.id_tse_loca = c.id_tse_loca
"""

RACE_RESULTS_SQL = f"{_BASE} {_RACES}"

RUNOFF_RACES_SQL = f"""{_BASE}
SELECT r2.year, r2.id_tse_elet, r2.id_tse_loca, r1.winner_ballot AS leader_r1,
       {_ratio('r1.winner_votes', 'm.valid_votes_m')} AS share_r1,
       r2.winner_ballot AS winner_r2,
       CASE WHEN r1.winner_ballot IS NOT NULL THEN r1.winner_ballot = r2.winner_ballot END AS leader_won
FROM ({_RACES}) r2
LEFT JOIN ({_RACES}) r1 ON r1.round = '1' AND r1.year = r2.year
  AND r1.id_tse_elet = r2.id_tse_elet AND r1.id_tse_loca = r2.id_tse_loca
LEFT JOIN ({_TOTALS}) m ON m.round = '1' AND m.year = r2.year
  AND m.id_tse_elet = r2.id_tse_elet AND m.id_tse_loca = r2.id_tse_loca
WHERE r2.round = '2'
"""

TURNOUT_BY_STATE_YEAR_SQL = f"""
SELECT year, round, state, electorate, present, n_zones, n_missing,
       {_ratio('present', 'electorate')} AS turnout_rate FROM (
  SELECT year, round, state,
         sum(CASE WHEN e IS NOT NULL AND p IS NOT NULL THEN e END) AS electorate,
         sum(CASE WHEN e IS NOT NULL AND p IS NOT NULL THEN p END) AS present,
         count(*) AS n_zones,
         count(*) FILTER (WHERE e IS NULL OR p IS NULL) AS n_missing
  FROM (SELECT *, row_number() OVER (PARTITION BY id_area ORDER BY src_file, src_row) AS rn
        FROM (SELECT {_key(['ANO_ELEICAO', 'NR_TURNO', 'CD_ELEICAO', 'SG_UE', 'NR_ZONA'], TT)} AS id_area,
                     ANO_ELEICAO AS year, NR_TURNO AS round, SG_UF AS state,
                     {_whole(_tok('QT_APTOS', TT))} AS e, {_whole(_tok('QT_COMPARECIMENTO', TT))} AS p,
                     src_file, src_row
              FROM zone_turnout WHERE DS_CARGO = 'Prefeito'))
  WHERE rn = 1 GROUP BY year, round, state)
"""

VOTE_TURNOUT_RECONCILIATION_SQL = f"""{_BASE}
SELECT id_area, cand_votes, nominal, cand_votes - nominal AS diff FROM (
  SELECT coalesce(a.id_area, b.id_area) AS id_area, a.cand_votes, b.nominal
  FROM (SELECT id_area, sum(votes_won_z) AS cand_votes FROM {_FIRST_VOTES} GROUP BY id_area) a
  FULL OUTER JOIN (SELECT id_area, t_nomi_votes_z AS nominal FROM (
      SELECT *, row_number() OVER (PARTITION BY id_area ORDER BY src_file, src_row) AS rn
      FROM turnout) WHERE rn = 1) b ON a.id_area = b.id_area)
WHERE cand_votes IS NULL OR nominal IS NULL OR cand_votes <> nominal
"""

_REG_FIRST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_cand
                 ORDER BY src_file, src_row) AS rn FROM registry) WHERE rn = 1)"""

PARTY_MAYORS_BY_YEAR_SQL = f"""{_BASE}
SELECT year, ballot_num, count(*) AS n_elected,
       count(*) FILTER (WHERE gender = 'FEMININO') AS n_female_elected
FROM {_REG_FIRST} WHERE cand_status4 = 'ELEITO' GROUP BY year, ballot_num
"""

REELECTION_OUTCOMES_SQL = f"""{_BASE}
SELECT year, gender, count(*) AS n_running,
       count(*) FILTER (WHERE cand_status4 = 'ELEITO') AS n_won,
       count(*) FILTER (WHERE cand_status4 = 'ELEITO') / count(*) AS win_rate
FROM {_REG_FIRST} WHERE reelect = 'S' GROUP BY year, gender
"""

CANDIDATE_PROFILE_SUMMARY_SQL = f"""{_BASE}
SELECT year, gender, cand_educ, count(*) AS n,
       count(*) FILTER (WHERE cand_status4 = 'ELEITO') AS n_elected
FROM {_REG_FIRST} GROUP BY year, gender, cand_educ
"""

FEMALE_WIN_TRANSITIONS_SQL = f"""{_BASE}
SELECT year, lag_elected_female, elected_female, count(*) AS n FROM ({_PERIOD})
WHERE lag_elected_female IS NOT NULL GROUP BY ALL
"""

FILE_SELECTION_SQL = """
SELECT src_file, family, n_rows FROM (
  SELECT src_file, sum(n) AS n_rows,
         CASE WHEN regexp_matches(src_file, '^votacao_candidato_munzona_.*csv$') THEN 'votes'
              WHEN regexp_matches(src_file, '^detalhe_votacao_munzona_.*csv$') THEN 'turnout'
              WHEN regexp_matches(src_file, '^consulta_cand_.*csv$') THEN 'registry' END AS family
  FROM (SELECT src_file, count(*) AS n FROM cand_zone_votes GROUP BY 1
        UNION ALL SELECT src_file, count(*) FROM zone_turnout GROUP BY 1
        UNION ALL SELECT src_file, count(*) FROM candidacies GROUP BY 1)
  GROUP BY src_file) WHERE family IS NOT NULL
"""


def _token_counts(family: str, table: str, tokens) -> str:
    return f"""
SELECT '{family}' AS family, column_name, n_tokens FROM (
  UNPIVOT (SELECT count(CASE WHEN COLUMNS(lambda c: c NOT IN ('src_row', 'ingested_at'))
                         IN ({_q(tokens)}) THEN 1 END) FROM {table})
  ON COLUMNS(*) INTO NAME column_name VALUE n_tokens)
"""


NULL_TOKENS_SQL = f"""
SELECT * FROM ({_token_counts('votes', 'cand_zone_votes', VT)}
               UNION ALL {_token_counts('turnout', 'zone_turnout', TT)}
               UNION ALL {_token_counts('registry', 'candidacies', RT)})
WHERE n_tokens > 0
"""


def _parse_counts(family: str, table: str, tokens, column: str) -> str:
    tok = f"{column} IN ({_q(tokens)})"
    ok = f"regexp_full_match({column}, '[+-]?[0-9]+')"
    return f"""
SELECT '{family}' AS family, '{column}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {column} IS NULL) AS n_null,
       count(*) FILTER (WHERE {tok}) AS n_token,
       count(*) FILTER (WHERE NOT {tok} AND NOT {ok}) AS n_bad,
       count(*) FILTER (WHERE NOT {tok} AND {ok}) AS n_ok
FROM {table} WHERE DS_CARGO = 'Prefeito'
"""


COUNT_PARSE_FAILURES_SQL = " UNION ALL ".join(
    [_parse_counts("votes", "cand_zone_votes", VT, c)
     for c in ("QT_VOTOS_NOMINAIS", "QT_VOTOS_NOMINAIS_VALIDOS")]
    + [_parse_counts("turnout", "zone_turnout", TT, c)
       for c in ("QT_APTOS", "QT_COMPARECIMENTO", "QT_ABSTENCOES", "QT_VOTOS_NOMINAIS",
                 "QT_VOTOS_NOMINAIS_VALIDOS", "QT_VOTOS_BRANCOS", "QT_VOTOS_NULOS")])

VALID_CANDIDACIES_SQL = f"""{_BASE}
SELECT year, count(*) AS n_rows,
       count(*) FILTER (WHERE cand_status1 IN ({_q(VALID)})) AS n_valid,
       coalesce(sum(votes_won_z) FILTER (WHERE cand_status1 IN ({_q(VALID)})), 0) AS votes_valid
FROM votes GROUP BY year
"""

SHORT_BALLOTS_SQL = """
SELECT ANO_ELEICAO AS year,
       count(*) FILTER (WHERE length(NR_CANDIDATO) < 3) AS n_short,
       count(*) FILTER (WHERE DS_CARGO = 'PREFEITO') AS n_office,
       count(*) FILTER (WHERE length(NR_CANDIDATO) < 3 AND DS_CARGO = 'PREFEITO') AS n_both,
       count(*) AS n_rows
FROM candidacies GROUP BY ANO_ELEICAO
"""

_VOTE_VERSIONS = f"""
SELECT ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, NR_ZONA, CD_CARGO, NR_CANDIDATO,
       {_whole(_tok("CASE WHEN ANO_ELEICAO = '2000' THEN QT_VOTOS_NOMINAIS_VALIDOS ELSE QT_VOTOS_NOMINAIS END", VT))} AS votes,
       try_strptime(DT_GERACAO || ' ' || HH_GERACAO, '%d/%m/%Y %H:%M:%S') AS published_at,
       ingested_at, src_file, src_row
FROM cand_zone_votes
"""
_VERSION_ORDER = "published_at DESC NULLS LAST, ingested_at DESC, src_file DESC, src_row DESC"

_LATEST_VOTES = f"""
SELECT ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, NR_ZONA, CD_CARGO, NR_CANDIDATO, votes,
       published_at, src_file, src_row FROM (
  SELECT *, row_number() OVER (
           PARTITION BY ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, NR_ZONA, CD_CARGO, NR_CANDIDATO
           ORDER BY {_VERSION_ORDER}) AS rn
  FROM ({_VOTE_VERSIONS}))
WHERE rn = 1
"""

VOTES_UPSERT_LATEST_SQL = _LATEST_VOTES

_DECIDING_ROUNDS = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year, id_tse_elet, id_tse_loca ORDER BY round DESC) AS from_last
               FROM ({_RACES})) WHERE from_last = 1
"""

WOMAN_MAN_RACES_SQL = f"""{_BASE}, frame AS ({_MODEL_FRAME}), won AS ({_PERIOD})
SELECT r.year, r.id_tse_elet, r.id_tse_loca, r.round, w.female AS woman_won,
       CASE w.female WHEN 1 THEN r.margin_share ELSE -r.margin_share END AS margin_female,
       m.mixed_gender AS next_mixed_gender, n.elected_female AS next_elected_female
FROM ({_DECIDING_ROUNDS}) r
JOIN frame w ON w.year = r.year AND w.id_tse_loca = r.id_tse_loca AND w.ballot_num = r.winner_ballot
JOIN frame l ON l.year = r.year AND l.id_tse_loca = r.id_tse_loca AND l.ballot_num = r.runner_up_ballot
LEFT JOIN ({MIXED_GENDER_RACES_SQL}) m
  ON m.id_tse_loca = r.id_tse_loca AND TRY_CAST(m.year AS INTEGER) = TRY_CAST(r.year AS INTEGER) + 4
LEFT JOIN won n ON n.id_tse_loca = r.id_tse_loca AND TRY_CAST(n.year AS INTEGER) = TRY_CAST(r.year AS INTEGER) + 4
WHERE w.female + l.female = 1
"""

SUPPLEMENTARY_ELECTIONS_SQL = f"""{_BASE}, races AS (
  SELECT r.*, e.NM_TIPO_ELEICAO AS kind, e.DT_ELEICAO AS held, {_ratio('t.t_turnoff_m', 't.t_electorate_m')} AS turnout
  FROM ({_DECIDING_ROUNDS}) r JOIN elections e ON e.CD_ELEICAO = r.id_tse_elet
  LEFT JOIN ({_TOTALS}) t ON t.year = r.year AND t.round = r.round AND t.id_tse_elet = r.id_tse_elet
    AND t.id_tse_loca = r.id_tse_loca)
SELECT s.year, s.id_tse_loca, s.id_tse_elet, o.id_tse_elet AS ordinary_elet,
       CAST(date_diff('day', o.held, s.held) AS INTEGER) AS days_between, o.winner_ballot AS winner_before,
       s.winner_ballot AS winner_after, o.turnout AS turnout_before, s.turnout AS turnout_after
FROM races s LEFT JOIN races o ON o.kind = 'ORDINÁRIA' AND o.year = s.year AND o.id_tse_loca = s.id_tse_loca
WHERE s.kind = 'SUPLEMENTAR'
"""

_FIRST_PUBLISHED = _LATEST_VOTES.replace(
    "published_at DESC NULLS LAST, ingested_at DESC, src_file DESC, src_row DESC",
    "published_at NULLS FIRST, ingested_at, src_file, src_row")

RECOUNT_IMPACT_SQL = f"""
WITH counts AS (
  SELECT a.ANO_ELEICAO AS year, a.NR_TURNO AS round, a.CD_ELEICAO AS id_tse_elet, a.SG_UE AS id_tse_loca,
         a.NR_CANDIDATO AS ballot, a.votes AS v1, b.votes AS v2
  FROM ({_FIRST_PUBLISHED}) a JOIN ({_LATEST_VOTES}) b
    USING (ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, NR_ZONA, CD_CARGO, NR_CANDIDATO)
  WHERE CD_CARGO = '11'),
cand AS (SELECT year, round, id_tse_elet, id_tse_loca, ballot, coalesce(sum(v1), 0) AS v1, coalesce(sum(v2), 0) AS v2,
                count(*) FILTER (WHERE v1 IS DISTINCT FROM v2) AS changed FROM counts GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year, round, id_tse_elet, id_tse_loca ORDER BY v1 DESC, ballot) AS p1,
                  row_number() OVER (PARTITION BY year, round, id_tse_elet, id_tse_loca ORDER BY v2 DESC, ballot) AS p2
           FROM cand)
SELECT *, winner_first <> winner_latest AS winner_changed FROM (
  SELECT year, round, id_tse_elet, id_tse_loca, CAST(sum(changed) AS BIGINT) AS n_changed,
         CAST(sum(v1) AS BIGINT) AS votes_first, CAST(sum(v2) AS BIGINT) AS votes_latest,
         max(ballot) FILTER (WHERE p1 = 1) AS winner_first, max(ballot) FILTER (WHERE p2 = 1) AS winner_latest
  FROM ranked GROUP BY year, round, id_tse_elet, id_tse_loca)
WHERE n_changed > 0
"""

# Standings of every mayoral race over the current vote table (the stream's end state).
RACE_STANDINGS_SQL = f"""
WITH cur AS ({_LATEST_VOTES}),
cand AS (SELECT ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, NR_CANDIDATO, sum(votes) AS v
         FROM cur WHERE CD_CARGO = '11' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE
                                        ORDER BY v DESC NULLS LAST, NR_CANDIDATO) AS pos FROM cand)
SELECT r.ANO_ELEICAO AS year, r.NR_TURNO AS round, r.CD_ELEICAO AS id_tse_elet,
       r.SG_UE AS id_tse_loca, r.NR_CANDIDATO AS leader_ballot, r.v AS leader_votes,
       t.total_votes, z.zones_reported
FROM ranked r
JOIN (SELECT ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, sum(v) AS total_votes FROM cand GROUP BY ALL) t
  USING (ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE)
JOIN (SELECT ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE, count(DISTINCT NR_ZONA) AS zones_reported
      FROM cur WHERE CD_CARGO = '11' GROUP BY ALL) z
  USING (ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE)
WHERE r.pos = 1
"""

REGISTRY_CURRENT_SQL = """
SELECT SQ_CANDIDATO, NR_TURNO, ANO_ELEICAO, SG_UE, DS_CARGO, NR_CANDIDATO, DS_GENERO,
       DS_SIT_TOT_TURNO, src_file, src_row FROM (
  SELECT *, row_number() OVER (PARTITION BY SQ_CANDIDATO, NR_TURNO
                               ORDER BY ingested_at DESC, src_file DESC, src_row DESC) AS rn
  FROM candidacies) WHERE rn = 1
"""

PANEL_LITERAL_CHECKS_SQL = f"""{_BASE}, joined AS (
  SELECT v.id_total, v.year, v.id_tse_elet, v.id_tse_loca, v.id_tse_muni, v.round, v.ballot_num, v.votes_won_z,
    r.id_cand AS matched, r.cand_status2, r.cand_status4,
    CASE WHEN r.gender = 'FEMININO' THEN 1 ELSE 0 END AS female,
    CASE WHEN r.gender = 'FEMININO' AND r.cand_status4 = 'ELEITO' THEN 1 ELSE 0 END AS elected_female,
    t.t_electorate_z, t.t_turnoff_z, t.t_abstention_z, t.t_nomi_votes_z, t.t_whit_votes_z, t.t_null_votes_z,
    row_number() OVER (PARTITION BY v.year ORDER BY v.src_file, v.src_row, r.src_file NULLS FIRST,
      r.src_row NULLS FIRST, t.src_file NULLS FIRST, t.src_row NULLS FIRST) AS pos
  FROM votes v LEFT JOIN registry r ON r.id_cand = v.id_cand LEFT JOIN turnout t ON t.id_area = v.id_area),
facts AS (
  SELECT *, lag(elected_female) OVER (PARTITION BY year ORDER BY pos) AS lag_elected_female,
    CASE WHEN min(female) OVER race <> max(female) OVER race THEN 1 ELSE 0 END AS mixed_gender,
    CASE WHEN count(votes_won_z) OVER cand = count(*) OVER cand THEN sum(votes_won_z) OVER cand END AS votes_won_m,
    {", ".join(f"CASE WHEN count({c}_z) OVER muni = count(*) OVER muni THEN sum({c}_z) OVER muni END AS {c}_m"
               for c in ("t_electorate", "t_turnoff", "t_abstention", "t_nomi_votes", "t_whit_votes", "t_null_votes"))}
  FROM joined
  WINDOW race AS (PARTITION BY year, id_tse_loca), muni AS (PARTITION BY year, id_tse_loca, id_tse_elet),
    cand AS (PARTITION BY year, id_tse_loca, ballot_num, id_tse_elet))
SELECT year, id_tse_loca, ballot_num, id_total, id_tse_elet, id_tse_muni, round, cand_status2, cand_status4, female,
  elected_female, lag_elected_female, mixed_gender, votes_won_m, t_electorate_m, t_turnoff_m, t_abstention_m,
  t_nomi_votes_m, t_whit_votes_m, t_null_votes_m, t_turnoff_m - t_whit_votes_m - t_null_votes_m AS valid_votes_m
FROM facts WHERE matched IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, id_tse_loca, ballot_num ORDER BY pos) = 1
"""

ELECTORATE_MUNICIPALITY_PROFILE_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (src_file, src_row) ANO_ELEICAO AS year, TRY_CAST(CD_MUNICIPIO AS BIGINT) AS codigo_tse,
    DS_GENERO, DS_FAIXA_ETARIA, DS_GRAU_ESCOLARIDADE, {_whole('QT_ELEITORES_PERFIL')} AS n
  FROM electorate_profiles),
levels AS (
  SELECT year, codigo_tse, 'gender' AS trait, DS_GENERO AS level, n FROM rows
  UNION ALL SELECT year, codigo_tse, 'age', DS_FAIXA_ETARIA, n FROM rows
  UNION ALL SELECT year, codigo_tse, 'schooling', DS_GRAU_ESCOLARIDADE, n FROM rows),
counted AS (SELECT year, codigo_tse, trait, level, coalesce(sum(n), 0)::BIGINT AS voters FROM levels
            GROUP BY year, codigo_tse, trait, level)
SELECT *, voters::DOUBLE / nullif(sum(voters) OVER (PARTITION BY year, codigo_tse, trait), 0) AS share FROM counted
"""

ORPHAN_VOTES_CAUSES_SQL = f"""{_BASE}, flags AS ({LAST_ROUND_FLAG_SQL}),
mayors AS (SELECT DISTINCT ANO_ELEICAO AS y, CD_ELEICAO AS e, SG_UE AS l, NR_CANDIDATO AS b FROM candidacies
           WHERE DS_CARGO = 'PREFEITO'),
orphans AS (
  SELECT v.year, v.id_cand, v.votes_won_z, CASE
    WHEN EXISTS (SELECT 1 FROM flags f WHERE f.id_cand = v.id_cand AND f.last_run = 0) THEN 'earlier_round'
    WHEN EXISTS (SELECT 1 FROM flags f WHERE f.id_cand = v.id_cand) THEN 'unknown_outcome'
    WHEN EXISTS (SELECT 1 FROM mayors WHERE y = v.year AND e = v.id_tse_elet AND l = v.id_tse_loca AND b = v.ballot_num)
      THEN 'missing_round'
    WHEN EXISTS (SELECT 1 FROM mayors WHERE y = v.year AND l = v.id_tse_loca AND b = v.ballot_num) THEN 'other_election'
    ELSE 'absent' END AS cause
  FROM votes v WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.id_cand = v.id_cand))
SELECT year, cause, count(*) AS n_rows, count(DISTINCT id_cand) AS n_candidates,
  coalesce(sum(votes_won_z), 0)::BIGINT AS votes
FROM orphans GROUP BY year, cause
"""


def _standings_at_each(time: str) -> str:
    """The standings of every mayoral race at each of its times, each computed from all versions up to then."""
    race = "ANO_ELEICAO, NR_TURNO, CD_ELEICAO, SG_UE"
    return f"""
WITH versions AS (SELECT * FROM ({_VOTE_VERSIONS}) WHERE CD_CARGO = '11'),
moments AS (SELECT DISTINCT {race}, {time} AS moment FROM versions),
known AS (SELECT m.moment, v.*, row_number() OVER (PARTITION BY {race}, m.moment, NR_ZONA, NR_CANDIDATO ORDER BY {_VERSION_ORDER}) AS rn
          FROM moments m JOIN versions v USING ({race}) WHERE v.{time} IS NULL OR v.{time} <= m.moment),
zones AS (SELECT {race}, moment, count(DISTINCT NR_ZONA) AS zones_reported FROM known GROUP BY ALL),
totals AS (SELECT {race}, moment, NR_CANDIDATO, coalesce(sum(votes), 0) AS votes FROM known WHERE rn = 1 GROUP BY ALL),
ranked AS (SELECT *, sum(votes) OVER (PARTITION BY {race}, moment) AS total_votes,
                  row_number() OVER (PARTITION BY {race}, moment ORDER BY votes DESC, NR_CANDIDATO) AS place FROM totals)
SELECT ANO_ELEICAO AS year, NR_TURNO AS round, CD_ELEICAO AS id_tse_elet, SG_UE AS id_tse_loca, r.moment,
       NR_CANDIDATO AS leader_ballot, votes AS leader_votes, total_votes, zones_reported
FROM ranked r JOIN zones z USING ({race}) WHERE place = 1 AND r.moment IS NOT DISTINCT FROM z.moment
"""


RACE_RESULTS_HISTORY_SQL = f"""
SELECT * EXCLUDE (moment), moment AS valid_from,
       lead(moment) OVER (PARTITION BY year, round, id_tse_elet, id_tse_loca ORDER BY moment NULLS FIRST) AS valid_to
FROM ({_standings_at_each("published_at")})
"""

LEAD_CHANGES_SQL = f"""
SELECT * EXCLUDE (moment, zones_reported), moment AS changed_at FROM (
  SELECT *, lag(leader_ballot) OVER (PARTITION BY year, round, id_tse_elet, id_tse_loca ORDER BY moment) AS previous_ballot
  FROM ({_standings_at_each("ingested_at")}))
WHERE previous_ballot IS DISTINCT FROM leader_ballot
"""

COUNCIL_LIST_QUOTA_SQL = f"""
WITH listed AS (
  SELECT ANO_ELEICAO, CD_ELEICAO, SG_UE, NR_CANDIDATO, max(CASE WHEN DS_GENERO = 'FEMININO' THEN 1 ELSE 0 END) AS woman
  FROM candidacies WHERE DS_CARGO = 'VEREADOR' GROUP BY ALL),
won AS (SELECT ANO_ELEICAO, CD_ELEICAO, SG_UE, NR_CANDIDATO, sum(votes) AS votes
        FROM ({_LATEST_VOTES}) WHERE CD_CARGO = '13' GROUP BY ALL),
counted AS (SELECT l.*, coalesce(w.votes, 0) AS votes
            FROM listed l LEFT JOIN won w USING (ANO_ELEICAO, CD_ELEICAO, SG_UE, NR_CANDIDATO))
SELECT ANO_ELEICAO AS year, CD_ELEICAO AS id_tse_elet, SG_UE AS id_tse_loca, substr(NR_CANDIDATO, 1, 2) AS party,
       count(*) AS n_candidates, sum(woman) AS n_women, CASE WHEN 10 * sum(woman) >= 3 * count(*) THEN 1 ELSE 0 END AS quota_met,
       count(*) FILTER (woman = 1 AND votes = 0) AS n_women_no_votes,
       coalesce(sum(votes) FILTER (woman = 1), 0) AS women_votes, sum(votes) AS list_votes
FROM counted GROUP BY ALL
"""
