"""DuckDB reference queries for the expected results of the analytics and export jobs."""

from civiclake.plans.expected_sql import (
    CHAMBER_SERIES,
    DEPUTY_COLUMNS,
    LATEST_DEPUTIES,
    MAPPED_ALIGNMENT,
    PARTY_SERIES,
    RADAR_SERIES,
    DEPUTY_OBSERVATIONS,
    parse_date_sql,
    valid_quarterly_rows_sql,
    whole,
)


def _latest_totals(condition: str) -> str:
    return f"""(
        SELECT id, total FROM {MAPPED_ALIGNMENT} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_carga DESC, total DESC) = 1
    )"""


_DEPUTIES_WITH_TOTALS = (
    f"{LATEST_DEPUTIES} d JOIN {_latest_totals('total BETWEEN 0 AND 100')} USING (id)"
)

REVISIONS = f"""
    SELECT id, trimestre, data_carga, lag(data_carga) OVER loads AS previous_carga,
           lag(max(perc_governismo)) OVER loads AS old_value, max(perc_governismo) AS new_value
    FROM {valid_quarterly_rows_sql("alignment_raw")} GROUP BY id, trimestre, data_carga
    WINDOW loads AS (PARTITION BY id, trimestre ORDER BY data_carga)
    QUALIFY old_value != new_value
"""

FIELD_CHANGES = (
    "WITH versions AS (SELECT DISTINCT * FROM deputies_raw WHERE id IS NOT NULL) "
    + " UNION ALL ".join(
        f"""(SELECT id, data_carga, arquivo_origem, '{name}' AS column_name,
                    lag({name}::VARCHAR) OVER loads AS old_value, {name}::VARCHAR AS new_value
             FROM versions WINDOW loads AS (PARTITION BY id ORDER BY data_carga, arquivo_origem)
             QUALIFY row_number() OVER loads > 1 AND old_value IS DISTINCT FROM new_value)"""
        for name in DEPUTY_COLUMNS
    )
)

PARTY_SPELLS = f"""
    WITH counted AS (
        SELECT * FROM {DEPUTY_OBSERVATIONS}
        QUALIFY response_id = max(response_id) OVER (PARTITION BY deputy_id, fetched_at)
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY deputy_id ORDER BY fetched_at)
                  - row_number() OVER (PARTITION BY deputy_id, partido ORDER BY fetched_at) AS run
        FROM counted
    )
    SELECT deputy_id, min(fetched_at) AS valid_from,
           lead(valid_from) OVER (PARTITION BY deputy_id ORDER BY valid_from) AS valid_to,
           partido, count(*) AS n_sightings
    FROM numbered GROUP BY deputy_id, partido, run
"""

PARTY_AS_OF_QUARTER = f"""
    SELECT id, trimestre, perc_governismo_trimestre, partido, fetched_at AS seen_at
    FROM {CHAMBER_SERIES} LEFT JOIN {DEPUTY_OBSERVATIONS}
      ON deputy_id = id AND fetched_at < trimestre + INTERVAL 3 MONTHS
    QUALIFY row_number() OVER (
        PARTITION BY id, trimestre ORDER BY fetched_at DESC, response_id DESC) = 1
"""

SWITCH_EFFECTS = f"""
    WITH quarters AS ({PARTY_AS_OF_QUARTER})
    SELECT a.partido AS from_party, b.partido AS to_party, count(*) AS n_switches,
           count(DISTINCT id) AS n_deputies, avg(a.perc_governismo_trimestre) AS mean_before,
           avg(b.perc_governismo_trimestre) AS mean_after,
           count(*) FILTER (b.perc_governismo_trimestre > a.perc_governismo_trimestre) AS n_rises
    FROM quarters a JOIN quarters b USING (id)
    WHERE b.trimestre = a.trimestre + INTERVAL 3 MONTHS AND a.partido != b.partido
    GROUP BY ALL
"""

CONTACT_DIRECTORY = f"""
    SELECT id, ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
           ultimostatus_siglapartido AS partido_atual, ultimostatus_siglauf AS uf_atual,
           coalesce(nullif(lower(trim(ultimostatus_gabinete_email, ' ')), ''),
                    (SELECT min(nullif(lower(trim(c.email, ' ')), '')) FROM crosswalk_raw c
                     WHERE id_parlamentar = id)) AS email,
           coalesce(nullif(trim(ultimostatus_gabinete_telefone, ' '), ''),
                    (SELECT min(nullif(trim(c.telefone, ' '), '')) FROM crosswalk_raw c
                     WHERE id_parlamentar = id)) AS telefone,
           total AS perc_governismo
    FROM {LATEST_DEPUTIES} LEFT JOIN {_latest_totals("total IS NOT NULL")} USING (id)
    WHERE ultimostatus_situacao = 'EXERCICIO'
"""

QUARTER_MATRIX = f"""
    SELECT id, year(trimestre)::INTEGER AS ano, partido_atual,
           max(perc_governismo_trimestre) FILTER (month(trimestre) = 1) AS t1,
           max(perc_governismo_trimestre) FILTER (month(trimestre) = 4) AS t2,
           max(perc_governismo_trimestre) FILTER (month(trimestre) = 7) AS t3,
           max(perc_governismo_trimestre) FILTER (month(trimestre) = 10) AS t4
    FROM {PARTY_SERIES} GROUP BY ALL
"""

PARTY_QUARTERS = f"""
    SELECT partido_atual, trimestre, count(*) AS n_deputies,
           avg(perc_governismo_trimestre) AS mean_perc,
           median(perc_governismo_trimestre::DOUBLE) AS median_perc,
           stddev_pop(perc_governismo_trimestre) AS stddev_perc
    FROM {PARTY_SERIES} GROUP BY ALL
"""

STATE_AND_PARTY_TOTALS = f"WITH rated AS (SELECT * FROM {_DEPUTIES_WITH_TOTALS}) " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {state} AS uf_atual, {party} AS partido_atual,
               count(*) AS n_deputies, avg(total) AS mean_perc, min(total)::INTEGER AS min_perc,
               max(total)::INTEGER AS max_perc
        FROM rated GROUP BY ALL HAVING count(*) > 0"""
    for grain, state, party in (
        ("state_party", "ultimostatus_siglauf", "ultimostatus_siglapartido"),
        ("state", "ultimostatus_siglauf", "NULL"),
        ("party", "NULL", "ultimostatus_siglapartido"),
        ("chamber", "NULL", "NULL"),
    )
)

DEMOGRAPHICS = f"""
    WITH described AS (
        SELECT total, sexo, escolaridade,
               (year({parse_date_sql("datanascimento")}) // 10 * 10)::VARCHAR AS decada,
               (SELECT min(nullif(upper(trim(c.raca, ' ')), '')) FROM crosswalk_raw c
                WHERE id_parlamentar = id) AS raca,
               (SELECT max({whole("transparenciaparlamentar_estrelas")})::VARCHAR FROM crosswalk_raw
                WHERE id_parlamentar = id
                  AND transparenciaparlamentar_estrelas BETWEEN 0 AND 5) AS estrelas
        FROM {_DEPUTIES_WITH_TOTALS}
    )
    SELECT attribute, category, count(*) AS n_deputies,
           count(*) / (SELECT count(*) FROM described) AS share, avg(total) AS mean_perc
    FROM described
    UNPIVOT INCLUDE NULLS (category FOR attribute IN (sexo, escolaridade, decada, raca, estrelas))
    GROUP BY attribute, category
"""

RANKING = f"""
    SELECT id, trimestre, partido_atual, perc_governismo_trimestre,
           rank() OVER (PARTITION BY trimestre ORDER BY value DESC) AS chamber_rank,
           if(partido_atual IS NULL, NULL,
              rank() OVER (PARTITION BY trimestre, partido_atual ORDER BY value DESC)
           ) AS party_rank,
           (rank() OVER (PARTITION BY trimestre ORDER BY value) - 1)
               / count(*) OVER (PARTITION BY trimestre) AS share_below
    FROM (SELECT *, perc_governismo_trimestre AS value FROM {PARTY_SERIES})
"""

TREND = f"""
    WITH series AS {RADAR_SERIES}, quarters AS (
        SELECT id, unnest(generate_series(min(trimestre), max(trimestre), INTERVAL 3 MONTHS))::DATE
                   AS trimestre
        FROM series GROUP BY id
    )
    SELECT id, trimestre, perc_governismo_trimestre,
           last_value(perc_governismo_trimestre IGNORE NULLS) OVER in_time AS carried_perc,
           perc_governismo_trimestre - lag(perc_governismo_trimestre) OVER in_time AS swing,
           avg(perc_governismo_trimestre) OVER (in_time ROWS 3 PRECEDING) AS moving_mean
    FROM quarters LEFT JOIN series USING (id, trimestre)
    WINDOW in_time AS (PARTITION BY id ORDER BY trimestre)
"""

DISSIDENT_RUNS = f"""
    WITH far AS (
        SELECT *, abs(perc_governismo_trimestre - median(perc_governismo_trimestre::DOUBLE)
                      OVER (PARTITION BY partido_atual, trimestre)) AS gap
        FROM {PARTY_SERIES} WHERE partido_atual IS NOT NULL QUALIFY gap >= 25
    ), runs AS (
        SELECT *, trimestre - INTERVAL 3 MONTHS
                  * row_number() OVER (PARTITION BY id ORDER BY trimestre) AS run
        FROM far
    )
    SELECT id, min(trimestre) AS first_quarter, max(trimestre) AS last_quarter, partido_atual,
           count(*) AS n_quarters, avg(gap) AS mean_abs_gap
    FROM runs GROUP BY id, partido_atual, run HAVING n_quarters >= 2
"""

_TEN_ITERATION_CTES = ", ".join(f"""levels_{iteration} AS MATERIALIZED (
            SELECT id, avg(perc_governismo_trimestre - effect) AS level
            FROM series JOIN effects_{iteration - 1} USING (trimestre) GROUP BY id
        ), effects_{iteration} AS MATERIALIZED (
            SELECT trimestre, avg(perc_governismo_trimestre - level) AS effect
            FROM series JOIN levels_{iteration} USING (id) GROUP BY trimestre
        )""" for iteration in range(1, 11))
ADJUSTED_LEVELS = f"""
    WITH series AS MATERIALIZED {RADAR_SERIES},
         effects_0 AS (SELECT DISTINCT trimestre, 0::DOUBLE AS effect FROM series), {_TEN_ITERATION_CTES}
    SELECT id, count(*) AS n_quarters, avg(perc_governismo_trimestre) AS raw_mean,
           level AS adjusted_mean
    FROM series JOIN levels_10 USING (id) GROUP BY id, level
"""
