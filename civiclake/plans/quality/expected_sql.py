"""DuckDB SQL queries that give the expected results of the validations and audits."""

from civiclake.plans.expected_sql import (
    DEPUTY_COLUMNS,
    INTEGER_COLUMNS,
    LATEST_DEPUTIES,
    REQUIRED_COLUMNS,
    parse_date_sql,
    nan_to_null_sql,
    usable_responses_sql,
    whole,
)
from civiclake.plans.ingestion.expected_sql import FAILED_CHECKS


def _parse_integer_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT)"


def _cast_failed_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {_parse_integer_sql(expr)} IS NULL)"


def _required_check_failed_sql(name: str) -> str:
    return f"{_parse_integer_sql(name) if name in INTEGER_COLUMNS else name} IS NULL"


_ID_MAPPINGS = """(
    SELECT DISTINCT id_parlamentar_voz AS radar_id, id_parlamentar AS id FROM crosswalk_raw
    WHERE id_parlamentar_voz IS NOT NULL AND id_parlamentar IS NOT NULL
)"""

_CHAMBER_IDS = """(
    SELECT id FROM deputies_raw WHERE id IS NOT NULL
    UNION SELECT id_parlamentar FROM crosswalk_raw WHERE id_parlamentar IS NOT NULL
)"""

INFERRED_CONTRACT = " UNION ALL ".join(f"""SELECT '{name}' AS column_name,
               CASE WHEN count({name}) = 0 OR bool_or({_cast_failed_sql(name)}) THEN 'string'
                    WHEN bool_or(contains({name}, '.')) THEN 'double'
                    ELSE 'bigint' END AS data_type,
               count({name}) < count(*) AS nullable,
               if(data_type = 'string', NULL, min(try_cast({name} AS DOUBLE))) AS min_value,
               if(data_type = 'string', NULL, max(try_cast({name} AS DOUBLE))) AS max_value
        FROM deputies_staged""" for name in (*DEPUTY_COLUMNS, "observacao"))

COERCED_RECORDS = (
    "SELECT * REPLACE ({}), concat_ws(',', {}) AS failed_columns FROM {}".format(
        ", ".join(
            f"{_parse_integer_sql(f's.{name}')} AS {name}" for name in INTEGER_COLUMNS
        ),
        ", ".join(
            f"if({_cast_failed_sql(f's.{name}')}, '{name}', NULL)"
            for name in INTEGER_COLUMNS
        ),
        "deputies_staged s",
    )
)

_ALIGNMENT_INTEGERS = ("id", "afavor", "n", "total")
_CHECKS = (
    *(("deputies_staged", name, "present", "false") for name in DEPUTY_COLUMNS),
    *(
        ("deputies_staged", name, "not_null", f"{name} IS NULL")
        for name in REQUIRED_COLUMNS
    ),
    *(
        ("deputies_staged", name, "coercible", _cast_failed_sql(name))
        for name in INTEGER_COLUMNS
    ),
    *(
        ("alignment_raw", name, "present", "false")
        for name in (*_ALIGNMENT_INTEGERS, "trimestre", "perc_governismo")
    ),
    *(
        ("alignment_raw", name, "not_null", f"{name} IS NULL")
        for name in (*_ALIGNMENT_INTEGERS, "trimestre")
    ),
    *(
        ("alignment_raw", name, "coercible", "false")
        for name in (*_ALIGNMENT_INTEGERS, "perc_governismo")
    ),
)
CONTRACT_FAILURES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
               count(*) AS failures FROM {table} WHERE {failure_condition}"""
    for table, column, check, failure_condition in _CHECKS
)

_FAILED_COLUMNS = ", ".join(
    f"if(bool_or({_required_check_failed_sql(name)}), '{name}', NULL)"
    for name in sorted(REQUIRED_COLUMNS)
)
FILE_VALIDATION_RESULTS = f"""
    SELECT file_name, count(*) AS n_rows,
           count(*) FILTER ({" OR ".join(map(_required_check_failed_sql, REQUIRED_COLUMNS))}) AS n_bad_rows,
           concat_ws(',', {_FAILED_COLUMNS}) AS failed_columns, n_bad_rows = 0 AS accepted
    FROM deputies_staged GROUP BY file_name
"""

CROSSWALK_ROWS_WITHOUT_ID = """
    SELECT 'id_parlamentar_voz' AS column_name, * FROM crosswalk_raw
    WHERE id_parlamentar_voz IS NULL
    UNION ALL SELECT 'id_parlamentar', * FROM crosswalk_raw WHERE id_parlamentar IS NULL
"""

REPEATED_DEPUTY_IDS = """
    SELECT id, count(*) AS n_rows FROM deputies_raw WHERE id IS NOT NULL
    GROUP BY id HAVING n_rows > 1
"""

UNPARSEABLE_DATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS date_text,
               count(*) AS n_rows
        FROM {table} WHERE {column} IS NOT NULL AND {parse_date_sql(column)} IS NULL GROUP BY ALL"""
    for table, column in (
        ("deputies_raw", "datanascimento"),
        ("deputies_raw", "datafalecimento"),
        ("alignment_raw", "trimestre"),
    )
)

REJECTION_REASONS = f"""
    SELECT source_name, column_name, check_name, count(DISTINCT response_id) AS n_responses,
           count(DISTINCT key) AS n_keys, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen
    FROM ({FAILED_CHECKS}) GROUP BY ALL
"""

FETCH_STATES = f"""
    WITH last_usable AS (
        SELECT deputy_id AS id, max((fetched_at, response_id)) AS attempt,
               max(fetched_at) AS last_landed_at
        FROM {usable_responses_sql("deputy_responses")} GROUP BY ALL
    ), listed AS (SELECT DISTINCT id, true AS is_listed FROM deputy_ids WHERE id IS NOT NULL)
    SELECT id,
           CASE WHEN is_listed AND last_landed_at IS NOT NULL THEN 'landed'
                WHEN is_listed THEN 'pending' ELSE 'departed' END AS state,
           count(DISTINCT response_id) AS n_attempts, last_landed_at,
           count(DISTINCT response_id) FILTER (
               last_landed_at IS NULL OR (fetched_at, response_id) > attempt) AS n_failures_since
    FROM listed FULL JOIN last_usable USING (id) LEFT JOIN deputy_responses ON deputy_id = id
    GROUP BY ALL
"""

LOAD_AUDIT = f"""
    SELECT arquivo_origem, data_carga, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
           count(DISTINCT trimestre) AS n_dates,
           count(DISTINCT id || ' ' || trimestre) AS n_cells,
           count(*) - count({nan_to_null_sql("perc_governismo")}) AS n_gaps,
           count(*) FILTER ({nan_to_null_sql("perc_governismo")} NOT BETWEEN 0 AND 100) AS n_out_of_range,
           n_rows = n_cells AND n_rows = n_ids * n_dates AS is_complete
    FROM alignment_raw GROUP BY arquivo_origem, data_carga
"""

JOIN_RECONCILIATION = f"""
    SELECT id AS id_deputado_radar, count(*) AS n_raw_rows,
           count({whole("perc_governismo")}) AS n_values,
           any_value(mappings) AS n_mappings, any_value(matches) AS n_matches,
           n_values * n_matches AS n_gold_rows,
           CASE WHEN n_mappings = 0 THEN 'unmapped' WHEN n_matches = 0 THEN 'no_deputy'
                WHEN n_values = 0 THEN 'no_values' WHEN n_matches > 1 THEN 'multiplied'
                ELSE 'ok' END AS finding
    FROM (
        SELECT *, (SELECT count(*) FROM crosswalk_raw WHERE id_parlamentar_voz = a.id) AS mappings,
               (SELECT count(*) FROM crosswalk_raw JOIN deputies_raw d ON d.id = id_parlamentar
                WHERE id_parlamentar_voz = a.id) AS matches
        FROM alignment_raw a WHERE id IS NOT NULL
    ) GROUP BY id
"""

CROSSWALK_FINDINGS = f"""
    SELECT ids.id, count(DISTINCT own.radar_id) AS n_radar_ids,
           count(DISTINCT rival.id) AS n_rivals,
           CASE WHEN count(deputy.id) = 0 THEN 'unknown_deputy'
                WHEN n_radar_ids = 0 THEN 'unmapped' WHEN n_rivals > 0 THEN 'shared_radar_id'
                WHEN n_radar_ids > 1 THEN 'several_radar_ids' ELSE 'ok' END AS finding
    FROM {_CHAMBER_IDS} ids
    LEFT JOIN deputies_raw deputy ON deputy.id = ids.id
    LEFT JOIN {_ID_MAPPINGS} own ON own.id = ids.id
    LEFT JOIN {_ID_MAPPINGS} rival ON rival.radar_id = own.radar_id AND rival.id != ids.id
    GROUP BY ids.id
"""

CROSSWALK_PROPOSALS = """
    SELECT id_parlamentar_voz AS id_deputado_radar, count(DISTINCT id) AS n_candidates,
           if(n_candidates = 1, min(id), NULL) AS id_deputado_congresso
    FROM crosswalk_raw LEFT JOIN deputies_raw
      ON nullif(lower(trim(email, ' ')), '') = lower(trim(ultimostatus_gabinete_email, ' '))
    WHERE id_parlamentar_voz IS NOT NULL
    GROUP BY id_parlamentar_voz HAVING count(id_parlamentar) = 0
"""

# DuckDB's levenshtein works on bytes, so the characters of each pair are first mapped to ASCII.
NEAR_DUPLICATES = f"""
    WITH people AS (
        SELECT id, cpf, {parse_date_sql("datanascimento")} AS data_nascimento, municipionascimento,
               string_split(nomecivil, '') AS letters
        FROM {LATEST_DEPUTIES} WHERE nomecivil != '' AND municipionascimento != ''
    ), pairs AS (
        SELECT a.id AS id_a, b.id AS id_b, data_nascimento, a.letters AS one, b.letters AS other,
               list_distinct(a.letters || b.letters) AS alphabet,
               (a.cpf = b.cpf AND a.cpf > 0) IS TRUE AS same_cpf
        FROM people a JOIN people b USING (data_nascimento, municipionascimento) WHERE a.id < b.id
    )
    SELECT id_a, id_b, data_nascimento,
           levenshtein(
               array_to_string([chr(list_position(alphabet, x)) FOR x IN one], ''),
               array_to_string([chr(list_position(alphabet, x)) FOR x IN other], '')
           )::INTEGER AS distance,
           same_cpf
    FROM pairs WHERE distance <= 2
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE ties AS (
        SELECT a.id, b.id AS other FROM {_ID_MAPPINGS} a JOIN {_ID_MAPPINGS} b USING (radar_id)
        UNION SELECT a.id, b.id FROM deputies_raw a JOIN deputies_raw b USING (cpf) WHERE cpf > 0
    ), reached (id, other) AS (
        SELECT id, id FROM {_CHAMBER_IDS}
        UNION SELECT reached.id, ties.other FROM reached JOIN ties ON ties.id = reached.other
    )
    SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
    FROM reached GROUP BY id
"""
