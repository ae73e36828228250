"""DuckDB SQL for the expected output of the ingestion jobs."""

from civiclake.plans.expected_sql import (
    DEPUTY_COLUMNS,
    INTEGER_COLUMNS,
    REQUIRED_COLUMNS,
    UNCLEANED_COLUMNS,
    clean_text_sql,
    landed,
    usable_responses_sql,
)

_LOAD_TIME_EXPR = "TIMESTAMP '2026-01-01' AS data_carga"


def _field_text_sql(name: str) -> str:
    if name != "redesocial":
        return f"(body ->> '$.dados.{DEPUTY_COLUMNS[name]}')"
    quoted_links = "list_transform(body ->> '$.dados.redeSocial[*]', lambda link: '''' || link || '''')"
    return f"""CASE WHEN json_type(body, '$.dados.redeSocial') = 'ARRAY'
                    THEN '[' || coalesce(array_to_string({quoted_links}, ', '), '') || ']' END"""


def _json_integer_sql(json_expr: str, path: str, text_expr: str) -> str:
    return rf"""CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT')
                     THEN try_cast({json_expr} ->> '{path}' AS BIGINT)
                     WHEN json_type({json_expr}, '{path}') = 'VARCHAR'
                     THEN try_cast(regexp_extract({text_expr}, '^\d+$') AS BIGINT) END"""


def _field_value_sql(name: str) -> str:
    text_expr = _field_text_sql(name)
    if name in INTEGER_COLUMNS:
        return _json_integer_sql(
            "body", f"$.dados.{DEPUTY_COLUMNS[name]}", clean_text_sql(text_expr)
        )
    return text_expr if name in UNCLEANED_COLUMNS else clean_text_sql(text_expr)


def valid_deputies_sql(documents_sql: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT deputy_id, response_id, fetched_at,
                   {", ".join(f"{_field_value_sql(name)} AS {name}" for name in DEPUTY_COLUMNS)}
            FROM {documents_sql}
        ) WHERE {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)}
    )"""


def _is_number_sql(text_expr: str) -> str:
    return f"coalesce(isfinite(try_cast({text_expr} AS DOUBLE)), false)"


def _alignment_validation_ctes(documents_sql: str) -> str:
    has_numeric_fields = " AND ".join(
        _is_number_sql(f"entry ->> '{name}'") for name in ("id", "afavor", "n", "total")
    )
    return rf"""
    WITH documents AS {documents_sql}, entries AS (
        SELECT response_id, e.value AS entry, (e.value ->> 'id') IS NOT NULL AS has_id,
               {has_numeric_fields} AND len(list_filter(
                   entry ->> '$.trimestral.*.total',
                   lambda total: total IS NOT NULL AND NOT {_is_number_sql("total")})) = 0 AS is_sound
        FROM documents, json_each(body, '$.parlamentares') e WHERE e.type = 'OBJECT'
    ), quarter_keys AS (
        SELECT DISTINCT response_id, key, regexp_extract(key, '\d{{4}}-\d\d-\d\d') AS date_text
        FROM entries, unnest(json_keys(entry, '$.trimestral')) AS listed (key)
    ), verdicts AS (
        SELECT response_id, pagina,
               coalesce(with_id, 0) AS n_entries, coalesce(without_id, 0) AS n_without_id,
               coalesce(n_keys, 0) AS n_quarter_keys, coalesce(undated, 0) AS n_undated_keys,
               coalesce(bad, 0) AS n_bad_entries,
               CASE WHEN n_entries = 0 OR n_quarter_keys = 0 THEN 'empty'
                    WHEN n_bad_entries > 0 OR n_undated_keys > 0 THEN 'rejected'
                    ELSE 'accepted' END AS verdict
        FROM documents
        LEFT JOIN (
            SELECT response_id, count(*) FILTER (has_id) AS with_id,
                   count(*) FILTER (NOT has_id) AS without_id,
                   count(*) FILTER (has_id AND NOT is_sound) AS bad
            FROM entries GROUP BY ALL
        ) USING (response_id)
        LEFT JOIN (
            SELECT response_id, count(*) AS n_keys, count(*) FILTER (date_text = '') AS undated
            FROM quarter_keys GROUP BY ALL
        ) USING (response_id)
    )"""


def valid_alignment_sql(documents_sql: str) -> str:
    integer_columns = ", ".join(
        f"trunc(try_cast(entry ->> '{name}' AS DECIMAL(38, 10)))::BIGINT AS {name}"
        for name in ("id", "afavor", "n")
    )
    return f"""(
        {_alignment_validation_ctes(documents_sql)}
        SELECT response_id, {integer_columns},
               round_even(try_cast(entry ->> 'total' AS DOUBLE), 0)::BIGINT AS total,
               date_text AS trimestre,
               try_cast(entry -> 'trimestral' -> key ->> 'total' AS DOUBLE) AS perc_governismo,
               'deputados_governismo_' || documents.pagina || '.json' AS arquivo_origem,
               fetched_at AS data_carga
        FROM documents JOIN verdicts USING (response_id) JOIN entries USING (response_id)
        JOIN quarter_keys USING (response_id)
        WHERE verdict = 'accepted' AND has_id
    )"""


_LANDED_DEPUTIES = landed("deputy_responses", "deputy_id")

ROSTER = f"""
    SELECT pagina, {_json_integer_sql("item.value", "$.id", "item.value ->> 'id'")} AS id,
           item.value ->> 'uri' AS uri, item.value ->> 'nome' AS nome,
           item.value ->> 'siglaPartido' AS siglapartido, item.value ->> 'siglaUf' AS siglauf,
           {_json_integer_sql("item.value", "$.idLegislatura", "item.value ->> 'idLegislatura'")}
               AS idlegislatura
    FROM {landed("roster_responses", "pagina")}, json_each(body, '$.dados') item
    WHERE json_type(body, '$.dados') = 'ARRAY' AND item.type = 'OBJECT'
"""


def fetched_deputies_sql(id_table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (deputy_id), deputy_id || '_deputado.json' AS arquivo_origem, {_LOAD_TIME_EXPR}
        FROM {valid_deputies_sql(_LANDED_DEPUTIES)} WHERE deputy_id IN (SELECT id FROM {id_table})
    )"""


INGESTED_DEPUTIES = f"SELECT * EXCLUDE (response_id, fetched_at) FROM {fetched_deputies_sql('deputy_ids')}"

INGESTED_ALIGNMENT = f"""
    SELECT * EXCLUDE (response_id, data_carga), {_LOAD_TIME_EXPR}
    FROM {valid_alignment_sql(landed("alignment_responses", "pagina"))}
"""

ALIGNMENT_VALIDATION_RESULTS = f"{_alignment_validation_ctes(usable_responses_sql('alignment_responses'))} SELECT * FROM verdicts"

_FAILED_DEPUTY_CHECKS = " UNION ALL ".join(
    f"""SELECT 'deputy' AS source_name, deputy_id AS key, response_id, fetched_at,
               '{name}' AS column_name,
               if({_field_text_sql(name)} IS NULL, 'not_null', 'coercible') AS check_name
        FROM details WHERE has_object AND {_field_value_sql(name)} IS NULL"""
    for name in REQUIRED_COLUMNS
)

FAILED_CHECKS = f"""
    {_alignment_validation_ctes(usable_responses_sql("alignment_responses"))}, faults AS (
        SELECT response_id, figure, 'is_number' AS check_name
        FROM entries, unnest(['id', 'afavor', 'n', 'total']) AS figures (figure)
        WHERE has_id AND NOT {_is_number_sql("entry ->> figure")}
        UNION SELECT response_id, 'perc_governismo', 'is_number'
        FROM entries, unnest(entry ->> '$.trimestral.*.total') AS cells (total)
        WHERE has_id AND total IS NOT NULL AND NOT {_is_number_sql("total")}
        UNION SELECT response_id, 'trimestre', 'has_date' FROM quarter_keys WHERE date_text = ''
    ), details AS (
        SELECT *, (json_type(body, '$.dados') = 'OBJECT') IS TRUE AS has_object
        FROM {usable_responses_sql("deputy_responses")}
    )
    {_FAILED_DEPUTY_CHECKS}
    UNION ALL SELECT 'deputy', deputy_id, response_id, fetched_at, 'dados', 'is_object'
    FROM details WHERE NOT has_object
    UNION ALL SELECT 'alignment', pagina, response_id, fetched_at, figure, check_name
    FROM documents JOIN verdicts USING (response_id, pagina) JOIN faults USING (response_id)
    WHERE verdict = 'rejected'
"""

STAGED_DOCUMENTS = f"""
    SELECT deputy_id, {", ".join(f"{_field_text_sql(name)} AS {name}" for name in DEPUTY_COLUMNS)}
    FROM {_LANDED_DEPUTIES} WHERE json_type(body, '$.dados') = 'OBJECT'
"""

LANDED_DOCUMENTS = f"""
    SELECT deputy_id, deputy_id || '_deputado.json' AS file_name, response_id, fetched_at, payload
    FROM {_LANDED_DEPUTIES}
"""

REQUEST_OUTCOMES = """
    SELECT id, 'https://api.camara.example/v2/deputados/' || id AS url, http_status,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN r.payload IS NULL OR NOT json_valid(r.payload) THEN 'bad_json'
                WHEN len(json_keys(r.payload)) = 0 THEN 'empty'
                ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN r.payload END AS payload
    FROM deputy_ids LEFT JOIN deputy_responses r ON deputy_id = id
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FILES_WITH_KEY = r"""
    SELECT file_name, try_cast(regexp_extract(file_name, '^\d+') AS BIGINT) AS id, csv_text
    FROM deputy_csv_files
"""
