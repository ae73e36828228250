"""DuckDB SQL fragments shared by the reference queries of several packages.

They favour readability over performance and reuse none of the jobs' logic, so that they provide an
independent check of the job results.
"""

from civiclake.plans.schemas import DEPUTY_FIELDS, INTEGER, PROTECTED, REQUIRED

DEPUTY_COLUMNS = {path.lower().replace(".", "_"): path for path in DEPUTY_FIELDS}


def get_columns_with_flag(flag: str) -> list[str]:
    return [
        name for name, path in DEPUTY_COLUMNS.items() if flag in DEPUTY_FIELDS[path]
    ]


INTEGER_COLUMNS = get_columns_with_flag(INTEGER)
REQUIRED_COLUMNS = get_columns_with_flag(REQUIRED)
UNCLEANED_COLUMNS = get_columns_with_flag(PROTECTED)


def parse_date_sql(expr: str) -> str:
    date_prefix = rf"regexp_extract({expr}, '^(\d{{4}}-\d\d?-\d\d?)(\D|$)', 1)"
    return f"CASE WHEN {expr} NOT LIKE '0000%' THEN try_cast({date_prefix} AS DATE) END"


def parse_quarter_sql(expr: str) -> str:
    return f"date_trunc('quarter', {parse_date_sql(expr)})::DATE"


def whole(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN try_cast(round_even({expr}, 0) AS INTEGER) END"


def nan_to_null_sql(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def format_links_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\[\]'']', '', 'g')"


def strip_accents_sql(expr: str) -> str:
    expr = f"""translate({expr}, 'ªºøđłØĐŁ‘’“”–' || chr(160), 'aoodlODL''''""- ')"""
    for char, replacement in {
        "ß": "ss",
        "æ": "ae",
        "œ": "oe",
        "Æ": "AE",
        "Œ": "OE",
        "—": "--",
    }.items():
        expr = f"replace({expr}, '{char}', '{replacement}')"
    return f"strip_accents({expr})"


def trim_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def remove_symbols_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '[^\p{{L}}\p{{Nd}}_\s\p{{Z}}]', '', 'g')"


def clean_text_sql(expr: str) -> str:
    return trim_whitespace_sql(remove_symbols_sql(f"upper({strip_accents_sql(expr)})"))


def usable_responses_sql(responses_table: str) -> str:
    return f"""(
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM {responses_table}
        WHERE http_status BETWEEN 200 AND 299 AND len(json_keys(body)) > 0
    )"""


def landed(responses_table: str, key: str) -> str:
    return f"""(
        SELECT * FROM {usable_responses_sql(responses_table)}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC) = 1
    )"""


LATEST_DEPUTIES = """(
    SELECT * FROM deputies_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_carga DESC, arquivo_origem DESC) = 1
)"""

MAPPED_ALIGNMENT = """(
    SELECT a.* REPLACE (id_parlamentar AS id)
    FROM alignment_raw a JOIN crosswalk_raw ON id_parlamentar_voz = a.id
)"""


def valid_quarterly_rows_sql(alignment_table: str) -> str:
    return f"""(
        SELECT id, {parse_quarter_sql("a.trimestre")} AS trimestre, perc_governismo, data_carga
        FROM {alignment_table} a
        WHERE id IS NOT NULL AND {parse_date_sql("a.trimestre")} IS NOT NULL
          AND perc_governismo BETWEEN 0 AND 100
    )"""


def quarterly_series_sql(alignment_table: str) -> str:
    return f"""(
        SELECT id, trimestre, {whole("perc_governismo")} AS perc_governismo_trimestre, data_carga
        FROM {valid_quarterly_rows_sql(alignment_table)}
        QUALIFY row_number() OVER (
            PARTITION BY id, trimestre ORDER BY data_carga DESC, perc_governismo DESC) = 1
    )"""


RADAR_SERIES = quarterly_series_sql("alignment_raw")
CHAMBER_SERIES = quarterly_series_sql(MAPPED_ALIGNMENT)
PARTY_SERIES = f"""(
    SELECT s.*, ultimostatus_siglapartido AS partido_atual
    FROM {CHAMBER_SERIES} s JOIN {LATEST_DEPUTIES} USING (id)
)"""

DEPUTY_OBSERVATIONS = f"""(
    SELECT deputy_id, fetched_at, response_id,
           {clean_text_sql("(body ->> '$.dados.ultimoStatus.siglaPartido')")} AS partido
    FROM {usable_responses_sql("deputy_responses")} WHERE json_type(body, '$.dados.ultimoStatus') = 'OBJECT'
)"""
