"""DuckDB SQL queries that define the expected output of each preparation step."""

from civiclake.plans.expected_sql import (
    DEPUTY_COLUMNS,
    LATEST_DEPUTIES,
    UNCLEANED_COLUMNS,
    clean_text_sql,
    parse_date_sql,
    strip_accents_sql,
    landed,
    format_links_sql,
    nan_to_null_sql,
    parse_quarter_sql,
    trim_whitespace_sql,
    whole,
    remove_symbols_sql,
)

_STAGED_COLUMNS = (*DEPUTY_COLUMNS, "observacao")
_NETWORKS = ["twitter", "facebook", "instagram", "youtube"]
_LINKS_EXPR = f"list_transform(string_split({format_links_sql('redesocial')}, ','), lambda x: trim(x, ' '))"
_LANDED_DEPUTIES = landed("deputy_responses", "deputy_id")


def _normalize_text_sql(expr: str) -> str:
    return trim_whitespace_sql(strip_accents_sql(expr))


def _slugify_sql(expr: str) -> str:
    return remove_symbols_sql(f"replace(lower({_normalize_text_sql(expr)}), ' ', '_')")


ASCII_FOLDED_TEXT = f"""
    SELECT file_name, {strip_accents_sql("nomecivil")} AS nomecivil,
           {strip_accents_sql("ultimostatus_nomeeleitoral")} AS ultimostatus_nomeeleitoral,
           {strip_accents_sql("municipionascimento")} AS municipionascimento,
           {strip_accents_sql("ultimostatus_descricaostatus")} AS ultimostatus_descricaostatus
    FROM deputies_staged
"""

SANITIZED_COLUMNS = f"""
    SELECT file_name, {remove_symbols_sql(f"upper({_normalize_text_sql('nomecivil')})")} AS nomecivil,
           {remove_symbols_sql(f"upper({_normalize_text_sql('ultimostatus_nomeeleitoral')})")}
               AS ultimostatus_nomeeleitoral,
           {_slugify_sql("municipionascimento")} AS municipionascimento,
           {_slugify_sql("escolaridade")} AS escolaridade, upper({_normalize_text_sql("observacao")}) AS observacao
    FROM deputies_staged
"""

SANITIZED_RECORDS = "SELECT file_name, {} FROM deputies_staged".format(
    ", ".join(
        name if name in UNCLEANED_COLUMNS else f"{clean_text_sql(name)} AS {name}"
        for name in _STAGED_COLUMNS
    )
)

EXPORTED_RECORDS = "SELECT nullif(COLUMNS(*), '') FROM deputies_staged"

PADDED_TAXPAYER_NUMBERS = """
    SELECT id, cpf AS cpf_number,
           if(length(cpf::VARCHAR) IN (9, 10), lpad(cpf::VARCHAR, 11, '0'), cpf::VARCHAR) AS cpf
    FROM deputies_raw
"""

LIFE_DATES = f"""
    SELECT id, datanascimento, {parse_date_sql("datanascimento")} AS data_nascimento,
           datafalecimento, {parse_date_sql("datafalecimento")} AS data_falecimento
    FROM deputies_raw
"""

CALENDAR_QUARTERS = f"""
    SELECT id, data_carga, a.trimestre AS date_text, {parse_quarter_sql("a.trimestre")} AS trimestre
    FROM alignment_raw a
"""

WHOLE_PERCENTAGES = f"""
    SELECT id, data_carga, perc_governismo, {whole("perc_governismo")} AS perc_governismo_trimestre
    FROM alignment_raw
"""

RACE_CATEGORIES = """
    SELECT id_parlamentar_voz, raca AS raca_text, upper(raca) AS raca FROM crosswalk_raw
"""

LINK_TEXTS = (
    f"SELECT id, {format_links_sql('redesocial')} AS redesociais FROM deputies_raw"
)

FIRST_LINKS = "SELECT id, {} FROM deputies_raw".format(
    ", ".join(
        f"if(redesocial IS NULL, NULL, coalesce({_LINKS_EXPR}[{position}], '')) AS rede_{position}"
        for position in range(1, 5)
    )
)

LINKS_BY_NETWORK = "SELECT id, {} FROM deputies_raw".format(
    ", ".join(
        f"list_filter({_LINKS_EXPR}[1:4], lambda link: contains(link, '{network}'))[1] AS {network}"
        for network in _NETWORKS
    )
)

DEPUTIES_WITH_FIRST_LINKS = f"""
    SELECT id, nomecivil, data_carga, rede_1, rede_2, rede_3, rede_4
    FROM deputies_raw JOIN ({FIRST_LINKS}) USING (id)
"""

SOCIAL_LINKS = f"""
    WITH links AS (
        SELECT id, generate_subscripts({_LINKS_EXPR}, 1)::INTEGER AS link_no, unnest({_LINKS_EXPR}) AS link
        FROM {LATEST_DEPUTIES}
    ), sorted AS (
        SELECT *, list_filter({_NETWORKS}, lambda word: contains(link, word))[1] AS network
        FROM links WHERE link != ''
    )
    SELECT *, network IS NOT NULL
              AND link_no = min(link_no) OVER (PARTITION BY id, network) AS is_first
    FROM sorted
"""

QUARTER_ROWS = rf"""
    SELECT id, afavor, n, {nan_to_null_sql("total")} AS total,
           replace(regexp_extract(name, '\d{{4}}_\d\d_\d\d'), '_', '-') AS trimestre,
           {nan_to_null_sql("cell")} AS perc_governismo
    FROM alignment_wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('trimestral.*total')))
    WHERE id IS NOT NULL
"""

PERCENTAGE_COLUMNS = (
    "SELECT id, afavor, n, total, COLUMNS('trimestral.*total') FROM alignment_wide"
)

DATED_PERCENTAGE_COLUMNS = r"""
    SELECT id, afavor, n, total, COLUMNS('trimestral_(.*)_total') AS 'perc_\1' FROM alignment_wide
"""

QUARTERLY_VOTE_COUNTS = """
    SELECT id, column_name, votes FROM alignment_wide
    UNPIVOT INCLUDE NULLS (votes FOR column_name IN (COLUMNS('trimestral.*_(afavor|n)$')))
"""

ROSTER_LINKS = f"""
    SELECT pagina, link.value ->> 'rel' AS rel, link.value ->> 'href' AS href
    FROM {landed("roster_responses", "pagina")}, json_each(body, '$.links') link
    WHERE json_type(body, '$.links') = 'ARRAY' AND link.type = 'OBJECT'
"""

PERSONAL_DETAILS = f"""
    SELECT deputy_id, body ->> '$.dados.nomeCivil' AS nomecivil,
           body ->> '$.dados.dataNascimento' AS datanascimento,
           body ->> '$.dados.municipioNascimento' AS municipionascimento
    FROM {_LANDED_DEPUTIES} WHERE json_type(body, '$.dados') = 'OBJECT'
"""

OFFICES = "SELECT deputy_id, {} FROM {}".format(
    ", ".join(
        f"body ->> '$.dados.ultimoStatus.gabinete.{name}' AS dados_ultimostatus_gabinete_{name}"
        for name in ("predio", "sala", "andar", "telefone")
    ),
    _LANDED_DEPUTIES,
)

ALIGNMENT_ENTRIES = f"""
    SELECT pagina, entry.value ->> 'id' AS id, entry.value ->> 'afavor' AS afavor,
           entry.value ->> 'n' AS n,
           regexp_replace(entry.value ->> 'total', '[.]0$', '') AS total
    FROM {landed("alignment_responses", "pagina")}, json_each(body, '$.parlamentares') entry
    WHERE entry.type = 'OBJECT'
"""

MANDATES = """
    SELECT id, ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
           ultimostatus_siglapartido AS partido_atual, ultimostatus_siglauf AS uf_atual, data_carga
    FROM deputies_raw
"""

SEATED_MANDATES = f"{MANDATES} WHERE ultimostatus_situacao = 'EXERCICIO'"

ALL_CONTACTS = """
    SELECT 'camara' AS fonte, id, ultimostatus_gabinete_telefone AS telefone,
           ultimostatus_gabinete_email AS email
    FROM deputies_raw
    UNION ALL SELECT 'radar', id_parlamentar, telefone, email FROM crosswalk_raw
"""

NON_NULL_ALIGNMENT_ROWS = """
    SELECT * FROM alignment_raw WHERE id IS NOT NULL AND NOT isnan(perc_governismo)
"""

TOTALS_PER_LOAD = "SELECT DISTINCT id, afavor, n, total, data_carga FROM alignment_raw"

VOTES_BY_CHAMBER_ID = """
    SELECT id_parlamentar AS id, afavor, n
    FROM alignment_wide JOIN crosswalk_raw ON id_parlamentar_voz = alignment_wide.id
"""

VOTES_WITH_DEPUTY = f"""
    SELECT id, nome_eleitoral_atual, partido_atual, afavor, n
    FROM ({MANDATES}) JOIN ({VOTES_BY_CHAMBER_ID}) USING (id)
"""
