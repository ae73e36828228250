"""DuckDB SQL for the expected results of the warehouse's models, loads and merges."""

from civiclake.plans.expected_sql import (
    CHAMBER_SERIES,
    LATEST_DEPUTIES,
    MAPPED_ALIGNMENT,
    RADAR_SERIES,
    parse_date_sql,
    format_links_sql,
    nan_to_null_sql,
    parse_quarter_sql,
    quarterly_series_sql,
    usable_responses_sql,
    whole,
)
from civiclake.plans.ingestion.expected_sql import (
    INGESTED_ALIGNMENT,
    ROSTER,
    fetched_deputies_sql,
    valid_alignment_sql,
)


def _network_link_sql(network: str) -> str:
    first_four_links = f"string_split({format_links_sql('redesocial')}, ',')[1:4]"
    return f"trim(list_filter({first_four_links}, lambda link: contains(link, '{network}'))[1], ' ')"


_TOTALS_EXPRS = """try_cast(afavor AS INTEGER) AS total_votos_favor_governo,
             try_cast(n AS INTEGER) AS total_votos_contra_governo,
             try_cast(total AS INTEGER) AS perc_governismo"""
_QUARTER_EXPRS = f"""{parse_quarter_sql("a.trimestre")} AS trimestre,
               {whole("a.perc_governismo")} AS perc_governismo_trimestre"""

DEPUTY_DIMENSION = f"""
    SELECT id, nomecivil AS nome_civil, ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
           ultimostatus_siglapartido AS partido_atual,
           ultimostatus_gabinete_email AS email_gabinete_atual,
           {_network_link_sql("twitter")} AS redesocial_x_twitter,
           {_network_link_sql("instagram")} AS redesocial_instagram,
           {_network_link_sql("facebook")} AS redesocial_facebook,
           {_network_link_sql("youtube")} AS redesocial_youtube,
           {format_links_sql("redesocial")} AS redesociais,
           ultimostatus_gabinete_telefone AS telefone_gabinete_atual,
           if(length(cpf::VARCHAR) IN (9, 10), lpad(cpf::VARCHAR, 11, '0'), cpf::VARCHAR) AS cpf,
           sexo, {parse_date_sql("datanascimento")} AS data_nascimento,
           {parse_date_sql("datafalecimento")} AS data_falecimento, ufnascimento AS uf_nascimento,
           municipionascimento AS municipio_nascimento, ultimostatus_siglauf AS uf_atual,
           escolaridade, ultimostatus_idlegislatura AS id_legislatura_atual,
           ultimostatus_data AS posse_data,
           ultimostatus_gabinete_predio AS numero_gabinete_predio_atual,
           ultimostatus_gabinete_andar AS numero_gabinete_andar_atual,
           ultimostatus_gabinete_nome AS numero_gabinete_sala_atual,
           ultimostatus_situacao AS situacao_atual,
           ultimostatus_condicaoeleitoral AS condicao_eleitoral_atual,
           ultimostatus_urlfoto AS foto_atual, data_carga
    FROM deputies_raw WHERE id IS NOT NULL
"""

TYPED_CROSSWALK = f"""
    SELECT id_parlamentar_voz AS id_deputado_radar, id_parlamentar AS id_deputado_congresso,
           telefone, email, upper(raca) AS raca,
           {whole("transparenciaparlamentar_estrelas")} AS transparenciaparlamentar_estrelas
    FROM crosswalk_raw
"""

TYPED_ALIGNMENT = (
    f"SELECT id, {_TOTALS_EXPRS}, {_QUARTER_EXPRS}, data_carga FROM alignment_raw a"
)

TOTAL_FACTS = f"SELECT DISTINCT id, {_TOTALS_EXPRS}, data_carga FROM {MAPPED_ALIGNMENT}"

QUARTERLY_FACTS = f"""
    SELECT id, {_QUARTER_EXPRS}, data_carga FROM {MAPPED_ALIGNMENT} a
    WHERE perc_governismo_trimestre IS NOT NULL
"""

OVERALL_ALIGNMENT = f"""
    SELECT id, nome_eleitoral_atual, partido_atual, perc_governismo
    FROM ({DEPUTY_DIMENSION}) JOIN ({TOTAL_FACTS}) USING (id)
"""

QUARTERLY_ALIGNMENT = f"""
    SELECT id, nome_eleitoral_atual, partido_atual, trimestre, perc_governismo_trimestre
    FROM ({DEPUTY_DIMENSION}) JOIN ({QUARTERLY_FACTS}) USING (id)
"""

REFRESHED_QUARTERLY_ALIGNMENT = f"""
    WITH deputies_raw AS {fetched_deputies_sql(f"({ROSTER})")}, alignment_raw AS ({INGESTED_ALIGNMENT})
    {QUARTERLY_ALIGNMENT}
"""

CURRENT_ALIGNMENT = f"""
    SELECT id, trimestre, ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
           ultimostatus_siglapartido AS partido_atual, ultimostatus_siglauf AS uf_atual,
           perc_governismo_trimestre, s.data_carga
    FROM {CHAMBER_SERIES} s JOIN {LATEST_DEPUTIES} USING (id)
"""

MODEL_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, '{layer}' AS layer, '{materialization}' AS stored_as,
               count(*) AS n_rows FROM ({query})"""
    for name, layer, materialization, query in (
        ("bronze_deputies", "bronze", "view", DEPUTY_DIMENSION),
        ("bronze_crosswalk", "bronze", "view", TYPED_CROSSWALK),
        ("bronze_alignment", "bronze", "view", TYPED_ALIGNMENT),
        ("dim_deputies", "silver", "table", DEPUTY_DIMENSION),
        ("fact_alignment_total", "silver", "table", TOTAL_FACTS),
        ("fact_alignment_quarterly", "silver", "table", QUARTERLY_FACTS),
        ("gold_alignment", "gold", "view", OVERALL_ALIGNMENT),
        ("gold_alignment_quarterly", "gold", "view", QUARTERLY_ALIGNMENT),
    )
)

_TEST_FAILURE_QUERIES = {
    "not_null": "SELECT 1 FROM {0} WHERE {1} IS NULL",
    "unique": "SELECT 1 FROM {0} WHERE {1} IS NOT NULL GROUP BY {1} HAVING count(*) > 1",
}
TEST_RESULTS = f"WITH dim_deputies AS ({DEPUTY_DIMENSION}) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test_name,
               count(*) AS failures, count(*) = 0 AS passed
        FROM ({_TEST_FAILURE_QUERIES[test].format(table, column)})"""
    for table, column, test in (
        ("deputies_raw", "id", "not_null"),
        ("deputies_raw", "id", "unique"),
        ("dim_deputies", "id", "not_null"),
        ("dim_deputies", "id", "unique"),
        ("alignment_raw", "id", "not_null"),
        ("crosswalk_raw", "id_parlamentar", "not_null"),
        ("crosswalk_raw", "id_parlamentar_voz", "not_null"),
    )
)

UPSERTED_DEPUTIES = f"""
    WITH stored AS {LATEST_DEPUTIES}, incoming AS (
        SELECT * FROM {fetched_deputies_sql("deputy_ids")}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
    ), written AS (
        SELECT incoming.* EXCLUDE (response_id, fetched_at),
               if(stored.id IS NULL, 'inserted', 'replaced') AS merge_action
        FROM incoming LEFT JOIN stored ON stored.id = incoming.id
        WHERE stored.id IS NULL OR fetched_at > stored.data_carga
    )
    SELECT * FROM written
    UNION ALL SELECT *, 'kept' FROM stored WHERE id NOT IN (SELECT id FROM written)
"""

LATEST_PERCENTAGES = f"SELECT * FROM {RADAR_SERIES}"

ALIGNMENT_CHANGES = f"""
    WITH earlier AS MATERIALIZED ({CURRENT_ALIGNMENT}),
         merged AS MATERIALIZED ({UPSERTED_DEPUTIES}),
         appended AS MATERIALIZED (
             FROM alignment_raw UNION ALL BY NAME
             SELECT * EXCLUDE (response_id) FROM {valid_alignment_sql(usable_responses_sql("alignment_responses"))})
    SELECT id, trimestre, if(b.id IS NULL, 'inserted', 'updated') AS change_type,
           a.* EXCLUDE (id, trimestre), b.nome_eleitoral_atual AS old_nome_eleitoral_atual,
           b.partido_atual AS old_partido_atual, b.uf_atual AS old_uf_atual,
           b.perc_governismo_trimestre AS old_perc_governismo_trimestre
    FROM (WITH deputies_raw AS (FROM merged), alignment_raw AS (FROM appended)
          {CURRENT_ALIGNMENT}) a
    LEFT JOIN earlier b USING (id, trimestre)
    WHERE a.nome_eleitoral_atual IS DISTINCT FROM b.nome_eleitoral_atual
       OR a.partido_atual IS DISTINCT FROM b.partido_atual
       OR a.uf_atual IS DISTINCT FROM b.uf_atual
       OR a.perc_governismo_trimestre IS DISTINCT FROM b.perc_governismo_trimestre
"""

_VALID_LOADS = """(
    FROM alignment_raw QUALIFY count(*) FILTER (
        NOT isnan(perc_governismo) AND perc_governismo NOT BETWEEN 0 AND 100
    ) OVER (PARTITION BY arquivo_origem, data_carga) = 0
)"""
ROLLBACK_CORRECTIONS = f"""
    SELECT id, trimestre, if(a.data_carga IS NULL, 'removed', 'restored') AS action,
           b.perc_governismo_trimestre AS old_perc, b.data_carga AS old_carga,
           a.perc_governismo_trimestre AS new_perc, a.data_carga AS new_carga
    FROM {RADAR_SERIES} b LEFT JOIN {quarterly_series_sql(_VALID_LOADS)} a USING (id, trimestre)
    WHERE old_perc IS DISTINCT FROM new_perc OR old_carga IS DISTINCT FROM new_carga
"""

RELOADED_CROSSWALK = f"""
    SELECT * REPLACE (
               {nan_to_null_sql("transparenciaparlamentar_estrelas")} AS transparenciaparlamentar_estrelas),
           if(id_parlamentar IS NULL, 'unmapped.csv', 'mapped.csv') AS arquivo_origem,
           if(id_parlamentar IS NULL, '2026-01-02', '2026-01-01')::TIMESTAMP AS data_carga
    FROM crosswalk_raw
"""

CROSSWALK_WITH_LINEAGE = """
    SELECT *, 'crosswalk_raw.parquet' AS arquivo_origem, TIMESTAMP '2026-01-01' AS data_carga
    FROM crosswalk_raw
"""

RAW_ALIGNMENT = "SELECT * FROM alignment_raw"

RAW_DEPUTIES = "SELECT * FROM deputies_raw"

MAPPINGS_PER_RADAR_ID = """
    SELECT id_parlamentar_voz, count(*) AS n_rows, count(DISTINCT id_parlamentar) AS n_chamber_ids,
           min(id_parlamentar) AS min_chamber_id
    FROM crosswalk_raw WHERE id_parlamentar_voz IS NOT NULL GROUP BY ALL
"""
