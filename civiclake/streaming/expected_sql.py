"""DuckDB SQL for the expected contents of the streaming tables after all input is processed."""

from civiclake.plans.expected_sql import (
    PARTY_SERIES,
    DEPUTY_OBSERVATIONS,
    usable_responses_sql,
)
from civiclake.plans.ingestion.expected_sql import (
    valid_alignment_sql,
    valid_deputies_sql,
)

CURRENT_DEPUTIES = f"""
    SELECT * FROM {valid_deputies_sql(usable_responses_sql("deputy_responses"))}
    QUALIFY row_number() OVER (
        PARTITION BY deputy_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

ALIGNMENT_LOADS = (
    f"SELECT * FROM {valid_alignment_sql(usable_responses_sql('alignment_responses'))}"
)

PARTY_ALIGNMENT = f"""
    SELECT partido_atual, trimestre, count(*) AS n_deputies,
           avg(perc_governismo_trimestre) AS mean_perc, max(data_carga) AS last_carga
    FROM {PARTY_SERIES} GROUP BY ALL
"""

PARTY_SWITCHES = f"""
    SELECT response_id, deputy_id, fetched_at,
           lag(partido) OVER (PARTITION BY deputy_id ORDER BY fetched_at, response_id)
               AS from_party,
           partido AS to_party
    FROM {DEPUTY_OBSERVATIONS} WHERE partido != '' QUALIFY from_party != to_party
"""

FETCH_HEALTH = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_name, fetched_at::DATE AS fetch_day, count(*) AS n_responses,
               count(*) FILTER (http_status BETWEEN 200 AND 299) AS n_ok,
               count(*) FILTER (http_status IS NULL) AS n_timeouts,
               count(*) FILTER (http_status = 429) AS n_throttled,
               count(*) FILTER (http_status != 429 AND http_status NOT BETWEEN 200 AND 299)
                   AS n_errors
        FROM (SELECT DISTINCT * FROM {source}_responses) GROUP BY ALL"""
    for source in ("roster", "deputy", "alignment")
)
