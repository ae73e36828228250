"""The warehouse's sources, models and data tests.

Bronze casts and renames the raw columns, silver is a star schema keyed by chamber id, and gold
reports how often each deputy votes with the government. Models are written in SQL so that any of
them can be materialized as a view.

The quarterly fact and the gold views keep every row of a frequently reloaded deputy, which skews
the join key. Their joins have no hints and no inputs aggregated on that key, so adaptive query
execution can either broadcast a small side or split the skewed partition across tasks.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from civiclake.functions.dates import parse_date, quarter_start
from civiclake.functions.lists import first_containing, list_to_text, pieces
from civiclake.functions.numbers import pad_identifier, round_to_int
from civiclake.operators.checks import DataTest
from civiclake.plans.warehouse import descriptions
from civiclake.sources.lake import TableMetadata

Materialization = Literal["view", "table"]

SOURCES = {
    "deputies_raw": descriptions.DEPUTIES_RAW,
    "crosswalk_raw": descriptions.CROSSWALK_RAW,
    "alignment_raw": descriptions.ALIGNMENT_RAW,
}

LAYER_MATERIALIZATIONS: dict[str, Materialization] = {
    "bronze": "view",
    "silver": "table",
    "gold": "view",
}


@dataclass(frozen=True)
class Model:
    """A named query over sources and models; ``stored_as`` overrides the layer's materialization."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    query: str
    stored_as: Materialization | None = None
    description: TableMetadata | None = None

    @property
    def storage(self) -> Materialization:
        return self.stored_as or LAYER_MATERIALIZATIONS[self.layer]

    def stored(self, materialization: Materialization) -> "Model":
        """Return a copy of this model with the given materialization."""
        return replace(self, stored_as=materialization)

    def query_over(self, resolve_table: Callable[[str, str], str]) -> str:
        """Return the query with each input reference replaced by ``resolve_table(layer, name)``."""
        query = self.query
        for name in self.inputs:
            query = re.sub(
                rf"\b(\w+)\.({name})\b",
                lambda match: resolve_table(*match.groups()),
                query,
            )
        return query


# The dimension searches only a deputy's first four links for each social network.
MAX_SOCIAL_LINKS = 4
_LINK_EXPRS = pieces("redesociais", MAX_SOCIAL_LINKS)

# Maps raw columns to published names. The room number comes from the office's ``nome``, not ``sala``.
BRONZE_DEPUTIES = Model(
    "bronze_deputies",
    "bronze",
    inputs=("deputies_raw",),
    description=descriptions.BRONZE_DEPUTIES,
    query=f"""
    SELECT id,
           nomecivil AS nome_civil,
           ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
           ultimostatus_siglapartido AS partido_atual,
           ultimostatus_gabinete_email AS email_gabinete_atual,
           {first_containing(_LINK_EXPRS, "twitter")} AS redesocial_x_twitter,
           {first_containing(_LINK_EXPRS, "instagram")} AS redesocial_instagram,
           {first_containing(_LINK_EXPRS, "facebook")} AS redesocial_facebook,
           {first_containing(_LINK_EXPRS, "youtube")} AS redesocial_youtube,
           redesociais,
           ultimostatus_gabinete_telefone AS telefone_gabinete_atual,
           {pad_identifier("cpf")} AS cpf,
           sexo,
           {parse_date("datanascimento")} AS data_nascimento,
           {parse_date("datafalecimento")} AS data_falecimento,
           ufnascimento AS uf_nascimento,
           municipionascimento AS municipio_nascimento,
           ultimostatus_siglauf AS uf_atual,
           escolaridade,
           ultimostatus_idlegislatura AS id_legislatura_atual,
           ultimostatus_data AS posse_data,
           ultimostatus_gabinete_predio AS numero_gabinete_predio_atual,
           ultimostatus_gabinete_andar AS numero_gabinete_andar_atual,
           ultimostatus_gabinete_nome AS numero_gabinete_sala_atual,
           ultimostatus_situacao AS situacao_atual,
           ultimostatus_condicaoeleitoral AS condicao_eleitoral_atual,
           ultimostatus_urlfoto AS foto_atual,
           data_carga
    FROM (SELECT *, {list_to_text("redesocial")} AS redesociais FROM raw.deputies_raw)
    WHERE id IS NOT NULL
    """,
)

BRONZE_CROSSWALK = Model(
    "bronze_crosswalk",
    "bronze",
    inputs=("crosswalk_raw",),
    description=descriptions.BRONZE_CROSSWALK,
    query=f"""
    SELECT bigint(id_parlamentar_voz) AS id_deputado_radar,
           bigint(id_parlamentar) AS id_deputado_congresso,
           telefone,
           email,
           upper(raca) AS raca,
           {round_to_int("transparenciaparlamentar_estrelas")} AS transparenciaparlamentar_estrelas
    FROM raw.crosswalk_raw
    """,
)

# Note the column renames: raw ``total`` is the overall percentage, while raw
# ``perc_governismo`` is the quarterly percentage.
BRONZE_ALIGNMENT = Model(
    "bronze_alignment",
    "bronze",
    inputs=("alignment_raw",),
    description=descriptions.BRONZE_ALIGNMENT,
    query=f"""
    SELECT id,
           try_cast(afavor AS int) AS total_votos_favor_governo,
           try_cast(n AS int) AS total_votos_contra_governo,
           try_cast(total AS int) AS perc_governismo,
           {quarter_start(parse_date("loaded.trimestre"))} AS trimestre,
           {round_to_int("loaded.perc_governismo")} AS perc_governismo_trimestre,
           data_carga
    FROM raw.alignment_raw AS loaded
    """,
)

DIM_DEPUTIES = Model(
    "dim_deputies",
    "silver",
    inputs=("bronze_deputies",),
    description=descriptions.DIM_DEPUTIES,
    query="SELECT * FROM bronze.bronze_deputies",
)

# A load repeats a deputy's totals on every quarterly row, so deduplicate them before the join.
FACT_ALIGNMENT_TOTAL = Model(
    "fact_alignment_total",
    "silver",
    inputs=("bronze_alignment", "bronze_crosswalk"),
    description=descriptions.FACT_ALIGNMENT_TOTAL,
    query="""
    WITH totals AS (
        SELECT DISTINCT id AS id_deputado_radar, total_votos_favor_governo,
               total_votos_contra_governo, perc_governismo, data_carga
        FROM bronze.bronze_alignment
    ), links AS (
        SELECT DISTINCT id_deputado_radar, id_deputado_congresso AS id
        FROM bronze.bronze_crosswalk
    )
    SELECT DISTINCT id, total_votos_favor_governo, total_votos_contra_governo,
           perc_governismo, data_carga
    FROM totals JOIN links USING (id_deputado_radar)
    """,
)

FACT_ALIGNMENT_QUARTERLY = Model(
    "fact_alignment_quarterly",
    "silver",
    inputs=("bronze_alignment", "bronze_crosswalk"),
    description=descriptions.FACT_ALIGNMENT_QUARTERLY,
    query="""
    SELECT links.id_deputado_congresso AS id, trimestre, perc_governismo_trimestre, data_carga
    FROM bronze.bronze_alignment AS quarters
    JOIN bronze.bronze_crosswalk AS links ON links.id_deputado_radar = quarters.id
    WHERE perc_governismo_trimestre IS NOT NULL
    """,
)

GOLD_ALIGNMENT = Model(
    "gold_alignment",
    "gold",
    inputs=("dim_deputies", "fact_alignment_total"),
    description=descriptions.GOLD_ALIGNMENT,
    query="""
    SELECT id, nome_eleitoral_atual, partido_atual, perc_governismo
    FROM silver.dim_deputies JOIN silver.fact_alignment_total USING (id)
    """,
)

GOLD_ALIGNMENT_QUARTERLY = Model(
    "gold_alignment_quarterly",
    "gold",
    inputs=("dim_deputies", "fact_alignment_quarterly"),
    description=descriptions.GOLD_ALIGNMENT_QUARTERLY,
    query="""
    SELECT id, nome_eleitoral_atual, partido_atual, trimestre, perc_governismo_trimestre
    FROM silver.dim_deputies JOIN silver.fact_alignment_quarterly USING (id)
    """,
)

# Topological order: each model comes after its dependencies.
MODELS = (
    BRONZE_DEPUTIES,
    BRONZE_CROSSWALK,
    BRONZE_ALIGNMENT,
    DIM_DEPUTIES,
    FACT_ALIGNMENT_TOTAL,
    FACT_ALIGNMENT_QUARTERLY,
    GOLD_ALIGNMENT,
    GOLD_ALIGNMENT_QUARTERLY,
)

LAYERS = dict.fromkeys(SOURCES, "raw") | {model.name: model.layer for model in MODELS}

DATA_TESTS = (
    DataTest("deputies_raw", "id", "not_null"),
    DataTest("deputies_raw", "id", "unique"),
    DataTest("alignment_raw", "id", "not_null"),
    DataTest("crosswalk_raw", "id_parlamentar", "not_null"),
    DataTest("crosswalk_raw", "id_parlamentar_voz", "not_null"),
    DataTest("dim_deputies", "id", "not_null"),
    DataTest("dim_deputies", "id", "unique"),
)
