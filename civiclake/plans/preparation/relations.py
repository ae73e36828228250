"""Projections, filters, unions and joins over the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.columns import alias_expressions, select_renamed
from civiclake.operators.joins import (
    deduplicate_to_grain,
    join_crosswalk,
    join_dimension,
)
from civiclake.operators.reshape import drop_null_rows, filter_equals, union_all
from civiclake.plans.current import NAME_COLUMN_MAP, PARTY_COLUMN_MAP
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import SEATED

_MANDATE_COLUMNS = {
    "id": "id",
    "ultimostatus_nomeeleitoral": "nome_eleitoral_atual",
    "ultimostatus_siglapartido": "partido_atual",
    "ultimostatus_siglauf": "uf_atual",
    "data_carga": "data_carga",
}


def mandates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ballot name, party and state from raw deputy rows, using warehouse column names."""
    return select_renamed(read_input(spark, data_dir, "deputies_raw"), _MANDATE_COLUMNS)


def seated_mandates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ballot name, party and state from raw rows where the deputy was in office."""
    deputies_df = read_input(spark, data_dir, "deputies_raw")
    seated_df = filter_equals(deputies_df, "ultimostatus_situacao", SEATED)
    return select_renamed(seated_df, _MANDATE_COLUMNS)


def all_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the phone numbers and emails from both sources, keeping duplicates and nulls."""
    chamber_df = read_input(spark, data_dir, "deputies_raw").selectExpr(
        "'camara' AS fonte",
        "id",
        "ultimostatus_gabinete_telefone AS telefone",
        "ultimostatus_gabinete_email AS email",
    )
    radar_df = read_input(spark, data_dir, "crosswalk_raw").selectExpr(
        "'radar' AS fonte", "id_parlamentar AS id", "telefone", "email"
    )
    return union_all(chamber_df, radar_df)


def filled_alignment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw alignment rows that have both an id and a quarterly percentage."""
    return drop_null_rows(
        read_input(spark, data_dir, "alignment_raw"), ["id", "perc_governismo"]
    )


def totals_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overall totals repeated on every quarterly row, per radar id and load."""
    alignment_df = read_input(spark, data_dir, "alignment_raw")
    return deduplicate_to_grain(
        alignment_df, ["id", "afavor", "n", "total", "data_carga"]
    )


def votes_by_chamber_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide export's vote counts keyed by chamber id, dropping unmapped radar ids."""
    votes_df = read_input(spark, data_dir, "alignment_wide").select("id", "afavor", "n")
    crosswalk_df = read_input(spark, data_dir, "crosswalk_raw")
    return join_crosswalk(
        votes_df, crosswalk_df, "id", "id_parlamentar_voz", "id_parlamentar"
    )


def votes_with_deputy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the wide export's vote counts to the name and party of each raw deputy row."""
    deputies_df = read_input(spark, data_dir, "deputies_raw").selectExpr(
        "id", *alias_expressions(NAME_COLUMN_MAP | PARTY_COLUMN_MAP)
    )
    return join_dimension(votes_by_chamber_id(spark, data_dir), deputies_df, "id")
