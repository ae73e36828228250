"""Parse deputies' social media links from the stringified list stored in the raw table."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.lists import (
    first_containing,
    first_keyword,
    list_to_text,
    pieces,
)
from civiclake.operators.columns import with_pushdown_barrier, alias_expressions
from civiclake.operators.joins import join_derived_columns
from civiclake.plans.current import get_latest_deputies
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import SOCIAL_NETWORKS
from civiclake.plans.warehouse.models import MAX_SOCIAL_LINKS

_LINK_TEXT_EXPR = list_to_text("redesocial")
_FIRST_LINK_EXPRS = {
    f"rede_{position}": link
    for position, link in enumerate(pieces(_LINK_TEXT_EXPR, MAX_SOCIAL_LINKS), 1)
}


def link_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deputy row's links as a comma-separated string."""
    deputies_df = read_input(spark, data_dir, "deputies_raw")
    return deputies_df.selectExpr("id", f"{_LINK_TEXT_EXPR} AS redesociais")


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deputy row's first four links as separate columns."""
    return read_input(spark, data_dir, "deputies_raw").selectExpr(
        "id", *alias_expressions(_FIRST_LINK_EXPRS)
    )


def links_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first link matching each network among a deputy row's first four links."""
    network_exprs = {
        network: first_containing(list(_FIRST_LINK_EXPRS), network)
        for network in SOCIAL_NETWORKS
    }
    return first_links(spark, data_dir).selectExpr(
        "id", *alias_expressions(network_exprs)
    )


def deputies_with_first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deputy row to the first four links of every row with the same id."""
    deputies_df = read_input(spark, data_dir, "deputies_raw")
    return join_derived_columns(
        deputies_df, "id", ["nomecivil", "data_carga"], _FIRST_LINK_EXPRS
    )


def social_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all of each deputy's current links into one row per link, with its network."""
    deputies_df = get_latest_deputies(
        read_input(spark, data_dir, "deputies_raw"), redesocial="redesocial"
    )
    links_df = with_pushdown_barrier(
        deputies_df, links=f"split({_LINK_TEXT_EXPR}, ',')"
    )
    classified_df = with_pushdown_barrier(
        links_df,
        networks=f"transform(links, link -> {first_keyword('link', SOCIAL_NETWORKS)})",
    )
    return (
        classified_df.selectExpr("id", "networks", "posexplode(links) AS (place, link)")
        .selectExpr(
            "id",
            "place + 1 AS link_no",
            "trim(link) AS link",
            "networks[place] AS network",
            "array_position(networks, networks[place]) <=> place + 1 AS is_first",
        )
        .filter("link != ''")
    )
