"""File exports for external consumers: a contact directory and a quarterly alignment matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import blank_to_null
from civiclake.plans.current import (
    NAME_COLUMN_MAP,
    PARTY_COLUMN_MAP,
    STATE_COLUMN_MAP,
    get_latest_deputies,
    get_overall_percentages,
    read_party_series,
)
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import SEATED
from civiclake.sources.delimited import CSV
from civiclake.sources.json_documents import JSON_LINES
from civiclake.sources.lake import Lake
from civiclake.storage import materialize


def contact_directory(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish contact details and alignment for seated deputies as JSON partitioned by state.

    Falls back to the tracker's email or phone number when the chamber has none for the office.
    """
    crosswalk = read_input(spark, data_dir, "crosswalk_raw")
    seated_deputies = get_latest_deputies(
        read_input(spark, data_dir, "deputies_raw"),
        **NAME_COLUMN_MAP | PARTY_COLUMN_MAP | STATE_COLUMN_MAP,
        office_email=blank_to_null("lower(ultimostatus_gabinete_email)"),
        office_phone=blank_to_null("ultimostatus_gabinete_telefone"),
        is_seated=f"ultimostatus_situacao = '{SEATED}'",
    ).filter("is_seated")
    tracker_contacts = crosswalk.groupBy(F.expr("id_parlamentar AS id")).agg(
        F.expr(f"min({blank_to_null('lower(email)')}) AS tracked_email"),
        F.expr(f"min({blank_to_null('telefone')}) AS tracked_phone"),
    )
    percentages = get_overall_percentages(
        read_input(spark, data_dir, "alignment_raw"), crosswalk
    )
    contacts = (
        seated_deputies.join(tracker_contacts, "id", "left")
        .join(percentages, "id", "left")
        .selectExpr(
            "id",
            *NAME_COLUMN_MAP | PARTY_COLUMN_MAP | STATE_COLUMN_MAP,
            "coalesce(office_email, tracked_email) AS email",
            "coalesce(office_phone, tracked_phone) AS telefone",
            "perc_governismo",
        )
    )
    lake = Lake.at(spark, lake_dir)
    published_contacts = lake.publish_table("gold", "contact_directory", contacts)
    export = lake.folder("exports", "contact_directory", file_format=JSON_LINES)
    export.replace(published_contacts, partition_by=["uf_atual"])
    return published_contacts


def publish_quarter_matrix(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = (),
) -> DataFrame:
    """Export one row per deputy and year with a column per quarter, as CSV partitioned by year.

    Only partitions present in the data are overwritten, restricted to ``years`` if given.
    """
    series = read_party_series(spark, data_dir).withColumn("ano", F.year("trimestre"))
    if years:
        series = series.filter(series.ano.isin(*years))
    quarter_columns = (
        F.expr(
            f"max(if(quarter(trimestre) = {n}, perc_governismo_trimestre, NULL)) AS t{n}"
        )
        for n in range(1, 5)
    )
    matrix = materialize(
        series.groupBy("id", "ano", "partido_atual").agg(*quarter_columns),
        "quarter-matrix",
    )
    export = Lake.at(spark, lake_dir).folder(
        "exports", "quarter_matrix", file_format=CSV
    )
    export.replace_partitions(matrix, "ano")
    return matrix
