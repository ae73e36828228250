"""Fetch log audits: schema drift, rejection reasons and roster reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.quoting import literal_array
from civiclake.operators.groups import with_group_aggregates
from civiclake.plans.ingestion import alignment, deputies
from civiclake.plans.ingestion.apis import ALIGNMENT_LANDING, DEPUTY_LANDING
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import DEPUTY_FIELDS
from civiclake.sources.delimited import write_csv
from civiclake.sources.json_documents import object_shape, shape_key
from civiclake.sources.lake import Lake
from civiclake.sources.landing import IS_USABLE
from civiclake.storage import materialize


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field and JSON type in deputy responses, when seen, and if it is declared."""
    responses = read_input(spark, data_dir, "deputy_responses")
    # There are few distinct JSON shapes, so extract fields from only one sample response per shape.
    shape_stats = (
        responses.filter(IS_USABLE)
        .selectExpr("response_id", "fetched_at", f"{shape_key('dados')} AS shape_key")
        .distinct()
        .groupBy("shape_key")
        .agg(
            F.expr("min(response_id) AS response_id"),
            F.expr("count(*) AS n_responses"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
    shapes = (
        materialize(shape_stats, "shapes")
        .join(responses.select("response_id", "payload"), "response_id")
        .dropDuplicates(["shape_key"])
        .withColumn("shape", object_shape("payload", "dados"))
    )
    leaf_fields = shapes.selectExpr(
        "*", "explode(from_json(shape, 'array<array<string>>')) AS leaf"
    )
    declared_paths = literal_array(path.lower() for path in DEPUTY_FIELDS)
    return (
        leaf_fields.groupBy(
            F.expr("leaf[0] AS field_path"), F.expr("leaf[1] AS json_type")
        )
        .agg(
            F.expr("sum(n_responses) AS n_responses"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
        .selectExpr(
            "*", f"array_contains({declared_paths}, lower(field_path)) AS declared"
        )
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures by source, column and check, for reporting upstream.

    Every usable response counts once per failed check, even if a newer one has superseded it.
    """
    deputy_docs = DEPUTY_LANDING.usable_documents(
        read_input(spark, data_dir, "deputy_responses")
    )
    pages = ALIGNMENT_LANDING.usable_documents(
        read_input(spark, data_dir, "alignment_responses")
    )
    failure_exprs = ("response_id", "fetched_at", "inline(reasons)")
    deputy_failures = deputies.validate_documents(deputy_docs).selectExpr(
        "'deputy' AS source_name", "deputy_id AS key", *failure_exprs
    )
    rejected_pages = alignment.validate_documents(pages).filter("verdict = 'rejected'")
    return (
        deputy_failures.union(
            rejected_pages.selectExpr("'alignment'", "pagina", *failure_exprs)
        )
        .distinct()
        .groupBy("source_name", "column_name", "check_name")
        .agg(
            F.expr("count(*) AS n_responses"),
            F.expr("count(DISTINCT key) AS n_keys"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )


def roster_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile the roster with the fetch log, marking each deputy landed, pending or departed.

    Pending ids are written to ``params/pending_ids``, which a restarted fetch can use as input.
    """
    attempts = (
        read_input(spark, data_dir, "deputy_responses")
        .selectExpr(
            "deputy_id AS id", "fetched_at", "response_id", f"{IS_USABLE} AS is_usable"
        )
        .distinct()
        .selectExpr("id", "struct(fetched_at, response_id) AS attempt", "is_usable")
    )
    last_usable_expr = "max(attempt) FILTER (WHERE is_usable)"
    fetch_stats = (
        with_group_aggregates(attempts, ["id"], landed=last_usable_expr)
        .groupBy("id")
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("max(landed.fetched_at) AS last_landed_at"),
            F.expr("count_if(landed IS NULL OR attempt > landed) AS n_failures_since"),
        )
    )
    roster_ids = (
        read_input(spark, data_dir, "deputy_ids").filter("id IS NOT NULL").distinct()
    )
    fetch_states = (
        roster_ids.withColumn("is_listed", F.lit(True))
        .join(fetch_stats, "id", "full")
        .filter("is_listed OR last_landed_at IS NOT NULL")
        .selectExpr(
            "id",
            """CASE WHEN is_listed IS NULL THEN 'departed'
                    WHEN last_landed_at IS NULL THEN 'pending'
                    ELSE 'landed' END AS state""",
            "coalesce(n_attempts, 0) AS n_attempts",
            "last_landed_at",
            "coalesce(n_failures_since, 0) AS n_failures_since",
        )
    )
    lake = Lake.at(spark, lake_dir)
    report_folder = lake.folder("audit", "roster_reconciliation")
    report_folder.replace(fetch_states)
    report = report_folder.read()
    write_csv(
        report.filter("state = 'pending'").select("id"),
        lake.path("params", "pending_ids"),
    )
    return report
