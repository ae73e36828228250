"""Input table schemas, and helpers to locate and read the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civiclake import storage
from civiclake.functions.numbers import parse_integer
from civiclake.operators.columns import require_columns
from civiclake.plans.schemas import ALIGNMENT_CONTRACT, DEPUTY_CONTRACT
from civiclake.sources.delimited import read_csv
from civiclake.sources.lake import Lake
from civiclake.sources.versions import VersionedDataset

_LINEAGE_SCHEMA = "arquivo_origem string, data_carga timestamp_ntz"
_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, payload string"

FETCH_LOGS = ("roster_responses", "deputy_responses", "alignment_responses")

# Tables with a fixed schema. ``deputies_staged`` and ``alignment_wide`` gain columns over time.
INPUT_SCHEMAS = {
    "roster_responses": f"response_id bigint, pagina bigint, {_RESPONSE_SCHEMA}",
    "deputy_responses": f"response_id bigint, deputy_id bigint, {_RESPONSE_SCHEMA}",
    "alignment_responses": f"response_id bigint, pagina bigint, {_RESPONSE_SCHEMA}",
    "deputy_ids": "id bigint",
    "deputy_csv_files": "file_name string, csv_text string",
    "deputies_raw": f"{DEPUTY_CONTRACT.ddl}, {_LINEAGE_SCHEMA}",
    "alignment_raw": f"{ALIGNMENT_CONTRACT.ddl}, {_LINEAGE_SCHEMA}",
    "alignment_unchecked": f"{ALIGNMENT_CONTRACT.ddl}, {_LINEAGE_SCHEMA}",
    "crosswalk_raw": (
        "id_parlamentar_voz bigint, id_parlamentar bigint, telefone string, email string,"
        " raca string, transparenciaparlamentar_estrelas double"
    ),
}


def resolve_input_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve a table's path: ``<table>.parquet``, a lake's logs or raw layer, or a link target."""
    parquet_path = f"{data_dir}/{table}.parquet"
    if storage.exists(spark, parquet_path):
        return parquet_path
    if storage.exists(spark, f"{data_dir}/logs/{table}"):
        # Return a glob so that a streaming read also picks up fetches logged later.
        return f"{data_dir}/logs/{table}/*"
    raw_paths = VersionedDataset(spark, f"{data_dir}/raw/{table}").current_paths()
    if not raw_paths:
        if storage.exists(spark, f"{data_dir}/links/{table}"):
            return storage.read_text(spark, f"{data_dir}/links/{table}")
        raise FileNotFoundError(f"No table {table} in {data_dir}")
    if len(raw_paths) > 1:
        raise ValueError(
            f"Table {table} is stored in several parts; read it with Lake.folder"
        )
    return raw_paths[0]


def register_input_location(lake: Lake, table: str, location: str) -> None:
    """Record a table's external location in a persistent lake, so jobs on the lake can find it."""
    location = storage.qualify_path(lake.spark, location)
    if lake.kind == "lasting" and not location.startswith(f"{lake.root}/"):
        storage.write_text(lake.spark, lake.path("links", table), location)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job.

    In a lake, the id table is stored as CSV under ``params``.
    """
    if table == "deputy_ids" and storage.exists(spark, f"{data_dir}/params/{table}"):
        return read_id_table(spark, f"{data_dir}/params/{table}")
    path = resolve_input_path(spark, data_dir, table)
    return spark.read.load(path, "parquet", INPUT_SCHEMAS.get(table))


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with an inferred schema, for jobs that inspect its actual columns."""
    return spark.read.parquet(resolve_input_path(spark, data_dir, table))


def read_id_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``id`` column of a semicolon-delimited table; raise if it is missing.

    The table is edited manually, so it may contain extra columns and values that are not valid ids.
    """
    df = read_csv(spark, path, infer_types=False)
    require_columns(df, ["id"])
    return df.selectExpr(f"{parse_integer('id')} AS id")
