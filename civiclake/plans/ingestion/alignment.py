"""Validate the vote tracker's alignment documents as whole batches and reshape to long format.

A document keys its entries by deputy and its metrics by date. Both are parsed as maps, so a new
deputy or quarter does not change the schema. Each document is validated within its own row, with
no aggregation or join. Its deputies are then repartitioned, so many tasks produce its output rows.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.dates import find_date_text
from civiclake.functions.documents import extract_json_entries
from civiclake.functions.numbers import parse_number, truncate_number
from civiclake.operators.columns import with_pushdown_barrier
from civiclake.operators.contracts import Check, reasons
from civiclake.operators.reshape import explode_entries
from civiclake.plans.ingestion.apis import (
    ALIGNMENT_LANDING,
    REPLAY_LOAD_TIME,
    Apis,
    LoggedApis,
)
from civiclake.plans.inputs import INPUT_SCHEMAS, read_input
from civiclake.plans.schemas import ALIGNMENT_CONTRACT
from civiclake.session import cached, repartition_for_fanout, run_concurrently
from civiclake.sources.buckets import BucketedTable
from civiclake.sources.lake import Lake, add_load_metadata
from civiclake.sources.versions import VersionedDataset

_ENTRY_SCHEMA = (
    "struct<id: string, afavor: string, n: string, total: string,"
    " trimestral: map<string, struct<total: string>>>"
)
_INTEGER_FIELDS = [
    field.name for field in ALIGNMENT_CONTRACT.fields if field.data_type == "bigint"
]

_TYPED_ENTRY_EXPR = f"""struct(
    {truncate_number("entry.id")} AS id,
    {truncate_number("entry.afavor")} AS afavor,
    {truncate_number("entry.n")} AS n,
    try_cast(rint({parse_number("entry.total")}) AS bigint) AS total,
    transform_values(
        map_filter(entry.trimestral, (key, cell) -> cell.total IS NOT NULL),
        (key, cell) -> {parse_number("cell.total")}
    ) AS percentages
)"""

# Missing values are filtered out of ``percentages``, so a null there means a non-numeric value.
_ENTRY_FAILURE_CONDITIONS = {
    **{column: f"deputy.{column} IS NULL" for column in _INTEGER_FIELDS},
    "perc_governismo": "exists(map_values(deputy.percentages), value -> value IS NULL)",
}


def parse_entries(documents_df: DataFrame) -> DataFrame:
    """Add ``entries``: the objects in a document's ``parlamentares``, with metrics as strings."""
    return with_pushdown_barrier(
        documents_df,
        entries=extract_json_entries("payload", "parlamentares", _ENTRY_SCHEMA),
    )


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Add each document's typed ``deputies``, ``quarter_keys``, counts and ``verdict``.

    A single invalid entry or undated key rejects the document and populates ``reasons``; only then
    is the payload retained. A document that would yield no rows is ``empty``, and all others are
    ``accepted``.
    """
    typed_df = with_pushdown_barrier(
        parse_entries(documents_df),
        deputies=f"transform(filter(entries, e -> e.id IS NOT NULL), entry -> {_TYPED_ENTRY_EXPR})",
        quarter_keys="""array_distinct(flatten(
            transform(entries, entry -> coalesce(map_keys(entry.trimestral), array()))))""",
    )
    with_counts_df = with_pushdown_barrier(
        typed_df,
        n_entries="bigint(size(deputies))",
        n_without_id="bigint(size(entries) - size(deputies))",
        n_quarter_keys="bigint(size(quarter_keys))",
        n_undated_keys=f"bigint(size(filter(quarter_keys, k -> {find_date_text('k')} IS NULL)))",
        n_bad_entries=(
            f"bigint(size(filter(deputies, deputy -> {' OR '.join(_ENTRY_FAILURE_CONDITIONS.values())})))"
        ),
    )
    failure_conditions = {
        Check(
            column, "is_number"
        ): f"n_bad_entries > 0 AND exists(deputies, deputy -> {condition})"
        for column, condition in _ENTRY_FAILURE_CONDITIONS.items()
    }
    failure_conditions[Check("trimestre", "has_date")] = "n_undated_keys > 0"
    is_invalid = "n_bad_entries + n_undated_keys > 0"
    return with_counts_df.selectExpr(
        "* EXCEPT (entries, payload)",
        f"""CASE WHEN n_entries = 0 OR n_quarter_keys = 0 THEN 'empty'
                 WHEN {is_invalid} THEN 'rejected' ELSE 'accepted' END AS verdict""",
        f"{reasons(failure_conditions)} AS reasons",
        f"if({is_invalid}, payload, NULL) AS payload",
    )


def explode_accepted_documents(
    validated_df: DataFrame, *document_columns: str
) -> DataFrame:
    """Explode accepted documents to one row per deputy and quarter key; missing values are null."""
    accepted_df = validated_df.filter("verdict = 'accepted'").select(
        *document_columns, "file_name", "quarter_keys", "deputies"
    )
    deputies_df = repartition_for_fanout(explode_entries(accepted_df, "deputies"))
    deputy_quarters_df = deputies_df.selectExpr("*", "explode(quarter_keys) AS key")
    return deputy_quarters_df.selectExpr(
        *document_columns,
        *_INTEGER_FIELDS,
        f"{find_date_text('key')} AS trimestre",
        "try_element_at(percentages, key) AS perc_governismo",
        "file_name AS arquivo_origem",
    )


def get_rejected_documents(validated_df: DataFrame) -> DataFrame:
    """Return the rejected documents with their full payload and failure reasons."""
    return validated_df.filter("verdict = 'rejected'").select(
        "pagina", "file_name", "response_id", "fetched_at", "payload", "reasons"
    )


def load_alignment(lake: Lake, apis: Apis, loaded_at: datetime) -> DataFrame:
    """Land and validate the pages, and replace ``raw.alignment_raw`` unless none of them passes."""
    landed_df = ALIGNMENT_LANDING.land(lake, apis.alignment_pages())
    with cached(validate_documents(landed_df)) as validated_df:
        lake.folder("quarantine", "alignment_documents").replace(
            get_rejected_documents(validated_df)
        )
        has_previous_load = lake.has_table("raw", "alignment_raw")
        if has_previous_load and validated_df.filter("verdict = 'accepted'").isEmpty():
            return lake.reopen_table("raw", "alignment_raw")
        rows_df = add_load_metadata(explode_accepted_documents(validated_df), loaded_at)
        return lake.publish_table("raw", "alignment_raw", rows_df)


@dataclass(frozen=True)
class AlignmentLoader:
    """Appends documents to ``raw.alignment_raw``, each response once, as a load of its own."""

    lake: Lake

    def unseen(self, documents_df: DataFrame, whole_log: bool = False) -> DataFrame:
        """Deduplicate responses and drop those already processed by an earlier ``append``.

        A batch is scanned first to prune the buckets of processed ids. With ``whole_log``, all
        buckets are read instead, which is cheaper than parsing the log a second time.
        """
        processed_ids_df = (
            self._seen if whole_log else self._seen.touched_by(documents_df)
        ).read()
        return documents_df.dropDuplicates(["response_id"]).join(
            processed_ids_df, "response_id", "left_anti"
        )

    def append(self, new_documents_df: DataFrame, label: str) -> None:
        """Load valid documents and quarantine invalid ones; retrying a label completes its load.

        Responses are marked as processed last, so a retry before then picks up the same ones.
        """
        quarantine = self.lake.folder("quarantine", "streamed_alignment_documents")
        with cached(
            validate_documents(ALIGNMENT_LANDING.with_file_names(new_documents_df))
        ) as validated_df:
            processed_ids_table = self._seen.touched_by(validated_df)
            rows_df = explode_accepted_documents(
                validated_df, "response_id", "fetched_at"
            )
            timestamped_df = rows_df.selectExpr(
                "* EXCEPT (fetched_at)", "fetched_at AS data_carga"
            )
            _, written_version = run_concurrently(
                self.lake.spark,
                lambda: quarantine.append(get_rejected_documents(validated_df), label),
                lambda: self._by_response.append(timestamped_df, label),
            )
            loaded_df = self._by_response.read([written_version]).drop("response_id")
            self.lake.append_to_table("raw", "alignment_raw", loaded_df, label)
            processed_ids_table.add(validated_df.select("response_id"), label)

    def read(self) -> DataFrame:
        """Return all appended rows, each with its source ``response_id``."""
        return self._by_response.read()

    def appended(self, label: str) -> DataFrame:
        """Return the rows written by the completed ``append`` with this label."""
        return self._by_response.read([self._by_response.find(label)])

    @property
    def _by_response(self) -> VersionedDataset:
        schema = f"response_id bigint, {INPUT_SCHEMAS['alignment_raw']}"
        return self.lake.folder("audit", "alignment_streamed", schema)

    @property
    def _seen(self) -> BucketedTable:
        dataset = self.lake.folder("state", "alignment_responses", "response_id bigint")
        return BucketedTable(dataset, "response_id")


def ingest_alignment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the logged alignment pages and load one row per deputy and quarter date."""
    lake = Lake.at(spark, lake_dir)
    return load_alignment(lake, LoggedApis(spark, data_dir, lake), REPLAY_LOAD_TIME)


def alignment_batch_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate every alignment document received and report whether it can be loaded."""
    lake = Lake.at(spark, lake_dir)
    responses_df = read_input(spark, data_dir, "alignment_responses")
    validated_df = validate_documents(ALIGNMENT_LANDING.usable_documents(responses_df))
    # Deduplicate redelivered responses after validation, once rows no longer carry the document.
    audit_dataset = lake.folder("audit", "alignment_verdicts")
    audit_dataset.replace(validated_df.drop("deputies", "quarter_keys").distinct())
    verdicts_df = audit_dataset.read()
    lake.folder("quarantine", "alignment_batches").replace(
        get_rejected_documents(verdicts_df)
    )
    return verdicts_df.select(
        "response_id",
        "pagina",
        "n_entries",
        "n_without_id",
        "n_quarter_keys",
        "n_undated_keys",
        "n_bad_entries",
        "verdict",
    )
