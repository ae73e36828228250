"""Landing layer that stores the latest usable document per key, exactly as it was received."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.documents import is_filled_object
from civiclake.functions.quoting import literal, quote
from civiclake.operators.joins import join_summary
from civiclake.operators.latest import latest_per_key
from civiclake.sources.http import IS_SUCCESS, RESPONSE_ORDER
from civiclake.sources.lake import Lake
from civiclake.sources.versions import PARQUET, FileFormat, KeyedTable, VersionedDataset
from civiclake.storage import materialize

# A response is usable if it has a 2xx status and its body is a well-formed, non-empty JSON object.
IS_USABLE = f"{IS_SUCCESS} AND {is_filled_object('payload')}"


def filter_usable_responses(responses_df: DataFrame, key: str) -> DataFrame:
    return responses_df.filter(IS_USABLE).select(
        key, "response_id", "fetched_at", "payload"
    )


def get_latest_documents(responses_df: DataFrame, key: str) -> DataFrame:
    """Return the latest usable response for each key."""
    return latest_per_key(
        filter_usable_responses(responses_df, key), [key], RESPONSE_ORDER
    )


@dataclass(frozen=True)
class LandingZone:
    """Landing dataset for one document type. ``{}`` in ``file_name`` is a placeholder for the key.

    Each document is stored as a row with a file name rather than as a separate file, because
    listing millions of small files would be slower than reading them.
    """

    name: str
    key: str
    file_name: str
    file_format: FileFormat = PARQUET

    def usable_documents(self, responses_df: DataFrame) -> DataFrame:
        """Return all usable responses in the landing schema, without deduplicating by key."""
        return self.with_file_names(responses_df.filter(IS_USABLE))

    def land(self, lake: Lake, documents_df: DataFrame) -> DataFrame:
        """Upsert the output of ``get_latest_documents`` and return the full landing table.

        A newer document replaces the existing one for its key; other keys are unchanged.
        """
        landing_table = KeyedTable(
            self._folder(lake, documents_df), [self.key], RESPONSE_ORDER
        )
        landing_table.merge(self.with_file_names(documents_df))
        return landing_table.read()

    def without_superseded(self, lake: Lake, responses_df: DataFrame) -> DataFrame:
        """Filter out responses that are no newer than the landed document for their key.

        Only the key and ordering columns are compared. The result is materialized; otherwise Spark
        would push a later payload filter below the join and parse the entire log.
        """
        dataset = self._folder(lake, responses_df)
        if not dataset.current_paths():
            return responses_df
        sort_key = F.struct(*RESPONSE_ORDER)
        landed_df = (
            dataset.read().groupBy(quote(self.key)).agg(F.max(sort_key).alias("landed"))
        )
        newer_df = join_summary(responses_df, landed_df, self.key, "left").filter(
            F.isnull("landed") | (sort_key > F.col("landed"))
        )
        newer_ids_df = materialize(newer_df.select("response_id"), "newer-response-ids")
        return materialize(
            responses_df.join(newer_ids_df, "response_id", "left_semi"),
            "newer-responses",
        )

    def with_file_names(self, documents_df: DataFrame) -> DataFrame:
        key = quote(self.key)
        file_name_expr = (
            f"replace({literal(self.file_name)}, '{{}}', string({key})) AS file_name"
        )
        return documents_df.selectExpr(
            key, file_name_expr, "response_id", "fetched_at", "payload"
        )

    def _folder(self, lake: Lake, documents_df: DataFrame) -> VersionedDataset:
        schema = self.with_file_names(documents_df).schema
        return lake.folder("landing", self.name, schema, self.file_format)
