"""Versioned datasets that remain readable if a write is interrupted.

Spark's overwrite mode deletes the old data before the new data is written. Here every write goes
to a new numbered version directory, which is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is ever deleted. Concurrent writers to the same dataset are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake import storage
from civiclake.operators.latest import latest_per_key
from civiclake.operators.reshape import union_all

_VERSION_DIR_PATTERN = re.compile(
    r"/(?P<number>\d{8})-(?P<kind>[a-z]+)-?(?P<label>[\w.-]*)$"
)
_SUCCESS_MARKER = "/_SUCCESS"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format, with the options for both writing and reading it."""

    name: str
    options: Mapping[str, str | bool] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass
class VersionedDataset:
    """A dataset consisting of its latest committed overwrite and all subsequent appends.

    A write with a ``label`` is idempotent: repeating it from a restarted job or a replayed
    micro-batch is a no-op. With a ``schema``, an unwritten dataset reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    file_format: FileFormat = PARQUET

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> str:
        """Overwrite the dataset and return the new version's directory."""
        return self._write(df, "replace", label, partition_by)

    def append(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> str:
        """Append rows to the dataset and return the new version's directory."""
        return self._write(df, "append", label, partition_by)

    def replace_partitions(
        self, df: DataFrame, partition_column: str, label: str = ""
    ) -> str:
        """Overwrite only the partitions present in ``df``, leaving the others unchanged."""
        return self._write(df, "partitions", label, [partition_column])

    def partition_parts(self, pattern: str = "*=*") -> dict[str, list[str]]:
        """Map each matching partition name, such as ``ano=2024``, to its current directories."""
        write_modes = {
            version.string: version["kind"] for version in self._current_versions()
        }
        paths_by_partition: dict[str, list[str]] = {}
        for path in storage.glob(self.spark, f"{self.path}/*/{pattern}"):
            version, _, partition = path.rpartition("/")
            if version in write_modes:
                previous_paths = (
                    paths_by_partition.get(partition, [])
                    if write_modes[version] == "append"
                    else []
                )
                paths_by_partition[partition] = [*previous_paths, path]
        return paths_by_partition

    def current_partitions(self) -> dict[str, str]:
        """Return the most recently written directory for each partition."""
        return {
            partition: paths[-1] for partition, paths in self.partition_parts().items()
        }

    def read(self, paths: Sequence[str] | None = None, **options: str) -> DataFrame:
        """Read the current snapshot or the given paths; later writes do not affect the result."""
        if paths is None:
            versions = self._current_versions()
            if any(version["kind"] == "partitions" for version in versions):
                return self._read_partitions()
            paths = [version.string for version in versions]
        return self._load(paths, **options)

    def current_paths(self) -> list[str]:
        """List the version directories in the current snapshot, oldest first."""
        return [version.string for version in self._current_versions()]

    def obsolete_paths(self) -> list[str]:
        """List superseded and incomplete versions, for a retention job to remove between runs."""
        active_paths = set(self.current_paths())
        if partitions_by_version := self._partitions_by_version():
            # Retain the latest version even if it is empty, since a replay looks up its label.
            active_paths = {*partitions_by_version, max(active_paths)}
        return [
            version.string
            for version in self._versions()
            if version.string not in active_paths
        ]

    def find(self, label: str) -> str | None:
        """Return the directory of the committed version with this label, or None."""
        matching_paths = (
            version.string
            for version in self._complete_versions()
            if version["label"] == label
        )
        return next(matching_paths, None)

    def _load(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths and self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.spark.read.load(
            list(paths),
            self.file_format.name,
            self.schema,
            **self.file_format.options,
            **options,
        )

    def _read_partitions(self) -> DataFrame:
        version_partitions = self._partitions_by_version().items()
        dfs = [
            self._load(paths, basePath=version) for version, paths in version_partitions
        ]
        return union_all(*dfs) if dfs else self._load([])

    def _partitions_by_version(self) -> dict[str, list[str]]:
        by_version: dict[str, list[str]] = {}
        for paths in self.partition_parts().values():
            for path in paths:
                by_version.setdefault(path.rpartition("/")[0], []).append(path)
        return by_version

    def _current_versions(self) -> list[re.Match[str]]:
        current = []
        for version in self._complete_versions():
            if version["kind"] == "replace":
                current.clear()
            current.append(version)
        return current

    def _versions(self, containing: str = "") -> list[re.Match[str]]:
        paths = storage.glob(self.spark, f"{self.path}/*{containing}")
        matches = (
            _VERSION_DIR_PATTERN.search(path.removesuffix(containing)) for path in paths
        )
        return [match for match in matches if match]

    def _complete_versions(self) -> list[re.Match[str]]:
        return self._versions(containing=_SUCCESS_MARKER)

    def _write(
        self, df: DataFrame, mode: str, label: str, partition_by: Sequence[str]
    ) -> str:
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label takes letters, digits, '_', '.' and '-' only: {label!r}"
            )
        self.schema = self.schema or df.schema
        if label and (existing_path := self.find(label)):
            return existing_path
        next_version = 1 + max(
            (int(version["number"]) for version in self._versions()), default=0
        )
        path = f"{self.path}/{next_version:08d}-{mode}{'-' if label else ''}{label}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.options(**self.file_format.options).save(path, self.file_format.name)
        return path


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``order`` values for each key.

    Merges are idempotent and order-independent. To avoid rewriting a large table for a small
    merge, up to ``max_pending`` batches are appended as deltas and deduplicated on read; the next
    merge compacts them into the table.
    """

    folder: VersionedDataset
    keys: Sequence[str]
    order: Sequence[str]
    max_pending: int = 8

    def merge(self, df: DataFrame, label: str = "") -> None:
        """Upsert a batch, which must already have one row per key."""
        if len(self.folder.current_paths()) <= self.max_pending:
            self.folder.append(df, label)
        else:
            self.folder.replace(self._latest(self.folder.read().unionByName(df)), label)

    def read(self) -> DataFrame:
        df = self.folder.read()
        return self._latest(df) if len(self.folder.current_paths()) > 1 else df

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)
