"""Hash-bucketed streaming state in the lake; a micro-batch accesses only its keys' buckets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.session import create_small_dataframe
from civiclake.sources.versions import VersionedDataset

BUCKETS_SETTING = "spark.civiclake.state.buckets"

_DEFAULT_BUCKETS = "16"


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by the hash bucket of a non-null ``key``.

    ``folder`` must have a schema. The bucket count comes from the session config on the first
    write, and from the partition directory names afterwards.
    """

    folder: VersionedDataset
    key: str
    max_parts: int = 8

    def read(self) -> DataFrame:
        """Read all buckets."""
        n_buckets = self._n_buckets()
        return Buckets(self, n_buckets, range(n_buckets)).read()

    def touched_by(self, df: DataFrame) -> "Buckets":
        """Return the buckets that the keys in ``df`` hash to."""
        n_buckets = self._n_buckets()
        bucket_rows = df.select(_hash_bucket(self.key, n_buckets)).distinct().collect()
        return Buckets(
            self, n_buckets, sorted(bucket_id for (bucket_id,) in bucket_rows)
        )

    def _n_buckets(self) -> int:
        spark = self.folder.spark
        for version_path in self.folder.current_paths():
            for partition_path in storage.glob(spark, f"{version_path}/bucket_of_*"):
                return int(
                    partition_path.rpartition("/bucket_of_")[2].partition("=")[0]
                )
        return int(spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS))


@dataclass(frozen=True)
class Buckets:
    """A subset of a table's buckets.

    Written rows must belong to these buckets. Writes are idempotent per label.
    """

    table: BucketedTable
    n_buckets: int
    numbers: Sequence[int]

    def read(self) -> DataFrame:
        paths = [path for parts in self._parts() for path in parts]
        return self.table.folder.read(paths, recursiveFileLookup="true").dropna(
            subset=self.table.key
        )

    def add(
        self,
        df: DataFrame,
        label: str,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ) -> None:
        """Append rows, rewriting these buckets with ``compact`` once any reaches ``max_parts``."""
        if max(map(len, self._parts()), default=0) < self.table.max_parts:
            self.table.folder.append(
                self._gathered(self._placed(df)), label, [self._column]
            )
        else:
            self.replace(compact(self.read().unionByName(df)), label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite these buckets. Null-key placeholder rows ensure emptied ones are replaced too."""
        placeholders_df = create_small_dataframe(
            df.sparkSession, zip(self.numbers), f"{self._column} bigint"
        )
        bucketed_df = self._placed(df).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        self.table.folder.replace_partitions(
            self._gathered(bucketed_df), self._column, label
        )

    @property
    def _column(self) -> str:
        return f"bucket_of_{self.n_buckets}"

    def _parts(self) -> list[list[str]]:
        pattern = f"{self._column}={{{','.join(map(str, self.numbers))}}}"
        return list(self.table.folder.partition_parts(pattern).values())

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._column, _hash_bucket(self.table.key, self.n_buckets))

    def _gathered(self, bucketed_df: DataFrame) -> DataFrame:
        """Rebalance by bucket, so small buckets write few files and large ones span many tasks."""
        return bucketed_df.hint("rebalance", self._column)


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))
