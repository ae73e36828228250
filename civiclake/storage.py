"""Small-file I/O and listings on any Spark-accessible file system, plus shared scratch space."""

import re
import tempfile
import uuid
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``qualify_path`` result, for use on executors."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_files(spark: SparkSession, pattern: str, target_dir: str) -> None:
    """Move the files that match a glob pattern into a directory on the same file system."""
    for path in glob(spark, pattern):
        file_system, source = _resolve_hadoop_path(spark, path)
        _, target = _resolve_hadoop_path(spark, f"{target_dir}/{source.getName()}")
        if not file_system.rename(source, target):
            raise OSError(f"Could not move {path} to {target_dir}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a data contract."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories if needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's part of the shared ``spark.checkpoint.dir``."""
    scratch_root = _get_scratch_root(spark)
    app_id = spark.sparkContext.applicationId
    return f"{scratch_root}/civiclake-{app_id}/{prefix}-{uuid.uuid4().hex}"


def list_leftover_scratch_dirs(spark: SparkSession) -> list[str]:
    """List other applications' scratch directories, safe to delete once those applications end."""
    scratch_dirs = glob(spark, f"{_get_scratch_root(spark)}/civiclake-*")
    return [
        path
        for path in scratch_dirs
        if not path.endswith(spark.sparkContext.applicationId)
    ]


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temp directory if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civiclake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
