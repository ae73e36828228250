"""Shared column expressions and intermediate table helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.storage import materialize

# Matches a word, treating only ASCII whitespace as a delimiter.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def digest() -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text(), 256)).alias("digest")


def row_as_struct() -> Column:
    """Wrap all columns in a ``document`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("document")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a ``row_id``, unique even for duplicates and stable once written."""
    return stored(df.withColumn("row_id", F.monotonically_increasing_id()), label)
