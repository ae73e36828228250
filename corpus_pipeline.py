"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return rows of ``docs`` with the schema unchanged. The first stage drops null and
empty texts; null ids, duplicate rows and extra columns are handled as documented by each stage's
operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import (
    exact_dedup,
    jobs,
    mixing,
    near_dedup,
    packing,
    quality,
    tables,
)
from civiclake.plans.inputs import read_input
from civiclake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources whose documents mostly fail."""
    return quality.drop_low_quality_documents(docs, host="source")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the largest id in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the standard source mix by dropping, keeping or repeating unmodified rows."""
    return mixing.resample_documents(docs, jobs.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its sequence position and token ids."""
    return jobs.pack_standard_sequences(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each result to shared storage."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
