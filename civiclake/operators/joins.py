"""Join operators for a star schema.

None of them forces a broadcast, because mappings and dimensions grow with the data. Spark
broadcasts a side it has measured as small enough, and otherwise splits hot keys adaptively.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.quoting import quote
from civiclake.operators.columns import alias_expressions, select_renamed
from civiclake.session import repartition_for_fanout, get_shuffle_partitions

_ROWS_PER_SALT = 16
# Salts hash to arbitrary tasks, so many are needed per task to balance the load.
_SALTS_PER_TASK = 16


def join_crosswalk(
    facts: DataFrame, crosswalk: DataFrame, key: str, source_id: str, target_id: str
) -> DataFrame:
    """Replace ``key`` in the fact table with each id that the crosswalk maps it to.

    Rows with unmapped or null keys are dropped; duplicate mappings multiply rows.
    """
    mapping = select_renamed(crosswalk, {source_id: key, target_id: "_target"})
    renames = {"_target" if name == key else name: name for name in facts.columns}
    return select_renamed(facts.join(mapping, key), renames)


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join facts to a dimension, with the dimension's columns first."""
    return dimension.join(facts, key)


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with one row per key, using null-safe equality.

    Spark splits a hot key only if both sides come directly from a shuffle, and a plain join would
    run in the final aggregation stage. A null-safe join uses different join keys, so the completed
    aggregate is shuffled again and measured for a possible broadcast.
    """
    renamed_df = summary.withColumnRenamed(key, "_summary_key")
    return df.join(renamed_df, F.expr(f"{quote(key)} <=> _summary_key"), how).drop(
        "_summary_key"
    )


def deduplicate_to_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.selectExpr(*map(quote, columns)).distinct()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting to spread each key's output across tasks.

    A key with k rows on each side produces k * k rows, so a key too small in bytes to trigger
    adaptive skew handling can still overload a task. Its left rows, including exact duplicates,
    are therefore distributed across salts, and its right rows are replicated to each salt.
    """
    columns = list(map(quote, left.columns))
    key_columns = list(map(quote, keys))
    max_salts = F.lit(_SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession))
    salt_counts = (
        left.groupBy(*key_columns)
        .agg(F.least(F.ceil(F.count("*") / rows_per_salt), max_salts).alias("_slices"))
        .filter("_slices > 1")
    )
    # Unlike a random salt, numbering duplicate rows keeps the salts stable across task retries.
    numbered_df = left.groupBy(*columns).agg(F.expr("count(*) AS _copies"))
    numbered_df = numbered_df.selectExpr(
        *columns, "explode(sequence(1, _copies)) AS _copy"
    )
    salted_left = numbered_df.join(salt_counts, list(keys), "left").selectExpr(
        *columns,
        f"pmod(xxhash64({', '.join(columns)}, _copy), nvl(_slices, 1)) AS _slice",
    )
    replicated_right = right.join(salt_counts, list(keys), "left").selectExpr(
        "* EXCEPT (_slices)", "explode(sequence(0L, nvl(_slices, 1) - 1)) AS _slice"
    )
    left_df, right_df = (
        repartition_for_fanout(side, *key_columns, "_slice")
        for side in (salted_left, replicated_right)
    )
    # Spark's size estimates ignore the exploded rows, so neither side should be broadcast.
    return left_df.join(right_df.hint("merge"), [*keys, "_slice"]).drop("_slice")


def join_derived_columns(
    df: DataFrame,
    key: str,
    passthrough_columns: Sequence[str],
    derived_columns: Mapping[str, str],
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Self-join on ``key``, pairing each row's passthrough columns with every match's derived ones.

    If keys are unique, a projection is cheaper.
    """
    keyed_df = df.filter(f"{quote(key)} IS NOT NULL")
    left_df = keyed_df.selectExpr(*map(quote, (key, *passthrough_columns)))
    return salted_join(
        left_df,
        keyed_df.selectExpr(quote(key), *alias_expressions(derived_columns)),
        [key],
        rows_per_salt,
    )
