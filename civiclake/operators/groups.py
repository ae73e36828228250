"""Skew-resistant group aggregates joined back to each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.quoting import quote
from civiclake.operators.columns import alias_expressions
from civiclake.session import get_shuffle_partitions

# Salts hash to arbitrary partitions, so many are needed per partition to balance the load.
_SALTS_PER_PARTITION = 16
# Every task sends a group's salts to a single reducer, which limits how many are worthwhile.
_MAX_SALTS = 1024


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function or a plain join on the keys would send a whole group to one task. Instead,
    rows are salted with a hash of their values, so they should be distinct, and each group's
    aggregates are replicated only to the salts it uses. Null keys form their own group.
    """
    n_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SALTS
    )
    salted_df = df.selectExpr("*", f"pmod(xxhash64(*), {n_salts}) AS _salt")
    key_aliases = {f"_key_{i}": quote(key) for i, key in enumerate(keys)}
    aggregated_df = (
        salted_df.groupBy(*map(F.expr, alias_expressions(key_aliases)))
        .agg(
            F.expr("collect_set(_salt) AS _salts"),
            *map(F.expr, alias_expressions(aggregates)),
        )
        .filter(having)
        .selectExpr("* EXCEPT (_salts)", "explode(_salts) AS _group_salt")
    )
    key_conditions = [f"{key} <=> {alias}" for alias, key in key_aliases.items()]
    joined_df = salted_df.join(
        aggregated_df, F.expr(" AND ".join([*key_conditions, "_salt = _group_salt"]))
    )
    return joined_df.drop("_salt", "_group_salt", *key_aliases)
