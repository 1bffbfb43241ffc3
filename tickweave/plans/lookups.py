"""Join helpers that broadcast only inputs with a known row count and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tickweave.functions.numbers import floor_div
from tickweave.plans.scratch import materialize_with_metrics
from tickweave.session import get_max_broadcast_rows

NUM_SALT_BUCKETS = 1 << 14
ROWS_PER_SALT = 1 << 12


def salt_bucket(id_column: str) -> Column:
    """Hash an ID to one of `NUM_SALT_BUCKETS` salts. Each range of `ROWS_PER_SALT` IDs shares a salt."""
    return pmod(xxhash64(floor_div(id_column, ROWS_PER_SALT)), lit(NUM_SALT_BUCKETS))


def join_skew_aware(
    df: DataFrame,
    lookup_df: DataFrame,
    salt_column: str,
    keys: Sequence[str] = ("symbol",),
    how: str = "left",
    is_cheap: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, without shuffling a hot key to a single task.

    `lookup_df` is counted and broadcast if it is small enough. Otherwise the join is salted on
    `salt_column`, an integer column that is unique within a key. Adjacent values share a salt, and
    each lookup row is replicated only to the salts its key uses, so small keys add no overhead.
    `lookup_df` is materialized during the count, unless `is_cheap` marks it as cheap to recompute.
    """
    lookup_df, row_count = (
        (lookup_df, lookup_df.count())
        if is_cheap
        else materialize_with_metrics(lookup_df, count("*"))
    )
    if row_count <= get_max_broadcast_rows(df.sparkSession):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    salted_df = df.withColumn("_salt", salt_bucket(salt_column))
    replicated_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def apply_join_hint(df: DataFrame, max_rows: float) -> DataFrame:
    """Hint a broadcast join if `max_rows` is within the broadcast limit, and a sort-merge join otherwise.

    Spark's size estimate ignores the fan-out of `explode`, so it cannot be trusted to pick the strategy.
    """
    return (
        broadcast(df)
        if max_rows <= get_max_broadcast_rows(df.sparkSession)
        else df.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null join keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
