"""Skew handling for joins and aggregations in which a few hot keys hold a large share of the rows."""

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from tollbook.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, ROWS_PER_TASK
from tollbook.sources.local import create_local_df
from tollbook.storage import scratch

MAX_HOT_KEYS = 10_000

_BYTES_PER_ROW = 32
_BYTES_PER_COLUMN = 16


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Return the row count of each hot value of ``key``, an integer column or SQL expression.

    Every other value has at most ``HOT_KEY_ROWS`` rows or ``1 / MAX_HOT_KEYS`` of all rows.
    This only affects how work is distributed, never query results.
    """
    key_counts = df.groupBy(expr(key).alias("key")).count()
    hot_keys = key_counts.filter(
        f"key IS NOT NULL AND count > {HOT_KEY_ROWS.value(df.sparkSession)}"
    )
    return dict(hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS))


def is_in(key: str, values: Collection[int]) -> Column:
    """Like ``Column.isin``, but in one call to the JVM instead of one per value."""
    return expr(f"{key} IN ({', '.join(map(str, values))})" if values else "false")


def is_skewed(spark: SparkSession, max_size: int, total_size: int) -> bool:
    """Return whether the largest unit of work is at least twice one core's share of the total."""
    return max_size * spark.sparkContext.defaultParallelism >= 2 * total_size


def repartition_by_key(
    df: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition by ``key``, targeting ``ROWS_PER_TASK`` rows per partition. ``df`` should be cheap to rescan.

    Downstream aggregations and windows that include the key need no extra shuffle, and no more memory as the data
    grows. If given, ``pre_aggregate`` first reduces the rows of hot keys; it must return the same columns.
    """
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(df.count() / ROWS_PER_TASK.value(spark)),
        spark.sparkContext.defaultParallelism,
    )
    key_hash = f"xxhash64({key})"
    if pre_aggregate and (hot_keys := find_hot_keys(df, key_hash)):
        is_hot = is_in(key_hash, hot_keys)
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    return df.repartition(num_partitions, key)


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, with its estimated broadcast ``size`` in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a lookup by measuring a DataFrame that is cheap to rescan, such as a stored table."""
        return cls(df, df.agg(_estimate_size_bytes(df)).first()[0])

    @classmethod
    def computed(cls, df: DataFrame) -> Self:
        """Materialize an expensive DataFrame to scratch storage, estimating its size during the write."""
        return cls(*scratch.materialize_with_metric(df, _estimate_size_bytes(df)))

    @classmethod
    def counted(cls, df: DataFrame, max_rows: int) -> Self:
        """Create a lookup sized from a known upper bound on its row count. Assumes short values."""
        return cls(df, max_rows * _fixed_row_bytes(df))

    @classmethod
    def local(cls, spark: SparkSession, rows: Iterable[Sequence], schema: str) -> Self:
        row_list = list(rows)
        return cls.counted(create_local_df(spark, row_list, schema), len(row_list))

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_BYTES.value(self.rows.sparkSession)

    def join(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: str = "true",
    ) -> DataFrame:
        """Join ``left`` to this lookup on equal ``keys`` and a SQL ``condition`` (inner, left, semi or anti).

        A small lookup is broadcast. A large one uses a shuffle join, except for the hot keys in
        ``left``: their matching lookup rows are broadcast to avoid the shuffle, or, if those
        are still too large to broadcast, the hot keys are salted across several tasks.
        """
        if self.is_small:
            return self._join_directly(left, keys, how, condition)
        key_types = dict(left.dtypes)
        key_hash = f"xxhash64({', '.join(f'cast({name} AS {key_types[name]})' for name in keys)})"
        hot_keys = find_hot_keys(left, key_hash)
        is_hot = is_in(key_hash, hot_keys)
        cold_joined = self._join_directly(left.filter(~is_hot), keys, how, condition)
        if not hot_keys:
            return cold_joined
        hot_lookup = LookupTable.computed(self.rows.filter(is_hot))
        if hot_lookup.is_small:
            return cold_joined.unionByName(
                hot_lookup._join_directly(left.filter(is_hot), keys, how, condition)
            )
        salted_left, salted_right = _salt_hot_keys(
            left.filter(is_hot), hot_lookup.rows, key_hash, hot_keys
        )
        hot_joined = LookupTable(salted_right, hot_lookup.size)._join_directly(
            salted_left, [*keys, "_salt"], how, condition
        )
        return cold_joined.unionByName(hot_joined.drop("_salt"))

    def _join_directly(
        self, left: DataFrame, keys: Sequence[str], how: str, condition: str
    ) -> DataFrame:
        key_aliases = {name: f"_lookup_{name}" for name in keys}
        right = self.rows.withColumnsRenamed(key_aliases)
        join_condition = expr(
            " AND ".join(
                [
                    *(f"{name} = {alias}" for name, alias in key_aliases.items()),
                    f"({condition})",
                ]
            )
        )
        return left.join(
            broadcast(right) if self.is_small else right, join_condition, how
        ).drop(*key_aliases.values())


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, key: str, hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in proportion to their row counts: left rows get one ``_salt``, right rows are replicated per salt."""
    spark = left.sparkSession
    rows_per_task = sum(hot_keys.values()) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = [
        (value, math.ceil(count / rows_per_task)) for value, count in hot_keys.items()
    ]
    salt_counts_df = broadcast(
        create_local_df(spark, salt_counts, "_key bigint, _salts bigint")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts_df, expr(f"{key} = _key"))
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    return (
        with_salt(left, expr("pmod(xxhash64(to_json(struct(*))), _salts)")),
        with_salt(right, expr("explode(sequence(0, _salts - 1))")),
    )


def _fixed_row_bytes(df: DataFrame) -> int:
    return _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns)


def _estimate_size_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    size_exprs = [
        str(_fixed_row_bytes(df)),
        *(f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols),
    ]
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
