"""Projection, filter, de-duplication and join operators over DataFrames.

General operators take column names as arguments; the trip models in
:mod:`meterline.plans.models` compose them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_column(df: DataFrame, name: str) -> str:
    """The stored spelling of a column, matching names case-insensitively."""
    by_lower = {c.lower(): c for c in df.columns}
    try:
        return by_lower[name.lower()]
    except KeyError:
        raise KeyError(f"column {name!r} not found among {df.columns}") from None


def has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in {c.lower() for c in df.columns}


@dataclass(frozen=True)
class ColumnSpec:
    """One output column: where it comes from and what it becomes.

    ``source`` names an input column (any case). ``cast`` is applied to it,
    or ``value`` gives a constant column instead of a source.
    """

    name: str
    source: str | None = None
    cast: object = None  # a callable (Column, DataType) -> Column, or a type name
    value: object = None
    value_type: str | None = None

    def column(self, df: DataFrame) -> Column:
        if self.source is None:
            lit = F.lit(self.value)
            return (lit.cast(self.value_type) if self.value_type else lit).alias(self.name)
        stored = resolve_column(df, self.source)
        col = F.col(f"`{stored}`")
        if callable(self.cast):
            col = self.cast(col, df.schema[stored].dataType)
        elif self.cast is not None:
            col = col.cast(self.cast)
        return col.alias(self.name)


def conform_columns(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Select, rename and cast to a fixed schema; other columns are dropped."""
    return df.select(*[s.column(df) for s in spec])


def require_non_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows with a value in every listed column."""
    cond = None
    for c in cols:
        term = F.col(resolve_column(df, c)).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def enforce_not_null(df: DataFrame, col: str) -> DataFrame:
    """Fail the job if ``col`` holds a NULL; otherwise pass rows through unchanged.

    The check runs inside the same scan as the write that follows, so
    enforcing a not-null contract costs no extra pass.
    """
    return df.withColumn(col, F.coalesce(
        F.col(col), F.raise_error(F.lit(f"{col} must not be NULL")).cast(df.schema[col].dataType)))


def filter_time_window(df: DataFrame, col: str, lo: str | Column | None,
                       hi: str | Column | None) -> DataFrame:
    """Keep rows whose zoneless timestamp lies in ``[lo, hi]``, both inclusive.

    The bounds are literals, so the predicate reaches the Parquet scan.
    """
    c = F.col(col)
    cond = None
    if lo is not None:
        cond = c >= F.lit(lo).cast("timestamp_ntz")
    if hi is not None:
        upper = c <= F.lit(hi).cast("timestamp_ntz")
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.filter(cond)


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by ``order`` ascending, NULLs last.

    Ordering by every non-key column makes the survivor deterministic, so
    reruns and other engines agree. Spark plans this as a top-1 window and
    limits each group before the shuffle as well as after it, so a key
    repeated in many input rows ships only one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.withColumn("_survivor_rank", F.row_number().over(w))
              .filter(F.col("_survivor_rank") == 1)
              .drop("_survivor_rank"))


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                        value: str, output: str, default_value, key_default=None) -> DataFrame:
    """Left join a code to its description; no match gives ``default_value``.

    A NULL code is read as ``key_default`` before the lookup when given. Spark
    broadcasts the lookup when its files are under the broadcast threshold.
    """
    code = F.col(key) if key_default is None else F.coalesce(F.col(key), F.lit(key_default))
    side = lookup.select(F.col(lookup_key).alias("_lookup_key"), F.col(value).alias("_lookup_value"))
    joined = df.join(side, code.cast("long") == F.col("_lookup_key").cast("long"), "left")
    return (joined.withColumn(output, F.coalesce(F.col("_lookup_value"), F.lit(default_value)))
                  .drop("_lookup_key", "_lookup_value"))


def join_dimension_roles(df: DataFrame, dim: DataFrame, dim_key: str,
                         roles: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Left join one dimension once per role.

    ``roles`` maps a foreign-key column of ``df`` to ``{dimension column:
    output column}``; unmatched keys give NULLs. A stored dimension under
    Spark's broadcast threshold is broadcast for every role, so the fact is
    not shuffled for it.
    """
    out = df
    for i, (fk, mapping) in enumerate(roles.items()):
        k = f"_dim_key_{i}"
        side = dim.select(F.col(dim_key).cast("long").alias(k),
                          *[F.col(src).alias(dst) for src, dst in mapping.items()])
        out = out.join(side, F.col(fk).cast("long") == F.col(k), "left").drop(k)
    return out


def join_dimension(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join to a dimension.

    Pass a stored dimension: its file size then lets Spark broadcast it, where
    one derived in the same plan may have the facts shuffled by a key of few values.
    """
    return df.join(dim, key, "inner")
