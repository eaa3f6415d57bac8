"""Helpers that unpivot numeric columns so a single aggregation can profile them all.

A narrow aggregate over stacked values qualifies for whole-stage code generation, whereas a wide
one with a set of aggregates per column does not.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.numeric import array_literal, is_not_null_or_nan
from meterline.operators.features import packed


def stack(df: DataFrame, columns: Sequence[str], *passthrough: str) -> DataFrame:
    """Unpivot ``columns`` into (``column_no``, ``value``) rows, dropping nulls and NaNs."""
    values = F.posexplode(packed(columns)).alias("column_no", "value")
    return df.select(*passthrough, values).filter(is_not_null_or_nan("value"))


def lookup_by_column_no(values: Mapping[int, float]) -> Column:
    """Return an expression that looks up a stacked row's ``column_no`` in ``values``."""
    lookup = [values.get(i) for i in range(max(values, default=0) + 1)]
    return F.get(array_literal(lookup, "double"), "column_no")


def reindex_by_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect a summary keyed by ``column_no`` and return one row per ``column_name``.

    Rows follow the order of ``columns``. A column with no values gets ``n`` = 0 and nulls for all
    other statistics.
    """
    stats_by_column = {row.column_no: row.asDict() for row in summary.collect()}
    stats_schema = summary.drop("column_no").schema
    rows = (
        (name, *map(stats_by_column.get(i, {"n": 0}).get, stats_schema.names))
        for i, name in enumerate(columns)
    )
    schema = f"column_name string, {stats_schema.toNullable().toDDL()}"
    return create_local_df(summary.sparkSession, rows, schema)
