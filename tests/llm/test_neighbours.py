"""Tests for lag and lead over a globally ordered, range-partitioned table."""

import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.llm.neighbours import partition_into_ranges


@pytest.mark.parametrize("cyclic", [False, True])
@pytest.mark.parametrize("count", [0, 1, 900])
def test_lag_and_lead_cross_partition_boundaries(spark, cyclic, count):
    keys = [None if position < 3 else (position // 3) ** 3 for position in range(count)]
    df = create_local_df(spark, enumerate(keys), "place long, id long").repartition(3)
    partitioned_df, window, is_original = partition_into_ranges(
        df, F.struct("id"), F.col("place"), cyclic=cyclic
    )
    neighbours_df = partitioned_df.withColumns(
        {"a": F.lag("place").over(window), "b": F.lead("place").over(window)}
    )
    actual = sorted(
        neighbours_df.filter(is_original).select("place", "a", "b", "range").collect()
    )

    def resolve_position(position):
        return position % count if cyclic or 0 <= position < count else None

    assert [row[:3] for row in actual] == [
        (n, resolve_position(n - 1), resolve_position(n + 1)) for n in range(count)
    ]
    assert count < 900 or len({row.range for row in actual}) > 20
