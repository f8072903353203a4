"""Ranges of ordered values, with few and with very many cut points."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from stowage.functions.scan import range_of


@pytest.mark.parametrize("n", [0, 1, 64, 65, 4000])
def test_range_of_each_value(spark, n):
    bounds = [3 * i - 50 for i in range(n)]
    rows = spark.range(-60, 3 * n).select("id", range_of(F.col("id"), bounds).alias("at")).collect()
    assert [r["at"] for r in rows] == [bisect_left(bounds, r["id"]) for r in rows]
