"""Approximate distinct counts and quartiles stay within their stated error."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from forkcast.plans import profiling
from forkcast.sources.tables import read_stored


def test_distinct_counts_within_five_percent(spark, sf001):
    for r in profiling.run_approx_distinct_counts(spark, sf001).collect():
        exact = read_stored(spark, sf001, r["table_name"]).agg(F.count_distinct(r["column_name"])).first()[0]
        assert abs(r["n_distinct"] - exact) <= 0.05 * exact, r


def test_quartiles_within_one_percent_of_rank(spark, sf001):
    for r in profiling.run_approx_quantiles(spark, sf001).collect():
        col = read_stored(spark, sf001, r["table_name"]).select(F.col(r["column_name"]).cast("double").alias("v")).where("v is not null")
        values = sorted(x["v"] for x in col.collect())
        n = len(values)
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            closest = min(abs(rank - q * n) for rank in (lo, hi)) if not (lo <= q * n <= hi) else 0
            assert closest <= math.ceil(0.01 * n), (r, q)
