"""Exact quantiles by linear interpolation, without sorting or shuffling the whole column.

The q-quantile of n sorted values (numbered from 0) lies at position q * (n - 1),
between the two neighbouring values in proportion.  A sketch of the column first brackets
each quantile; its rank error has a proven bound, and the bracket is wider than that.  One
more pass counts the values below the bracket and keeps only the different values
within it, which are then ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.session import checkpoint_base

# The sketch's ranks are off by one part in so many at most.
ACCURACY = 5000
# The brackets of so many groups are small enough to send to every task; those of more are joined by a shuffle.
FEW_GROUPS = 10_000
# Half the width of a bracket, as a share of the column: the sketch's error twice over.
MARGIN = 2.0 / ACCURACY


def _brackets(values: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(keys, at0, least0, most0, ...): the position of each quantile and bounds of the values there."""
    cuts = [min(max(p + side * MARGIN, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketched = values.groupBy(*keys).agg(
        F.count("_v").alias("n"), F.min("_v").alias("least"), F.max("_v").alias("most"), F.percentile_approx("_v", cuts, ACCURACY).alias("cuts")
    )
    found = []
    for i, p in enumerate(probs):
        # In a short column, or near an end, rounded ranks may pass a cut: the bracket then reaches to the end.
        least = F.when((F.col("n") < ACCURACY) | F.lit(p <= 2 * MARGIN), F.col("least")).otherwise(F.col("cuts")[2 * i])
        most = F.when((F.col("n") < ACCURACY) | F.lit(p >= 1 - 2 * MARGIN), F.col("most")).otherwise(F.col("cuts")[2 * i + 1])
        found += [(F.lit(float(p)) * (F.col("n") - 1)).alias(f"at{i}"), least.alias(f"least{i}"), most.alias(f"most{i}")]
    return sketched.select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], *found)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """Per group of ``keys``: one row with ``q0..q{m-1}`` for the ``m`` probabilities.

    Null values are ignored; a group without values is absent.  The values within the
    brackets are ranked in ``partitions`` parts.
    """
    keys, each = list(keys), range(len(probs))
    checkpoint_base(df.sparkSession)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    brackets = _brackets(values, keys, probs).checkpoint()
    if brackets.count() <= FEW_GROUPS:
        brackets = F.broadcast(brackets)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(keys)], F.lit(True))

    # The bounds cut the column into stretches; between brackets a stretch is counted as a whole.
    v = F.col("_v")
    inside = reduce(or_, [(v >= F.col(f"least{i}")) & (v <= F.col(f"most{i}")) for i in each])
    stretch = reduce(add, [(v >= F.col(f"least{i}")).cast("int") + (v > F.col(f"most{i}")).cast("int") for i in each])
    cut = values.join(brackets, same).select(*keys, stretch.alias("_s"), F.when(inside, v).alias("_v"))
    counted = cut.groupBy(*keys, "_s", "_v").agg(F.count(F.lit(1)).alias("_n"))

    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(parts, *keys, "_s", "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    before = before.select(*[F.col(k).alias(f"_b{j}") for j, k in enumerate(keys)], F.col("_part").alias("_of"), "_before")
    here = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_b{j}")) for j, k in enumerate(keys)], F.col("_part") == F.col("_of"))
    running = Window.partitionBy("_part", *keys).orderBy("_s", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("_upto", F.sum("_n").over(running)).join(before, here).join(brackets, same)
    end = F.col("_before") + F.col("_upto")

    def ranked(rank: F.Column) -> F.Column:
        return F.max(F.when((rank < end) & (rank >= end - F.col("_n")), F.col("_v")))

    sides = [ranked(side(f"at{i}")).alias(f"{side.__name__}{i}") for i in each for side in (F.floor, F.ceil)]
    found = placed.groupBy(*keys).agg(*sides, *[F.first(f"at{i}").alias(f"at{i}") for i in each])
    return found.select(*keys, *[(F.col(f"floor{i}") + (F.col(f"ceil{i}") - F.col(f"floor{i}")) * (F.col(f"at{i}") % 1)).alias(f"q{i}") for i in each])
