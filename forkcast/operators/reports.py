"""Descriptive reports: the tables behind the exploration charts.

Reports over orders use all orders, whatever their status.  Null group keys
are left out.  Reports that need restaurant attributes aggregate the order or
review table per restaurant first, so the join that follows is
restaurant-sized and a restaurant holding a large share of orders is one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.relational import attach_scalars, top_k
from forkcast.sources.typed import typed_orders, year_month

# The day order of the order time slots.
TIME_SLOTS = ("Breakfast", "Lunch", "Snacks", "Dinner", "Late Night")

# Columns of the correlation report, in report order.
CORRELATION_COLUMNS = ("total_amount", "discount_applied", "delivery_time_mins", "avg_price_for_two", "overall_rating")


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """(key, n) for each non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def share_by(df: DataFrame, key: str) -> DataFrame:
    """(key, n, pct) with pct the share of rows with a non-null key."""
    counts = count_by(df, key)
    total = counts.agg(F.sum("n").alias("_total"))
    return attach_scalars(counts, total).select(
        key, "n", (F.col("n") * F.lit(100.0) / F.col("_total")).alias("pct")
    )


def restaurants_per_city(restaurants: DataFrame) -> DataFrame:
    """(city, n): restaurants per city, inactive included."""
    return count_by(restaurants, "city")


def top_cuisines(restaurants: DataFrame, k: int = 10) -> DataFrame:
    """(rank, cuisine_type, n): the ``k`` most common cuisines, ties by label."""
    ranked = top_k(count_by(restaurants, "cuisine_type"), k, [F.col("n").desc(), F.col("cuisine_type").asc()])
    return ranked.select(F.col("rank").cast("int"), "cuisine_type", "n")


def avg_price_by_city(restaurants: DataFrame) -> DataFrame:
    """(city, avg_price): mean price for two per city."""
    return restaurants.where(F.col("city").isNotNull()).groupBy("city").agg(F.avg("avg_price_for_two").alias("avg_price"))


def restaurant_type_share(restaurants: DataFrame) -> DataFrame:
    """(restaurant_type, n, pct) over restaurants with a type."""
    return share_by(restaurants, "restaurant_type")


def order_status_counts(food_orders: DataFrame) -> DataFrame:
    """(order_status, n): orders per exact status text."""
    return count_by(food_orders, "order_status")


def payment_mode_share(food_orders: DataFrame) -> DataFrame:
    """(payment_mode, n, pct) over orders with a payment mode."""
    return share_by(food_orders, "payment_mode")


def orders_by_time_slot(food_orders: DataFrame, slots: Sequence[str] = TIME_SLOTS) -> DataFrame:
    """(position, slot, n) in the given slot order; n is null for an unused slot."""
    counts = count_by(food_orders.where(F.col("order_time_slot").isin(*slots)), "order_time_slot")
    spark = food_orders.sparkSession
    listed = spark.range(1).select(F.posexplode(F.array(*[F.lit(s) for s in slots])).alias("position", "slot"))
    joined = listed.join(F.broadcast(counts), listed["slot"] == counts["order_time_slot"], "left")
    return joined.select(F.col("position").cast("int"), "slot", F.col("n").cast("long"))


def monthly_orders(food_orders: DataFrame) -> DataFrame:
    """(year_month, n): orders per calendar month; dates are parsed as typed orders."""
    typed = typed_orders(food_orders.select("order_date"))
    return count_by(typed.where(F.col("order_date").isNotNull()).select(year_month("order_date").alias("year_month")), "year_month")


def rating_histogram(reviews: DataFrame, bins: int = 20, column: str = "overall_rating") -> DataFrame:
    """(bin, bin_lo, bin_hi, n): equal-width bins over the observed range; empty bins are 0.

    Bins are closed on the left and the last one also holds the maximum.  A
    zero range is widened by 0.5 on each side.
    """
    values = reviews.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("_min"), F.max("v").alias("_max")).where(F.col("_min").isNotNull())
    bounds = bounds.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    idx = F.least(F.floor((F.col("v") - F.col("_lo")) * F.lit(bins) / (F.col("_hi") - F.col("_lo"))), F.lit(bins - 1))
    counts = attach_scalars(values, bounds).groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    grid = bounds.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def rating_density(reviews: DataFrame, points: int = 200, bins: int = 20, column: str = "overall_rating") -> DataFrame:
    """(point, x, density, scaled): Gaussian kernel density with Scott's bandwidth.

    The curve has ``points`` evenly spaced points from the minimum to the
    maximum; ``scaled`` is in histogram counts (density * n * bin width).
    Values are counted per distinct value first, and each distinct value adds
    its weighted kernel at every point; no rows when n < 2 or the range is 0.
    """
    values = reviews.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("v").alias("_sd"),
        F.min("v").alias("_min"),
        F.max("v").alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")) & (F.col("_sd") > 0))
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("_c"))
    step = (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    spread = attach_scalars(counted, stats).select(
        "v", "_c", "_h", "_min", "_max", "_n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    spread = spread.withColumn("x", F.col("_min") + F.col("point") * step)
    z = (F.col("x") - F.col("v")) / F.col("_h")
    sums = spread.groupBy("point").agg(
        F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"),
        F.first("x").alias("x"),
        F.first("_h").alias("_h"),
        F.first("_n").alias("_n"),
        F.first("_min").alias("_min"),
        F.first("_max").alias("_max"),
    )
    density = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        F.col("point").cast("int"),
        "x",
        density.alias("density"),
        (density * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(bins)).alias("scaled"),
    )


def review_sums(reviews: DataFrame, column: str = "overall_rating") -> DataFrame:
    """Per restaurant_id of the review: sum and count of the non-null rating."""
    return (
        reviews.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.sum(column).alias("_sum"), F.count(column).alias("_cnt"))
    )


def avg_rating_by_cuisine(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(cuisine_type, avg_rating): mean over reviews, matched by the review's restaurant."""
    joined = review_sums(reviews).join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id", "inner")
    return (
        joined.where(F.col("cuisine_type").isNotNull())
        .groupBy("cuisine_type")
        .agg(F.try_divide(F.sum("_sum"), F.sum("_cnt").cast("double")).alias("avg_rating"))
    )


def order_facts(food_orders: DataFrame, restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each order matched to its restaurant's price and to each of its reviews' rating.

    Orders with a null or unknown restaurant drop out; an order without a
    review keeps one row with a null rating.  Repeats multiply.
    """
    priced = food_orders.select(
        "order_id", "restaurant_id", "total_amount", "discount_applied", "delivery_time_mins"
    ).join(restaurants.select("restaurant_id", "avg_price_for_two"), "restaurant_id", "inner")
    rated = reviews.select("order_id", "overall_rating")
    return priced.join(rated, "order_id", "left").select(
        "order_id",
        "restaurant_id",
        "total_amount",
        "discount_applied",
        "delivery_time_mins",
        "avg_price_for_two",
        "overall_rating",
    )


def correlation_matrix(facts: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """(col_a, col_b, r): Pearson correlation of every ordered pair, pairwise complete.

    One aggregation computes the co-moments of every unordered pair; r is null
    when fewer than two complete rows exist or either side is constant.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
        ]
    wide = facts.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        defined = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
        r = F.lit(1.0) if a == b else F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        value = F.when(defined, r)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), value.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("e")).select("e.col_a", "e.col_b", "e.r")


def top_areas_by_orders(food_orders: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """(rank, area, n): the ``k`` areas with the most orders of any status."""
    per_restaurant = count_by(food_orders, "restaurant_id", "_c")
    joined = per_restaurant.join(restaurants.select("restaurant_id", "area"), "restaurant_id", "inner")
    per_area = joined.where(F.col("area").isNotNull()).groupBy("area").agg(F.sum("_c").cast("long").alias("n"))
    ranked = top_k(per_area, k, [F.col("n").desc(), F.col("area").asc()])
    return ranked.select(F.col("rank").cast("int"), "area", "n")
