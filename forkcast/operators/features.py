"""Market features: ratings, order counts, competition, demand-supply gap, order value.

Orders and reviews, the large tables, are each aggregated once to one row per
restaurant before any join (partial aggregation runs map-side, so a restaurant
that holds a third of all orders costs no more than any other).  Everything
after that is restaurant-sized or market-sized.

Business rules kept from the analysis this library reproduces:

* Delivered means ``order_status`` exactly ``Delivered``; it applies to order
  counts and order values, not to ratings.
* A restaurant without reviews is rated 0 and one without delivered orders has
  0 orders; those zeros enter the popularity score.
* A market is an (area, cuisine_type) pair.  Inactive restaurants compete, and
  same-named areas in two cities are one area.
* Order value is averaged per area over delivered orders; a restaurant whose
  area has none gets the mean over restaurant rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.functions.scalar import flag_to_int, is_delivered, min_max_scaled
from forkcast.operators.encoding import CODE_COLUMNS, LabelDictionaries
from forkcast.operators.relational import attach_scalars, top_k

MARKET_KEY = ["area", "cuisine_type"]

MASTER_COLUMNS = [
    "restaurant_id",
    "restaurant_name",
    "city",
    "area",
    "cuisine_type",
    "restaurant_type",
    "avg_price_for_two",
    "has_online_ordering",
    "has_table_booking",
    "is_active",
    "avg_rating",
    "total_orders",
    "competition_density",
    "cuisine_popularity_score",
    "popularity_norm",
    "competition_norm",
    "demand_supply_gap",
    "avg_order_value",
    "city_encoded",
    "area_encoded",
    "cuisine_encoded",
    "type_encoded",
]

_MASTER_TYPES = {
    "restaurant_id": T.LongType(),
    "has_online_ordering": T.IntegerType(),
    "has_table_booking": T.IntegerType(),
    "is_active": T.IntegerType(),
    "total_orders": T.LongType(),
    "competition_density": T.LongType(),
    "city_encoded": T.IntegerType(),
    "area_encoded": T.IntegerType(),
    "cuisine_encoded": T.IntegerType(),
    "type_encoded": T.IntegerType(),
}
_MASTER_TEXT = ("restaurant_name", "city", "area", "cuisine_type", "restaurant_type")

# Declared schema of the master table (doubles unless listed above or text).
MASTER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in _MASTER_TEXT else _MASTER_TYPES.get(c, T.DoubleType()))
        for c in MASTER_COLUMNS
    ]
)

# The serving feature table: master without name, activity flag and the scaled parts.
FEATURE_TABLE_COLUMNS = [c for c in MASTER_COLUMNS if c not in ("restaurant_name", "is_active", "popularity_norm", "competition_norm")]


def delivered_orders(food_orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Delivered``, all columns unchanged."""
    return food_orders.where(is_delivered("order_status"))


def restaurant_rating_sums(reviews: DataFrame) -> DataFrame:
    """Per restaurant, over all reviews: row count, rating sum and non-null rating count."""
    return (
        reviews.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum("overall_rating").alias("rating_sum"),
            F.count("overall_rating").alias("rating_n"),
        )
    )


def mean_rating() -> F.Column:
    return F.try_divide(F.col("rating_sum"), F.col("rating_n").cast("double"))


def restaurant_ratings(reviews: DataFrame) -> DataFrame:
    """(restaurant_id, n_reviews, avg_rating) over all reviews, any order status."""
    return restaurant_rating_sums(reviews).select("restaurant_id", "n_reviews", mean_rating().alias("avg_rating"))


def restaurant_order_stats(food_orders: DataFrame) -> DataFrame:
    """Per restaurant, over delivered orders: row count, amount sum and non-null amount count.

    One aggregation of the order table serves both the order counts and the
    per-area order values.
    """
    return (
        delivered_orders(food_orders)
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("amount_sum"),
            F.count("total_amount").alias("amount_n"),
        )
    )


def restaurant_order_counts(food_orders: DataFrame) -> DataFrame:
    """(restaurant_id, total_orders): delivered orders per restaurant."""
    return restaurant_order_stats(food_orders).select("restaurant_id", "total_orders")


def _area_values(base: DataFrame) -> DataFrame:
    """(area, n_restaurants, n_orders, avg_order_value) from restaurants with their order sums."""
    return (
        base.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("n_restaurants"),
            F.sum("total_orders").alias("n_orders"),
            F.try_divide(F.sum("amount_sum"), F.sum("amount_n").cast("double")).alias("avg_order_value"),
        )
    )


def area_order_value(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Mean value of delivered orders per area name (same-named areas merge)."""
    ordered = restaurants.select("restaurant_id", "area").join(restaurant_order_stats(food_orders), "restaurant_id")
    return _area_values(ordered).drop("n_restaurants")


def with_activity(restaurants: DataFrame, rating_sums: DataFrame, order_stats: DataFrame) -> DataFrame:
    """Restaurants with avg_rating and total_orders, both 0 when missing, and the sums of their order amounts."""
    joined = restaurants.join(rating_sums, "restaurant_id", "left").join(order_stats, "restaurant_id", "left")
    return joined.select(
        *restaurants.columns,
        F.coalesce(mean_rating(), F.lit(0.0)).alias("avg_rating"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        "amount_sum",
        "amount_n",
    )


def restaurant_base(restaurants: DataFrame, food_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Restaurants with the sums of their orders and reviews."""
    return with_activity(restaurants, restaurant_rating_sums(reviews), restaurant_order_stats(food_orders))


def market_stats(base: DataFrame) -> DataFrame:
    """Per market: restaurant count and scaled demand against supply.

    ``base`` carries one row per restaurant with avg_rating and total_orders.
    Minimum and maximum are the same over markets as over restaurant rows, so
    the scaling is computed on the small market table.
    """
    markets = (
        base.where(F.col("area").isNotNull() & F.col("cuisine_type").isNotNull())
        .groupBy(*MARKET_KEY)
        .agg(
            F.count(F.lit(1)).alias("competition_density"),
            F.avg(F.col("total_orders") * F.col("avg_rating")).alias("cuisine_popularity_score"),
        )
    )
    bounds = markets.agg(
        F.min("cuisine_popularity_score").alias("_pop_lo"),
        F.max("cuisine_popularity_score").alias("_pop_hi"),
        F.min("competition_density").alias("_comp_lo"),
        F.max("competition_density").alias("_comp_hi"),
    )
    scaled = attach_scalars(markets, bounds).select(
        *MARKET_KEY,
        "competition_density",
        "cuisine_popularity_score",
        min_max_scaled("cuisine_popularity_score", "_pop_lo", "_pop_hi").alias("popularity_norm"),
        min_max_scaled("competition_density", "_comp_lo", "_comp_hi").alias("competition_norm"),
    )
    return scaled.withColumn("demand_supply_gap", F.col("popularity_norm") - F.col("competition_norm"))


def market_competition(restaurants: DataFrame, food_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (area, cuisine_type) market: supply, demand, both scaled, and their gap."""
    return market_stats(restaurant_base(restaurants, food_orders, reviews))


def top_gap_markets(markets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` markets with the widest demand-supply gap (ties by area, cuisine)."""
    ranked = top_k(markets, k, [F.col("demand_supply_gap").desc(), F.col("area").asc(), F.col("cuisine_type").asc()])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "area",
        "cuisine_type",
        F.col("competition_density").alias("n_restaurants"),
        "cuisine_popularity_score",
        "demand_supply_gap",
    )


def master_features(
    restaurants: DataFrame,
    food_orders: DataFrame,
    reviews: DataFrame,
    dictionaries: LabelDictionaries | None = None,
) -> DataFrame:
    """One row per restaurant with all market features and label codes.

    Pass ``dictionaries`` to encode with stored dictionaries; by default they
    are fitted on ``restaurants``.
    """
    base = restaurant_base(restaurants, food_orders, reviews)
    return master_from_base(base, dictionaries or LabelDictionaries.fit(restaurants))


def master_from_base(base: DataFrame, dictionaries: LabelDictionaries) -> DataFrame:
    """Master from :func:`restaurant_base`.

    Markets and areas are both summed up from ``base``; a job that stores it first
    reads the order table only once, and Spark then knows that their tables are small.
    """
    areas = _area_values(base)
    valued = F.when(F.col("avg_order_value").isNotNull(), F.col("n_restaurants"))
    fill = areas.agg(F.try_divide(F.sum(valued * F.col("avg_order_value")), F.sum(valued).cast("double")).alias("_aov_fill"))
    joined = base.join(market_stats(base), MARKET_KEY, "left").join(areas.select("area", "avg_order_value"), "area", "left")
    master = attach_scalars(joined, fill).withColumn("avg_order_value", F.coalesce("avg_order_value", "_aov_fill"))
    master = master.withColumns({c: flag_to_int(c) for c in ("has_online_ordering", "has_table_booking", "is_active")})
    return dictionaries.encode(master, CODE_COLUMNS).select(*MASTER_COLUMNS)


def feature_table(master: DataFrame) -> DataFrame:
    """The serving feature table, keyed by restaurant_id."""
    return master.select(*FEATURE_TABLE_COLUMNS)
