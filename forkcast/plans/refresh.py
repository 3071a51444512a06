"""Keep the stored master table current while orders and reviews are delivered.

What master needs from orders and reviews are sums per restaurant, and sums can be added
up.  Each delivery is summed up once, added to the sums before it and stored under its
name; master then follows from the sums, and earlier deliveries are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.scalar import MARKET_TIERS, opportunity_tier
from forkcast.operators.encoding import LabelDictionaries
from forkcast.operators.features import MARKET_KEY, master_from_base, restaurant_order_stats, restaurant_rating_sums, with_activity
from forkcast.sources.output import published, publish

ORDER_SUMS = ["total_orders", "amount_sum", "amount_n"]
RATING_SUMS = ["n_reviews", "rating_sum", "rating_n"]


def delivery_sums(food_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sums of delivered orders and of reviews per restaurant."""
    return restaurant_order_stats(food_orders).join(restaurant_rating_sums(reviews), "restaurant_id", "full")


def add_delivery(spark: SparkSession, folder: str, name: str, restaurants: DataFrame, food_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Bring the master table under ``folder`` up to date with a delivery; returns master.

    ``name`` is the delivery's own: handed in again, after a stop or by mistake, it changes
    nothing.  One process at a time may add deliveries to a folder.
    """
    sums = f"{folder}/sums"
    if not published(spark, f"{sums}/delivery={name}"):
        new, earlier = delivery_sums(food_orders, reviews), published(spark, f"{sums}/*")
        if earlier:
            both = new.unionByName(spark.read.parquet(earlier[-1]))
            new = both.groupBy("restaurant_id").agg(*[F.sum(c).alias(c) for c in ORDER_SUMS + RATING_SUMS])
        publish(new, f"{sums}/delivery={name}")
    masters = f"{folder}/master/delivery={name}"
    if not published(spark, masters):
        total = spark.read.parquet(published(spark, f"{sums}/delivery={name}")[-1])
        base = with_activity(restaurants, total.select("restaurant_id", *RATING_SUMS), total.select("restaurant_id", *ORDER_SUMS))
        publish(master_from_base(base, LabelDictionaries.fit(restaurants)), masters)
    return spark.read.parquet(published(spark, masters)[-1])


def current_master(spark: SparkSession, folder: str) -> DataFrame:
    """Master after the latest delivery."""
    found = published(spark, f"{folder}/master/*")
    if not found:
        raise FileNotFoundError(f"no delivery has been added under {folder}")
    return spark.read.parquet(found[-1])


def market_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each market's gap and tier moved between two master tables, and the orders that came in."""

    def markets(master: DataFrame, name: str) -> DataFrame:
        known = master.where(F.col("area").isNotNull() & F.col("cuisine_type").isNotNull()).groupBy(*MARKET_KEY)
        return known.agg(F.first("demand_supply_gap").alias(f"gap_{name}"), F.sum("total_orders").alias(f"orders_{name}"))

    moved = markets(after, "after").join(markets(before, "before"), MARKET_KEY, "left")
    tiers = [opportunity_tier(f"gap_{name}", MARKET_TIERS).alias(f"tier_{name}") for name in ("before", "after")]
    added = F.col("orders_after") - F.coalesce("orders_before", F.lit(0))
    return moved.select(*MARKET_KEY, "gap_before", "gap_after", *tiers, added.alias("orders_added"))
