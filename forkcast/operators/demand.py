"""Who orders what where: demand by segment, diners, rivals and openings.

All of these count delivered orders.  Orders are first summed up per restaurant and
diner, so a restaurant or diner with very many orders is a few rows in what follows.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.scalar import MARKET_TIERS, opportunity_tier, safe_pct
from forkcast.operators.features import MARKET_KEY, delivered_orders, market_competition
from forkcast.sources.typed import typed_orders

SEGMENTS = ("city", "area", "cuisine_type")

# Prices whose ratio is below this share a bucket.
PRICE_STEP = 1.25

# Orders, about, whose diners are summed up in one task.
ORDERS_PER_PARTITION = 500_000


def diner_visits(food_orders: DataFrame, restaurants: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Delivered orders and their value per restaurant and diner, with restaurant ``columns``."""
    visits = delivered_orders(food_orders).groupBy("restaurant_id", "customer_id")
    visits = visits.agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("order_value"))
    return visits.join(restaurants.select("restaurant_id", *columns), "restaurant_id")


def demand_by_segment(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(level, city, area, cuisine_type, n_orders, n_diners, order_value) for every subset of the three columns.

    ``level`` names the columns of the subset, or is ``total``; a null label in the data is
    a group of its own.  A diner counts once in each row.
    """
    visits = diner_visits(food_orders, restaurants, SEGMENTS)
    subsets = [list(s) for n in range(len(SEGMENTS) + 1) for s in combinations(SEGMENTS, n)]

    def group(market: Column, subset: list[str]) -> Column:
        labels = [(market[c] if c in subset else F.lit(None).cast("string")).alias(c) for c in SEGMENTS]
        return F.struct(F.lit("+".join(subset) or "total").alias("level"), *labels)

    def groups(subset: list[str]) -> Column:
        return F.array_distinct(F.transform("markets", lambda market: group(market, subset)))

    markets = visits.groupBy(F.struct(*SEGMENTS).alias("market")).agg(F.sum("n_orders").alias("n_orders"), F.sum("order_value").alias("order_value"))
    ordered = markets.select(F.explode(F.array(*[group(F.col("market"), s) for s in subsets])).alias("g"), "n_orders", "order_value")
    # A diner's markets are few, so the groups that the diner counts in are found in one row.
    diners = visits.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(F.struct(*SEGMENTS)).alias("markets"))
    counted = diners.select(F.explode(F.flatten(F.array(*map(groups, subsets)))).alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias("n_diners"))
    return ordered.unionByName(counted, allowMissingColumns=True).groupBy("g.level", *[f"g.{c}" for c in SEGMENTS]).agg(
        F.sum("n_orders").alias("n_orders"), F.coalesce(F.sum("n_diners"), F.lit(0)).alias("n_diners"), F.sum("order_value").alias("order_value")
    )


def _price_bucket(price: Column) -> Column:
    """Number of the price's bucket; prices of zero and below share one."""
    return F.when(price > 0, F.floor(F.log(price) / math.log(PRICE_STEP))).otherwise(-(10**6)).cast("int")


def comparable_restaurants(requests: DataFrame, master: DataFrame, price_band: float = 20) -> DataFrame:
    """(request_id, cuisine_type, n_restaurants, avg_orders, avg_rating) of the city's restaurants near the budget.

    A restaurant is comparable if its price differs from the budget by at most ``price_band``
    percent of it.  Restaurants are summed up by price, and prices meet budgets through
    buckets, of which each budget has a few; a city with very many restaurants is no more work.
    """
    if not 0 <= price_band < 100:
        raise ValueError("price_band is a percentage from 0 to below 100")
    budget, price = F.col("budget"), F.col("avg_price_for_two")
    priced = master.where(price.isNotNull() & F.col("cuisine_type").isNotNull()).groupBy("city", "cuisine_type", "avg_price_for_two")
    priced = priced.agg(F.count(F.lit(1)).alias("n"), F.sum("total_orders").alias("orders"), F.sum("avg_rating").alias("ratings"))
    sites = requests.select("city", "budget").distinct()
    # A little wider than the band, so that rounding loses no price at its ends.
    first, last = (_price_bucket(budget * (1 + side * (price_band / 100 + 1e-9))) for side in (-1, 1))
    wanted = sites.where(budget >= 0).withColumn("bucket", F.explode(F.sequence(first, last)))
    near = wanted.join(priced.withColumn("bucket", _price_bucket(price)), ["city", "bucket"]).where(100 * F.abs(price - budget) <= price_band * budget)
    found = near.groupBy("city", "budget", "cuisine_type").agg(
        F.sum("n").alias("n_restaurants"), (F.sum("orders") / F.sum("n")).alias("avg_orders"), (F.sum("ratings") / F.sum("n")).alias("avg_rating")
    )
    return requests.select("request_id", "city", "budget").join(found, ["city", "budget"]).drop("city", "budget")


def unmet_cuisine_demand(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per area and cuisine: diners of the area who order the cuisine only in other areas.

    They are the area's diners who order it anywhere, less those who order it here.
    """
    visits = diner_visits(food_orders, restaurants, ("area", "cuisine_type")).where(F.col("customer_id").isNotNull() & F.col("area").isNotNull())
    # At most one entry for each area and cuisine, however much a diner orders.
    tastes = visits.groupBy("customer_id").agg(
        F.collect_set("area").alias("areas"), F.collect_set("cuisine_type").alias("cuisines"),
        F.collect_set(F.when(F.col("cuisine_type").isNotNull(), F.struct(*MARKET_KEY))).alias("markets"),
    )
    by_area = tastes.select(F.explode("areas").alias("area"), "cuisines", "markets")
    n_diners = by_area.groupBy("area").agg(F.count(F.lit(1)).alias("n_diners"))
    wishes = by_area.select("area", F.explode("cuisines").alias("cuisine_type"), "markets")
    elsewhere = wishes.where(~F.array_contains("markets", F.struct(*MARKET_KEY))).groupBy(*MARKET_KEY).agg(F.count(F.lit(1)).alias("n_elsewhere"))
    supply = restaurants.groupBy(*MARKET_KEY).agg(F.count(F.lit(1)).alias("n_restaurants"))
    return elsewhere.join(n_diners, "area").join(supply, MARKET_KEY, "left").select(
        *MARKET_KEY, "n_diners", "n_elsewhere", safe_pct("n_elsewhere", "n_diners").alias("pct_elsewhere"), F.coalesce("n_restaurants", F.lit(0)).alias("n_restaurants")
    )


def closest_competitors(food_orders: DataFrame, restaurants: DataFrame, k: int = 5) -> DataFrame:
    """(restaurant_id, rank, competitor_id, n_shared, n_diners, pct_shared): rivals in a market that share most diners.

    Restaurants meet only where one diner ordered from both in the same market, and
    pairs are counted before they are shuffled.
    """
    visits = diner_visits(food_orders, restaurants, tuple(MARKET_KEY)).where(F.col("customer_id").isNotNull()).select("restaurant_id", "customer_id", *MARKET_KEY)
    n_diners = visits.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n_diners"))
    tried = visits.where(F.col("area").isNotNull() & F.col("cuisine_type").isNotNull()).groupBy("customer_id", *MARKET_KEY)
    tried = tried.agg(F.collect_list("restaurant_id").alias("tried")).where(F.size("tried") > 1)
    pairs = tried.select(F.explode("tried").alias("restaurant_id"), "tried").select("restaurant_id", F.explode("tried").alias("competitor_id"))
    shared = pairs.where("restaurant_id <> competitor_id").groupBy("restaurant_id", "competitor_id").agg(F.count(F.lit(1)).alias("n_shared"))
    order = Window.partitionBy("restaurant_id").orderBy(F.desc("n_shared"), "competitor_id")
    ranked = shared.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.join(n_diners, "restaurant_id").select(
        "restaurant_id", "rank", "competitor_id", "n_shared", "n_diners", safe_pct("n_shared", "n_diners").alias("pct_shared")
    )


def area_diner_profile(food_orders: DataFrame, restaurants: DataFrame, diners: DataFrame) -> DataFrame:
    """(area, n_diners, median_age, pct_premium, pct_returning) over diners with a delivered order in the area.

    A diner's orders meet in one partition.  The number of partitions follows the number
    of orders, so a task needs no more memory when there are more orders.
    """
    least = int(food_orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, math.ceil(food_orders.count() / ORDERS_PER_PARTITION))
    delivered = delivered_orders(food_orders).where(F.col("customer_id").isNotNull()).select("restaurant_id", "customer_id", "order_id")
    visits = delivered.join(restaurants.select("restaurant_id", "area"), "restaurant_id").where(F.col("area").isNotNull())
    # A diner returns if two order ids differ, so the smallest and largest are enough.
    guests = visits.select("customer_id", "area", "order_id").repartition(parts, "customer_id").groupBy("customer_id", "area")
    guests = guests.agg((F.min("order_id") < F.max("order_id")).alias("returns"))
    return guests.join(diners, "customer_id").groupBy("area").agg(
        F.count(F.lit(1)).alias("n_diners"),
        F.median("age").alias("median_age"),
        safe_pct(F.count_if("is_premium_user"), F.count(F.lit(1))).alias("pct_premium"),
        safe_pct(F.count_if("returns"), F.count(F.lit(1))).alias("pct_returning"),
    )


def backtest_market_gap(restaurants: DataFrame, food_orders: DataFrame, reviews: DataFrame, cutoff: str = "2023-01-01") -> DataFrame:
    """Each market's gap from what was known before ``cutoff``, and its orders in the years before and after.

    Orders without a date take no part; a review is known once its order is.
    """
    day = F.lit(cutoff).cast("date")
    dated = typed_orders(food_orders.select("order_id", "restaurant_id", "order_date", "order_status", "total_amount")).where(F.col("order_date").isNotNull())
    past = dated.where(F.col("order_date") < day)
    known = reviews.join(past.select("order_id"), "order_id", "left_semi")
    markets = market_competition(restaurants, past, known).select(*MARKET_KEY, F.col("demand_supply_gap").alias("gap_before"))
    year = F.when(F.col("order_date") < day, "before").otherwise("after")
    near = delivered_orders(dated).where((F.col("order_date") >= F.add_months(day, -12)) & (F.col("order_date") < F.add_months(day, 12)))
    counts = near.groupBy("restaurant_id").agg(*[F.count_if(year == name).alias(f"orders_{name}") for name in ("before", "after")])
    counts = counts.join(restaurants.select("restaurant_id", *MARKET_KEY), "restaurant_id").groupBy(*MARKET_KEY)
    counts = counts.agg(F.sum("orders_before").alias("orders_before"), F.sum("orders_after").alias("orders_after"))
    found = markets.join(counts, MARKET_KEY, "left").na.fill(0, ["orders_before", "orders_after"])
    found = found.withColumn("tier", opportunity_tier("gap_before", MARKET_TIERS))
    tier = Window.partitionBy("tier")
    ratios = [F.try_divide(after.cast("double"), before.cast("double")) for after, before in (
        (F.col("orders_after"), F.col("orders_before")), (F.sum("orders_after").over(tier), F.sum("orders_before").over(tier)),
    )]
    return found.select(*MARKET_KEY, "gap_before", "tier", "orders_before", "orders_after", ratios[0].alias("growth"), ratios[1].alias("tier_growth"))
