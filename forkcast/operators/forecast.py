"""Forecasts of delivered orders: per market and month, and for a restaurant that has not opened yet.

A market's forecast is its share of the last year's orders times all orders expected in
the month.  Single markets are often too small to show a season or a trend; all of them
together are not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.scalar import is_delivered, yes_no_flag
from forkcast.operators.encoding import CODE_COLUMNS, LabelDictionaries
from forkcast.operators.features import MARKET_KEY
from forkcast.operators.models import training_partitions
from forkcast.operators.relational import attach_scalars
from forkcast.sources.typed import typed_orders

# Months that one forecast covers.
HORIZON = 3

# What is known of a restaurant before it opens, in model order.
CONCEPT_AND_SITE = (*CODE_COLUMNS.values(), "avg_price_for_two", "has_online_ordering", "has_table_booking")


def month_number(year_month: str) -> int:
    """Months since year 0 of a ``yyyy-MM`` text."""
    year, month = year_month.split("-")
    return int(year) * 12 + int(month) - 1


def month_text(month: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def known_markets(restaurants: DataFrame) -> DataFrame:
    """(area, cuisine_type) of every market with a restaurant."""
    return restaurants.select(*MARKET_KEY).dropna().distinct()


def market_months(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(area, cuisine_type, month, n_orders): delivered orders of each market in each month number.

    A malformed date fails the job, whatever the order's status.
    """
    dated = typed_orders(food_orders.select("restaurant_id", "order_date", "order_status")).where(F.col("order_date").isNotNull())
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    per_restaurant = dated.groupBy("restaurant_id", month).agg(F.count_if(is_delivered("order_status")).alias("n"))
    homes = restaurants.select("restaurant_id", *MARKET_KEY).dropna().distinct()
    return per_restaurant.where("n > 0").join(homes, "restaurant_id").groupBy(*MARKET_KEY, "month").agg(F.sum("n").alias("n_orders"))


@dataclass(frozen=True)
class OrderForecast:
    """Each market's share of the last year's orders, and all orders expected in each coming month."""

    shares: DataFrame
    months: DataFrame

    def predict(self, markets: DataFrame) -> DataFrame:
        """(area, cuisine_type, month, expected_orders, predicted_orders) for every market and month.

        ``expected_orders`` is the mean to plan totals with.  ``predicted_orders`` is the whole
        number that the market exceeds as often as not, which comes closest for a single market.
        """
        shared = markets.join(self.shares, MARKET_KEY, "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
        # A row for each month, of which there are HORIZON.
        expected = shared.join(F.broadcast(self.months), how="cross").withColumn("expected_orders", F.col("share") * F.col("all_orders"))
        mean = F.col("expected_orders")
        # The median of a Poisson distribution with this mean.
        median = F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean)).otherwise(0).cast("double")
        return expected.select(*MARKET_KEY, "month", "expected_orders", median.alias("predicted_orders"))


def fit_order_forecast(months: DataFrame, first_month: int) -> OrderForecast:
    """Learn from the orders before ``first_month`` what it and the next months will bring.

    All orders of a month are those of the same month a year earlier, times the growth of
    the last three months over the same three a year earlier.  Where there are no such
    earlier orders, the mean of the last three months stands in.
    """
    past = months.where(F.col("month") < first_month)

    def orders(start: int, months_long: int) -> Column:
        inside = F.col("month").between(first_month + start, first_month + start + months_long - 1)
        return F.coalesce(F.sum(F.when(inside, F.col("n_orders"))), F.lit(0)).cast("double")

    totals = past.agg(
        orders(-3, 3).alias("recent"), orders(-15, 3).alias("year_earlier"), F.array(*[orders(step - 12, 1) for step in range(HORIZON)]).alias("seasons")
    )
    growth = F.when(F.col("year_earlier") > 0, F.col("recent") / F.col("year_earlier")).otherwise(1.0)
    coming = totals.select("recent", growth.alias("growth"), F.posexplode("seasons").alias("step", "season"))
    all_orders = F.when(F.col("season") > 0, F.col("season") * F.col("growth")).otherwise(F.col("recent") / 3)
    last_year = past.where(F.col("month") >= first_month - 12)
    whole = last_year.agg(F.sum("n_orders").alias("_all"))
    shares = attach_scalars(last_year.groupBy(*MARKET_KEY).agg(F.sum("n_orders").alias("n_orders")), whole)
    return OrderForecast(
        shares.select(*MARKET_KEY, (F.col("n_orders") / F.col("_all")).alias("share")),
        coming.select((F.col("step") + first_month).alias("month"), all_orders.alias("all_orders")),
    )


def checked_forecast(months: DataFrame, markets: DataFrame, forecast: OrderForecast) -> DataFrame:
    """The forecast beside each month's orders and those of the same month a year earlier."""
    actual = months.withColumnRenamed("n_orders", "actual_orders")
    earlier = months.select(*MARKET_KEY, (F.col("month") + 12).alias("month"), F.col("n_orders").alias("baseline_orders"))
    found = forecast.predict(markets).join(actual, [*MARKET_KEY, "month"], "left").join(earlier, [*MARKET_KEY, "month"], "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("actual_orders", "baseline_orders")]
    return found.select(*MARKET_KEY, month_text(F.col("month")).alias("year_month"), *counts, "predicted_orders")


def _concept_vectors(rows: DataFrame) -> DataFrame:
    numbers = rows.withColumns({c: F.col(c).cast("double") for c in CONCEPT_AND_SITE})
    return VectorAssembler(inputCols=list(CONCEPT_AND_SITE), outputCol="features").transform(numbers)


def fit_site_demand(train: DataFrame, n_rows: int, seed: int = 42) -> RandomForestRegressionModel:
    """A forest that predicts a restaurant's delivered orders from its concept and site alone.

    It learns their logarithm, so that the few restaurants with very many orders don't
    decide what all others are told.
    """
    # Placing rows by restaurant, whatever the cluster, gives the same forest again.
    placed = _concept_vectors(train).repartition(training_partitions(n_rows), "restaurant_id").sortWithinPartitions("restaurant_id")
    forest = RandomForestRegressor(numTrees=50, maxDepth=7, minInstancesPerNode=10, seed=seed, labelCol="label", featuresCol="features")
    return forest.fit(placed.select("features", F.log1p("total_orders").alias("label")))


def expected_orders(model: RandomForestRegressionModel, rows: DataFrame, name: str = "predicted_orders") -> DataFrame:
    """``rows`` with the delivered orders that ``model`` expects of each."""
    scored = model.transform(_concept_vectors(rows))
    return scored.select(*rows.columns, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(name))


def site_options(requests: DataFrame, sites: DataFrame, features: DataFrame, dicts: LabelDictionaries) -> DataFrame:
    """Every site for every location request with known labels, as inputs of the site forest.

    A request without a price is taken at the mean price of all restaurants.
    """
    concepts = dicts.encode(requests, {c: CODE_COLUMNS[c] for c in ("cuisine_type", "restaurant_type")}).dropna(subset=["cuisine_encoded", "type_encoded"])
    concepts = attach_scalars(concepts, features.agg(F.avg("avg_price_for_two").alias("_price"))).select(
        "request_id", "cuisine_encoded", "type_encoded", F.coalesce("avg_price_for_two", "_price", F.lit(0.0)).alias("avg_price_for_two"),
        yes_no_flag("online_ordering").alias("has_online_ordering"), yes_no_flag("table_booking").alias("has_table_booking"),
    )
    # Every pair is a row of the result.
    return concepts.crossJoin(dicts.encode(sites, {c: CODE_COLUMNS[c] for c in ("city", "area")}))
