"""Jobs that forecast orders, check the forecast on what is known and store it for later use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import forecast, models, recommend
from forkcast.plans import training
from forkcast.session import new_id, shared_dir, work_dir
from forkcast.sources.output import publish, save_model, write_table
from forkcast.sources.tables import read_table

# First of the months on which the forecast is checked.
FIRST_MONTH = "2023-10"


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job of this module publishes ``name``; ``sources.output.latest_published`` reads it."""
    return shared_dir(spark, data_dir, "outputs", name)


def run_forecast_market_orders(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH) -> DataFrame:
    """Each market's forecast for three months beside its orders in them.

    Publishes the fitted shares and month totals (``order_forecast_shares``,
    ``order_forecast_months``) and the forecast of the three months that follow, made from
    all orders before them (``order_forecast``).
    """
    restaurants = read_table(spark, data_dir, "restaurants")
    path = work_dir(spark, data_dir, "forecasts", new_id())
    write_table(forecast.market_months(read_table(spark, data_dir, "food_orders"), restaurants), path)
    months, markets = spark.read.parquet(path), forecast.known_markets(restaurants)
    first = forecast.month_number(first_month)
    coming = forecast.fit_order_forecast(months, first + forecast.HORIZON)
    stored = forecast.OrderForecast(*[
        spark.read.parquet(publish(table, output_dir(spark, data_dir, f"order_forecast_{name}")))
        for name, table in (("shares", coming.shares), ("months", coming.months))
    ])
    named = stored.predict(markets).withColumn("year_month", forecast.month_text(F.col("month"))).drop("month")
    publish(named, output_dir(spark, data_dir, "order_forecast"))
    return forecast.checked_forecast(months, markets, forecast.fit_order_forecast(months, first))


def run_train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected of each held-out restaurant from its concept and site, beside those it had.

    Saves the forest under ``site_demand_model`` and publishes the orders expected of every
    location request at every site (``site_demand``) and the requests with unknown labels
    (``rejected_location_requests``).
    """
    store = training.ensure_master_store(spark, data_dir)
    path = work_dir(spark, data_dir, "site-demand", new_id())
    write_table(models.train_test_split(store.master(spark)), path)
    split = spark.read.parquet(path)
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    known = train.agg(F.count(F.lit(1)).alias("n"), F.median("total_orders").alias("middle")).first()
    if not known["n"]:
        raise training.NoTrainingRowsError("no master row is eligible for training")
    model = forecast.fit_site_demand(train, known["n"])
    save_model(model, f"{output_dir(spark, data_dir, 'site_demand_model')}/run={new_id()}")

    dicts, requests = store.dictionaries(spark), read_table(spark, data_dir, "location_requests")
    sites = recommend.areas_by_city(read_table(spark, data_dir, "restaurants"))
    options = forecast.site_options(requests, sites, store.feature_table(spark), dicts)
    publish(forecast.expected_orders(model, options, "expected_orders").select("request_id", "city", "area", "expected_orders"), output_dir(spark, data_dir, "site_demand"))
    rejected = recommend.rejected_requests(requests, "location", recommend.LOCATION_FIELDS, dicts)
    publish(rejected, output_dir(spark, data_dir, "rejected_location_requests"))
    return forecast.expected_orders(model, test).select(
        "restaurant_id", F.col("total_orders").alias("actual_orders"), F.lit(float(known["middle"])).alias("baseline_orders"), "predicted_orders"
    )
