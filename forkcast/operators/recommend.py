"""Serving: request encoding, scorecards and ranked recommendations.

Requests come as whole tables, not one at a time.  Each request is encoded
against the label dictionaries, given the mean market context of its cuisine
(location requests) or its area (cuisine requests) over the feature table,
scored by a forest, and its five most probable classes are attached to the
area or market scorecard.

All means are over restaurant rows of the feature table, so a market of k
restaurants weighs k.  Context and scorecard tables are aggregated to one row
per cuisine, area or market before they meet the request table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.scalar import (
    AREA_TIERS,
    MARKET_TIERS,
    fixed_decimals_text,
    grouped_integer_text,
    opportunity_tier,
    yes_no_flag,
)
from forkcast.operators.encoding import CODE_COLUMNS, LabelDictionaries
from forkcast.operators.relational import attach_scalars

# Market context features added to every request, in model order.
CONTEXT_FEATURES = ("competition_density", "cuisine_popularity_score", "demand_supply_gap", "avg_order_value")

# Text shown when the dish catalog has no entry for a cuisine.
DEFAULT_DISHES = "Various dishes"

# Currency sign of the order-value text.
CURRENCY = "₹"


def areas_by_city(restaurants: DataFrame) -> DataFrame:
    """(city, area): distinct pairs with both non-null, the valid request sites."""
    return restaurants.where(F.col("city").isNotNull() & F.col("area").isNotNull()).select("city", "area").distinct()


def _context_means(features: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    per_key = (
        features.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_ctx_key"))
        .agg(*[F.avg(c).alias(f"_ctx_{c}") for c in CONTEXT_FEATURES])
        .withColumn("_has", F.lit(True))
    )
    overall = features.agg(*[F.avg(c).alias(f"_all_{c}") for c in CONTEXT_FEATURES])
    return per_key, overall


def _with_context(requests: DataFrame, features: DataFrame, request_key: str, feature_key: str) -> DataFrame:
    """Add the mean context of the request's cuisine or area; whole-table means if it has no rows."""
    per_key, overall = _context_means(features, feature_key)
    joined = requests.join(per_key, requests[request_key] == per_key["_ctx_key"], "left")
    joined = attach_scalars(joined, overall)
    return joined.withColumns(
        {c: F.when(F.col("_has"), F.col(f"_ctx_{c}")).otherwise(F.col(f"_all_{c}")).cast("double") for c in CONTEXT_FEATURES}
    )


def with_full_context(inputs: DataFrame, features: DataFrame) -> DataFrame:
    """``inputs`` with whole-table means where a segment has no market context of its own.

    The restaurants of an area may all lack a cuisine, for instance; its requests are
    still answered.
    """
    means = features.agg(*[F.avg(c).alias(f"_mean_{c}") for c in CONTEXT_FEATURES])
    filled = {c: F.coalesce(c, f"_mean_{c}", F.lit(0.0)) for c in CONTEXT_FEATURES}
    return attach_scalars(inputs, means).withColumns(filled).select(*inputs.columns)


def location_request_features(
    requests: DataFrame, features: DataFrame, dicts: LabelDictionaries, ids: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Location-model inputs for each request whose cuisine and type are known labels."""
    coded = dicts.encode(requests, {c: CODE_COLUMNS[c] for c in ("cuisine_type", "restaurant_type")}).withColumns(
        {
            "_price": F.col("avg_price_for_two").cast("double"),
            "has_online_ordering": yes_no_flag("online_ordering"),
            "has_table_booking": yes_no_flag("table_booking"),
        }
    ).where(F.col("cuisine_encoded").isNotNull() & F.col("type_encoded").isNotNull())
    out = _with_context(coded, features, "cuisine_type", "cuisine_type")
    return out.select(
        *ids,
        "cuisine_encoded",
        "type_encoded",
        F.col("_price").alias("avg_price_for_two"),
        "has_online_ordering",
        "has_table_booking",
        *CONTEXT_FEATURES,
    )


def cuisine_request_features(
    requests: DataFrame, features: DataFrame, dicts: LabelDictionaries, ids: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Cuisine-model inputs for each request whose city and area are known labels.

    The area's context is taken over its rows in any city, so a known area
    named with another city is still scored.
    """
    coded = dicts.encode(requests, {c: CODE_COLUMNS[c] for c in ("city", "area")}).withColumn("_price", F.col("budget").cast("double"))
    coded = coded.where(F.col("city_encoded").isNotNull() & F.col("area_encoded").isNotNull())
    out = _with_context(coded, features, "area", "area")
    return out.select(
        *ids,
        "city_encoded",
        "area_encoded",
        F.col("_price").alias("avg_price_for_two"),
        *CONTEXT_FEATURES,
    )


def rejected_requests(
    requests: DataFrame, kind: str, fields: Sequence[tuple[str, str]], dicts: LabelDictionaries
) -> DataFrame:
    """(request_kind, request_id, field, value) for every null or unknown label.

    ``fields`` pairs each request column with the dictionary it must match.
    """
    values = F.array(
        *[
            F.struct(F.lit(field).alias("field"), F.lit(column).alias("column_name"), F.col(field).cast("string").alias("value"))
            for field, column in fields
        ]
    )
    rejected = dicts.unknown(requests.select("request_id", F.explode(values).alias("v")).select("request_id", "v.*"))
    return rejected.select(F.lit(kind).alias("request_kind"), "request_id", "field", "value")


LOCATION_FIELDS = (("cuisine_type", "cuisine_type"), ("restaurant_type", "restaurant_type"))
CUISINE_FIELDS = (("city", "city"), ("area", "area"))


def all_rejected_requests(location: DataFrame, cuisine: DataFrame, dicts: LabelDictionaries) -> DataFrame:
    """Rejected location and cuisine requests with the offending field."""
    return rejected_requests(location, "location", LOCATION_FIELDS, dicts).unionByName(
        rejected_requests(cuisine, "cuisine", CUISINE_FIELDS, dicts)
    )


def area_scorecard(features: DataFrame) -> DataFrame:
    """(area, area_city, avg_rating, competition, gap, tier) per area name."""
    per_area = features.where(F.col("area").isNotNull()).groupBy("area").agg(
        F.min_by("city", "restaurant_id").alias("area_city"),
        F.coalesce(F.avg("avg_rating"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.floor(F.avg("competition_density")), F.lit(0)).cast("long").alias("competition"),
        F.coalesce(F.avg("demand_supply_gap"), F.lit(0.0)).alias("gap"),
    )
    return per_area.withColumn("tier", opportunity_tier("gap", AREA_TIERS))


def market_scorecard(features: DataFrame, dicts: LabelDictionaries, dish_catalog: DataFrame) -> DataFrame:
    """(area, cuisine_type, competition, gap, tier, dishes) for every area and cuisine label."""
    # Every pair is a row of the result.
    pairs = dicts.labels("area").select(F.col("label").alias("area")).crossJoin(dicts.labels("cuisine_type").select(F.col("label").alias("cuisine_type")))
    per_market = (
        features.where(F.col("area").isNotNull() & F.col("cuisine_type").isNotNull())
        .groupBy("area", "cuisine_type")
        .agg(F.avg("competition_density").alias("_comp"), F.avg("demand_supply_gap").alias("_gap"))
    )
    dishes = dish_catalog.select(F.col("cuisine_type").alias("_dish_cuisine"), "dishes")
    joined = pairs.join(per_market, ["area", "cuisine_type"], "left").join(
        dishes, F.col("cuisine_type") == F.col("_dish_cuisine"), "left"
    )
    return joined.select(
        "area",
        "cuisine_type",
        F.coalesce(F.floor("_comp"), F.lit(0)).cast("long").alias("competition"),
        F.coalesce(F.col("_gap"), F.lit(0.0)).alias("gap"),
        opportunity_tier(F.coalesce(F.col("_gap"), F.lit(0.0)), MARKET_TIERS).alias("tier"),
        F.coalesce(F.col("dishes"), F.lit(DEFAULT_DISHES)).alias("dishes"),
    )


def area_quick_stats(features: DataFrame) -> DataFrame:
    """Per area: restaurants, mean rating, mean order value, delivered orders and display texts."""
    per_area = features.where(F.col("area").isNotNull()).groupBy("area").agg(
        F.count(F.lit(1)).alias("n_restaurants"),
        F.avg("avg_rating").alias("avg_rating"),
        F.avg("avg_order_value").alias("avg_order_value"),
        F.sum("total_orders").cast("long").alias("total_orders"),
    )
    return per_area.select(
        "area",
        "n_restaurants",
        "avg_rating",
        "avg_order_value",
        "total_orders",
        fixed_decimals_text("avg_rating", 1).alias("rating_text"),
        F.concat(F.lit(CURRENCY), fixed_decimals_text("avg_order_value", 0)).alias("value_text"),
        grouped_integer_text("total_orders").alias("orders_text"),
    )


def ranked_classes(probabilities: Column, k: int = 5) -> Column:
    """The ``k`` most probable classes as an array of (p, code), highest first, ties by higher code."""
    pairs = F.transform(probabilities, lambda p, i: F.struct(p.alias("p"), i.alias("code")))
    return F.slice(F.sort_array(pairs, asc=False), 1, k)


def most_probable_code(probabilities: Column) -> Column:
    """Code of the highest probability; ties go to the higher code."""
    pairs = F.transform(probabilities, lambda p, i: F.struct(p.alias("p"), i.alias("code")))
    return F.array_max(pairs)["code"]


def explode_top_k(scored: DataFrame, id_cols: Sequence[str], probabilities: str = "probabilities", k: int = 5) -> DataFrame:
    """One row per id and rank 1..min(k, classes): (ids..., rank, code, confidence_pct)."""
    top = scored.select(*id_cols, F.posexplode(ranked_classes(F.col(probabilities), k)).alias("_pos", "_c"))
    return top.select(
        *id_cols,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.code").cast("int").alias("code"),
        (F.col("_c.p") * F.lit(100.0)).alias("confidence_pct"),
    )


def attach_area_scorecard(top: DataFrame, dicts: LabelDictionaries, scorecard: DataFrame) -> DataFrame:
    """Decode area codes and attach each area's scorecard."""
    named = dicts.decode(top, "area", {"code": "area"})
    return named.join(scorecard, "area", "left")


def attach_market_scorecard(top: DataFrame, dicts: LabelDictionaries, scorecard: DataFrame, area_col: str) -> DataFrame:
    """Decode cuisine codes and attach the (request area, cuisine) market scorecard."""
    named = dicts.decode(top, "cuisine_type", {"code": "cuisine_type"})
    card = scorecard.withColumnRenamed("area", "_card_area")
    return named.join(
        card, (F.col(area_col) == F.col("_card_area")) & (named["cuisine_type"] == card["cuisine_type"]), "left"
    ).drop(card["cuisine_type"]).drop("_card_area")
