"""Data-quality profiling of the source tables.

Each report aggregates every column of a table in a single pass (one
``agg`` with one expression per column) and then unpivots, rather than
running one job per column.  Reports over several tables union the per-table
results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.functions.scalar import is_delivered, round_half_even, safe_pct
from forkcast.operators.quantiles import exact_quantiles
from forkcast.operators.relational import attach_scalars, top_k


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _name_lookup(names: Sequence[str], values: Sequence, column: Column, cast: str) -> Column:
    mapping = F.create_map(*[x for n, v in zip(names, values) for x in (F.lit(n), F.lit(v))])
    return F.element_at(mapping, column).cast(cast)


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_cols) for each table, as stored."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
            )
            for name, df in tables.items()
        ]
    )


def _per_column(df: DataFrame, name: str, exprs: dict[str, Column], value: str) -> DataFrame:
    wide = df.agg(*[e.alias(c) for c, e in exprs.items()])
    long = wide.unpivot([], list(exprs), "column_name", value)
    return long.select(F.lit(name).alias("table_name"), "column_name", value)


def schema_info(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type, n_non_null) per stored column."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = _per_column(df, name, {c: F.count(F.col(c)) for c in cols}, "n_non_null")
        frames.append(
            counts.select(
                "table_name",
                (F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name")) - 1).cast("int").alias("position"),
                "column_name",
                _name_lookup(cols, [t for _, t in df.dtypes], F.col("column_name"), "string").alias("data_type"),
                F.col("n_non_null").cast("long").alias("n_non_null"),
            )
        )
    return _union(frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_null) for every stored column."""
    return _union(
        [
            _per_column(df, name, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "n_null").withColumn(
                "n_null", F.col("n_null").cast("long")
            )
            for name, df in tables.items()
        ]
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns; booleans are not numeric here."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and not isinstance(f.dataType, T.DecimalType)]


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    stats, longs = [], []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        values = df.select([F.col(c).cast("double").alias(c) for c in cols])
        # Two passes: the deviation is taken around the mean, which keeps full
        # precision for columns such as 13-digit ids with a small spread.
        means = values.agg(*[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(cols)])
        centered = attach_scalars(values, means)
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c)
            aggs.append(
                F.struct(
                    F.count(v).alias("n"),
                    F.first(F.col(f"_m_{i}")).alias("mean"),
                    F.stddev_samp(v - F.col(f"_m_{i}")).alias("std"),
                    F.min(v).alias("min"),
                    F.max(v).alias("max"),
                ).alias(c)
            )
        wide = centered.agg(*aggs)
        stats.append(
            wide.unpivot([], cols, "column_name", "s").select(
                F.lit(name).alias("table_name"), "column_name", "s.n", "s.mean", "s.std", "s.min", "s.max"
            )
        )
        longs.append(
            values.unpivot([], cols, "column_name", "value").select(F.lit(name).alias("table_name"), "column_name", "value")
        )
    quart = exact_quantiles(_union(longs), ["table_name", "column_name"], "value", [0.25, 0.5, 0.75])
    out = _union(stats).join(quart, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for a whole row, nulls and their places included."""
    # A hash passes over nulls, so where they are is hashed too.
    parts = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_digest{seed}") for seed in (1, 2)]


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_duplicates): rows that repeat an earlier row in every column.

    Rows are told apart by 128-bit digests, so that wide rows need no more memory than narrow ones.
    """
    frames = []
    for name, df in tables.items():
        digests = df.select(*row_digest(df.columns))
        groups = digests.groupBy(*digests.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
                F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_duplicates"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_duplicates")
        )
    return _union(frames)


def distinct_values(df: DataFrame, columns: Sequence[str] = ("city", "restaurant_type")) -> DataFrame:
    """(column_name, value) for every distinct value, null included."""
    long = df.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    return long.distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str] = ("cuisine_type", "area")) -> DataFrame:
    """(column_name, n_distinct): exact distinct non-null values per column."""
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "n_distinct").withColumn(
        "n_distinct", F.col("n_distinct").cast("long")
    )


def value_range(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(table_name, column_name, min, max) as doubles for each (table, frame, column)."""
    return _union(
        [
            df.agg(F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max")).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "min", "max"
            )
            for t, df, c in columns
        ]
    )


def premium_users(diners: DataFrame) -> DataFrame:
    """(n_premium, n_total, pct_premium); a null flag is not premium."""
    return diners.agg(
        F.count_if(F.col("is_premium_user") == F.lit(True)).cast("long").alias("n_premium"),
        F.count(F.lit(1)).alias("n_total"),
    ).withColumn("pct_premium", safe_pct("n_premium", "n_total"))


def rating_means(reviews: DataFrame) -> DataFrame:
    """(food, delivery, overall): means of the three ratings to two decimals, ties to even."""
    return reviews.agg(
        round_half_even(F.avg("food_rating"), 2).alias("food"),
        round_half_even(F.avg("delivery_rating"), 2).alias("delivery"),
        round_half_even(F.avg("overall_rating"), 2).alias("overall"),
    )


def delivery_rate(food_orders: DataFrame) -> DataFrame:
    """(n_total, n_delivered, pct_delivered) over all order rows."""
    return food_orders.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(is_delivered("order_status")).cast("long").alias("n_delivered"),
    ).withColumn("pct_delivered", safe_pct("n_delivered", "n_total"))


def key_coverage(relation: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(relation, n_valid, n_total, pct_valid): child rows whose key exists in the parent.

    Child rows are first counted per key, so a key shared by a third of the
    rows is one row in the join; parent keys are deduplicated.
    """
    counts = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = counts.join(parents, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_c"))), F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_total"),
    ).select(F.lit(relation).alias("relation"), "n_valid", "n_total", safe_pct("n_valid", "n_total").alias("pct_valid"))


def foreign_key_check(diners: DataFrame, restaurants: DataFrame, food_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Key coverage of orders to diners, orders to restaurants and reviews to orders."""
    return _union(
        [
            key_coverage("orders_customers", food_orders, "customer_id", diners, "customer_id"),
            key_coverage("orders_restaurants", food_orders, "restaurant_id", restaurants, "restaurant_id"),
            key_coverage("reviews_orders", reviews, "order_id", food_orders, "order_id"),
        ]
    )


def approx_distinct_counts(columns: Sequence[tuple[str, DataFrame, str]], rsd: float = 0.01) -> DataFrame:
    """(table_name, column_name, n_distinct) by HyperLogLog++ with relative deviation ``rsd``.

    Columns of the same frame share one aggregation.
    """
    by_frame: dict[int, tuple[str, DataFrame, list[str]]] = {}
    for t, df, c in columns:
        by_frame.setdefault(id(df), (t, df, []))[2].append(c)
    frames = []
    for t, df, cols in by_frame.values():
        wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
        frames.append(
            wide.unpivot([], cols, "column_name", "n_distinct").select(
                F.lit(t).alias("table_name"), "column_name", F.col("n_distinct").cast("long").alias("n_distinct")
            )
        )
    return _union(frames)


def approx_quantiles(columns: Sequence[tuple[str, DataFrame, str]], accuracy: int = 10_000) -> DataFrame:
    """(table_name, column_name, p25, p50, p75) by Greenwald-Khanna sketches.

    The returned values occur in the column; their rank error is at most
    n / ``accuracy``.
    """
    frames = []
    for t, df, c in columns:
        q = df.agg(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
        frames.append(
            q.select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"),
            )
        )
    return _union(frames)


def table_preview(tables: Mapping[str, DataFrame], keys: Mapping[str, str], n: int = 5) -> DataFrame:
    """(table_name, rank, row_json): the first ``n`` rows of each table in key order.

    Rows are ranked by key, then by their JSON text so that repeated keys
    still give a stable order; only ``n`` rows per partition reach the final
    ranking.
    """
    frames = []
    for name, df in tables.items():
        rows = df.select(F.col(keys[name]).alias("_k"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        ranked = top_k(rows, n, [F.col("_k").asc_nulls_last(), F.col("row_json").asc()])
        frames.append(ranked.select(F.lit(name).alias("table_name"), F.col("rank").cast("int"), "row_json"))
    return _union(frames)
