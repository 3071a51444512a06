"""A hand-worked six-restaurant marketplace whose features are known exactly.

The names, ids and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from forkcast.sources.tables import DINERS, FOOD_ORDERS, RESTAURANTS, REVIEWS

RESTAURANT_ROWS = [
    (1, "One", "Pune", "Alpha", "Chinese", "Cafe", 400.0, True, False, True),
    (2, "Two", "Pune", "Alpha", "Chinese", "Diner", 600.0, True, True, False),
    (3, "Three", "Pune", "Alpha", "Pizza", "Cafe", 500.0, False, False, True),
    (4, "Four", "Delhi", "Beta", "Chinese", "Diner", 900.0, True, True, True),
    (5, "Five", "Delhi", "Gamma", "Thai", "Cafe", 300.0, False, False, True),
    (6, "Six", "Delhi", "Alpha", "Chinese", "Cafe", 700.0, True, False, True),
]
DINER_ROWS = [(1, 25, True), (2, 40, False), (3, None, False)]
ORDER_ROWS = [
    (101, 1, 1, "2021-01-05", "Lunch", "Delivered", "UPI", 100.0, 0.0, 30.0),
    (102, 2, 1, "2021-01-20", "Dinner", "Delivered", "UPI", 200.0, 10.0, 40.0),
    (103, 1, 2, "2021-03-02", "Dinner", "Cancelled", "Cash", 999.0, 0.0, None),
    (104, 3, 3, "2021-03-09", "Dinner", "Delivered", "Card", 300.0, 20.0, 25.0),
    (105, 2, 4, "2021-03-15", "Breakfast", "Delivered", "UPI", 700.0, 0.0, 50.0),
    (106, 9, 99, "2021-04-01", "Brunch", "Delivered", "Cash", 50.0, 5.0, 20.0),
]
REVIEW_ROWS = [
    (101, 1, 4.0, 4.0, 4.0),
    (102, 1, 5.0, 5.0, 5.0),
    (103, 2, 3.0, 1.0, 2.0),
    (104, 3, 5.0, 3.0, 4.0),
    (105, 4, 1.0, 1.0, 1.0),
    (105, 4, 3.0, 3.0, 3.0),
    (999, 99, 3.0, 3.0, 3.0),
]

# restaurant_id -> avg_rating, total_orders, density, popularity, popularity_norm,
# competition_norm, gap, avg_order_value, city, area, cuisine and type codes.
EXPECTED_MASTER = {
    1: (4.5, 2, 3, 3.0, 0.75, 1.0, -0.25, 200.0, 1, 0, 0, 0),
    2: (2.0, 0, 3, 3.0, 0.75, 1.0, -0.25, 200.0, 1, 0, 0, 1),
    3: (4.0, 1, 1, 4.0, 1.0, 0.0, 1.0, 200.0, 1, 0, 1, 0),
    4: (2.0, 1, 1, 2.0, 0.5, 0.0, 0.5, 700.0, 0, 1, 0, 1),
    5: (0.0, 0, 1, 0.0, 0.0, 0.0, 0.0, 300.0, 0, 2, 2, 0),
    6: (0.0, 0, 3, 3.0, 0.75, 1.0, -0.25, 200.0, 0, 0, 0, 0),
}


def tables(spark: SparkSession):
    return (
        spark.createDataFrame(RESTAURANT_ROWS, RESTAURANTS),
        spark.createDataFrame(DINER_ROWS, DINERS),
        spark.createDataFrame(ORDER_ROWS, FOOD_ORDERS),
        spark.createDataFrame(REVIEW_ROWS, REVIEWS),
    )


def write_tables(spark: SparkSession, folder: str) -> None:
    """Write the golden tables as Parquet files named like a data folder."""
    for name, df in zip(("restaurants", "diners", "food_orders", "reviews"), tables(spark)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
