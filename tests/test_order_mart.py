"""CSV inputs, date formats and the wide order table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from forkcast.sources.csv_io import write_csv
from forkcast.sources.tables import RESTAURANTS, SOURCE_TABLES, read_table

from .oracle import assert_matches

MART_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
v AS (SELECT order_id, count(*) AS n_reviews, avg(overall_rating) AS avg_rating FROM reviews GROUP BY order_id)
SELECT o.order_id, CASE WHEN o.order_date NOT IN ('', 'NA') THEN CAST(o.order_date AS DATE) END AS order_date, o.customer_id, d.is_premium_user,
       o.restaurant_id, r.restaurant_name, r.area, r.cuisine_type, o.order_status, o.total_amount, coalesce(v.n_reviews, 0) AS n_reviews, v.avg_rating
FROM o LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id LEFT JOIN diners d ON d.customer_id = o.customer_id LEFT JOIN v ON v.order_id = o.order_id
"""


def exported(spark, data: str, folder: str, date_format: str) -> str:
    for name in SOURCE_TABLES:
        table = read_table(spark, data, name)
        if name == "food_orders":
            table = table.withColumn("order_date", F.coalesce(F.date_format(F.try_to_date("order_date", "yyyy-MM-dd"), date_format), "order_date"))
        write_csv(table.repartition(3), f"{folder}/{name}.csv")
    return folder


def test_text_survives_the_export(spark, tmp_path):
    names = [' outer spaces ', 'a "quoted" name', "one, two", "two\nlines", "Ünï 日本", "-", "'"]
    rows = [(i, name, "Pune", "Alpha", None, "Cafe", 1.5, True, None, False) for i, name in enumerate([*names, None])]
    write_csv(spark.createDataFrame(rows, RESTAURANTS).repartition(4), str(tmp_path / "restaurants.csv"))
    assert sorted(tuple(r) for r in read_table(spark, str(tmp_path), "restaurants").collect()) == rows


def test_a_table_without_rows_keeps_its_header(spark, tmp_path):
    write_csv(spark.createDataFrame([], RESTAURANTS), str(tmp_path / "restaurants.csv"))
    assert read_table(spark, str(tmp_path), "restaurants").isEmpty()
    assert [r.value for r in spark.read.text(str(tmp_path / "restaurants.csv")).collect()] == [",".join(RESTAURANTS.names)]


def test_a_large_partition_fills_several_files(spark, tmp_path):
    path = str(tmp_path / "diners.csv")
    write_csv(spark.range(7).select(F.col("id").alias("customer_id"), F.lit(30).alias("age"), F.lit(True).alias("is_premium_user")).coalesce(1), path, rows_per_file=3)
    files = [file.read_text().splitlines() for file in sorted((tmp_path / "diners.csv").glob("part-*"))]
    assert [len(lines) for lines in files] == [4, 4, 2]
    assert {lines[0] for lines in files} == {"customer_id,age,is_premium_user"}
    assert sorted(r.customer_id for r in read_table(spark, str(tmp_path), "diners").collect()) == list(range(7))
