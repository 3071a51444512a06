"""Label dictionaries: numbering, encoding and decoding by joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from forkcast.operators.encoding import LabelDictionaries, label_dictionary_table


def test_codes_follow_code_point_order(spark):
    labels = ["", "a", "A", "ab", "ab ", "b", "é", "日本", "z", "\U0001f355", "ab"]
    table = label_dictionary_table(spark.createDataFrame([(x,) for x in [*labels, None]], "area string"), ["area"])
    assert [r["label"] for r in table.orderBy("code").collect()] == sorted(set(labels))
    assert [r["code"] for r in table.orderBy("code").collect()] == list(range(len(set(labels))))


def test_more_than_a_hundred_thousand_labels(spark):
    many = spark.range(150_000).select(F.concat(F.lit("area "), "id").alias("area"), "id")
    dicts = LabelDictionaries.fit(many, ["area"])
    assert dicts.size("area") == 150_000
    coded = dicts.encode(many, {"area": "code"})
    assert coded.agg(F.count_distinct("code"), F.min("code"), F.max("code")).first()[:] == (150_000, 0, 149_999)
    back = dicts.decode(coded, "area", {"code": "name"})
    assert back.count() == 150_000 and back.where("name is distinct from area").isEmpty()
    values = spark.createDataFrame([("area", "area 7"), ("area", "area x"), ("area", None), ("city", "area 7")], "column_name string, value string")
    assert {tuple(r) for r in dicts.unknown(values).collect()} == {("area", "area x"), ("area", None), ("city", "area 7")}
