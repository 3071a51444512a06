"""Label dictionaries: the string-to-code encoders of city, area, cuisine and type.

A dictionary gives codes 0..k-1 to the distinct non-null labels of a
restaurants column, in ascending code-point order of the labels (Spark
compares strings by their UTF-8 bytes, which orders them by code point).
Labels compare exactly as stored: case, spaces and accents make distinct
labels.

The dictionaries are one table and are applied by joins, so a column may have any
number of labels; Spark broadcasts the table while it is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Encoded restaurant columns and the name of the code column each one gets.
LABEL_COLUMNS = ("city", "area", "cuisine_type", "restaurant_type")
CODE_COLUMNS = {
    "city": "city_encoded",
    "area": "area_encoded",
    "cuisine_type": "cuisine_encoded",
    "restaurant_type": "type_encoded",
}

# Labels are numbered within groups that begin with the same characters.
PREFIX = 2


def label_dictionary_table(restaurants: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """(column_name, code, label) for every distinct non-null label of each column.

    Labels are ranked among those with the same first characters, and the number of
    labels before these is added, so no task sorts all labels of a column.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns])
    )
    labels = restaurants.select(pairs.alias("p")).select("p.column_name", "p.label").where(F.col("label").isNotNull())
    labels = labels.distinct().withColumn("_prefix", F.substring("label", 1, PREFIX))
    earlier = Window.partitionBy("column_name").orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    before = labels.groupBy("column_name", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    before = before.select("column_name", "_prefix", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    alike = Window.partitionBy("column_name", "_prefix").orderBy("label")
    numbered = labels.withColumn("_rank", F.row_number().over(alike)).join(before, ["column_name", "_prefix"])
    return numbered.select("column_name", (F.col("_before") + F.col("_rank") - 1).cast("int").alias("code"), "label")


@dataclass(frozen=True)
class LabelDictionaries:
    """The dictionaries as one (column_name, code, label) table."""

    table: DataFrame

    @classmethod
    def fit(cls, restaurants: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> "LabelDictionaries":
        return cls(label_dictionary_table(restaurants, columns))

    def labels(self, column: str) -> DataFrame:
        """(code, label) of one column."""
        return self.table.where(F.col("column_name") == column).select("code", "label")

    def size(self, column: str) -> int:
        return self.labels(column).count()

    def encode(self, df: DataFrame, codes: Mapping[str, str]) -> DataFrame:
        """``df`` with the code of each label column, named by ``codes``; null if the label is unknown or null."""
        for column, name in codes.items():
            entries = self.labels(column).select(F.col("label").alias("_label"), F.col("code").alias(name))
            df = df.join(entries, F.col(column) == F.col("_label"), "left").drop("_label")
        return df

    def decode(self, df: DataFrame, column: str, labels: Mapping[str, str]) -> DataFrame:
        """``df`` with the label of each code column, named by ``labels``; null if the code is unknown or null."""
        for code, name in labels.items():
            entries = self.labels(column).select(F.col("code").alias("_code"), F.col("label").alias(name))
            df = df.join(entries, F.col(code) == F.col("_code"), "left").drop("_code")
        return df

    def unknown(self, values: DataFrame) -> DataFrame:
        """The rows of (column_name, value, ...) whose value is null or not a label of that column."""
        entries = self.table.select(F.col("column_name"), F.col("label").alias("value"))
        return values.join(entries, ["column_name", "value"], "left_anti")


def label_dictionaries(restaurants: DataFrame) -> DataFrame:
    """The four dictionaries as (column_name, code, label) rows."""
    return label_dictionary_table(restaurants, LABEL_COLUMNS)
