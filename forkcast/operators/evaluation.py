"""Hold-out evaluation of the forests: accuracy, confusion counts, per-class report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.encoding import LabelDictionaries
from forkcast.operators.relational import top_k


def accuracy(predictions: DataFrame) -> DataFrame:
    """(n, accuracy): share of rows whose predicted code equals the actual code."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("actual_code") == F.col("predicted_code")).cast("double")).alias("accuracy"),
    )


def most_common_classes(codes: DataFrame, code_col: str, k: int = 10) -> DataFrame:
    """(rank, code, n): the ``k`` most frequent codes, ties by smaller code."""
    counts = codes.where(F.col(code_col).isNotNull()).groupBy(F.col(code_col).alias("code")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("code").asc()]).select(F.col("rank").cast("int"), F.col("code").cast("int"), "n")


def most_common_test_areas(split: DataFrame, dicts: LabelDictionaries, k: int = 10) -> DataFrame:
    """(rank, area_code, area, n) over the hold-out rows."""
    top = most_common_classes(split.where(F.col("is_test")), "area_encoded", k)
    return dicts.decode(top, "area", {"code": "area"}).select("rank", F.col("code").alias("area_code"), "area", "n")


def confusion_matrix(predictions: DataFrame, classes: DataFrame, dicts: LabelDictionaries, target: str = "area") -> DataFrame:
    """Counts for every (actual, predicted) pair of ``classes`` (column ``area_code``), zeros included.

    Rows whose actual or predicted code is outside the classes are left out.
    The class list has at most k entries, so the grid has at most k * k cells.
    """
    codes = classes.agg(F.collect_list("area_code").alias("_codes"))
    grid = codes.select(F.explode("_codes").alias("actual_code"), "_codes").select(
        "actual_code", F.explode("_codes").alias("predicted_code")
    )
    kept = predictions.join(F.broadcast(classes.select(F.col("area_code").alias("actual_code"))), "actual_code", "left_semi").join(
        F.broadcast(classes.select(F.col("area_code").alias("predicted_code"))), "predicted_code", "left_semi"
    )
    counts = kept.groupBy("actual_code", "predicted_code").agg(F.count(F.lit(1)).alias("n"))
    out = grid.join(counts, ["actual_code", "predicted_code"], "left")
    names = {"actual_code": f"actual_{target}", "predicted_code": f"predicted_{target}"}
    return dicts.decode(out, target, names).select(
        F.col("actual_code").cast("int"),
        names["actual_code"],
        F.col("predicted_code").cast("int"),
        names["predicted_code"],
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _report_row(label: str, p: str, r: str, f: str) -> F.Column:
    return F.struct(
        F.lit(label).alias("label"),
        F.col(p).alias("precision"),
        F.col(r).alias("recall"),
        F.col(f).alias("f1"),
        F.col("n").cast("long").alias("support"),
    )


def classification_report(predictions: DataFrame, dicts: LabelDictionaries, target: str = "cuisine_type") -> DataFrame:
    """(label, precision, recall, f1, support) per class, then accuracy, macro and weighted averages.

    A class appears when it occurs as actual or predicted; each ratio is 0
    when its denominator is 0.
    """
    actual = predictions.groupBy(F.col("actual_code").alias("code")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col("actual_code") == F.col("predicted_code")).alias("correct"),
    )
    predicted = predictions.groupBy(F.col("predicted_code").alias("code")).agg(F.count(F.lit(1)).alias("n_pred"))
    per_class = actual.join(predicted, "code", "full_outer").select(
        "code",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.coalesce("n_pred", F.lit(0)).cast("long").alias("n_pred"),
    )
    p = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    metrics = per_class.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)),
    )
    classes = dicts.decode(metrics, target, {"code": "label"}).select("label", "precision", "recall", "f1", "support")
    totals = metrics.agg(
        F.sum("support").alias("n"),
        F.sum("correct").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("label"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("f1"),
                    F.col("n").cast("long").alias("support"),
                ),
                _report_row("macro avg", "mp", "mr", "mf"),
                _report_row("weighted avg", "wp", "wr", "wf"),
            )
        ).alias("s")
    ).where(F.col("s.support") > 0).select("s.*")
    return classes.unionByName(summary)
