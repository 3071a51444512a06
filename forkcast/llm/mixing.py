"""Mix sources to target sizes by entropy balancing, with built-in functions only.

Each source gets a target number of words.  Among all document rates that meet it,
entropy balancing picks those closest to one copy each: a document of ``size`` words
gets the rate ``min(max_copies, exp(slope * size))`` with one slope per source.  The
slopes solve the convex dual problem by Newton steps over word counts that are summed
per source and size.  Rates are then rounded to whole copies so that each source's
words come out near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.llm.storage import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
_STEPS = 60
_NEAR = 1e-9  # relative distance to the target at which Newton steps end
_BINS = 1 << 16
_SWAPS = 3


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Of each document its source as a key that sorts null last, its size, a number that draws its rounding, and the columns ``keep``."""
    source, words = F.col(source_col).cast("string"), F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD))
    sized = docs.select(
        F.struct(F.lit(0).alias("_"), *keep).alias("row"),
        F.when(source.isNull(), "b").otherwise(F.concat(F.lit("a"), source)).alias("key"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.col(id_col).cast("string").alias("id"),
    )
    return sized.select("row", "key", "size", F.xxhash64("id", "size").alias("draw"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """(key, source_size, target) from a table of sizes.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share``
    times all words by weight; a target stops at ``max_copies`` times its source's size
    and what is over goes to the others by weight.
    """
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("key")) - 1
    weighed = sources.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1))
    weighed = weighed.withColumn("most", F.lit(float(max_copies)) * F.col("source_size"))
    weighed = weighed.withColumn("ratio", F.col("most") / F.col("w"))
    order = Window.orderBy("ratio", "key")
    capped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    levels = weighed.withColumn("level", (wanted - capped) / others)
    # Words per weight of the sources below their cap: the first level that its own source can take.
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "key", "level"))).over(Window.partitionBy())["level"]
    return levels.select("key", "source_size", F.least("most", F.coalesce(level * F.col("w"), "most")).alias("target"))


def _rate(size: Column, slope: Column, max_copies: int) -> Column:
    return F.least(F.exp(slope * size), F.lit(float(max_copies)))


def balanced_slopes(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``targets`` with the slope of each source's rates, by safeguarded Newton steps on the dual."""
    counts = sizes.filter("size > 0").groupBy("key", "size").agg(F.count("*").alias("n"))
    counts = stored(counts, "size-counts")
    means = counts.groupBy("key").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    now = targets.join(means, "key", "left").withColumns(
        {
            # At the cap every rate is the cap, which no finite slope reaches for all sizes.
            "slope": F.when(F.col("target") >= F.lit(max_copies * (1 - 1e-12)) * F.col("source_size"), float("inf")).otherwise(0.0),
            "low": F.lit(float("-inf")),
            "high": F.lit(float("inf")),
            "gap": F.lit(1.0),
        }
    )
    for _ in range(_STEPS):
        now = stored(now, "slopes")
        if not now.filter(f"gap > {_NEAR} and slope < double('inf') and target > 0").limit(1).count():
            break
        words = F.col("n") * F.col("size")
        rate = _rate(F.col("size") / F.col("mean"), F.col("slope"), max_copies)
        bend = F.when(rate < max_copies, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = counts.join(now, "key").groupBy("key").agg(F.sum(words * rate).alias("got"), F.sum(bend).alias("bend"))
        now = now.join(sums, "key", "left")
        over = F.col("got") > F.col("target")
        now = now.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("slope")), "high": F.when(over, F.col("slope")).otherwise(F.col("high"))})
        # The logarithm of the words taken is nearly straight in the slope, so these steps are long and safe.
        newton = F.col("slope") - F.log(F.col("got") / F.col("target")) * F.col("got") / F.nullif(F.col("bend"), F.lit(0.0))
        middle = (
            F.when(F.col("low") == float("-inf"), F.col("high") - 1 - F.abs("high"))
            .when(F.col("high") == float("inf"), F.col("low") + 1 + F.abs("low"))
            .otherwise((F.col("low") + F.col("high")) / 2)
        )
        gap = F.abs(F.col("got") / F.col("target") - 1)
        done = (F.col("slope") == float("inf")) | (F.col("target") <= 0) | (gap <= _NEAR)
        stepped = F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(middle)
        now = now.select(
            "key", "source_size", "target", "mean", F.when(done | F.col("got").isNull(), F.col("slope")).otherwise(stepped).alias("slope"), "low", "high",
            F.when(done | F.col("got").isNull(), 0.0).otherwise(gap).alias("gap"),
        )
    # Rounded, so that the order in which words were summed doesn't show.
    slope = F.when(F.col("slope") == float("inf"), F.col("slope")).otherwise(F.round("slope", 9) / F.col("mean"))
    return now.select("key", "source_size", "target", F.coalesce(slope, F.lit(0.0)).alias("slope"))


def _bin(max_copies: int) -> Column:
    """Place in line for one more copy: documents with the largest share left by rounding down come first."""
    rate = _rate(F.col("size"), F.col("slope"), max_copies)
    draw = F.pmod(F.col("draw"), F.lit(1 << 40)) / float(1 << 40)
    return F.when(rate > F.floor(rate), F.floor((1 - (rate - F.floor(rate)) + draw) / 2 * _BINS))


def _copies(max_copies: int) -> Column:
    """Whole copies of a document, from its source's row of the plan."""
    whole = F.floor(_rate(F.col("size"), F.col("slope"), max_copies)).cast("int")
    more = F.when(_bin(max_copies) <= F.col("last_bin"), 1).otherwise(0)
    swapped = F.aggregate(
        F.filter("swaps", lambda s: s["draw"] == F.col("draw")), F.lit(0), lambda total, s: total + s["change"]
    )
    return F.greatest(F.lit(0), F.least(F.lit(max_copies), whole + more + swapped))


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per source: its size, target, rate slope and rounding."""
    sizes = stored(_keyed(docs, id_col, text_col, source_col).drop("row"), "sizes")
    targets = stored(source_targets(sizes, weights, share, max_copies), "targets")
    plan = balanced_slopes(sizes, targets, max_copies)
    rated = sizes.join(plan, "key")
    whole = F.floor(_rate(F.col("size"), F.col("slope"), max_copies)) * F.col("size")
    bins = rated.groupBy("key", "target", _bin(max_copies).alias("bin")).agg(F.sum("size").alias("words"), F.sum(whole).alias("whole"))
    line = Window.partitionBy("key").orderBy(F.col("bin").asc_nulls_first())
    reached = F.sum(F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0)).over(line) + F.sum("whole").over(Window.partitionBy("key"))
    fits = bins.select("key", F.when(reached <= F.col("target"), F.col("bin")).alias("bin"))
    plan = plan.join(fits.groupBy("key").agg(F.max("bin").alias("last_bin")), "key", "left")
    plan = plan.withColumns({"last_bin": F.coalesce("last_bin", F.lit(-1)).cast("long"), "swaps": F.array().cast("array<struct<draw:bigint,change:int>>")})
    for _ in range(_SWAPS):
        # One document more or less per source, of the size that is nearest to what is still missing.
        plan = stored(plan, "mixing-plan")
        copies = sizes.join(plan, "key").withColumn("copies", _copies(max_copies))
        taken = copies.groupBy("key").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
        # Written down, so that Spark knows how small it is and leaves the documents where they are.
        now = stored(plan.join(taken, "key"), "taken")
        placed = sizes.join(now, "key").withColumn("copies", _copies(max_copies))
        lack = F.col("target") - F.col("taken")
        change = F.when((lack > 0) & (F.col("copies") < max_copies), 1).when((lack < 0) & (F.col("copies") > 0), -1)
        left = F.abs(lack - change * F.col("size"))
        best = F.min(F.when(left < F.abs(lack), F.struct(left.alias("left"), F.col("draw").alias("draw"), change.alias("change"))))
        swap = placed.groupBy("key").agg(best.alias("best"))
        more = F.when(F.col("best").isNotNull(), F.array(F.struct("best.draw", "best.change"))).otherwise(F.array())
        plan = plan.join(swap, "key", "left").withColumn("swaps", F.concat("swaps", more)).drop("best")
    return stored(plan, "mixing-plan")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken), one row for each row of ``docs``.

    Sizes count words; ``taken`` is the document's size times its copies.  Null and empty
    texts have size 0, a null source is a source of its own, and rows that share id and
    size are rounded alike.
    """
    plan = mixing_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col)
    placed = _keyed(docs, id_col, text_col, source_col, [id_col]).join(plan, "key")
    taken = (F.col("size") * _copies(MAX_COPIES)).alias("taken")
    return placed.select(F.col("row")[id_col].alias("doc_id"), "size", "source_size", "target", taken)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the plan takes it, with the columns of ``docs``."""
    plan = mixing_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col)
    placed = _keyed(docs, id_col, text_col, source_col, docs.columns).join(plan, "key")
    copies = placed.select("row", F.explode(F.array_repeat(F.lit(0), _copies(MAX_COPIES))))
    return copies.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def run_mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the default mix of all sources takes of every document."""
    return mixed_sizes(read_corpus(spark, data_dir, "documents"))
