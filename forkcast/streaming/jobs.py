"""Structured Streaming jobs over files that keep arriving in a folder.

* ``monthly_orders_stream`` keeps order counts per calendar month current.
  Back-filled orders dated months earlier simply update their own month:
  the count is a stateful aggregation with no watermark, so no row is ever
  dropped for lateness (the state is one row per month, which stays small).
* ``restaurant_ratings_stream`` keeps each restaurant's review count and
  mean rating current.
* ``recommend_locations_stream`` and ``recommend_cuisines_stream`` score
  requests as they arrive with a model, dictionaries and feature table loaded
  once.

Each job records its progress in a checkpoint folder, so a restart after a
stop resumes from the last committed batch: no file is lost or counted
twice.  Results are upserted into a log-structured table: every batch writes
the rows it changed into its own ``batch_id=<n>/run=<run id>`` folder.  A
batch replayed after a restart writes the same rows again under the new run,
and readers keep only the latest run of each batch, so replays count once
and nothing an earlier run wrote is removed.  The current table is the
latest row of each key across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.functions.scalar import parse_date
from forkcast.operators import recommend
from forkcast.plans import serving
from forkcast.session import RUN_ID, path_exists
from forkcast.sources.output import write_table
from forkcast.sources.store import MarketStore
from forkcast.sources.tables import CUISINE_REQUESTS, FOOD_ORDERS, LOCATION_REQUESTS, REVIEWS
from forkcast.sources.typed import null_missing_tokens, year_month

MONTH_COUNTS = T.StructType([T.StructField("year_month", T.StringType()), T.StructField("n", T.LongType())])
RATING_SUMS = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("n_reviews", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("rating_n", T.LongType()),
    ]
)


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_log_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: write the batch's changed rows into ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, batch_folder(table_dir, batch_id))

    return write


def batch_folder(table_dir: str, batch_id: int) -> str:
    """Folder of one attempt of one batch."""
    return f"{table_dir}/batch_id={batch_id}/run={RUN_ID}"


def batch_rows(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows written by the batches, each batch taken from its latest run, with ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("run", T.StringType())])
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], full).drop("run")
    logged = spark.read.schema(full).parquet(table_dir)
    latest_run = logged.groupBy("batch_id").agg(F.max("run").alias("run"))
    return logged.join(latest_run, ["batch_id", "run"], "left_semi").drop("run")


def latest_rows(spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch that changed it."""
    logged = batch_rows(spark, table_dir, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _run(query_writer, state_dir: str, once: bool) -> None:
    writer = query_writer.option("checkpointLocation", state_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def monthly_orders_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Count orders per month over the files arriving in ``source``; returns the month table.

    ``out_dir`` holds the checkpoint (``state``) and the month table
    (``table``).  A malformed date fails the stream, naming the column.
    """
    orders = file_stream(spark, source, FOOD_ORDERS, file_glob, files_per_batch)
    dated = null_missing_tokens(orders.select("order_date")).select(parse_date(F.col("order_date"), "order_date").alias("d"))
    counts = dated.where(F.col("d").isNotNull()).groupBy(year_month("d").alias("year_month")).agg(F.count(F.lit(1)).alias("n"))
    table = f"{out_dir}/table"
    _run(counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(table)), f"{out_dir}/state", once)
    return month_table(spark, out_dir)


def month_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current (year_month, n) of a monthly order stream."""
    return latest_rows(spark, f"{out_dir}/table", MONTH_COUNTS, ["year_month"])


def restaurant_ratings_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep (restaurant_id, n_reviews, avg_rating) current over arriving review files.

    Only restaurants that received reviews in a batch are written by it.
    """
    reviews = file_stream(spark, source, REVIEWS, file_glob, files_per_batch)
    sums = (
        reviews.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum("overall_rating").alias("rating_sum"),
            F.count("overall_rating").alias("rating_n"),
        )
    )
    _run(sums.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{out_dir}/table")), f"{out_dir}/state", once)
    return ratings_table(spark, out_dir)


def ratings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ratings of a rating stream."""
    cur = latest_rows(spark, f"{out_dir}/table", RATING_SUMS, ["restaurant_id"])
    return cur.select(
        "restaurant_id",
        "n_reviews",
        F.try_divide(F.col("rating_sum"), F.col("rating_n").cast("double")).alias("avg_rating"),
    )


LOCATION_RESULT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("confidence_pct", T.DoubleType()),
        T.StructField("area_city", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("competition", T.LongType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("tier", T.StringType()),
    ]
)
def recommend_locations_stream(
    spark: SparkSession,
    source: str,
    store: MarketStore,
    out_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Score arriving location requests with the stored forest; returns all ranked rows written.

    The model, dictionaries, feature table and area scorecard are loaded once
    before the stream starts and shared by every batch.
    """
    model = store.load_model(spark, "location")
    dicts = store.dictionaries(spark)
    features = store.feature_table(spark)
    card_path = f"{out_dir}/area_scorecard/run={RUN_ID}"
    write_table(recommend.area_scorecard(features), card_path)
    card = spark.read.parquet(card_path)
    results, rejected = f"{out_dir}/results", f"{out_dir}/rejected"

    def score(batch: DataFrame, batch_id: int) -> None:
        write_table(recommend.rejected_requests(batch, "location", recommend.LOCATION_FIELDS, dicts), batch_folder(rejected, batch_id))
        ranked = serving.score_locations(batch, model, dicts, features, card)
        write_table(ranked.select(*serving.LOCATION_COLUMNS), batch_folder(results, batch_id))

    requests = file_stream(spark, source, LOCATION_REQUESTS, file_glob, files_per_batch)
    _run(requests.writeStream.foreachBatch(score), f"{out_dir}/state", once)
    return batch_rows(spark, results, LOCATION_RESULT).drop("batch_id")


CUISINE_RESULT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("confidence_pct", T.DoubleType()),
        T.StructField("competition", T.LongType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("tier", T.StringType()),
        T.StructField("dishes", T.StringType()),
    ]
)


def recommend_cuisines_stream(
    spark: SparkSession,
    source: str,
    store: MarketStore,
    dish_catalog: DataFrame,
    out_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Score arriving cuisine requests with the stored forest; returns all ranked rows written.

    The model, dictionaries, feature table and market scorecard are loaded
    once before the stream starts and shared by every batch.
    """
    model = store.load_model(spark, "cuisine")
    dicts = store.dictionaries(spark)
    features = store.feature_table(spark)
    card_path = f"{out_dir}/market_scorecard/run={RUN_ID}"
    write_table(recommend.market_scorecard(features, dicts, dish_catalog), card_path)
    card = spark.read.parquet(card_path)
    results, rejected = f"{out_dir}/results", f"{out_dir}/rejected"

    def score(batch: DataFrame, batch_id: int) -> None:
        write_table(recommend.rejected_requests(batch, "cuisine", recommend.CUISINE_FIELDS, dicts), batch_folder(rejected, batch_id))
        ranked = serving.score_cuisines(batch, model, dicts, features, card)
        write_table(ranked.select(*serving.CUISINE_COLUMNS), batch_folder(results, batch_id))

    requests = file_stream(spark, source, CUISINE_REQUESTS, file_glob, files_per_batch)
    _run(requests.writeStream.foreachBatch(score), f"{out_dir}/state", once)
    return batch_rows(spark, results, CUISINE_RESULT).drop("batch_id")
