"""Structured Streaming versions of the incremental jobs.

Every job reads newly landed Parquet files of an event table with a declared schema, keeps its
progress in a checkpoint folder, and writes results exactly once:

* running per-customer aggregates keep their state in Spark's state store (update mode) and
  each micro-batch's changed rows are upserted into a keyed table;
* derived rows (the payment extract) go to Spark's file sink, whose log makes appends
  exactly-once;
* merges that combine with stored rows (latest rating, latest status, contact counts) run in
  ``foreachBatch`` against a keyed table versioned by batch id, so a replayed batch rewrites
  the same version instead of applying twice.

A run processes everything landed so far (``availableNow``) and stops; running it again later
resumes from the checkpoint. Stopping between or during runs loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.config import RunConfig
from segmentkit.operators.events import count_events_after
from segmentkit.operators.lookups import qualifying_call
from segmentkit.operators.silences import event_spans, join_spans
from segmentkit.plans.extracts import extract_payment
from segmentkit.sources.keyed import KeyedTable
from segmentkit.sources.schemas import PAYMENT_SCHEMA, SATISFACTION_SCHEMA, SOURCE_SCHEMAS, TS
from segmentkit.sources.tables import FrameTables


def event_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Newly landed Parquet files of one table, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _upsert_each_batch(table: KeyedTable, combine=None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id + 1, combine)
    return apply


LAST_TOUCH_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("touches", T.LongType()),
    T.StructField("last_touch", TS), T.StructField("latest_created_at", TS)])


def stream_last_touch(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                      table_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per customer: notification count, created_at of the highest id, and latest created_at."""
    notes = event_stream(spark, landing_dir, SOURCE_SCHEMAS["customer_notifications"], files_per_batch)
    totals = notes.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.max(F.struct("id", "created_at")).alias("_last"),
        F.max("created_at").alias("latest_created_at"))
    rows = totals.select("customer_id", "touches", F.col("_last.created_at").alias("last_touch"),
                         "latest_created_at")
    table = KeyedTable(spark, table_dir, ["customer_id"], LAST_TOUCH_SCHEMA)
    _run(rows.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table)), checkpoint_dir)
    return table.read()


CALL_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("calls", T.LongType()),
    T.StructField("qualifying_calls", T.LongType()), T.StructField("last_call", TS),
    T.StructField("talk_seconds", T.LongType())])


def stream_call_activity(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                         table_dir: str, cfg: RunConfig = RunConfig(),
                         files_per_batch: int | None = None) -> DataFrame:
    """Per customer: calls, qualifying calls, the last qualifying call (highest id) and the
    talk seconds. The state store keeps one row per customer, and partial aggregation inside
    each micro-batch keeps even the largest account to one row per partition."""
    calls = event_stream(spark, landing_dir, SOURCE_SCHEMAS["customer_calls"], files_per_batch)
    good = qualifying_call(F.col("talk_duration"), cfg.call_min_seconds)
    totals = calls.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(good).alias("qualifying_calls"),
        F.max(F.when(good, F.struct("id", "created_at"))).alias("_last"),
        F.sum(F.col("talk_duration").cast("long")).alias("_talk"))
    rows = totals.select("customer_id", "calls", "qualifying_calls",
                         F.col("_last.created_at").alias("last_call"),
                         F.coalesce("_talk", F.lit(0)).cast("long").alias("talk_seconds"))
    table = KeyedTable(spark, table_dir, ["customer_id"], CALL_ACTIVITY_SCHEMA)
    _run(rows.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table)), checkpoint_dir)
    return table.read()


DAILY_TOUCH_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("touches", T.LongType())])


def stream_daily_touch_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                              table_dir: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Notifications per customer and event-time day. There is no watermark: a row counts however
    late it arrives, so the state keeps one count for every customer and day."""
    notes = event_stream(spark, landing_dir, SOURCE_SCHEMAS["customer_notifications"], files_per_batch)
    counts = (notes.groupBy("customer_id", F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("touches")))
    table = KeyedTable(spark, table_dir, ["customer_id", "day"], DAILY_TOUCH_SCHEMA)
    _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table)), checkpoint_dir)
    return table.read()


def stream_payment_extract(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                           output_dir: str, links: DataFrame, agreements: DataFrame,
                           cfg: RunConfig = RunConfig(), files_per_batch: int | None = None) -> DataFrame:
    """Payment extract rows for each arriving invoice, joined with the link and agreement
    tables, appended exactly once to ``output_dir`` by the file sink."""
    payments = event_stream(spark, landing_dir, SOURCE_SCHEMAS["payments"], files_per_batch)
    rows = extract_payment(FrameTables({"customer_payments": links, "payments": payments,
                                        "customer_agreements": agreements}), cfg)
    _run(rows.writeStream.outputMode("append").format("parquet").option("path", output_dir), checkpoint_dir)
    return spark.read.schema(PAYMENT_SCHEMA).parquet(output_dir)


LATEST_STATUS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("payment_id", T.LongType()),
    T.StructField("payment_status_id", T.StringType())])


def _keep_highest_payment(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("customer_id").agg(F.max(F.struct("payment_id", "payment_status_id")).alias("_p"))
    return best.select("customer_id", "_p.payment_id", "_p.payment_status_id")


def stream_latest_payment_status(spark: SparkSession, extract_dir: str, checkpoint_dir: str,
                                 table_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merges arriving payment extract rows into a table of each customer's latest known
    status: a row with a status replaces the stored one when its payment id is higher."""
    rows = event_stream(spark, extract_dir, PAYMENT_SCHEMA, files_per_batch) \
        .where(F.col("payment_status_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id", "payment_id", "payment_status_id")
    table = KeyedTable(spark, table_dir, ["customer_id"], LATEST_STATUS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_keep_highest_payment(batch), batch_id + 1, _keep_highest_payment)

    _run(rows.writeStream.foreachBatch(merge), checkpoint_dir)
    return table.read()


def _keep_latest_rating(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("customer_id", "provider_id").agg(
        F.max(F.struct("satisfaction_date", "value_id", "value")).alias("_r"))
    return best.select("customer_id", "provider_id", "_r.satisfaction_date", "_r.value", "_r.value_id")


def merge_latest_ratings(table: KeyedTable, batch: DataFrame, version: int) -> DataFrame:
    """Merge a batch of ratings into the per-(customer, listing) latest-rating table: a stored
    row is replaced only by a later date, or the same date with a higher code."""
    return table.upsert(_keep_latest_rating(batch), version, _keep_latest_rating)


def stream_latest_satisfaction(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                               table_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merges arriving satisfaction rows into the latest-rating table, batch by batch."""
    rows = event_stream(spark, landing_dir, SATISFACTION_SCHEMA, files_per_batch)
    table = KeyedTable(spark, table_dir, ["customer_id", "provider_id"], SATISFACTION_SCHEMA)
    _run(rows.writeStream.foreachBatch(lambda b, i: merge_latest_ratings(table, b, i + 1)), checkpoint_dir)
    return table.read()


CONTACT_COUNTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("product_started_at", TS),
    T.StructField("touch_count", T.LongType()), T.StructField("call_count", T.LongType())])


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "product_started_at").agg(
        F.sum("touch_count").cast("long").alias("touch_count"),
        F.sum("call_count").cast("long").alias("call_count"))


def stream_provider_contact_counts(spark: SparkSession, notes_dir: str, calls_dir: str,
                                   checkpoint_dir: str, table_dir: str, providers: DataFrame,
                                   cfg: RunConfig = RunConfig(),
                                   files_per_batch: int | None = None) -> DataFrame:
    """Touches and qualifying calls after each listing start, kept current as both event
    tables stream in. The table begins with every start at zero. Each micro-batch counts its own
    events against the starts of their customers (with the day-bucketed counter, no range join)
    and adds them to the stored counts."""
    notes = event_stream(spark, notes_dir, SOURCE_SCHEMAS["customer_notifications"], files_per_batch) \
        .select("customer_id", "created_at", F.lit(True).alias("_touch"))
    calls = event_stream(spark, calls_dir, SOURCE_SCHEMAS["customer_calls"], files_per_batch) \
        .where(qualifying_call(F.col("talk_duration"), cfg.call_min_seconds)) \
        .select("customer_id", "created_at", F.lit(False).alias("_touch"))
    starts = providers.select("customer_id", "product_started_at").dropna()
    table = KeyedTable(spark, table_dir, ["customer_id", "product_started_at"], CONTACT_COUNTS_SCHEMA)
    if table.latest() is None:
        zero = F.lit(0).cast("long")
        table.upsert(starts.distinct().withColumns({"touch_count": zero, "call_count": zero}), 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            contribution = count_events_after(
                starts.join(batch.select("customer_id"), "customer_id", "left_semi"), batch,
                "customer_id", "product_started_at", "created_at",
                kinds={"touch_count": F.col("_touch"), "call_count": ~F.col("_touch")})
            table.upsert(contribution, batch_id + 1, _add_counts)
        finally:
            batch.unpersist()

    _run(notes.unionByName(calls).writeStream.foreachBatch(merge), checkpoint_dir)
    return table.read()


CONTACT_SPANS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("first_at", TS), T.StructField("last_at", TS)])
CLOCK_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("latest_at", TS)])
QUIET_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("last_contact_at", TS), T.StructField("alert_at", TS)])


def stream_quiet_customers(spark: SparkSession, notes_dir: str, calls_dir: str, checkpoint_dir: str, table_dir: str,
                           cfg: RunConfig = RunConfig(), days: int = 90, files_per_batch: int | None = None) -> DataFrame:
    """Alerts for customers that had no touch or qualifying call for ``days`` days.

    The time is the latest created_at of any event so far, so an alert is due without another
    event of its customer. Events may arrive in any order and however late: the state keeps each
    customer's spans of contact, a late contact extends or joins them, and an alert whose silence
    it breaks is withdrawn. Under ``table_dir`` lie the spans, the time reached in each source and
    the alerts; each batch writes its own version of them, so a repeated batch changes nothing.
    """
    notes = event_stream(spark, notes_dir, SOURCE_SCHEMAS["customer_notifications"], files_per_batch) \
        .select("customer_id", "created_at", F.lit("notifications").alias("source"), F.lit(True).alias("_contact"))
    calls = event_stream(spark, calls_dir, SOURCE_SCHEMAS["customer_calls"], files_per_batch) \
        .select("customer_id", "created_at", F.lit("calls").alias("source"),
                qualifying_call(F.col("talk_duration"), cfg.call_min_seconds).alias("_contact"))
    spans = KeyedTable(spark, f"{table_dir}/spans", ["customer_id"], CONTACT_SPANS_SCHEMA)
    clock = KeyedTable(spark, f"{table_dir}/clock", ["source"], CLOCK_SCHEMA, parts=1)
    alerts = KeyedTable(spark, f"{table_dir}/alerts", ["customer_id", "last_contact_at"], QUIET_SCHEMA)

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("source").agg(F.max("latest_at").alias("latest_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch, version = batch.persist(), batch_id + 1
        try:
            now = clock.upsert(latest(batch.withColumnRenamed("created_at", "latest_at")), version, latest) \
                .agg(F.max("latest_at")).first()[0]
            found = spans.upsert(event_spans(batch.where("_contact"), "customer_id", "created_at", days), version,
                                 lambda rows: join_spans(rows, "customer_id", days))
        finally:
            batch.unpersist()
        alert_at = F.col("last_at") + F.make_dt_interval(F.lit(days))
        alerts.merge_snapshot(found.select("customer_id", F.col("last_at").alias("last_contact_at"), alert_at.alias("alert_at"))
                              .where(F.col("alert_at") <= F.lit(now)), version)

    _run(notes.unionByName(calls).writeStream.foreachBatch(merge), checkpoint_dir)
    return alerts.read()
