"""Long silences of a key, from spans of events that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_spans(events: DataFrame, key: str, at: str, days: int) -> DataFrame:
    """(key, first_at, last_at): runs of a key's events with at most ``days`` x 24 hours between neighbours.

    Events of one stretch of ``days`` days belong together anyway, so each task first reduces
    them to their first and last; the window sees a few rows a key, however busy it is.
    """
    stretch = F.floor(F.unix_date(F.col(at).cast("date")) / days)
    short = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, stretch.alias("_stretch")) \
        .agg(F.min(at).alias("first_at"), F.max(at).alias("last_at")).drop("_stretch")
    return join_spans(short, key, days)


def join_spans(spans: DataFrame, key: str, days: int) -> DataFrame:
    """Spans (key, first_at, last_at) joined where they overlap or at most ``days`` x 24 hours lie between."""
    in_order = Window.partitionBy(key).orderBy("first_at", "last_at")
    before = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_at") > before + F.make_dt_interval(F.lit(days)), F.lit(True))
    return spans.select(key, "first_at", "last_at", apart.cast("long").alias("_new")) \
        .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(key, "_run").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("_run")
