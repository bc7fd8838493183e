"""Counting a key's events after each of its start times, without a range join.

For every distinct (key, start) the count is the number of the key's events with a time
strictly after ``start``. A range join would pair every event with every start of its key and
Spark would plan the correlated form as a nested-loop join. Instead starts and events meet in one
window per key, from the last moment backwards, where a running sum counts what came after each
start. Every event is shuffled once.

The busiest keys, found by a sketch of fixed size, would fill a task each. Theirs splits in two:

* events on later days come from a per-(key, day) pre-aggregate and a suffix sum over days,
  so the per-key window holds at most one row per calendar day, however many events there are;
* events on the start's own day are ranked against the start in a window over
  (key, day, salt): events are spread over ``salts`` buckets by a hash and every start is
  copied into each bucket, so one very busy key-day is shared by several tasks.

Several kinds of event (for example notifications and qualifying calls) are counted in the
same pass: each event row says which kinds it is of and the windows sum all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: So many keys at most are counted day by day. Any other key has less than that part of the events.
BUSY_KEYS = 1000


def count_events_after(starts: DataFrame, events: DataFrame, key: str, start: str, ts: str,
                       out: str = "n", salts: int = 8,
                       kinds: dict[str, Column] | None = None, busy: int = 10_000) -> DataFrame:
    """Distinct non-NULL (key, start) of ``starts`` with one count column per kind of event.

    ``kinds`` maps an output column to a boolean condition on ``events``; without it every
    event counts once into ``out``. Keys with more than ``busy`` events are counted day by day,
    which changes how the work is shared out and never the counts.
    """
    kinds = kinds or {out: F.lit(True)}
    names = list(kinds)
    s = starts.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(key, start)
    # One bit per kind keeps the shuffled rows short.
    bits = [F.when(cond, F.lit(1 << i)).otherwise(0) for i, cond in enumerate(kinds.values())]
    e = (events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
         .select(key, F.col(ts).alias("_t"), reduce(Column.bitwiseOR, bits).cast("long").alias("_kinds")))
    top = e.agg(F.expr(f"approx_top_k(`{key}`, {BUSY_KEYS}, {10 * BUSY_KEYS})").alias("_top")) \
        .select(F.explode("_top").alias("_top")).where(F.col("_top.count") > busy)
    top = F.broadcast(top.select(F.col("_top.item").alias(key)))
    return _count_in_one_window(s.join(top, key, "left_anti"), e.join(top, key, "left_anti"), key, start, names) \
        .unionByName(_count_by_day(s.join(top, key, "left_semi"), e.join(top, key, "left_semi"), key, start,
                                   names, salts))


def _of_kind(i: int) -> Column:
    return F.shiftright("_kinds", i).bitwiseAND(F.lit(1))


def _count_in_one_window(s: DataFrame, e: DataFrame, key: str, start: str, names: list[str]) -> DataFrame:
    """The counts by a running sum over all events and starts of a key; starts have no kinds."""
    after = (Window.partitionBy(key).orderBy(F.col("_t").desc(), F.col("_kinds").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marks = s.select(key, F.col(start).alias("_t"), F.lit(None).cast("long").alias("_kinds"))
    return (e.unionByName(marks)
            .select(key, F.col("_t").alias(start), "_kinds",
                    *[F.coalesce(F.sum(_of_kind(i)).over(after), F.lit(0)).alias(name) for i, name in enumerate(names)])
            .where(F.col("_kinds").isNull()).drop("_kinds").distinct())


def _count_by_day(s: DataFrame, e: DataFrame, key: str, start: str, names: list[str], salts: int) -> DataFrame:
    """The counts from daily sums and, on the start's own day, from ``salts`` windows."""
    s = s.distinct().withColumn("_day", F.unix_date(F.col(start).cast("date")))
    ks = [f"_k{i}" for i in range(len(names))]
    e = e.select(key, "_t", *[_of_kind(i).alias(k) for i, k in enumerate(ks)],
                 F.unix_date(F.col("_t").cast("date")).alias("_day"))

    # Events on days after the start's day: daily counts, then a suffix sum per key.
    daily = (e.groupBy(key, "_day").agg(*[F.sum(k).alias(k) for k in ks])
             .withColumn("_mk", F.lit(0)))
    start_days = s.select(key, "_day").distinct()
    day_marks = start_days.select(key, "_day", *[F.lit(0).cast("long").alias(k) for k in ks],
                                  F.lit(1).alias("_mk"))
    # From the last day backwards, each mark ahead of its own day's counts: a running sum.
    by_day = (Window.partitionBy(key).orderBy(F.col("_day").desc(), F.col("_mk").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = (daily.unionByName(day_marks)
             .select(key, "_day", "_mk", *[F.sum(k).over(by_day).alias(f"_later{k}") for k in ks])
             .where(F.col("_mk") == 1).drop("_mk"))

    # Events on the start's own day, ranked against the start; those of one moment count as one row.
    same_day_events = (e.join(start_days, [key, "_day"], "left_semi")
                       .groupBy(key, "_day", "_t").agg(*[F.sum(k).alias(k) for k in ks])
                       .withColumn("_salt", F.pmod(F.xxhash64("_t"), F.lit(salts)).cast("int"))
                       .withColumn("_mk", F.lit(0)))
    markers = (s.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
               .select(key, "_day", "_salt", F.col(start).alias("_t"),
                       *[F.lit(0).cast("long").alias(k) for k in ks], F.lit(1).alias("_mk")))
    ranked = Window.partitionBy(key, "_day", "_salt").orderBy(
        F.col("_t").desc(), F.col("_mk").desc()).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    same = (same_day_events.unionByName(markers)
            .repartition(key, "_day", "_salt")
            .select(key, "_t", "_mk", *[F.sum(k).over(ranked).alias(k) for k in ks])
            .where(F.col("_mk") == 1)
            .groupBy(key, F.col("_t").alias(start)).agg(*[F.sum(k).alias(f"_same{k}") for k in ks]))

    counts = [(F.coalesce(F.col(f"_later{k}"), F.lit(0)) + F.coalesce(F.col(f"_same{k}"), F.lit(0)))
              .cast("long").alias(name) for k, name in zip(ks, names)]
    return (s.join(later, [key, "_day"], "left")
            .join(same, [key, start], "left")
            .select(key, start, *counts))
