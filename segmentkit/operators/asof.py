"""As-of lookup: for each row the latest value that its key had at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(rows: DataFrame, values: DataFrame, key: str, at: str, since: str, block_days: int = 31) -> DataFrame:
    """``rows`` with the columns of ``values`` that held for their ``key`` at the time ``at``.

    ``values`` holds (key, since, ...): at most one row for each key and time. Its row with the
    greatest ``since`` up to and including ``at`` counts; without one, or with a null key or time,
    its columns are null. No range join is needed: the distinct times asked for are merged with
    the times of the values, and the last value is carried along. Time is cut into blocks of
    ``block_days``, each a task's work of its own with what was known at its start, so that a
    busy key is spread over tasks by time.
    """
    found = [c for c in values.columns if c != key]
    block = F.floor(F.unix_date(F.col("_at").cast("date")) / block_days)
    known = values.where(F.col(key).isNotNull() & F.col(since).isNotNull()) \
        .select(key, F.col(since).alias("_at"), F.struct(*found).alias("_value")).withColumn("_block", block)
    asked = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()) \
        .select(key, F.col(at).alias("_at")).distinct().withColumn("_block", block)

    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = known.select(key, "_block", "_at", "_value") \
        .unionByName(asked.select(key, "_block").distinct(), allowMissingColumns=True) \
        .groupBy(key, "_block").agg(F.max_by("_value", "_at").alias("_last")) \
        .select(key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))

    # A value of the very moment comes ahead of the question.
    so_far = Window.partitionBy(key, "_block").orderBy("_at", F.col("_asked")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.withColumn("_asked", F.lit(False)) \
        .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True) \
        .withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_asked")
    answers = merged.join(blocks, [key, "_block"]) \
        .select(F.col(key).alias("_key"), "_at", F.coalesce("_value", "_before").alias("_value"))
    return rows.join(answers, (rows[key] == answers["_key"]) & (rows[at] == answers["_at"]), "left") \
        .select(*[rows[c] for c in rows.columns], *[F.col(f"_value.{c}").alias(c) for c in found])
