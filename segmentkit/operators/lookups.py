"""Keyed top-1 lookups, written as aggregations rather than correlated subqueries.

Each lookup is a ``groupBy(key)`` with a map-side partial aggregate, so a very large key (one
account holding a tenth of all calls) is reduced inside every input partition before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str | list[str], value: str, order: str, alias: str | None = None,
              keep_null_value: bool = True) -> DataFrame:
    """Per key, ``value`` of the row with the greatest ``order``.

    With ``keep_null_value`` a NULL value on the greatest row is returned as NULL (a lower row
    is never used instead); otherwise rows with NULL values are skipped first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    src = df if keep_null_value else df.where(F.col(value).isNotNull())
    return src.groupBy(*keys).agg(F.max_by(F.col(value), F.col(order)).alias(alias or value))


def latest_value(df: DataFrame, key: str, ts: str, alias: str | None = None) -> DataFrame:
    """Per key, the greatest non-NULL ``ts``."""
    return df.groupBy(key).agg(F.max(ts).alias(alias or ts))


def active_status(status: Column) -> Column:
    """An agreement status of 'active' in any letter case."""
    return F.lower(status) == F.lit("active")


def qualifying_call(duration: Column, min_seconds: int) -> Column:
    """A call longer than ``min_seconds``; NULL durations do not qualify."""
    return F.coalesce(duration > F.lit(min_seconds), F.lit(False))


def customer_lookups(agreements: DataFrame | None, notifications: DataFrame, calls: DataFrame,
                     users: DataFrame, call_min_seconds: int = 20) -> DataFrame:
    """One row per customer with its current price and last contacts.

    * ``current_products_price``: price of the active agreement with the highest id (NULL
      price stays NULL); soft deletes are ignored.
    * ``last_touch``: created_at of the notification with the highest id (arrival order).
    * ``last_call``: created_at of the highest-id call longer than ``call_min_seconds``.
    * ``last_seen_at``: the latest non-NULL login of the customer's users.

    All four come from a single shuffle: the inputs are unioned into separate columns and
    reduced with ``max_by(value, id)`` (rows of the other inputs have no id there and are
    skipped). The buffers are fixed-width, so the aggregation is hash-based and partially
    aggregated on the map side.
    """
    parts = [
        notifications.select("customer_id", F.col("id").alias("_touch_id"),
                             F.col("created_at").alias("_touch")),
        calls.where(qualifying_call(F.col("talk_duration"), call_min_seconds))
        .select("customer_id", F.col("id").alias("_call_id"), F.col("created_at").alias("_call")),
        users.select("customer_id", F.col("last_seen_at").alias("_seen")),
    ]
    outputs = [
        F.max_by("_touch", "_touch_id").alias("last_touch"),
        F.max_by("_call", "_call_id").alias("last_call"),
        F.max("_seen").alias("last_seen_at"),
    ]
    if agreements is not None:
        parts.insert(0, agreements.where(active_status(F.col("status")))
                     .select("customer_id", F.col("id").alias("_price_id"), F.col("price").alias("_price")))
        outputs.insert(0, F.max_by("_price", "_price_id").alias("current_products_price"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*outputs)


def current_price(agreements: DataFrame) -> DataFrame:
    """Per customer with an active agreement: the highest such id and its price."""
    return (agreements.where(active_status(F.col("status")) & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max(F.struct("id", "price")).alias("_a"))
            .select("customer_id", F.col("_a.id").alias("agreement_id"),
                    F.col("_a.price").alias("price")))
