"""Listing features from changes: only customers whose source rows changed are worked out anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.config import RunConfig
from segmentkit.plans.extracts import extract_potentials
from segmentkit.sources.tables import FrameTables

#: The tables that the listing features come from; each names the customer of a row.
FEATURE_SOURCES = ("providers", "customer_agreements", "customer_notifications", "customer_calls", "customer_users")


def _row_digest(table: DataFrame, name: str) -> Column:
    """A digest of a whole row, in which a value and a null may not change places unseen."""
    values = [part for c in table.columns for part in (F.isnull(c), F.col(c))]
    return F.xxhash64(F.lit(name), *values).cast("decimal(20,0)")


def changed_customers(before, after, names: tuple[str, ...] = FEATURE_SOURCES) -> DataFrame:
    """(customer_id) of every customer with a row added, changed or removed between two states.

    A customer's rows are compared by their number and the sum of their digests, so the order of
    rows doesn't matter and repeated rows count. Both are summed up before the shuffle: a customer
    with a third of all rows is one row of each task.
    """
    states = []
    for tables, sign in ((before, -1), (after, 1)):
        for name in names:
            states.append(tables[name].select("customer_id", F.lit(sign).cast("long").alias("_rows"),
                                              (_row_digest(tables[name], name) * sign).alias("_digest")))
    both = states[0]
    for state in states[1:]:
        both = both.union(state)
    return both.groupBy("customer_id").agg(F.sum("_rows").alias("_rows"), F.sum("_digest").alias("_digest")) \
        .where("_rows <> 0 OR _digest <> 0").select("customer_id")


def carry_potentials(potentials: DataFrame, changed: DataFrame, tables, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The listing features of ``tables``, from those of an earlier state.

    ``potentials`` is the earlier extract and ``changed`` holds the customers whose rows changed
    since. Their features are extracted from their own rows alone; all others are carried over.
    """
    concerned = FrameTables({name: tables[name].join(changed, "customer_id", "left_semi") for name in FEATURE_SOURCES})
    carried = potentials.join(changed, "customer_id", "left_anti").select(*potentials.columns)
    return carried.unionByName(extract_potentials(concerned, cfg))
