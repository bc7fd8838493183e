"""Label Column builders: score names, tiers and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_score(score: Column, labels: dict[int, str]) -> Column:
    """Name of a score; NULL for a score without a label."""
    pairs = []
    for key in sorted(labels):
        pairs += [F.lit(int(key)), F.lit(labels[key])]
    return F.try_element_at(F.create_map(*pairs), score)


def label_tier(total: Column, tiers) -> Column:
    """Tier of a score sum from inclusive (low, high, name) bands."""
    out = None
    for low, high, name in tiers:
        cond = total.between(low, high)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def customer_class(r: Column, f: Column, m: Column) -> Column:
    """The three names joined by '-'."""
    return F.concat_ws("-", r, f, m)


def split_class(text: Column, index: int) -> Column:
    """Part ``index`` of a '-'-joined class; NULL when absent."""
    return F.get(F.split(text, "-"), index)
