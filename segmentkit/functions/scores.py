"""Measure and score Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTENT_COUNTS = ("image_count", "video_count", "discount_count", "review_count", "lead_count",
                  "view_count")
CONTACT_COUNTS = ("touch_count", "call_count")


def normalise(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo) as a double; NULL when the range is empty (hi = lo) or unknown."""
    xd, lod, hid = x.cast("double"), lo.cast("double"), hi.cast("double")
    return F.when(hid > lod, (xd - lod) / (hid - lod))


def monetary(price: Column, budget_norm: Column) -> Column:
    """Monetary value: current price times the normalised budget."""
    return price * budget_norm


def frequency(counts: dict[str, Column], tenure: Column, contact_weight: float = 1.5) -> Column:
    """Frequency: normalised content counts plus weighted contacts, per month of tenure.

    The terms are added in a fixed order so that every engine rounds the same way; any NULL
    term gives NULL.
    """
    total = counts["image_count"]
    for name in CONTENT_COUNTS[1:]:
        total = total + counts[name]
    contacts = F.lit(float(contact_weight)) * (counts["touch_count"] + counts["call_count"])
    return (total + contacts) / tenure.cast("double")


def quartile_score(x: Column, q25: Column, q50: Column, q75: Column, reverse: bool = False) -> Column:
    """Quartile score 1..4 against upper-inclusive cut points.

    A NULL measure fails every comparison and lands in the last branch: 4, or 1 when
    ``reverse`` (recency, where a small value is good).
    """
    scores = (4, 3, 2, 1) if reverse else (1, 2, 3, 4)
    return (
        F.when(x <= q25, F.lit(scores[0]))
        .when(x <= q50, F.lit(scores[1]))
        .when(x <= q75, F.lit(scores[2]))
        .otherwise(F.lit(scores[3]))
    )


def score_code(r: Column, f: Column, m: Column) -> Column:
    """Three-digit code of the recency, frequency and monetary scores."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def score_sum(r: Column, f: Column, m: Column) -> Column:
    """Sum of the three scores, 3..12."""
    return (r + f + m).cast("int")
