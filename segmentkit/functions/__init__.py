"""Column builders used by the jobs: dates, measures and scores, labels."""

from segmentkit.functions.dates import (date_lit, days_since, default_recurring_month, midnight,
                                        month_start, payment_delay)
from segmentkit.functions.labels import customer_class, label_score, label_tier, split_class
from segmentkit.functions.scores import (frequency, monetary, normalise, quartile_score, score_code,
                                         score_sum)

__all__ = [
    "date_lit", "days_since", "default_recurring_month", "midnight", "month_start",
    "payment_delay", "customer_class", "label_score", "label_tier", "split_class", "frequency",
    "monetary", "normalise", "quartile_score", "score_code", "score_sum",
]
