"""Run parameters of the segmentation jobs.

One frozen value carries every constant the jobs depend on, so a run is a pure function of
the source tables and this configuration. ``as_of`` replaces every clock read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Names of the recency scores 1..4 (Turkish business labels: no news, in our hearts,
# in touch, fresh).
RECENCY_LABELS = {1: "Haber Yok", 2: "Gönlümüzdeler", 3: "İletişimdeyiz", 4: "Tazecik"}
# Names of the frequency scores 1..4 (rarely, now and then, repeated, constant).
FREQUENCY_LABELS = {1: "Nadiren", 2: "Arada Sırada", 3: "Mükerrer", 4: "Sürekli"}
# Names of the monetary scores 1..4.
MONETARY_LABELS = {1: "Bronze", 2: "Silver", 3: "Gold", 4: "Platinum"}
# Tiers of the score sum, as inclusive ranges (no hope, has potential, bright future, elite).
TIERS = ((3, 4, "Umut yok"), (5, 7, "Potansiyeli var"), (8, 10, "Geleceği parlak"), (11, 12, "Elit"))


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one segmentation run.

    as_of: the run date; days are counted to its midnight and validity is judged on it.
    min_due_date: payments due earlier are left out of the payment extract.
    excluded_customers: internal accounts removed from payments and subscriptions.
    call_min_seconds: a call qualifies when its talk_duration is strictly greater.
    budget_fill: value given to a missing budget before normalisation.
    contact_weight: weight of touches and calls in the frequency measure.
    """

    as_of: dt.date = dt.date(2024, 7, 15)
    min_due_date: dt.date = dt.date(2019, 1, 1)
    excluded_customers: tuple[int, ...] = (24126,)
    call_min_seconds: int = 20
    budget_fill: float = 1.0
    contact_weight: float = 1.5
    recency_labels: dict = field(default_factory=lambda: dict(RECENCY_LABELS))
    frequency_labels: dict = field(default_factory=lambda: dict(FREQUENCY_LABELS))
    monetary_labels: dict = field(default_factory=lambda: dict(MONETARY_LABELS))
    tiers: tuple = TIERS

    def at(self, as_of: dt.date | str) -> "RunConfig":
        """The same configuration for another run date."""
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return RunConfig(
            as_of=as_of,
            min_due_date=self.min_due_date,
            excluded_customers=self.excluded_customers,
            call_min_seconds=self.call_min_seconds,
            budget_fill=self.budget_fill,
            contact_weight=self.contact_weight,
            recency_labels=self.recency_labels,
            frequency_labels=self.frequency_labels,
            monetary_labels=self.monetary_labels,
            tiers=self.tiers,
        )
