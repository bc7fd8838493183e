"""The three source extracts: listing features, live payments and satisfaction ratings.

Each extract is a lazy plan over the source tables. Correlated lookups of the original SQL
become keyed aggregations joined back on the key, and the per-listing contact counts use the
day-bucketed event counter, so no plan contains a nested-loop or range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.config import RunConfig
from segmentkit.functions import date_lit, default_recurring_month, month_start, payment_delay
from segmentkit.operators.events import count_events_after
from segmentkit.operators.lookups import customer_lookups, qualifying_call
from segmentkit.sources.schemas import LISTING_COLUMNS
from segmentkit.sources.tables import FrameTables

LISTING_NAMES = [name for name, _ in LISTING_COLUMNS]
POTENTIALS_LOOKUPS = ["current_products_price", "last_touch", "last_call", "last_seen_at"]


def not_deleted(df: DataFrame) -> F.Column:
    return df["deleted_at"].isNull()


def contact_counts(providers: DataFrame, notifications: DataFrame, calls: DataFrame,
                   cfg: RunConfig = RunConfig()) -> DataFrame:
    """Per distinct (customer_id, product_started_at): notifications and qualifying calls of the
    customer strictly after the start. Only listings with a start date take part. Both kinds
    of event are counted in one pass over their union."""
    starts = providers.select("customer_id", "product_started_at")
    events = (notifications.select("customer_id", "created_at", F.lit(True).alias("_touch"))
              .unionByName(calls.where(qualifying_call(F.col("talk_duration"), cfg.call_min_seconds))
                           .select("customer_id", "created_at", F.lit(False).alias("_touch"))))
    return count_events_after(starts, events, "customer_id", "product_started_at", "created_at",
                              kinds={"touch_count": F.col("_touch"), "call_count": ~F.col("_touch")})


def known_before(tables, day: dt.date | str) -> FrameTables:
    """The tables of ``extract_potentials`` as they stood on ``day``: listings started and contacts
    made before it. Agreements, logins and listing contents have no history and stay as they are."""
    limit = date_lit(day)
    frames = {name: tables[name] for name in ("providers", "customer_agreements", "customer_notifications",
                                              "customer_calls", "customer_users")}
    frames["providers"] = frames["providers"].where(
        F.col("product_started_at").isNull() | (F.col("product_started_at") < limit))
    for name in ("customer_notifications", "customer_calls"):
        frames[name] = frames[name].where(F.col("created_at") < limit)
    return FrameTables(frames)


def extract_potentials(tables, cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row per non-promotional listing row with the owning customer's lookups.

    Repeated and soft-deleted listing rows stay, each as its own row. Lookups ignore soft
    deletes and are NULL when nothing matches; counts are 0 then.
    """
    providers = tables["providers"]
    listings = providers.where(F.col("is_promotion") == 0).select(*LISTING_NAMES)
    lookups = customer_lookups(tables["customer_agreements"], tables["customer_notifications"],
                               tables["customer_calls"], tables["customer_users"],
                               cfg.call_min_seconds)
    # Lookups and counts meet first, in one short row for each start of a customer: the long listing
    # rows are then shuffled once. A missing start has lookups too.
    counts = contact_counts(listings, tables["customer_notifications"], tables["customer_calls"], cfg)
    undated = listings.where(F.col("product_started_at").isNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id", "product_started_at").distinct()
    known = counts.unionByName(undated, allowMissingColumns=True).join(lookups, "customer_id", "left") \
        .withColumnsRenamed({"customer_id": "_customer", "product_started_at": "_start"})
    return (listings
            .join(known, (F.col("customer_id") == F.col("_customer"))
                  & F.col("product_started_at").eqNullSafe(F.col("_start")), "left")
            .select(*LISTING_NAMES, *POTENTIALS_LOOKUPS,
                    F.coalesce("touch_count", F.lit(0)).cast("long").alias("touch_count"),
                    F.coalesce("call_count", F.lit(0)).cast("long").alias("call_count")))


def extract_payment(tables, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Live payments linked to a customer and an agreement, with their delay on ``as_of``."""
    links = tables["customer_payments"]
    payments = tables["payments"]
    agreements = tables["customer_agreements"]
    links = links.where(not_deleted(links) & F.col("customer_id").isNotNull()
                        & ~F.col("customer_id").isin(*cfg.excluded_customers))
    live = (payments.where(not_deleted(payments)
                           & (F.col("payment_due_date") >= date_lit(cfg.min_due_date)))
            .select(F.col("id").alias("payment_id"), "recurring_month", "amount", "created_at",
                    "status_id", "payment_due_date", "payment_date"))
    agreement_ids = agreements.where(not_deleted(agreements)).select(
        F.col("id").alias("customer_agreement_id"))
    joined = (links.select("payment_id", "customer_agreement_id", "customer_id", "provider_id")
              .join(agreement_ids, "customer_agreement_id")  # the short rows first
              .join(live, "payment_id"))
    return joined.select(
        "payment_id",
        default_recurring_month(F.col("recurring_month"), F.col("amount")).cast("int")
        .alias("recurring_month"),
        "customer_agreement_id",
        F.col("created_at").cast("date").alias("payment_created_at"),
        "customer_id", "provider_id",
        F.col("status_id").alias("payment_status_id"),
        "payment_due_date", "payment_date", "amount",
        payment_delay(F.col("payment_date"), F.col("payment_due_date"), F.col("status_id"),
                      cfg.as_of).cast("int").alias("payment_delay"))


def payment_as_of(payment: DataFrame, as_of: dt.date) -> DataFrame:
    """A payment extract with its delays as of another run date; nothing else in it depends on that."""
    delay = payment_delay(F.col("payment_date"), F.col("payment_due_date"), F.col("payment_status_id"), as_of)
    return payment.withColumn("payment_delay", delay.cast("int"))


def config_codes(config: DataFrame, item_type: str) -> DataFrame:
    """(item_id, value) of one item type of the code dictionary, one row per code."""
    return (config.where(F.col("item_type") == item_type)
            .groupBy("item_id").agg(F.min("value").alias("value")))


def extract_active_customers(tables, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Customers holding a currently valid paid subscription, with the first day of the month
    their earliest such subscription began."""
    as_of = date_lit(cfg.as_of)
    subs = tables["provider_product_price"]
    subs = subs.where(not_deleted(subs) & (F.col("status") == 1) & (F.col("is_trial") == 0)
                      & (F.col("starts_on") <= as_of) & (F.col("ends_on") >= as_of))
    products = tables["products"]
    features = tables["product_feature"]
    listed = features.where(not_deleted(features) & F.col("listing_type_id").isNotNull()) \
        .select(F.col("product_id").alias("id"))
    paid_products = (products.where(not_deleted(products) & (F.col("is_freemium") == 0))
                     .select("id").join(listed, "id", "left_semi"))
    prices = (tables["product_price"].select(F.col("id").alias("product_price_id"),
                                             F.col("product_id").alias("id"))
              .join(paid_products, "id", "left_semi").select("product_price_id"))
    config = tables["config"]
    cities = config.where(F.col("item_type") == "city").select(F.col("item_id").alias("city_id"))
    categories = config.where(F.col("item_type") == "provider_category") \
        .select(F.col("item_id").alias("category_id"))
    providers = tables["providers"]
    owners = (providers.where(not_deleted(providers)
                              & ~F.col("customer_id").isin(*cfg.excluded_customers))
              .select("provider_id", "customer_id", "city_id", "category_id")
              .join(cities, "city_id", "left_semi")
              .join(categories, "category_id", "left_semi")
              .select("provider_id", "customer_id"))
    return (subs.select("product_price_id", "provider_id", "starts_on")
            .join(prices, "product_price_id", "left_semi")
            .join(owners, "provider_id")
            .groupBy("customer_id").agg(F.min("starts_on").alias("first_starts_on"))
            .select("customer_id", "first_starts_on",
                    month_start(F.col("first_starts_on")).alias("min_date")))


def extract_satisfaction(tables, cfg: RunConfig = RunConfig(),
                         active: DataFrame | None = None,
                         keep_notification_id: bool = False) -> DataFrame:
    """Decoded ratings of active customers given since the month of their first current paid
    subscription. Unknown and NULL codes drop; later ratings are kept. With
    ``keep_notification_id`` the notification id rides along as ``notification_id`` (for
    feeding the ratings in arrival order)."""
    if active is None:
        active = extract_active_customers(tables, cfg)
    codes = config_codes(tables["config"], "satisfaction_status") \
        .withColumnRenamed("item_id", "satisfaction_status")
    notes = tables["customer_notifications"].select(F.col("id").alias("notification_id"),
                                                    "customer_id", "provider_id", "created_at",
                                                    "satisfaction_status")
    return (notes.join(active.select("customer_id", "min_date"), "customer_id")
            .where(F.col("created_at") >= F.col("min_date").cast("timestamp_ntz"))
            .join(codes, "satisfaction_status")
            .select(*(["notification_id"] if keep_notification_id else []),
                    "customer_id", "provider_id", F.col("created_at").alias("satisfaction_date"),
                    "value", F.col("satisfaction_status").cast("int").alias("value_id")))


__all__ = ["extract_potentials", "extract_payment", "payment_as_of", "extract_active_customers",
           "extract_satisfaction", "contact_counts", "config_codes"]
