"""Declared schemas of the source tables and of the tables the jobs produce.

Reading with a declared schema keeps types stable across runs (no inference) and lets the
Parquet reader prune columns before anything else happens.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LISTING_COLUMNS = (
    ("provider_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("last_update_at", TS),
    ("category_id", T.IntegerType()),
    ("city_id", T.IntegerType()),
    ("district_id", T.IntegerType()),
    ("is_promotion", T.IntegerType()),
    ("map_lat", T.DoubleType()),
    ("map_lng", T.DoubleType()),
    ("image_count", T.LongType()),
    ("video_count", T.LongType()),
    ("discount_count", T.LongType()),
    ("review_count", T.LongType()),
    ("lead_count", T.LongType()),
    ("view_count", T.LongType()),
    ("product_started_at", TS),
    ("product_ended_at", TS),
    ("lead_read_gap_min", T.DoubleType()),
    ("budget_value", T.DoubleType()),
    ("product_listing_priority", T.IntegerType()),
    ("membership_length", T.LongType()),
    ("valid_product_ids", T.StringType()),
    ("description_length", T.LongType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "providers": _schema(*LISTING_COLUMNS, ("deleted_at", TS)),
    "customer_agreements": _schema(
        ("id", T.LongType()), ("customer_id", T.LongType()), ("status", T.StringType()),
        ("price", T.DoubleType()), ("deleted_at", TS)),
    "customer_agreement_terms": _schema(
        ("id", T.LongType()), ("customer_agreement_id", T.LongType()), ("customer_id", T.LongType()),
        ("starts_on", T.DateType()), ("ends_on", T.DateType())),
    "customer_notifications": _schema(
        ("id", T.LongType()), ("customer_id", T.LongType()), ("provider_id", T.LongType()),
        ("created_at", TS), ("satisfaction_status", T.IntegerType())),
    "customer_calls": _schema(
        ("id", T.LongType()), ("customer_id", T.LongType()), ("created_at", TS),
        ("talk_duration", T.IntegerType())),
    "customer_users": _schema(
        ("id", T.LongType()), ("customer_id", T.LongType()), ("last_seen_at", TS)),
    "payments": _schema(
        ("id", T.LongType()), ("recurring_month", T.IntegerType()), ("amount", T.DoubleType()),
        ("created_at", TS), ("status_id", T.StringType()), ("payment_due_date", T.DateType()),
        ("payment_date", T.DateType()), ("deleted_at", TS)),
    "customer_payments": _schema(
        ("payment_id", T.LongType()), ("customer_agreement_id", T.LongType()),
        ("customer_id", T.LongType()), ("provider_id", T.LongType()), ("deleted_at", TS)),
    "provider_product_price": _schema(
        ("id", T.LongType()), ("product_price_id", T.LongType()), ("provider_id", T.LongType()),
        ("starts_on", T.DateType()), ("ends_on", T.DateType()), ("status", T.IntegerType()),
        ("is_trial", T.IntegerType()), ("deleted_at", TS)),
    "products": _schema(("id", T.LongType()), ("is_freemium", T.IntegerType()), ("deleted_at", TS)),
    "product_feature": _schema(
        ("id", T.LongType()), ("product_id", T.LongType()), ("listing_type_id", T.IntegerType()),
        ("deleted_at", TS)),
    "product_price": _schema(
        ("id", T.LongType()), ("product_id", T.LongType()), ("price", T.DoubleType())),
    "config": _schema(
        ("item_type", T.StringType()), ("item_id", T.IntegerType()), ("value", T.StringType())),
}

POTENTIALS_SCHEMA = _schema(
    *LISTING_COLUMNS,
    ("current_products_price", T.DoubleType()),
    ("last_touch", TS),
    ("last_call", TS),
    ("last_seen_at", TS),
    ("touch_count", T.LongType()),
    ("call_count", T.LongType()),
)

PAYMENT_SCHEMA = _schema(
    ("payment_id", T.LongType()), ("recurring_month", T.IntegerType()),
    ("customer_agreement_id", T.LongType()), ("payment_created_at", T.DateType()),
    ("customer_id", T.LongType()), ("provider_id", T.LongType()),
    ("payment_status_id", T.StringType()), ("payment_due_date", T.DateType()),
    ("payment_date", T.DateType()), ("amount", T.DoubleType()), ("payment_delay", T.IntegerType()),
)

SATISFACTION_SCHEMA = _schema(
    ("customer_id", T.LongType()), ("provider_id", T.LongType()), ("satisfaction_date", TS),
    ("value", T.StringType()), ("value_id", T.IntegerType()),
)

SCORES_SCHEMA = _schema(
    ("provider_id", T.LongType()), ("customer_id", T.LongType()),
    ("satisfaction_status", T.StringType()), ("payment_status_id", T.StringType()),
    ("Recency", T.DoubleType()), ("Monetary", T.DoubleType()), ("Frequency", T.DoubleType()),
    ("R_Quartile", T.IntegerType()), ("F_Quartile", T.IntegerType()),
    ("M_Quartile", T.IntegerType()), ("RFMScore", T.StringType()), ("RFMScore_num", T.IntegerType()),
)

SEGMENTS_SCHEMA = _schema(
    ("provider_id", T.LongType()), ("customer_id", T.LongType()), ("RFMScore", T.IntegerType()),
    ("RFMScore_cat", T.StringType()), ("satisfaction_status", T.StringType()),
    ("payment_status_id", T.StringType()), ("RFMScore_numb", T.IntegerType()),
    ("Recency", T.StringType()), ("Frequency", T.StringType()), ("Monetary", T.StringType()),
    ("date", T.DateType()),
)
