"""Key and reference checks of the source tables, with failing rows set aside.

Each check is an anti join, a semi join against a grouped count, or a filter. Its failing
rows are written to a quarantine table named after the check, and the report counts the
stored rows, so the report and the quarantine always agree.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.plans.extracts import config_codes
from segmentkit.sources.files import write_table


def _repeated_ids(providers: DataFrame) -> DataFrame:
    ids = providers.groupBy("provider_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return providers.join(ids.select("provider_id"), "provider_id", "left_semi")


def _multi_customer(providers: DataFrame) -> DataFrame:
    ids = (providers.groupBy("provider_id").agg(F.count_distinct("customer_id").alias("_n"))
           .where("_n > 1"))
    return providers.join(ids.select("provider_id"), "provider_id", "left_semi")


def key_checks(tables) -> list[tuple[str, str, DataFrame]]:
    """(table_name, check_name, failing rows) for every check."""
    providers = tables["providers"]
    links = tables["customer_payments"]
    payments = tables["payments"]
    agreements = tables["customer_agreements"]
    notes = tables["customer_notifications"]
    subs = tables["provider_product_price"]
    prices = tables["product_price"]
    ratings = config_codes(tables["config"], "satisfaction_status").select(
        F.col("item_id").alias("satisfaction_status"))
    return [
        ("providers", "repeated_provider_id", _repeated_ids(providers)),
        ("providers", "multi_customer_provider", _multi_customer(providers)),
        ("customer_payments", "missing_payment",
         links.join(payments.select(F.col("id").alias("payment_id")), "payment_id", "left_anti")),
        ("customer_payments", "missing_agreement",
         links.where(F.col("customer_agreement_id").isNotNull())
         .join(agreements.select(F.col("id").alias("customer_agreement_id")),
               "customer_agreement_id", "left_anti")),
        ("customer_payments", "null_customer", links.where(F.col("customer_id").isNull())),
        ("customer_notifications", "unknown_provider",
         notes.where(F.col("provider_id").isNotNull())
         .join(providers.select("provider_id"), "provider_id", "left_anti")),
        ("customer_notifications", "unknown_rating",
         notes.where(F.col("satisfaction_status").isNotNull())
         .join(ratings, "satisfaction_status", "left_anti")),
        ("provider_product_price", "missing_price",
         subs.join(prices.select(F.col("id").alias("product_price_id")), "product_price_id",
                   "left_anti")),
        ("payments", "unlinked_payment",
         payments.join(links.select(F.col("payment_id").alias("id")), "id", "left_anti")),
    ]


def check_source_keys(spark: SparkSession, tables, quarantine_dir: str) -> DataFrame:
    """One row per check (table_name, check_name, failing_rows), 0 when nothing fails; the
    failing rows of each check are stored at ``<quarantine_dir>/<check_name>``."""
    def quarantine(item):
        table, check, failing = item
        path = f"{quarantine_dir}/{check}"
        write_table(failing, path)
        stored = spark.read.schema(failing.schema).parquet(path)
        return (stored.agg(F.count(F.lit(1)).cast("long").alias("failing_rows"))
                .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                        "failing_rows"))

    # The checks are independent jobs; submitting them together lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(quarantine, key_checks(tables)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
