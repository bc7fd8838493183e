"""Payment delays per month, quarter and year from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a month's summary. Ranks read from it, or from several merged, are off by about half a percent.
SUMMARY_SIZE = 800


def summarise_delays(payment: DataFrame) -> DataFrame:
    """(month, payments, delays): a fixed-size summary of each due month's known delays.

    Months are independent: a new month is summarised on its own and stored beside the others.
    """
    return payment.where("payment_delay is not null") \
        .groupBy(F.trunc("payment_due_date", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("payments"),
             F.kll_sketch_agg_double(F.col("payment_delay").cast("double"), SUMMARY_SIZE).alias("delays"))


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of the delays per month, quarter and year, from monthly summaries alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("starts_on"))
                        for p in ("month", "quarter", "year")])
    merged = summaries.select(F.explode(periods).alias("p"), "payments", "delays").groupBy("p.period", "p.starts_on") \
        .agg(F.sum("payments").alias("payments"), F.kll_merge_agg_double("delays", SUMMARY_SIZE).alias("delays"))
    return merged.select("period", "starts_on", "payments", *[
        F.kll_sketch_get_quantile_double("delays", F.lit(rank)).alias(name)
        for name, rank in (("median_delay", 0.5), ("p90_delay", 0.9))])
