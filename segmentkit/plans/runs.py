"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

A job reads the source tables with their declared schemas, stores the results its step must
keep (extracts, scores, snapshots) under a fresh folder of the cluster's shared working folder
(``spark.checkpoint.dir``), and returns the stored result as a DataFrame. Storing each extract
once also cuts the lineage: scoring reads the extracts several times (extrema, quantiles,
scores) without recomputing the joins behind them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.config import RunConfig
from segmentkit.operators.graph import connected_groups
from segmentkit.operators.lookups import current_price, customer_lookups, qualifying_call
from segmentkit.plans import changes, checks, contracts, delays, extracts, reports, retention, scoring
from segmentkit.plans.models import customer_lapse_features, kmeans_segments, lapse_propensity
from segmentkit.sources import jdbc
from segmentkit.sources.files import read_csv, table_sizes, write_csv, write_table
from segmentkit.sources.history import HistoryTable
from segmentkit.sources.schemas import (PAYMENT_SCHEMA, POTENTIALS_SCHEMA, SATISFACTION_SCHEMA,
                                        SCORES_SCHEMA, SEGMENTS_SCHEMA, SOURCE_SCHEMAS)
from segmentkit.sources.tables import FrameTables, SourceTables, remove_owned, scratch_path, shared_dir

DEFAULT = RunConfig()


@dataclass
class Extracts:
    """The three stored extracts of one run date."""

    potentials: DataFrame
    payment: DataFrame
    satisfaction: DataFrame


def _stored(spark: SparkSession, df: DataFrame, path: str, schema) -> DataFrame:
    write_table(df, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def store_potentials(spark, tables, cfg, out) -> DataFrame:
    return _stored(spark, extracts.extract_potentials(tables, cfg), f"{out}/potentials",
                   POTENTIALS_SCHEMA)


def store_payment(spark, tables, cfg, out) -> DataFrame:
    return _stored(spark, extracts.extract_payment(tables, cfg), f"{out}/payment", PAYMENT_SCHEMA)


def store_satisfaction(spark, tables, cfg, out) -> DataFrame:
    return _stored(spark, extracts.extract_satisfaction(tables, cfg), f"{out}/satisfaction",
                   SATISFACTION_SCHEMA)


def store_extracts(spark: SparkSession, tables, cfg: RunConfig, out: str) -> Extracts:
    """Run the three extracts for ``cfg.as_of`` and store them under ``out``, replacing
    earlier results of the same name.

    The three are independent, so their Spark jobs are submitted together from three threads;
    the scheduler interleaves their many small stages instead of running them one after the
    other.
    """
    steps = (store_potentials, store_payment, store_satisfaction)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step, spark, tables, cfg, out) for step in steps]
        return Extracts(*[f.result() for f in futures])


def store_scores(spark: SparkSession, ex: Extracts, cfg: RunConfig, out: str,
                 recency: str = "table", approximate: bool = False,
                 name: str = "rfm_segmentation") -> DataFrame:
    scores = scoring.score_providers(
        ex.potentials, ex.payment, ex.satisfaction, cfg, recency=recency, approximate=approximate,
        stage=lambda measures: _stored(spark, measures, f"{out}/{name}_measures", None))
    return _stored(spark, scores, f"{out}/{name}", SCORES_SCHEMA)


def segments_for(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
                 out: str | None = None) -> DataFrame:
    """Labelled segments of one run date, computed from the source tables.

    The extracts and scores stay under ``out``; without it only the segments are kept.
    """
    work = scratch_path(spark, "segments-work")
    ex = store_extracts(spark, SourceTables(spark, source_dir), cfg, out or work)
    segments = _segments_from(spark, ex, cfg, out or work, out)
    remove_owned(spark, work)
    return segments


def _segments_from(spark: SparkSession, ex: Extracts, cfg: RunConfig, work: str, out: str | None = None) -> DataFrame:
    scores = store_scores(spark, ex, cfg, work)
    target = out or scratch_path(spark, f"segments-{cfg.as_of.isoformat()}")
    return _stored(spark, scoring.label_segments(scores, cfg), f"{target}/segmentation", SEGMENTS_SCHEMA)


def segments_for_dates(spark: SparkSession, source_dir: str, days: list[dt.date | str],
                       cfg: RunConfig = DEFAULT) -> list[DataFrame]:
    """Labelled segments of several run dates, each as ``segments_for`` gives them.

    The listing extract is the same for every run date, and payments differ in their delay alone, so
    both are joined and stored once for all dates.
    """
    tables, work = SourceTables(spark, source_dir), scratch_path(spark, "dates-work")
    with ThreadPoolExecutor(max_workers=2) as pool:
        shared = [pool.submit(step, spark, tables, cfg, work) for step in (store_potentials, store_payment)]
        potentials, payment = [f.result() for f in shared]
    segments = []
    for day in days:
        dated, own = cfg.at(day), scratch_path(spark, "segments-work")
        ex = Extracts(potentials, extracts.payment_as_of(payment, dated.as_of),
                      store_satisfaction(spark, tables, dated, own))
        segments.append(_segments_from(spark, ex, dated, own))
        remove_owned(spark, own)
    remove_owned(spark, work)
    return segments


# --- extracts ----------------------------------------------------------------------------


def run_extract_potentials(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per-listing feature extract, stored as ``potentials``."""
    return store_potentials(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, "extracts"))


def run_extract_payment(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Live payment extract, stored as ``payment``."""
    return store_payment(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, "extracts"))


def run_extract_active_customers(spark: SparkSession, source_dir: str,
                                 cfg: RunConfig = DEFAULT) -> DataFrame:
    """Customers with a current paid subscription and the month it began."""
    return extracts.extract_active_customers(SourceTables(spark, source_dir), cfg)


def run_extract_satisfaction(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Satisfaction extract, stored as ``satisfaction``."""
    return store_satisfaction(spark, SourceTables(spark, source_dir), cfg,
                              scratch_path(spark, "extracts"))


def run_extract_source_tables(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
                              out: str | None = None) -> DataFrame:
    """Run all three extracts, store each under its own name and report the stored rows."""
    out = out or scratch_path(spark, "extracts")
    ex = store_extracts(spark, SourceTables(spark, source_dir), cfg, out)
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("extract"), "row_count")
              for name, df in (("potentials", ex.potentials), ("payment", ex.payment),
                               ("satisfaction", ex.satisfaction))]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# --- scoring -----------------------------------------------------------------------------


def _extracts_for(spark, source_dir, cfg, name):
    return store_extracts(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, name))


def _scores_for(spark, source_dir, cfg, **how) -> DataFrame:
    """Stored scores; the extracts and measures behind them are removed."""
    work, out = scratch_path(spark, "scores-work"), scratch_path(spark, "scores")
    ex = store_extracts(spark, SourceTables(spark, source_dir), cfg, work)
    scores = store_scores(spark, ex, cfg, out, name="rfm_segmentation", **how)
    for used in (work, f"{out}/rfm_segmentation_measures"):
        remove_owned(spark, used)
    return scores


def run_score_providers(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Quartile scores of every eligible listing, stored as ``rfm_segmentation``."""
    return _scores_for(spark, source_dir, cfg)


def run_score_providers_per_row_recency(spark: SparkSession, source_dir: str,
                                        cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scores with recency ranked by each listing's own latest contact."""
    return _scores_for(spark, source_dir, cfg, recency="per_row")


def run_approx_provider_scores(spark: SparkSession, source_dir: str,
                               cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scores against approximate cut points (fixed-size quantile summaries)."""
    return _scores_for(spark, source_dir, cfg, approximate=True)


def _potentials_only(spark, source_dir, cfg):
    return store_potentials(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, "features"))


def run_provider_score_features(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """The normalised scoring feature table."""
    ex = _extracts_for(spark, source_dir, cfg, "features")
    return scoring.provider_score_features(ex.potentials, ex.payment, ex.satisfaction, cfg)


def run_feature_bounds(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Minimum and maximum of every normalised feature over eligible listings."""
    return scoring.feature_bounds(scoring.eligible_listings(_potentials_only(spark, source_dir, cfg), cfg))


def run_recency_factor(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The table-wide recency multiplier and the three minima behind it."""
    return scoring.recency_factor(scoring.eligible_listings(_potentials_only(spark, source_dir, cfg), cfg))


def _stored_measures(spark, source_dir, cfg):
    out = scratch_path(spark, "measures")
    potentials = store_potentials(spark, SourceTables(spark, source_dir), cfg, out)
    return _stored(spark, scoring.listing_measures(potentials, cfg), f"{out}/measures", None)


def run_measure_cut_points(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Exact quartile cut points of the three measures."""
    return scoring.measure_cut_points(_stored_measures(spark, source_dir, cfg))


def run_approx_measure_cut_points(spark: SparkSession, source_dir: str,
                                  cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approximate quartile cut points (rank error at most 0.001 n)."""
    return scoring.measure_cut_points(_stored_measures(spark, source_dir, cfg), approximate=True)


def run_label_segments(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Named, tiered and dated segments of every scored listing."""
    return segments_for(spark, source_dir, cfg)


def segments_from_changes(spark: SparkSession, before, tables, potentials: DataFrame, out: str,
                          cfg: RunConfig = DEFAULT) -> DataFrame:
    """The day's labelled segments, with listing features worked out only where sources changed.

    ``before`` and ``tables`` are the source tables as they were and as they are, ``potentials`` the
    listing extract stored from ``before``. The extract of ``tables`` is stored under ``out``, for
    the next day. ``recomputed`` marks the segments of customers with changed rows.
    """
    changed = _stored(spark, changes.changed_customers(before, tables), f"{out}/changed_customers", None)
    carried = _stored(spark, changes.carry_potentials(potentials, changed, tables, cfg), f"{out}/potentials",
                      POTENTIALS_SCHEMA)
    ex = Extracts(carried, store_payment(spark, tables, cfg, out), store_satisfaction(spark, tables, cfg, out))
    segments = scoring.label_segments(store_scores(spark, ex, cfg, out), cfg)
    marked = segments.join(changed.withColumn("recomputed", F.lit(True)), "customer_id", "left") \
        .select(*SEGMENTS_SCHEMA.fieldNames(), F.coalesce("recomputed", F.lit(False)).alias("recomputed"))
    return _stored(spark, marked, f"{out}/segmentation", None)


# --- publishing --------------------------------------------------------------------------


def publish_snapshot(segments: DataFrame, history: HistoryTable, snapshot_path: str,
                     replace_date: dt.date | str | None = None) -> None:
    """Export the snapshot as headed CSV (replacing the previous file) and add it to the
    history, creating the table on first use. By default a repeated date is appended again;
    with ``replace_date`` that date's rows are replaced instead, by none if the snapshot is empty."""
    write_csv(segments, snapshot_path)
    if replace_date is not None:
        history.replace_date(segments, replace_date)
    else:
        history.append(segments)


def _history(spark: SparkSession, out: str, name: str = "segment_history") -> HistoryTable:
    table = f"{name}_{out.rsplit('-', 1)[-1]}"
    return HistoryTable(spark, table, location=f"{out}/{name}")


def run_publish_segment_snapshot(spark: SparkSession, source_dir: str,
                                 cfg: RunConfig = DEFAULT) -> DataFrame:
    """Publish today's snapshot into a new history table and return the history."""
    out = scratch_path(spark, "publish")
    segments = segments_for(spark, source_dir, cfg, out)
    history = _history(spark, out)
    publish_snapshot(segments, history, f"{out}/segmentation_csv")
    return history.read()


def run_csv_round_trip_segments(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write labelled segments as headed CSV and read them back with the declared schema."""
    out = scratch_path(spark, "csv")
    segments = segments_for(spark, source_dir, cfg, out)
    write_csv(segments, f"{out}/segmentation_csv")
    return read_csv(spark, f"{out}/segmentation_csv", SEGMENTS_SCHEMA)


def daily_run(spark: SparkSession, tables, history: HistoryTable, out: str,
              cfg: RunConfig = DEFAULT, replace_date: dt.date | str | None = None) -> DataFrame:
    """The whole day: store the three extracts, the scores and the labelled snapshot under
    ``out``, export the snapshot file and add it to the history."""
    ex = store_extracts(spark, tables, cfg, out)
    scores = store_scores(spark, ex, cfg, out)
    segments = _stored(spark, scoring.label_segments(scores, cfg), f"{out}/segmentation",
                       SEGMENTS_SCHEMA)
    publish_snapshot(segments, history, f"{out}/segmentation_csv", replace_date=replace_date)
    return history.read()


def run_daily_segmentation_run(spark: SparkSession, source_dir: str,
                               cfg: RunConfig = DEFAULT) -> DataFrame:
    """One full day from the source tables into a new, empty history."""
    out = scratch_path(spark, "daily")
    return daily_run(spark, SourceTables(spark, source_dir), _history(spark, out), out, cfg)


def rerun_day(spark: SparkSession, source_dir: str, history: HistoryTable, out: str,
              as_of: dt.date | str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Restart a stopped or repeated day: recompute it and replace only its rows."""
    return daily_run(spark, SourceTables(spark, source_dir), history, out, cfg.at(as_of),
                     replace_date=as_of)


# --- keyed lookups -----------------------------------------------------------------------


def run_customer_current_price(spark: SparkSession, source_dir: str,
                               cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each customer's price on its highest-id active agreement."""
    return current_price(SourceTables(spark, source_dir)["customer_agreements"])


def run_customer_last_contacts(spark: SparkSession, source_dir: str,
                               cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each customer's last notification, last qualifying call and latest login."""
    t = SourceTables(spark, source_dir)
    return customer_lookups(None, t["customer_notifications"], t["customer_calls"],
                            t["customer_users"], cfg.call_min_seconds)


def run_provider_contact_counts(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Notifications and qualifying calls after each distinct listing start of a customer."""
    t = SourceTables(spark, source_dir)
    return extracts.contact_counts(t["providers"], t["customer_notifications"], t["customer_calls"], cfg)


def run_latest_satisfaction_per_pair(spark: SparkSession, source_dir: str,
                                     cfg: RunConfig = DEFAULT) -> DataFrame:
    """Latest rating of each customer-listing pair in the satisfaction extract."""
    sat = store_satisfaction(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, "extracts"))
    return scoring.latest_satisfaction(sat)


def run_latest_payment_status(spark: SparkSession, source_dir: str,
                              cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each customer's latest known payment status in the payment extract."""
    pay = store_payment(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, "extracts"))
    return scoring.latest_payment_status(pay)


# --- reports -----------------------------------------------------------------------------


def run_score_code_distribution(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Listings per three-digit code, largest first."""
    return reports.score_code_distribution(run_score_providers(spark, source_dir, cfg))


def run_score_sum_distribution(spark: SparkSession, source_dir: str,
                               cfg: RunConfig = DEFAULT) -> DataFrame:
    """Listings per score sum, in score order."""
    return reports.score_sum_distribution(run_score_providers(spark, source_dir, cfg))


def run_customer_class_distribution(spark: SparkSession, source_dir: str,
                                    cfg: RunConfig = DEFAULT) -> DataFrame:
    """Listings per named class, largest first."""
    return reports.customer_class_distribution(segments_for(spark, source_dir, cfg))


def run_tier_distribution(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Listings per tier, largest first."""
    return reports.tier_distribution(segments_for(spark, source_dir, cfg))


def run_satisfaction_by_segment(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Tiers against the attached satisfaction value, with shares within each tier."""
    return reports.tier_cross_counts(segments_for(spark, source_dir, cfg), "satisfaction_status")


def run_payment_status_by_segment(spark: SparkSession, source_dir: str,
                                  cfg: RunConfig = DEFAULT) -> DataFrame:
    """Tiers against the latest customer payment status, with shares within each tier."""
    return reports.tier_cross_counts(segments_for(spark, source_dir, cfg), "payment_status_id")


def run_payment_delay_by_tier(spark: SparkSession, source_dir: str,
                              cfg: RunConfig = DEFAULT) -> DataFrame:
    """Payment punctuality per tier."""
    out = scratch_path(spark, "delay")
    segments = segments_for(spark, source_dir, cfg, out)
    payment = spark.read.schema(PAYMENT_SCHEMA).parquet(f"{out}/payment")
    return reports.payment_delay_by_tier(payment, segments)


def run_provider_customer_conflicts(spark: SparkSession, source_dir: str,
                                    cfg: RunConfig = DEFAULT) -> DataFrame:
    """Listings the payment extract attributes to more than one customer."""
    pay = store_payment(spark, SourceTables(spark, source_dir), cfg, scratch_path(spark, "extracts"))
    return reports.provider_customer_conflicts(pay)


def run_duplicate_provider_rows(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every listing row whose provider id repeats."""
    return reports.duplicate_provider_rows(SourceTables(spark, source_dir)["providers"])


def run_check_source_keys(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Key and reference checks with failing rows quarantined."""
    return checks.check_source_keys(spark, SourceTables(spark, source_dir),
                                    scratch_path(spark, "quarantine"))


# --- groups, heavy keys and models -------------------------------------------------------


def run_customer_account_groups(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Customers linked through shared listings, grouped into connected account groups."""
    shared_dir(spark)
    t = SourceTables(spark, source_dir)
    members = t["providers"].select("customer_id", "provider_id").unionByName(
        t["customer_payments"].select("customer_id", "provider_id"))
    return connected_groups(members, members.select("customer_id"))


def run_approx_top_call_customers(spark: SparkSession, source_dir: str,
                                  cfg: RunConfig = DEFAULT) -> DataFrame:
    """Customers holding a large share of all calls, with their call counts."""
    return reports.heavy_keys(SourceTables(spark, source_dir)["customer_calls"], "customer_id")


def run_kmeans_provider_segments(spark: SparkSession, source_dir: str,
                                 cfg: RunConfig = DEFAULT) -> DataFrame:
    """K-means segments of eligible listings on their normalised measures."""
    scored = scoring.listing_measures(_potentials_only(spark, source_dir, cfg), cfg)
    return kmeans_segments(scored, k=4)


def run_agreement_lapse_propensity(spark: SparkSession, source_dir: str,
                                   cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per-customer probability that the agreements lapse."""
    t = SourceTables(spark, source_dir)
    out = scratch_path(spark, "lapse")
    potentials = store_potentials(spark, t, cfg, out)
    payment = store_payment(spark, t, cfg, out)
    features = _stored(spark, customer_lapse_features(potentials, payment, t["customer_agreements"], cfg),
                       f"{out}/lapse_features", None)
    return lapse_propensity(features)


# --- databases and stored extracts -------------------------------------------------------


def publish_snapshot_jdbc(segments: DataFrame, url: str, table: str, properties: dict | None = None,
                          replace_date: dt.date | str | None = None) -> None:
    """Add a dated snapshot to a database history table, creating it on first write. By default a
    repeated date is appended again; with ``replace_date`` that date's rows are replaced at once,
    by none if the snapshot is empty."""
    if isinstance(replace_date, str):
        replace_date = dt.date.fromisoformat(replace_date)
    jdbc.publish(segments, url, table, ("date", replace_date) if replace_date else None, properties)


def read_history_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                      num_partitions: int = 4) -> DataFrame:
    """The database history table read back with the segment schema."""
    df = jdbc.read_table(spark, url, table, "provider_id", num_partitions, properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SEGMENTS_SCHEMA.fields])


def extract_payment_over_jdbc(spark: SparkSession, url: str, cfg: RunConfig = DEFAULT,
                              num_partitions: int = 8, properties: dict | None = None,
                              table_names: dict | None = None) -> DataFrame:
    """The payment extract over source tables read from a database. Each table is read in
    ``num_partitions`` id ranges in parallel; the filters on soft deletes, due date and
    customer reach the database inside every range query."""
    names = {"customer_payments": "customer_payments", "payments": "payments",
             "customer_agreements": "customer_agreements"}
    names.update(table_names or {})
    keys = {"customer_payments": "payment_id", "payments": "id", "customer_agreements": "id"}
    frames = {}
    for name, table in names.items():
        df = jdbc.read_table(spark, url, table, keys[name], num_partitions, properties)
        frames[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                   for f in SOURCE_SCHEMAS[name].fields])
    return extracts.extract_payment(FrameTables(frames), cfg)


def run_database_queries(spark: SparkSession, url: str, folder: str, out_dir: str,
                         properties: dict | None = None) -> DataFrame:
    """Run every SQL file of ``folder`` inside the database, store each result under ``out_dir`` by
    the file's name and report the stored rows and columns."""
    results = jdbc.run_sql_folder(spark, url, folder, out_dir, properties)
    return table_sizes(results).withColumnRenamed("table_name", "query_name")


def merge_payment_extract(spark: SparkSession, source_dir: str, table, version: int,
                          cfg: RunConfig = DEFAULT) -> DataFrame:
    """Bring a stored payment extract (a keyed table) up to ``cfg.as_of``: insert new rows,
    update changed rows and delete rows that left the extract. Only parts of the table with a
    change are written."""
    out = scratch_path(spark, "payment-merge")
    stored, _ = table.merge_snapshot(store_payment(spark, SourceTables(spark, source_dir), cfg, out), version)
    remove_owned(spark, out)
    return stored


def run_customer_segment_rollup(spark: SparkSession, source_dir: str,
                                cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per customer: listings per tier, best score sum and its tier."""
    return reports.customer_rollup(segments_for(spark, source_dir, cfg), cfg.tiers)


def cut_point_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per measure: the cut points of two runs side by side and their change."""
    a = earlier.select("measure", *[F.col(q).alias(f"{q}_from") for q in ("q25", "q50", "q75")],
                       F.col("present").alias("present_from"))
    b = later.select("measure", *[F.col(q).alias(f"{q}_to") for q in ("q25", "q50", "q75")],
                     F.col("present").alias("present_to"))
    return a.join(b, "measure", "full").select(
        "measure", "q25_from", "q25_to", (F.col("q25_to") - F.col("q25_from")).alias("q25_change"),
        "q50_from", "q50_to", (F.col("q50_to") - F.col("q50_from")).alias("q50_change"),
        "q75_from", "q75_to", (F.col("q75_to") - F.col("q75_from")).alias("q75_change"),
        "present_from", "present_to")


def run_segment_cut_point_drift(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
                                earlier: str = "2024-04-15") -> DataFrame:
    """How far the exact quartile cut points moved between an earlier run date and
    ``cfg.as_of``; scores of different dates are on different scales, and this shows how much.
    Each date counts the listings and contacts known by then."""
    cuts = []
    for day_cfg in (cfg.at(earlier), cfg):
        out = scratch_path(spark, "drift")
        known = extracts.known_before(SourceTables(spark, source_dir), day_cfg.as_of)
        measures = scoring.listing_measures(store_potentials(spark, known, day_cfg, out), day_cfg)
        cuts.append(scoring.measure_cut_points(_stored(spark, measures, f"{out}/measures", None)))
    return cut_point_drift(cuts[0], cuts[1])


def run_satisfaction_trend_by_tier(spark: SparkSession, source_dir: str,
                                   cfg: RunConfig = DEFAULT) -> DataFrame:
    """Monthly rating counts and mean rating code per tier."""
    out = scratch_path(spark, "satisfaction-trend")
    segments = segments_for(spark, source_dir, cfg, out)
    satisfaction = spark.read.schema(SATISFACTION_SCHEMA).parquet(f"{out}/satisfaction")
    return reports.satisfaction_trend_by_tier(satisfaction, segments)


def run_contact_gap_report(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
                           days: int = 90) -> DataFrame:
    """Per tier: listings whose customer had no touch and no qualifying call in ``days`` days."""
    t = SourceTables(spark, source_dir)
    calls = t["customer_calls"].where(qualifying_call(F.col("talk_duration"), cfg.call_min_seconds))
    contacts = t["customer_notifications"].select("customer_id", "created_at").union(
        calls.select("customer_id", "created_at"))
    return reports.contact_gap_report(segments_for(spark, source_dir, cfg), contacts, cfg.as_of, days)


def run_nearby_listing_pairs(spark: SparkSession, source_dir: str, radius: float = 1000.0) -> DataFrame:
    """Listings under different ids that lie at most ``radius`` metres apart."""
    return reports.nearby_listing_pairs(SourceTables(spark, source_dir)["providers"], radius)


# --- contracts and arrears ---------------------------------------------------------------


def run_payment_delay_percentiles(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Median and 90th percentile of payment delays per month, quarter and year; the monthly
    summaries behind them are stored."""
    payment = extracts.extract_payment(SourceTables(spark, source_dir), cfg)
    return delays.delay_percentiles(
        _stored(spark, delays.summarise_delays(payment), f"{scratch_path(spark, 'delays')}/monthly", None))


def run_customer_arrears(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Customers with overdue unpaid invoices: the amount owed and for how long."""
    return reports.customer_arrears(extracts.extract_payment(SourceTables(spark, source_dir), cfg), cfg.as_of)


def run_customer_contract_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's unbroken stretches under contract and the gaps between them."""
    return contracts.contract_spans(SourceTables(spark, source_dir)["customer_agreement_terms"])


def run_contract_retention_cohorts(spark: SparkSession, source_dir: str, last_month: str = "2024-06-01") -> DataFrame:
    """How many customers of each first month under contract are under contract in later months."""
    return retention.retention_cohorts(SourceTables(spark, source_dir)["customer_agreement_terms"],
                                       dt.date.fromisoformat(last_month))


def run_contract_value_movements(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT,
                                 first_month: str = "2021-01-01", last_month: str = "2024-06-01") -> DataFrame:
    """Value under contract month by month, and what new, changed and lost customers did to it."""
    t = SourceTables(spark, source_dir)
    return retention.value_movements(t["customer_agreement_terms"], t["customer_agreements"],
                                     dt.date.fromisoformat(first_month), dt.date.fromisoformat(last_month),
                                     cfg.excluded_customers)


def run_backtest_lapse_forecast(spark: SparkSession, source_dir: str, cutoff: str = "2024-03-31",
                                horizon: int = 90, periods: int = 6, model_path: str | None = None) -> DataFrame:
    """Each customer's chance, as forecast on ``cutoff``, to be without a contract on one of the
    ``horizon`` days after it, beside what happened.

    The forecast learns from ``periods`` earlier dates and from what was known by ``cutoff``. The
    trained model is saved at ``model_path``, by default a new folder of the shared folder.
    """
    t = SourceTables(spark, source_dir)
    terms, day = t["customer_agreement_terms"], dt.date.fromisoformat(cutoff)
    known = terms.where(F.col("starts_on") <= F.lit(day))
    touches = t["customer_notifications"].select("customer_id", "created_at").union(
        t["customer_calls"].select("customer_id", "created_at"))
    past, now = (spark.createDataFrame([(d,) for d in dates], "as_of date")
                 for dates in (contracts.earlier_dates(day, horizon, periods), [day]))
    path = model_path or scratch_path(spark, "lapse-model")
    contracts.train_lapse_forecast(contracts.lapse_signals(known, touches, past, horizon),
                                   contracts.lapses_after(known, past, horizon)).save(path)
    chances = contracts.forecast_lapses(contracts.lapse_signals(known, touches, now, horizon),
                                        PipelineModel.load(path))
    return chances.join(contracts.lapses_after(terms, now, horizon), ["customer_id", "as_of"]) \
        .select("customer_id", "lapse_probability", "lapsed")
