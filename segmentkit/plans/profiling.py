"""Profiling jobs: the listing table, the call table, and every table the segmentation
produces."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from segmentkit.config import RunConfig
from segmentkit.operators import profile
from segmentkit.plans import runs
from segmentkit.sources import schemas as S
from segmentkit.sources.files import write_table
from segmentkit.sources.tables import SourceTables, scratch_path


def _providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir)["providers"]


def run_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, present, missing and distinct values of every listing column."""
    return profile.profile_columns(_providers(spark, source_dir))


def run_profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every numeric listing column."""
    return profile.profile_numeric(_providers(spark, source_dir))


def run_profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent values of every integer and text listing column."""
    return profile.profile_top_values(_providers(spark, source_dir), 10)


def run_profile_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-width bins of every numeric listing column."""
    return profile.profile_histogram(_providers(spark, source_dir), 10)


def run_profile_numeric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of bigint and double listing columns."""
    return profile.profile_correlations(_providers(spark, source_dir))


def run_profile_correlation_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation ratio of each numeric listing column on each categorical one."""
    return profile.profile_correlation_ratios(_providers(spark, source_dir))


def run_profile_categorical_uncertainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Theil's U between every ordered pair of categorical listing columns."""
    return profile.profile_uncertainty(_providers(spark, source_dir))


def run_approx_profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts of every call-table column (within 5%)."""
    return profile.approx_distinct(SourceTables(spark, source_dir)["customer_calls"], rsd=0.01)


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """One summary row per named table; the column and numeric profiles of each table are
    stored under ``out/<table>/columns`` and ``out/<table>/numeric``."""
    def store(item):
        name, df = item
        write_table(profile.profile_columns(df), f"{out}/{name}/columns")
        write_table(profile.profile_numeric(df), f"{out}/{name}/numeric")
        return profile.profile_table(df, name)

    # Each table's profiles are independent jobs, submitted together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(store, tables.items()))
    out_rows = rows[0]
    for row in rows[1:]:
        out_rows = out_rows.unionByName(row)
    return out_rows


def run_profile_extract_tables(spark: SparkSession, source_dir: str,
                               cfg: RunConfig = runs.DEFAULT) -> DataFrame:
    """Profiles the three extracts, the scores and the labelled segments of one run date."""
    out = scratch_path(spark, "profiles")
    segments = runs.segments_for(spark, source_dir, cfg, out)

    def stored(name, schema):
        return spark.read.schema(schema).parquet(f"{out}/{name}")

    tables = {
        "potentials": stored("potentials", S.POTENTIALS_SCHEMA),
        "payment": stored("payment", S.PAYMENT_SCHEMA),
        "satisfaction": stored("satisfaction", S.SATISFACTION_SCHEMA),
        "rfm_segmentation": stored("rfm_segmentation", S.SCORES_SCHEMA),
        "segmentation": segments,
    }
    return profile_tables(spark, tables, f"{out}/profile")
