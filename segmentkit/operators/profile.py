"""Column profiles of any table, computed as aggregations on Spark.

Each profile works on the table's own columns, chosen by type, and returns a small table.
Values of many columns are stacked into long form (column name, value) inside the scan, and
grouped counts are partially aggregated before the shuffle, so a profile costs one or two
passes over the table whatever its width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.operators.stats import exact_quantiles, to_long

INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
FRACTIONAL = (T.DoubleType, T.FloatType)


def columns_of(df: DataFrame, *types) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """int, bigint and double columns."""
    return columns_of(df, *INTEGRAL, *FRACTIONAL)


def measure_columns(df: DataFrame) -> list[str]:
    """bigint and double columns (quantities rather than codes)."""
    return columns_of(df, T.LongType, *FRACTIONAL)


def categorical_columns(df: DataFrame) -> list[str]:
    """int and string columns (codes and text)."""
    return columns_of(df, T.IntegerType, T.ShortType, T.ByteType, T.StringType)


def _as_text(df: DataFrame, name: str) -> Column:
    """A column's values as exact text; -0.0 and 0.0 are one value."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, FRACTIONAL):
        col = col + F.lit(0.0)
    return col.cast("string")


def _stack_text(df: DataFrame, names: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), _as_text(df, n).alias("value"))
                        for n in names])
    return df.select(F.explode(entries).alias("_kv")).select("_kv.column_name", "_kv.value")


def _ordered(spark, names: list[str], frame: DataFrame, key: str = "column_name") -> DataFrame:
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{key} string, _pos int")
    return order.join(frame, key, "left").orderBy("_pos").drop("_pos")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: data_type, present, missing and exact distinct non-NULL values."""
    names = df.columns
    spark = df.sparkSession
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                  "column_name string, data_type string")
    grouped = _stack_text(df, names).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_column = grouped.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("_c")).otherwise(0)).cast("long").alias("present"),
        F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).cast("long").alias("missing"),
        F.count("value").cast("long").alias("distinct_values"))
    return _ordered(spark, names, types.join(per_column, "column_name", "left")).select(
        "column_name", "data_type",
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: an estimate of the distinct non-NULL values (HyperLogLog++, relative
    standard deviation ``rsd``). One pass over the stacked columns; only one fixed-size sketch
    per column and partition is shuffled."""
    spark = df.sparkSession
    names = df.columns
    counted = _stack_text(df, names).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    stacked = spark.createDataFrame([(n,) for n in names], "column_name string") \
        .join(counted, "column_name", "left") \
        .select("column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))
    return _ordered(spark, names, stacked)


def profile_numeric(df: DataFrame) -> DataFrame:
    """Per int, bigint and double column: extremes, exact quartiles, mean, sample standard
    deviation, population skewness and excess kurtosis, and the count of zeros."""
    spark = df.sparkSession
    names = numeric_columns(df)
    if not names:
        return spark.createDataFrame([], "column_name string, min_value double, q25 double, "
                                         "q50 double, q75 double, max_value double, mean double, "
                                         "stddev double, skewness double, kurtosis double, zeros long")
    long_df = to_long(df, names, "column_name", "value")
    x = F.col("value")
    moments = long_df.groupBy("column_name").agg(
        F.min(x).alias("min_value"), F.max(x).alias("max_value"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"), F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"), F.count_if(x == 0).cast("long").alias("zeros"))
    quartiles = exact_quantiles(long_df, names, group="column_name", value="value").drop("present")
    return _ordered(spark, names, quartiles.join(moments, "column_name", "left")).select(
        "column_name", "min_value", "q25", "q50", "q75", "max_value", "mean", "stddev",
        "skewness", "kurtosis", F.coalesce("zeros", F.lit(0)).cast("long").alias("zeros"))


def profile_top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of every int, bigint and string column, ties
    broken by value (numeric order for integers, code-point order for text).

    The ranking window keeps only ``k`` rows per column, and Spark applies that limit inside
    each partition before the shuffle, so a column of unique ids never lands whole in one task.
    """
    names = columns_of(df, *INTEGRAL, T.StringType)
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column_name string, rank int, value string, value_count long")
    integral = set(columns_of(df, *INTEGRAL))
    entries = F.array(*[F.struct(
        F.lit(n).alias("column_name"),
        F.col(n).cast("string").alias("value"),
        (F.col(n).cast("long") if n in integral else F.lit(None).cast("long")).alias("_num"))
        for n in names])
    counted = (df.select(F.explode(entries).alias("_kv")).select("_kv.*")
               .where(F.col("value").isNotNull())
               .groupBy("column_name", "value", "_num").agg(F.count(F.lit(1)).cast("long").alias("value_count")))
    order = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc("_num"), F.asc("value"))
    top = (counted.withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= k)
           .select("column_name", F.col("rank").cast("int"), "value", "value_count"))
    return top


def profile_histogram(df: DataFrame, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bin counts per int, bigint and double column with a value.

    A value x is in bin floor((x - m) / w), w = (M - m) / bins, the maximum in the last bin;
    empty bins are listed; a constant column gives one bin. The per-column extrema are one
    broadcast row per column.
    """
    names = numeric_columns(df)
    spark = df.sparkSession
    long_df = to_long(df, names, "column_name", "value")
    stats = long_df.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("_lo")) / width)
    counts = (long_df.join(F.broadcast(stats), "column_name")
              .select("column_name",
                      F.when(F.col("_hi") > F.col("_lo"), F.least(raw_bin, F.lit(bins - 1)))
                      .otherwise(F.lit(0)).cast("int").alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).cast("long").alias("bin_count")))
    grid = stats.select("column_name", "_lo", "_hi", F.explode(
        F.when(F.col("_hi") > F.col("_lo"), F.sequence(F.lit(0), F.lit(bins - 1)))
        .otherwise(F.array(F.lit(0)))).alias("bin"))
    lower = F.when(F.col("_hi") > F.col("_lo"), F.col("_lo") + F.col("bin") * width).otherwise(F.col("_lo"))
    upper = F.when(F.col("_hi") > F.col("_lo"), F.col("_lo") + (F.col("bin") + 1) * width).otherwise(F.col("_lo"))
    out = (grid.join(counts, ["column_name", "bin"], "left")
           .select("column_name", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                   F.coalesce("bin_count", F.lit(0)).cast("long").alias("bin_count")))
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, _pos int")
    return out.join(order, "column_name").orderBy("_pos", "bin").drop("_pos")


def profile_correlations(df: DataFrame) -> DataFrame:
    """Pearson's r for every unordered pair of bigint and double columns, over rows where both
    are present; NULL for fewer than two rows or a constant column.

    The column pairs are stacked inside the scan and the co-moments are aggregated per pair,
    partially on the map side, so the shuffle carries one small row per pair and partition.
    """
    names = measure_columns(df)
    spark = df.sparkSession
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, pearson_r double, pairs long")
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(j).alias("_p"), F.col(a).cast("double").alias("_x"), F.col(b).cast("double").alias("_y"))
        for j, (a, b) in enumerate(pairs)])).alias("_kv")).select("_kv.*")
    moments = stacked.groupBy("_p").agg(
        F.regr_sxx("_y", "_x").alias("_sxx"), F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxy("_y", "_x").alias("_sxy"), F.regr_count("_y", "_x").alias("_n"))
    grid = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(pairs)],
                                 "_p int, column_a string, column_b string")
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    defined = (n >= 2) & (sxx > 0) & (syy > 0)
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    return (grid.join(moments, "_p", "left").orderBy("_p")
            .select("column_a", "column_b", r.alias("pearson_r"),
                    F.coalesce(n, F.lit(0)).cast("long").alias("pairs")))


def profile_correlation_ratios(df: DataFrame) -> DataFrame:
    """Correlation ratio (eta) of every numeric (bigint, double) column on every categorical
    (int, string) column, over rows where both are present.

    Rows are grouped once per categorical column with count, mean and centred sum of squares of
    every numeric column; eta comes from those per-category moments (between-group over
    total variation), so no raw values are gathered anywhere.
    """
    cats = categorical_columns(df)
    nums = measure_columns(df)
    spark = df.sparkSession
    schema = "categorical_column string, numeric_column string, eta double, pairs long"
    if not cats or not nums:
        return spark.createDataFrame([], schema)
    stacked = df.select(*[F.col(n).cast("double").alias(n) for n in nums], F.explode(F.array(*[
        F.struct(F.lit(c).alias("_cat"), F.col(c).cast("string").alias("_val")) for c in cats]))
        .alias("_kv")).select("_kv.*", *nums).where(F.col("_val").isNotNull())
    aggs = []
    for i, n in enumerate(nums):
        aggs += [F.count(n).alias(f"_n{i}"), F.avg(n).alias(f"_m{i}"),
                 (F.var_pop(n) * F.count(n)).alias(f"_ss{i}")]
    groups = stacked.groupBy("_cat", "_val").agg(*aggs)
    long_groups = groups.select("_cat", F.inline(F.array(*[
        F.struct(F.lit(n).alias("_num"), F.col(f"_n{i}").alias("_ng"), F.col(f"_m{i}").alias("_mg"),
                 F.col(f"_ss{i}").alias("_ssg")) for i, n in enumerate(nums)]))).where(F.col("_ng") > 0)
    totals = long_groups.groupBy("_cat", "_num").agg(
        F.sum("_ng").alias("_n"), (F.sum(F.col("_ng") * F.col("_mg")) / F.sum("_ng")).alias("_mean"))
    parts = (long_groups.join(totals, ["_cat", "_num"])
             .groupBy("_cat", "_num")
             .agg(F.sum(F.col("_ng") * (F.col("_mg") - F.col("_mean")) ** 2).alias("_between"),
                  F.sum("_ssg").alias("_within"), F.first("_n").alias("_n")))
    denom = F.col("_between") + F.col("_within")
    eta = F.when(denom > 0, F.least(F.lit(1.0), F.sqrt(F.col("_between") / denom)))
    grid = spark.createDataFrame([(c, n, i, j) for i, c in enumerate(cats) for j, n in enumerate(nums)],
                                 "_cat string, _num string, _ci int, _ni int")
    return (grid.join(parts, ["_cat", "_num"], "left").orderBy("_ci", "_ni")
            .select(F.col("_cat").alias("categorical_column"), F.col("_num").alias("numeric_column"),
                    eta.alias("eta"), F.coalesce("_n", F.lit(0)).cast("long").alias("pairs")))


def profile_uncertainty(df: DataFrame) -> DataFrame:
    """Theil's uncertainty coefficient U(x|y) for every ordered pair of categorical (int,
    string) columns, over rows where both are present:
    (H(x) - H(x|y)) / H(x) = (H(x) + H(y) - H(x, y)) / H(x), NULL when H(x) = 0.

    Joint counts per pair are one grouped count over the stacked pairs; entropies come from
    those counts.
    """
    cats = categorical_columns(df)
    spark = df.sparkSession
    schema = "column_x string, column_y string, uncertainty double, pairs long"
    pairs = [(a, b) for i, a in enumerate(cats) for b in cats[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], schema)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(j).alias("_p"), F.col(a).cast("string").alias("_a"), F.col(b).cast("string").alias("_b"))
        for j, (a, b) in enumerate(pairs)])).alias("_kv")).select("_kv.*") \
        .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    joint = stacked.groupBy("_p", "_a", "_b").agg(F.count(F.lit(1)).cast("double").alias("_c"))

    def plogp(c):
        return c * F.log(c)

    h_joint = joint.groupBy("_p").agg(F.sum("_c").alias("_n"), F.sum(plogp(F.col("_c"))).alias("_sab"))
    h_a = joint.groupBy("_p", "_a").agg(F.sum("_c").alias("_ca")).groupBy("_p").agg(
        F.sum(plogp(F.col("_ca"))).alias("_sa"), F.count(F.lit(1)).alias("_ka"))
    h_b = joint.groupBy("_p", "_b").agg(F.sum("_c").alias("_cb")).groupBy("_p").agg(
        F.sum(plogp(F.col("_cb"))).alias("_sb"), F.count(F.lit(1)).alias("_kb"))
    ent = h_joint.join(h_a, "_p").join(h_b, "_p")
    n = F.col("_n")
    ha = F.when(F.col("_ka") > 1, F.log(n) - F.col("_sa") / n).otherwise(F.lit(0.0))
    hb = F.when(F.col("_kb") > 1, F.log(n) - F.col("_sb") / n).otherwise(F.lit(0.0))
    hab = F.log(n) - F.col("_sab") / n
    info = ha + hb - hab

    def coef(h):
        return F.when(h > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), info / h)))

    ent = ent.select("_p", coef(ha).alias("_uab"), coef(hb).alias("_uba"), n.cast("long").alias("_n"))
    grid = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(pairs)], "_p int, _x string, _y string")
    both = grid.join(ent, "_p", "left")
    forward = both.select("_p", F.lit(0).alias("_dir"), F.col("_x").alias("column_x"),
                          F.col("_y").alias("column_y"), F.col("_uab").alias("uncertainty"), "_n")
    backward = both.select("_p", F.lit(1).alias("_dir"), F.col("_y").alias("column_x"),
                           F.col("_x").alias("column_y"), F.col("_uba").alias("uncertainty"), "_n")
    return (forward.unionByName(backward).orderBy("_p", "_dir")
            .select("column_x", "column_y", "uncertainty",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("pairs")))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, row_count, column_count and duplicate_rows (rows minus distinct
    rows, NULLs equal)."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("row_count"),
                       F.count(F.lit(1)).cast("long").alias("_distinct")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        (F.col("row_count") - F.col("_distinct")).cast("long").alias("duplicate_rows"))
