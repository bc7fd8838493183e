"""Learned segmentations and propensities built on the scoring measures, with Spark ML.

Both models train with Spark's distributed estimators on per-listing or per-customer feature
rows; nothing is collected to the driver except the fitted parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.config import RunConfig
from segmentkit.functions import days_since, normalise
from segmentkit.operators.lookups import active_status
from segmentkit.operators.stats import extrema
from segmentkit.plans.scoring import MEASURES, listing_measures


def normalised_measures(scored: DataFrame) -> DataFrame:
    """Eligible listings with Recency, Frequency and Monetary min-max normalised to [0, 1]
    (``r_norm``, ``f_norm``, ``m_norm``) from one broadcast row of extrema. A measure that is the
    same for all listings counts as 0."""
    stats = extrema(scored, MEASURES)
    rows = scored.crossJoin(F.broadcast(stats))
    outs = {m: F.when(F.col(m).isNotNull(), F.coalesce(
        normalise(F.col(m), F.col(f"min_{m}"), F.col(f"max_{m}")), F.lit(0.0))) for m in MEASURES}
    return rows.select("provider_id", "customer_id", *MEASURES,
                       outs["Recency"].alias("r_norm"), outs["Frequency"].alias("f_norm"),
                       outs["Monetary"].alias("m_norm"))


def kmeans_segments(scored: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Clusters listings with all three normalised measures into ``k`` segments (k-means||
    initialisation, Lloyd iterations on Spark). Listings missing a measure cannot be placed
    and keep a NULL segment; every eligible listing stays in the output.

    Columns: provider_id, customer_id, r_norm, f_norm, m_norm, segment, distance (Euclidean
    distance to the segment centre).
    """
    rows = normalised_measures(scored)
    complete = F.col("r_norm").isNotNull() & F.col("f_norm").isNotNull() & F.col("m_norm").isNotNull()
    assembler = VectorAssembler(inputCols=["r_norm", "f_norm", "m_norm"], outputCol="_features")
    train = assembler.transform(rows.where(complete))
    unplaced = rows.where(~complete).select(
        "provider_id", "customer_id", "r_norm", "f_norm", "m_norm",
        F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    if train.isEmpty():
        return unplaced
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="segment").fit(train)
    centres = model.clusterCenters()
    centre_rows = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(centres)]
    centre_df = rows.sparkSession.createDataFrame(centre_rows, "segment int, _cr double, _cf double, _cm double")
    placed = model.transform(train).select("provider_id", "customer_id", "r_norm", "f_norm", "m_norm",
                                           F.col("segment").cast("int"))
    placed = placed.join(F.broadcast(centre_df), "segment").select(
        "provider_id", "customer_id", "r_norm", "f_norm", "m_norm", "segment",
        F.sqrt((F.col("r_norm") - F.col("_cr")) ** 2 + (F.col("f_norm") - F.col("_cf")) ** 2
               + (F.col("m_norm") - F.col("_cm")) ** 2).alias("distance"))
    return placed.unionByName(unplaced)


LAPSE_FEATURES = ["listings", "mean_recency", "mean_frequency", "has_measures", "touch_count",
                  "call_count", "days_since_touch", "days_since_call", "days_since_seen",
                  "never_contacted", "payments", "late_share", "mean_delay"]


def customer_lapse_features(potentials: DataFrame, payment: DataFrame, agreements: DataFrame,
                            cfg: RunConfig = RunConfig()) -> DataFrame:
    """One row per customer holding an agreement: contact history, listing measures and payment
    behaviour, plus ``lapsed`` (1 when the highest-id agreement is passive, 0 when active,
    NULL otherwise).

    Only recency and frequency of the listings are used: the monetary measure is built from
    the active agreement's price and would reveal the label.
    """
    latest = (agreements.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.max(F.struct("id", "status")).alias("_a"))
              .select("customer_id", F.lower(F.col("_a.status")).alias("_status")))
    label = (F.when(F.col("_status") == "passive", F.lit(1.0))
             .when(active_status(F.col("_status")), F.lit(0.0)))
    measures = listing_measures(potentials.withColumn("current_products_price", F.lit(1.0)), cfg)
    per_listing = measures.groupBy("customer_id").agg(
        F.avg("Recency").alias("mean_recency"), F.avg("Frequency").alias("mean_frequency"))
    contacts = potentials.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("listings"),
        F.max("touch_count").cast("double").alias("touch_count"),
        F.max("call_count").cast("double").alias("call_count"),
        F.min(days_since(F.col("last_touch"), cfg.as_of)).cast("double").alias("days_since_touch"),
        F.min(days_since(F.col("last_call"), cfg.as_of)).cast("double").alias("days_since_call"),
        F.min(days_since(F.col("last_seen_at"), cfg.as_of)).cast("double").alias("days_since_seen"))
    paid = payment.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        (F.count_if(F.col("payment_delay") > 0) / F.count(F.lit(1))).alias("late_share"),
        F.avg("payment_delay").alias("mean_delay"))
    rows = (latest.join(contacts, "customer_id", "left").join(per_listing, "customer_id", "left")
            .join(paid, "customer_id", "left"))
    # Without a contact the days since are as many as anyone's, never 0.
    since = ["days_since_touch", "days_since_call", "days_since_seen"]
    longest = contacts.agg(*[F.max(c).alias(f"_max_{c}") for c in since])
    rows = rows.crossJoin(F.broadcast(longest)).withColumn(
        "never_contacted", (F.col("days_since_touch").isNull() & F.col("days_since_call").isNull()).cast("double"))
    filled = [F.coalesce(F.col(c).cast("double"), *([F.col(f"_max_{c}")] if c in since else []), F.lit(0.0)).alias(c)
              for c in LAPSE_FEATURES if c != "has_measures"]
    return rows.select("customer_id", label.alias("lapsed"),
                       F.col("mean_recency").isNotNull().cast("double").alias("has_measures"), *filled)


def lapse_propensity(features: DataFrame, holdout_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Logistic regression of ``lapsed`` on the customer features.

    Customers are split by a hash of their id (stable across runs): the training part fits
    the model, the held-out part measures it. Every customer gets a probability.
    Columns: customer_id, lapse_probability, lapsed, split.
    """
    bucket = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1000)) / F.lit(1000.0)
    rows = features.withColumn("split", F.when(bucket < holdout_share, "holdout").otherwise("train"))
    train = rows.where((F.col("split") == "train") & F.col("lapsed").isNotNull())
    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="lapsed", maxIter=100, regParam=0.01,
                           probabilityCol="_prob", rawPredictionCol="_rawpred",
                           predictionCol="_pred"),
    ])
    model = estimator.fit(train)
    scored = model.transform(rows)
    return scored.select("customer_id", vector_to_array("_prob")[1].alias("lapse_probability"),
                         "lapsed", "split")
