"""Mixing sources to target weights along a curriculum.

Every source gets a share of the words to train on by its weight, up to a number of repeats of
its texts. A source's weight may rise or fall over the training run; its average stays the
weight given. The schedule's integral says how many of a source's words are due by each moment,
and inverting it gives every document its training position. The mix is sorted by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.llm.common import set_aside

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """(source, source_size, rank, target) from (source, source_size), one row a source.

    ``weights`` go to the sources in code point order, null last, over and over. Together the
    targets make ``share`` times all words. None exceeds ``repeats`` times its source; what is
    cut off there goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(order) - 1) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                           (F.col("rank") % len(weights) + 1).cast("int"))) \
        .withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
    # Sources fill up in the order of cap / weight. What is left when a source's turn comes, shared
    # among it and all later ones, is the words per weight if that source stays below its cap.
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    leveled = ranked.withColumn("level", left / F.sum("weight").over(after)) \
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))) \
        .withColumn("level", F.max("level").over(everything))
    return leveled.select("source", "source_size", "rank", F.least(
        "cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             repeats: float = 2.0, starts: tuple[float, ...] = (1.0, 0.5, 1.5)) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) with the struct ``_mix``, replacing such a column.

    Its fields: size (words; 0 for a null text), source_size, target (words due from the
    source), copies (times the mix takes the document), taken (copies times size), earlier (words of
    the source's documents chosen before), and positions
    (one for each copy, from 0 to 1). ``starts`` go to the sources like the weights: a source
    begins the run at that multiple of its average weight and ends at 2 minus it, in a straight
    line. Documents are chosen in the order of a hash of id and text, so that reruns agree; each
    source's taken words miss the target by half a document at most.
    """
    spark, documents = documents.sparkSession, documents.drop("_mix")
    names, documents = documents.columns, set_aside(documents, "doc_id", "text", "source")
    # Blocks of the hash order: a source's running total needs no source in one task.
    n_blocks = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    sized = documents.withColumns({
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"),
        "_place": place, "_key": key}) \
        .withColumn("_block", (F.shiftright("_place", 31) * n_blocks / F.lit(1 << 32)).cast("int"))

    blocks = sized.groupBy("_key", "_block").agg(F.sum("_size").alias("words"), F.first("source").alias("source"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    plan = blocks.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")) \
        .select("_key", "_block", F.struct("earlier", "source_size", "target", "rank").alias("_plan"))

    within = (Window.partitionBy("_key", "_block").orderBy("_place", "_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0))) \
        .join(plan, ["_key", "_block"])
    p = F.col("_plan")
    before = p["earlier"] + F.col("_before")
    whole = F.floor(F.coalesce(p["target"] / p["source_size"], F.lit(0)))
    rest = p["target"] - whole * p["source_size"]
    copies = F.when(F.col("_size") > 0, whole + F.when(before + F.col("_size") / 2 <= rest, 1).otherwise(0)) \
        .otherwise(0).cast("int")
    start = F.element_at(F.array(*map(F.lit, map(float, starts))), (p["rank"] % len(starts) + 1).cast("int"))

    def position(copy):
        due = F.least(F.lit(1.0), (copy * p["source_size"] + before) / p["target"])
        # due = start * t + (1 - start) * t * t, solved for t
        return F.when(start == 1, due).otherwise(
            (F.sqrt(start * start + 4 * (1 - start) * due) - start) / (2 * (1 - start)))

    mix = F.struct(
        F.col("_size").alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"),
        copies.alias("copies"), (copies * F.col("_size")).alias("taken"),
        before.alias("earlier"),
        F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), position))
        .otherwise(F.array().cast("array<double>")).alias("positions"))
    return placed.withColumn("_mix", mix).select(*documents.columns, "_mix").toDF(*names, "_mix")


def in_training_order(planned: DataFrame) -> DataFrame:
    """Every copy of every chosen document in training order, from the rows of ``plan_mix``.

    Keeps the documents' columns, but for ``_mix``, and adds ``training_position`` (replacing a
    column of that name).
    """
    kept = [f"`{c}`" for c in planned.columns if c.lower() not in ("training_position", "_mix")]
    return planned.select(*kept, F.explode("_mix.positions").alias("training_position")) \
        .orderBy("training_position")


def mixed_corpus(documents: DataFrame, **settings) -> DataFrame:
    """The training mix of ``documents``: ``in_training_order`` after ``plan_mix`` with its settings."""
    return in_training_order(plan_mix(documents, **settings))


def words_taken(planned: DataFrame) -> DataFrame:
    """The rows of ``plan_mix`` with ``words`` and ``first_position``, read off the mix itself.

    The mix is built in training order and its texts are counted as they come. ``words`` has the
    words of all copies of a document, 0 if there is none.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.count_substring_regex(batch.column("text"), WORDS).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_source"), batch.column("_earlier"), words, batch.column("training_position")],
                ["_source", "_earlier", "_words", "_position"])

    # The words chosen before it tell a document with words from all others of its source.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    found = in_training_order(planned.select("text", source.alias("_source"), F.col("_mix.earlier").alias("_earlier"), "_mix")) \
        .mapInArrow(counted, "_source string, _earlier long, _words long, _position double") \
        .groupBy("_source", "_earlier").agg(F.sum("_words").alias("words"), F.min("_position").alias("first_position"))
    # Documents left out get numbers that match nothing and spread over the tasks.
    number = F.when(F.col("_mix.copies") > 0, F.col("_mix.earlier")).otherwise(-1 - F.col("_mix.earlier"))
    here = (source == F.col("_source")) & (number == F.col("_earlier"))
    return planned.join(found, here, "left").drop("_source", "_earlier") \
        .withColumn("words", F.coalesce("words", F.lit(0)))
