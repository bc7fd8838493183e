"""From raw documents to a training mix, in five stages.

Each stage is a function of (spark, docs, sf_dir): ``docs`` are the documents that the stage
before kept, ``sf_dir`` the folder with the other corpus tables. All stages but the last return
the columns of ``documents``. Between stages the documents are written to the cluster's shared
folder, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentkit.llm import decontaminate, mixing, quality, secrets, simhash
from segmentkit.llm.common import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    sample = quality.training_sample(docs, read_table(spark, sf_dir, "labels"), "quality")
    return quality.keep_good(docs, quality.train_quality(sample))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return secrets.redact_secrets(docs, secrets.train_ratios(secrets.training_strings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix in training order; a document comes as often as its source's target asks."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if name != STAGES[-1][0]:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
