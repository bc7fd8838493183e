"""Reading corpus tables, storing intermediate results and filtering rows by their text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from segmentkit.sources.tables import scratch_path

#: Whether Spark removes a query's shuffle files when the query ends, and not when it next tidies up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the cluster's shared folder and read back.

    The copy cuts the lineage: a lost executor repeats reads of the copy, not the work behind it.
    So the shuffle files behind it go as soon as it is complete, and a job of several steps
    needs the disk of its largest step.
    """
    path, conf = scratch_path(frame.sparkSession, name), frame.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def set_aside(frame: DataFrame, *used: str) -> DataFrame:
    """``frame`` with numbers for names, but for the columns in ``used``.

    A job may then add working columns without a clash. ``toDF`` gives the names back.
    """
    return frame.toDF(*[name if name in used else f"_{k}" for k, name in enumerate(frame.columns)])


def keep_rows(documents: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``documents`` whose text ``keep`` accepts, with all their columns.

    ``keep`` gets the text column of one Arrow batch and returns a boolean for each row.
    """
    names, at = documents.columns, documents.columns.index("text")
    documents = set_aside(documents)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(at)), pa.bool_()))

    return documents.mapInArrow(filtered, documents.schema).toDF(*names)
