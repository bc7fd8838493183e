"""The dated segment history: a catalog table partitioned by ``date``.

Appending a snapshot adds one partition; replacing a run date overwrites only that partition,
so a restarted or repeated run ends with exactly one snapshot for its date. Reads of one date
prune to its partition.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.sources.schemas import SEGMENTS_SCHEMA


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class HistoryTable:
    """A partitioned catalog table holding dated snapshots.

    ``name`` is the catalog name; ``location`` (optional) is the folder holding its files,
    normally under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None,
                 schema: T.StructType = SEGMENTS_SCHEMA, partition: str = "date"):
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.partition = partition
        self.columns = [f.name for f in schema.fields]
        if self.columns[-1] != partition:
            raise ValueError("the partition column must come last")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table when it is missing (idempotent)."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}) "
                       f"USING parquet PARTITIONED BY (`{self.partition}`){where}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, snapshot: DataFrame) -> None:
        """Append rows, creating the table on first use. A repeated date is appended again."""
        self.create()
        snapshot.select(*self.columns).write.insertInto(self.name)

    def replace_date(self, snapshot: DataFrame, date: dt.date | str | None) -> None:
        """Replace the rows of one date with ``snapshot``; other dates stay untouched."""
        self.create()
        day = "NULL" if date is None else f"DATE'{date}'"
        view = f"_snapshot_{uuid.uuid4().hex}"
        data_cols = [c for c in self.columns if c != self.partition]
        snapshot.where(F.col(self.partition).eqNullSafe(F.expr(day).cast("date"))) \
            .select(*data_cols).createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in data_cols)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} "
                           f"PARTITION (`{self.partition}` = {day}) SELECT {cols} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def truncate(self) -> None:
        """Remove every row; the table and its schema stay.

        A table with an explicit location is external, where ``TRUNCATE TABLE`` is not
        allowed; each of its dates is overwritten with no rows instead, which works in either
        partition overwrite mode.
        """
        if self.location is None:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")
            return
        empty = self.spark.createDataFrame([], self.schema)
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            day = row[0].partition("=")[2]
            self.replace_date(empty, None if day == "__HIVE_DEFAULT_PARTITION__" else day)
