"""Keyed tables updated by merges: each merge writes a new numbered version.

Plain Parquet files cannot be updated in place, and a Spark job may not overwrite the folder
it reads from. A keyed table therefore lives in parts by the hash of its keys. Version ``n``
writes the parts that it changes under ``v=<n>`` and then a manifest: the version that holds
each part. Parts without a change stay where they are, so a merge costs what it changes and not
what the table holds. Writing the same version again (a retried micro-batch, a repeated merge)
starts from the version before and gives the same result.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.sources.tables import list_folder, path_exists, remove_owned

_MANIFEST = "_MANIFEST"
_PART = "key_part"


class KeyedTable:
    """A table keyed by ``keys`` (NULL is a key value of its own), stored as versions.

    ``parts`` is the number of parts of a new table; one that exists keeps its own. Choose it so
    that a part fits one task.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 keep_versions: int = 2, parts: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.keep_versions = keep_versions
        self.parts = parts
        self._written: dict[int, set[int]] = {}  # parts that this object wrote, by version
        self._held: dict[int, dict[int, int]] = {}  # manifests of the versions that it keeps

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def _part_path(self, part: int, version: int) -> str:
        return f"{self._version_path(version)}/{_PART}={part}"

    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        if not path_exists(self.spark, self.path):
            return []
        out = []
        for p in list_folder(self.spark, self.path):
            name = p.rstrip("/").rsplit("/", 1)[-1]
            if name.startswith("v=") and self._committed(f"{p}/{_MANIFEST}"):
                out.append(int(name[2:]))
        return sorted(out)

    def _committed(self, manifest: str) -> bool:
        return path_exists(self.spark, manifest) and any(
            "/part-" in f for f in list_folder(self.spark, manifest, files_only=True))

    def latest(self, below: int | None = None) -> int | None:
        found = [v for v in self.versions() if below is None or v < below]
        return found[-1] if found else None

    def manifest(self, version: int | None) -> dict[int, int]:
        """The version that holds each part with rows, as of ``version``; none for None."""
        if version is None:
            return {}
        stored = json.loads(self.spark.read.text(f"{self._version_path(version)}/{_MANIFEST}").first()[0])
        self.parts = stored["parts"]
        return {int(part): held for part, held in stored["held"].items()}

    def _read_parts(self, held: dict[int, int]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._part_path(p, v) for p, v in sorted(held.items())])

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version (or the given one); empty when none exists."""
        return self._read_parts(self.manifest(self.latest() if version is None else version))

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _commit(self, rows: DataFrame, changed: set[int], held: dict[int, int], version: int) -> DataFrame:
        """Write ``rows``, all that the ``changed`` parts hold now, and the new manifest."""
        target = self._version_path(version)
        held = {p: v for p, v in held.items() if p not in changed}
        if changed:
            rows.select(*self.schema.fieldNames(), self._part().alias(_PART)).repartition(_PART) \
                .write.mode("overwrite").partitionBy(_PART).parquet(target)
            names = [p.rstrip("/").rsplit("/", 1)[-1] for p in list_folder(self.spark, target)]
            held |= {int(n.partition("=")[2]): version for n in names if n.startswith(f"{_PART}=")}
        text = json.dumps({"parts": self.parts, "held": held})
        self.spark.createDataFrame([(text,)], "s string").coalesce(1).write.mode("overwrite").text(f"{target}/{_MANIFEST}")
        self._written[version] = {p for p, v in held.items() if v == version}
        self._held[version] = held
        self._remove_replaced()
        return self._read_parts(held)

    def _remove_replaced(self) -> None:
        """Remove versions that this object wrote in this run, but for the newest ones and the
        parts that these still hold. Versions from earlier runs are left alone."""
        for old in sorted(self._held)[:-self.keep_versions]:
            del self._held[old]
            remove_owned(self.spark, f"{self._version_path(old)}/{_MANIFEST}")
        needed = {item for held in self._held.values() for item in held.items()}
        for old in [v for v in self._written if v not in self._held]:
            for part in [p for p in self._written[old] if (p, old) not in needed]:
                remove_owned(self.spark, self._part_path(part, old))
                self._written[old].discard(part)

    def upsert(self, rows: DataFrame, version: int,
               combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Write version ``version`` = the previous version with ``rows`` merged in.

        Without ``combine`` an incoming row replaces the stored row of its key. With
        ``combine`` the stored and the incoming rows are unioned and ``combine`` reduces them to
        one row per key (for "replace only when newer" rules or for adding counts); it must
        leave a key's only row as it is. Only parts with incoming keys are read and written.
        """
        held = self.manifest(self.latest(below=version))
        # Dealt out anew, as a stream's batch can't be kept in the order that its state has.
        rows = rows.select(*self.schema.fieldNames()).repartition(self.parts).persist()
        try:
            changed = {r[0] for r in rows.select(self._part()).distinct().collect()}
            stored = self._read_parts({p: v for p, v in held.items() if p in changed})
            if combine is None:
                same = [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in self.keys]
                merged = stored.alias("s").join(rows.select(*self.keys).alias("r"), same, "left_anti").unionByName(rows)
            else:
                merged = combine(stored.unionByName(rows))
            return self._commit(merged, changed, held, version)
        finally:
            rows.unpersist()

    def merge_snapshot(self, source: DataFrame, version: int) -> tuple[DataFrame, dict[str, int]]:
        """Make the table equal ``source``: insert new keys, update changed rows and delete keys
        absent from ``source``. Returns the stored table and the numbers of keys inserted,
        updated, deleted and unchanged. Parts without a change are not written. ``source`` is
        read twice, so it should be a stored table."""
        held = self.manifest(self.latest(below=version))
        names = self.schema.fieldNames()
        source = source.select(*names)
        digest = F.xxhash64(*names).cast("decimal(20,0)")
        both = self._read_parts(held).select(*self.keys, F.lit(1).alias("_old"), (-digest).alias("_change")) \
            .union(source.select(*self.keys, F.lit(0), digest))
        keys = both.groupBy(*self.keys).agg(F.sum("_old").alias("_old"), F.count("_old").alias("_all"),
                                            F.sum("_change").alias("_change"))
        kind = (F.when(F.col("_old") == 0, "inserted").when(F.col("_old") == F.col("_all"), "deleted")
                .when((F.col("_old") * 2 == F.col("_all")) & (F.col("_change") == 0), "unchanged").otherwise("updated"))
        found = keys.groupBy(self._part().alias("part"), kind.alias("kind")).count().collect()
        counts = dict.fromkeys(("inserted", "updated", "deleted", "unchanged"), 0)
        for row in found:
            counts[row["kind"]] += row["count"]
        changed = {row["part"] for row in found if row["kind"] != "unchanged"}
        return self._commit(source.where(self._part().isin(*changed)), changed, held, version), counts
