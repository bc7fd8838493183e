"""Reading source tables and locating shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from segmentkit.sources.schemas import SOURCE_SCHEMAS


class SourceTables:
    """Lazy access to the source tables stored as ``<root>/<name>.parquet``.

    Each table is read with its declared schema, so a query only touches the columns and row
    groups its plan needs (Catalyst pushes projections and filters into the scan).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source_table(self.spark, f"{self.root}/{name}.{self.fmt}", name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


class FrameTables:
    """The same interface over DataFrames the caller already holds (JDBC, streams, tests)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self._frames[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def read_source_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table from Parquet with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so every executor can reach them. A local
    session without the setting gets a fresh temporary folder; a cluster session must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="segmentkit-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/segmentkit/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, folder: str, files_only: bool = False) -> list[str]:
    """Paths directly inside ``folder`` (not recursive), via the Hadoop file system."""
    fs, hpath = _fs_path(spark, folder)
    return [st.getPath().toString() for st in fs.listStatus(hpath)
            if st.isFile() or not files_only]


def remove_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (never caller data)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
