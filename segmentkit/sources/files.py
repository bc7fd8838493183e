"""File sources and sinks: Parquet tables, headed CSV in one dialect, and CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.sources.tables import list_folder

# One CSV dialect for both directions: '"' quotes, '"' escapes (a quote inside a value is
# doubled), UTF-8. NULL is written as \N and empty text as "", so the two stay apart after a
# round trip. A text that itself reads \N, or \\N and so on, gets one more backslash in the file.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Reading takes "2024-07-01 10:20:30" as well, and fails on a value that doesn't fit its column.
READ_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS]", "mode": "FAILFAST"}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` (replacing it) and return the stored table."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write headed CSV at ``path``, replacing an earlier file."""
    opts = dict(CSV_OPTIONS)
    opts.update(options)
    marked = {f.name: F.when(F.col(f"`{f.name}`").rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(f"`{f.name}`")))
              .otherwise(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(marked).write.mode("overwrite").options(**opts).csv(path)


def _csv_options(spark: SparkSession, path: str, options: dict) -> dict:
    """Options to read the CSV at ``path``, by lines if that gives the same records."""
    opts = CSV_OPTIONS | options
    dialect = ("sep", "quote", "escape", "encoding")
    if not options.keys() & {"multiLine", "lineSep", "comment", "delimiter", "charset"} \
            and all(opts[k] == CSV_OPTIONS[k] for k in dialect):
        opts["multiLine"] = str(not _lines_are_records(spark, path)).lower()
    return opts


def _lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether every line consists of whole values, and all lines end alike.

    A line of spaces alone is a record to one reader and nothing to the other, so it counts as no."""
    value = r'(?:"[^"\r]*+"|[^",\r]*+)'
    whole = F.regexp_replace("value", '""', "").rlike(rf"\A{value}(?:,{value})*+\r?\z") \
        & ~F.col("value").rlike(r"\A[\x00-\x20]+\z")
    kinds = spark.read.text(path, lineSep="\n").select(whole, F.col("value").endswith("\r")).distinct().collect()
    return len(kinds) < 2 and all(kind[0] for kind in kinds)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, **options) -> DataFrame:
    """Read headed CSV with a declared schema (types are never guessed unless ``schema`` is
    None, when ``inferSchema`` is used as a fallback).

    Large files are read by several tasks, unless a value holds a line break: then one task reads
    the whole file. ``multiLine`` chooses one way without looking at the lines first."""
    opts = _csv_options(spark, path, READ_OPTIONS | options)
    reader = spark.read.options(**opts)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return _unmarked(reader.csv(path))


def _unmarked(df: DataFrame) -> DataFrame:
    """Texts without the backslash that ``write_csv`` puts before those that read like its NULL."""
    return df.withColumns({f.name: F.regexp_replace(F.col(f"`{f.name}`"), r"^\\(\\+N)$", "$1")
                           for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def read_csv_dialect(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                     quote: str = '"', encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """Read delimited text written with a given separator, quote character and encoding.

    A quote character inside a quoted value is expected doubled, so the escape is the quote.
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("sep", sep).option("quote", quote).option("escape", quote)
            .option("encoding", encoding).option("multiLine", "true").options(**READ_OPTIONS)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def write_csv_dialect(df: DataFrame, path: str, sep: str = ",", quote: str = '"',
                      encoding: str = "UTF-8") -> None:
    """Write headed delimited text with a given separator, quote character and encoding."""
    (df.write.mode("overwrite").option("header", "true").option("sep", sep)
     .option("quote", quote).option("escape", quote).option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def load_csv_directory(spark: SparkSession, folder: str,
                       schemas: dict[str, T.StructType] | None = None, **options) -> dict[str, DataFrame]:
    """Each CSV file directly inside ``folder`` as its own lazy table, named after the file
    stem. Files with other extensions and subfolders are ignored. A table named in ``schemas``
    is read with that schema; the others keep their header names as text columns. ``options``
    are those of ``read_csv``. Only the file listing reaches the driver, never the rows."""
    tables = {}
    for path in sorted(list_folder(spark, folder, files_only=True)):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        stem, dot, ext = name.rpartition(".")
        if not dot or ext.lower() != "csv":
            continue
        schema = (schemas or {}).get(stem)
        if schema is not None:
            tables[stem] = read_csv(spark, path, schema, **options)
        else:
            tables[stem] = _unmarked(spark.read.options(**_csv_options(spark, path, options)).csv(path))
    return tables


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name, row_count and column_count."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count",
                      F.lit(len(df.columns)).cast("int").alias("column_count"))
              for name, df in tables.items()]
    if not frames:
        raise ValueError("no tables to size")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def sql_statements(spark: SparkSession, folder: str) -> dict[str, str]:
    """The statement in each ``.sql`` file directly inside ``folder``, by file stem."""
    statements = {}
    for path in sorted(list_folder(spark, folder, files_only=True)):
        stem, dot, ext = path.rstrip("/").rsplit("/", 1)[-1].rpartition(".")
        if dot and ext.lower() == "sql":
            statements[stem] = spark.read.text(path, wholetext=True).first()[0].strip().rstrip(";")
    return statements


def run_sql_folder(spark: SparkSession, folder: str, out_dir: str,
                   args: dict | None = None) -> dict[str, DataFrame]:
    """Run every ``.sql`` file directly inside ``folder`` with Spark SQL (named parameters from
    ``args``) and store each result as Parquet under ``out_dir/<file stem>``, replacing an
    earlier result of that name. Only the statement text reaches the driver; each result is
    computed and written by the executors. Returns the stored results by name."""
    return {name: replace_table(spark, spark.sql(statement, args=args or None), f"{out_dir}/{name}")
            for name, statement in sql_statements(spark, folder).items()}
