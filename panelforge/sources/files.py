"""File sources and sinks: CSV with optional BOM, JSON Lines, yearly extracts, tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.functions.values import year_in_name
from panelforge.operators.frames import find_column, normalize_headers


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_text: str = "N/A") -> DataFrame:
    """CSV with a header (a UTF-8 BOM is stripped). Without a schema every column is a
    string; blanks and ``null_text`` read as null. A missing path is an error."""
    r = spark.read.option("header", True).option("escape", '"').option("nullValue", null_text) \
        .option("emptyValue", None).option("mode", "PERMISSIVE")
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def scan_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The lines of JSON Lines files: (file_name, row, broken).

    ``row`` is a struct of ``schema`` (no inference pass over the data), and null where the line
    isn't such an object; then ``broken`` holds the line. Blank lines are left out.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    parsed = (spark.read.text(path).where(F.trim("value") != "")
              .select(_plain("_metadata.file_name").alias("file_name"), "value",
                      F.from_json("value", f"{schema}, _broken string", options).alias("row")))
    usable = F.col("row").isNotNull() & F.col("row._broken").isNull()
    return parsed.select("file_name", F.when(usable, F.col("row").dropFields("_broken")).alias("row"),
                         F.when(~usable, F.col("value")).alias("broken"))


def _plain(name: str) -> Column:
    """A file name or path as it was written; Spark's metadata escapes blanks and the like."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def header_layouts(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """CSV files by their header line. One row per file reaches the driver, which lists the
    files anyway."""
    lines = (spark.read.text(path).select("value", _plain("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
             .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")))
    layouts: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).orderBy("file").collect():
        layouts.setdefault(row["header"], []).append(row["file"])
    return layouts


def scan_yearly_files(spark: SparkSession, path: str | list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """CSV extracts, one per year, with all columns as strings, ``file_name``, and the first
    '20dd' in it as ``year``.

    A read of several CSV files takes columns by position. So files with the same header are
    read together, and the few layouts are put together by column name. A layout without one of
    the ``required`` columns is an error that names its files, and so is a folder without any header.
    """
    parts = []
    for header, files in header_layouts(spark, path).items():
        read = spark.read.option("header", True).option("escape", '"').csv(files)
        part = normalize_headers(read.select("*", _plain("_metadata.file_name").alias("file_name")))
        missing = [name for name in required if find_column(part.columns, [name]) is None]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {', '.join(files)}; header: {header}")
        parts.append(part.withColumn("year", year_in_name(F.col("file_name"))))
    if not parts:
        raise ValueError(f"no extract with a header in {path}")
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str, order_by: list | None = None, bom: bool = False,
              null_text: str = "", single_file: bool = False) -> None:
    """CSV with a header and '\\n' line ends. With ``bom`` a U+FEFF prefix on the first
    column name makes readers detect UTF-8. ``single_file`` funnels the output through
    one task and is meant for small published tables only."""
    out = df
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, "\ufeff" + first)
    if single_file:
        out = out.coalesce(1)
    if order_by:
        out = out.orderBy(*order_by) if not single_file else out.sortWithinPartitions(*order_by)
    (out.write.mode("errorifexists").option("header", True).option("nullValue", null_text)
        .option("emptyValue", "").option("lineSep", "\n").csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write Parquet and return the table read back, which also cuts the lineage."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
