"""Readers for input files. A path may be a file, a folder or a glob pattern."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staypipe.schemas import HOTELS

# Spark ships this class, but registers the short name "avro" only with the spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

RECORD_FORMATS = {"parquet": "parquet", "avro": AVRO}


class Files(NamedTuple):
    """The path and file format of an input: ``parquet``, ``avro`` or, for hotels, ``csv``."""

    path: str
    file_format: str = "parquet"


def read_records(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read Avro or Parquet files, using their embedded schema by default.

    Partition columns are discovered from ``key=value`` folders, even when ``path`` points inside a partition.
    """
    if file_format not in RECORD_FORMATS:
        raise ValueError(
            f"file format must be one of {sorted(RECORD_FORMATS)}, not {file_format!r}"
        )
    base_match = re.match(r"(.*?)(/[^/]*[=*][^/]*)+/?$", path)
    options = (
        {"basePath": base_match[1]}
        if base_match and "=" in path[base_match.end(1) :]
        else {}
    )
    return spark.read.load(path, RECORD_FORMATS[file_format], schema, **options)


def stream_records(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def read_hotel_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read hotel CSV files, keeping coordinates as strings. A malformed line or mismatched header fails the read.

    ``multi_line`` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    For files that may contain malformed lines, use ``read_lines`` and quarantine those lines.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, HOTELS, header=True, escape='"', multiLine=multi_line, **strict_options
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line_no, line_text), with full file paths and 1-based line numbers.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by the line
    count of the preceding splits.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("position"),
    )
    offset_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        lines_df.groupBy("file_name", "split")
        .count()
        .select(
            "file_name",
            "split",
            F.coalesce(F.sum("count").over(offset_window), F.lit(0)).alias("before"),
        )
    )
    split_line_no = F.row_number().over(
        Window.partitionBy("file_name", "split").orderBy("position")
    )
    return lines_df.join(split_offsets_df, ["file_name", "split"]).select(
        "file_name", (F.col("before") + split_line_no).alias("line_no"), "line_text"
    )
