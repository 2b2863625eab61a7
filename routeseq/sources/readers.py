"""Readers: input tables, wide CSV exports, stage outputs and the partitioned lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from routeseq.sources.paths import table_path

ID = "Id"
LABEL = "Response"
LAKE_KEYS = ["line_key", "station_last"]

# Value type of the non-key columns of each wide export.
DOMAIN_TYPES: dict[str, DataType] = {
    "numeric": DoubleType(),
    "categorical": StringType(),
    # Exports write whole ticks as 59 or 59.0; what is no whole number is told apart later.
    "date": DoubleType(),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``{data_dir}/{name}.parquet``; fails if it is missing."""
    return spark.read.parquet(table_path(data_dir, name))


def wide_schema(columns: list[str], domain: str) -> StructType:
    """Schema of a wide export from its header: ``Id`` BIGINT, ``Response`` INT, the rest by domain."""
    if domain not in DOMAIN_TYPES:
        raise ValueError(f"unknown domain {domain!r}; expected one of {sorted(DOMAIN_TYPES)}")
    fields = []
    for name in columns:
        if name == ID:
            fields.append(StructField(name, LongType(), True))
        elif name == LABEL and domain == "numeric":
            fields.append(StructField(name, IntegerType(), True))
        else:
            fields.append(StructField(name, DOMAIN_TYPES[domain], True))
    return StructType(fields)


def scan_wide_csv(spark: SparkSession, path: str, domain: str, multi_line: bool | None = None) -> DataFrame:
    """Typed scan of a wide CSV export with a header.

    Spark reads the header (quoted names and a byte-order mark included), the
    types come from the domain rather than from the values, and bad or empty
    cells become NULL while the row is kept.  Quoted cells may hold commas,
    doubled quotes and line breaks; ``multi_line`` allows the latter at the
    cost of reading each file in one task.  By default only category exports,
    which hold text, are read so.
    """
    if multi_line is None:
        multi_line = domain == "categorical"
    options = {
        "header": "true",
        "multiLine": str(multi_line).lower(),
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    header = spark.read.options(**options).csv(path).columns
    return spark.read.options(**options).schema(wide_schema(header, domain)).csv(path)


def scan_parquet(spark: SparkSession, path: str, ignore_corrupt: bool = False) -> DataFrame:
    """A stage's Parquet output; a corrupt file fails the read unless ``ignore_corrupt``."""
    return spark.read.option("ignoreCorruptFiles", str(bool(ignore_corrupt)).lower()).parquet(path)


def _lake_reader(spark: SparkSession, fmt: str):
    return spark.read.format(fmt)


def scan_lake(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``Id``, ``Response`` and the partition keys of a keyed lake table.

    Partition keys are typed INT on read, also when every value is NULL.
    """
    df = _lake_reader(spark, fmt).load(path)
    return df.select(
        F.col(ID).cast("long"),
        F.col(LABEL).cast("int"),
        *[F.col(k).cast("int").alias(k) for k in LAKE_KEYS],
    )


def read_lake_partition(
    spark: SparkSession, path: str, line_key: int, station_last: int, fmt: str = "parquet"
) -> DataFrame:
    """Rows of one route partition of a keyed lake table.

    The equality filters on the partition columns prune every other partition
    folder; NULL keys never match.
    """
    df = _lake_reader(spark, fmt).load(path)
    picked = df.where((F.col("line_key") == F.lit(line_key)) & (F.col("station_last") == F.lit(station_last)))
    return picked.select(
        F.col(ID).cast("long"),
        F.col(LABEL).cast("int"),
        F.col("n_events").cast("int"),
        F.col("line_key").cast("int"),
        F.col("station_last").cast("int"),
    )
