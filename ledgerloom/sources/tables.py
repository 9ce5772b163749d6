"""Stored tables and their schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Layouts of the delivered feeds (Spark DDL).
CUSTOMER_COLUMNS = ["CustId", "Name", "EmailId", "Region"]
ORDER_COLUMNS = ["OrderId", "ItemName", "PricePerUnit", "Qty", "Date", "CustId"]
ORDER_TEXT_COLUMNS = ["OrderId", "ItemName", "Date", "CustId"]
CUSTOMER_SCHEMA = StructType([StructField(c, StringType()) for c in CUSTOMER_COLUMNS])
ORDER_SCHEMA = StructType(
    [
        StructField("OrderId", StringType()),
        StructField("ItemName", StringType()),
        StructField("PricePerUnit", DecimalType(10, 2)),
        StructField("Qty", IntegerType()),
        StructField("Date", StringType()),
        StructField("CustId", StringType()),
    ]
)
PERSON_SCHEMA = StructType(
    [StructField("cid", LongType()), StructField("fname", StringType()), StructField("lname", StringType())]
)
PERSON_ORDER_SCHEMA = StructType(
    [StructField("oid", LongType()), StructField("cid", LongType()), StructField("oname", StringType())]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_format(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read any Spark source by format name. A missing path or unreadable file raises."""
    return spark.read.format(fmt).options(**options).load(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet. Other errors raise."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form, keeping order, values and types."""
    return df.toDF(*[c.lower() for c in df.columns])
