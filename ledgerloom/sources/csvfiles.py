"""CSV file readers and the checks a source must pass before ingest.

Readers never infer types unless asked: a declared schema binds fields by position, so
reordered or renamed headers cannot shift values, and unparsable values become NULL instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.functions.csvfields import CSV_DIALECT, parse_decimal_field, parse_int_field
from ledgerloom.functions.text import NULL_TOKENS
from ledgerloom.session import work_dir

# Options that make a CSV export read back exactly: quotes doubled, no whitespace trimming,
# NULL written as \N so it stays apart from the empty string, microsecond timestamps.
CSV_EXACT: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def read_csv_text(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Headered CSV in the landing dialect, every column as text, bound by position."""
    return (
        spark.read.schema(text_schema(names))
        .options(**CSV_DIALECT)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_header_named(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV in the landing dialect with column names taken from the header and every
    column as text; missing and empty fields are NULL, extra fields are dropped."""
    return (
        spark.read.options(**CSV_DIALECT)
        .option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def type_order_fields(df: DataFrame) -> DataFrame:
    """Turn text order fields into the typed order layout; bad values become NULL."""
    fields = ["OrderId", "ItemName", "PricePerUnit", "Qty", "Date", "CustId"]
    empty_is_null = {c: F.when(F.col(c) != "", F.col(c)) for c in fields}
    df = df.withColumns(empty_is_null)
    return df.withColumns(
        {
            "PricePerUnit": parse_decimal_field(F.col("PricePerUnit")),
            "Qty": parse_int_field(F.col("Qty")),
        }
    )


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order CSV files with the fixed typed schema: OrderId, ItemName, PricePerUnit
    decimal(10,2), Qty int, Date, CustId. Header names are ignored, extra fields dropped."""
    raw = read_csv_text(spark, path, ["OrderId", "ItemName", "PricePerUnit", "Qty", "Date", "CustId"])
    return type_order_fields(raw)


def _file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and the column ``names`` on its first line that is not blank, without byte-order mark."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    # Ids rise with the lines of a file part, and only the first part holds the header.
    heads = (
        lines.where("_metadata.file_block_start = 0 and trim(value) != ''")
        .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), "value")
        .groupBy("file")
        .agg(F.min(F.struct("line", "value"))["value"].alias("header"))
    )
    names = F.split(F.regexp_replace("header", "^\ufeff", ""), ",")
    return heads.select("file", F.transform(names, lambda n: F.trim(F.replace(n, F.lit('"'), F.lit("")))).alias("names"))


#: Types that a column of text can turn out to have, the narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV under ``path`` with types found from all values, for sources without a declared
    schema.

    A value stands under the column that its own file's header names, whatever the order of the
    file's columns. Names that differ in case only are one column, spelled as in most files; a
    column that a file lacks is NULL there. A column has the first of :data:`INFERRED_TYPES` that
    all its values fit, else text; empty fields and null tokens are NULL. Types come from one
    aggregate over all files, so the driver sees columns, never files.
    """
    headers_path = work_dir(spark, "csv-headers")
    _file_headers(spark, path).write.parquet(headers_path)  # stored, so that a small one is broadcast
    headers = spark.read.parquet(headers_path)
    spellings = headers.select("file", F.explode("names").alias("name")).where("name != ''").groupBy("name").agg(F.count_distinct("file").alias("files"))
    shown: dict[str, str] = {}
    for row in spellings.orderBy(F.desc("files"), "name").collect():
        shown.setdefault(row["name"].lower(), row["name"])
    if not shown:
        raise ValueError(f"{path} holds no CSV file with a header")
    width = headers.agg(F.max(F.size("names"))).first()[0]
    places = [f"_{i}" for i in range(width)]
    reader = spark.read.schema(text_schema(places)).options(**CSV_DIALECT, header="true", recursiveFileLookup="true")
    rows = reader.csv(path).select(F.array(*places).alias("fields"), F.col("_metadata.file_path").alias("file"))
    lower = headers.select("file", F.transform("names", F.lower).alias("names"))

    def value(name: str) -> Column:
        text = F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1)
        return F.when((text != "") & ~text.isin(*NULL_TOKENS), text).alias(shown[name])

    texts = rows.join(lower, "file").select(*[value(name) for name in sorted(shown)])
    fits = [
        F.every(F.col(f"`{c}`").isNull() | F.col(f"`{c}`").try_cast(kind).isNotNull()).alias(f"{i} {kind}")
        for i, c in enumerate(texts.columns)
        for kind in INFERRED_TYPES
    ]
    filled = [F.count(F.col(f"`{c}`")).alias(f"{i} filled") for i, c in enumerate(texts.columns)]
    found = texts.agg(*fits, *filled).first()
    kinds = {
        c: next((kind for kind in INFERRED_TYPES if found[f"{i} filled"] and found[f"{i} {kind}"]), "string")
        for i, c in enumerate(texts.columns)
    }
    return texts.select(*[F.col(f"`{c}`").try_cast(kind).alias(c) for c, kind in kinds.items()])


def require_columns(df: DataFrame, columns: Sequence[str], source: str = "source") -> DataFrame:
    """Fail unless ``df`` has all ``columns``; the message names what was expected."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(
            f"{source} lacks columns {missing}; expected {list(columns)}, found {df.columns}"
        )
    return df


def require_rows(df: DataFrame, source: str = "source") -> DataFrame:
    """Fail when ``df`` holds no row (stops at the first row found)."""
    if df.isEmpty():
        raise ValueError(f"{source} holds no rows")
    return df
