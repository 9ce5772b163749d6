"""Writers: Parquet, partition overwrite, exact CSV, reject logs and catalog tables.

Every writer raises on failure; a job publishes only after its writes succeed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerloom.sources.csvfiles import CSV_EXACT
from ledgerloom.sources.tables import read_if_written


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None
) -> None:
    """Snappy Parquet with a save mode and optional partition columns.

    With partition columns the rows are first rebalanced on them: adaptive execution then
    writes a few well-sized files per partition value instead of one small file per task and
    value, and splits a value that holds too many rows over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# What keeps values exact in formats that hold text only. Text takes several times the room of
# Parquet, so it is compressed.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "csv": CSV_EXACT | {"compression": "gzip"},
    "json": {"timestampFormat": CSV_EXACT["timestampFormat"], "compression": "gzip"},
}


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read what :func:`write_format` wrote, with the table's own schema."""
    df = spark.read.format(fmt).schema(schema).options(**FORMAT_OPTIONS.get(fmt, {})).load(path)
    return unescape_texts(df) if fmt == "csv" else df


def write_format(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    **options: str,
) -> None:
    """Write any Spark format by name; failures raise. CSV and JSON are written so that
    :func:`read_back` returns every value unchanged."""
    if fmt == "csv":
        df = escape_texts(df)
    options = FORMAT_OPTIONS.get(fmt, {}) | options
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replace the partition ``column=value`` of a Parquet table by ``df``, also when ``df`` is
    empty; other partitions stay as they are. ``df`` holds rows of that partition only.

    The new files take the place of the old ones once all of them are written, so a failed run
    leaves the partition as it was.
    """
    spark, rest = df.sparkSession, df.drop(column)
    folder = f"{path.rstrip('/')}/{column}={value}"

    def files() -> list[str]:
        stored = read_if_written(spark, folder, rest.schema)
        return sorted(stored.inputFiles()) if stored is not None else []

    before = files()
    dated = rest.withColumn(column, F.lit(value)).write.mode("overwrite").option("compression", "snappy")
    dated.option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    if files() == before:  # no row was written, so nothing was replaced
        spark.createDataFrame([], rest.schema).write.mode("overwrite").parquet(folder)


# A CSV record ends at a line break and NULL is written as \\N, so backslashes and line breaks in
# texts are written as these pairs.
CSV_PAIRS = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]


def _texts_replaced(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    for old, new in pairs:
        df = df.withColumns({c: F.replace(F.col(f"`{c}`"), F.lit(old), F.lit(new)) for c in texts})
    return df


def escape_texts(df: DataFrame) -> DataFrame:
    """Texts as exact CSV holds them."""
    return _texts_replaced(df, CSV_PAIRS)


def unescape_texts(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_texts`."""
    return _texts_replaced(df, [(new, old) for old, new in reversed(CSV_PAIRS)])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV that keeps every text, empty strings and NULLs apart."""
    escape_texts(df).write.mode(mode).options(**CSV_EXACT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what :func:`write_csv` wrote, with the table's own schema."""
    return unescape_texts(spark.read.schema(schema).options(**CSV_EXACT).csv(path))


def append_rejects(
    rejects: DataFrame, root: str, entity: str, run_date: dt.date, run_id: str | None = None
) -> None:
    """Add rejected rows as headered CSV under ``<root>/<entity>/run_date=YYYY-MM-DD``.

    With ``run_id`` the rows go to ``run_date=.../run_id=...`` and only that run's folder is
    replaced, so a job re-run after a failure does not log its rejects twice while other runs
    of the same day are kept. Nothing is written when there is no reject: the write runs only
    after a cheap probe for a first row.
    """
    if rejects.isEmpty():
        return
    out = escape_texts(rejects).withColumn("run_date", F.lit(run_date))
    parts = ["run_date"]
    writer_mode = "append"
    if run_id is not None:
        out = out.withColumn("run_id", F.lit(run_id))
        parts.append("run_id")
        writer_mode = "overwrite"
    (
        out.write.mode(writer_mode)
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_EXACT)
        .partitionBy(*parts)
        .csv(f"{root.rstrip('/')}/{entity}")
    )


def read_rejects(spark: SparkSession, root: str, entity: str, schema: StructType) -> DataFrame:
    """Read an entity's reject log back: its columns and ``run_date`` as a date."""
    full = StructType(list(schema.fields) + [StructField("run_date", DateType())])
    logged = spark.read.options(**CSV_EXACT).option("recursiveFileLookup", "false")
    df = logged.schema(full).csv(f"{root.rstrip('/')}/{entity}")
    return unescape_texts(df.select(*full.fieldNames()))


def _split_name(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"table name {name!r} must be qualified as <database>.<table>")
    db, table = name.split(".", 1)
    return db, table


def show_table(spark: SparkSession, name: str, query: str, **about: str) -> None:
    """Let ``<database>.<table>`` show ``query`` from now on. One catalog step: readers find the
    earlier contents or the new ones. ``about`` is kept with the name as properties."""
    db, table = _split_name(name)
    properties = ", ".join(f"'ledgerloom.{key}' = '{value}'" for key, value in about.items())
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{table}` {f'TBLPROPERTIES ({properties})' if about else ''} AS {query}")


def shown_property(spark: SparkSession, name: str, key: str) -> str | None:
    """What :func:`show_table` kept with the name; None when there is no such name or property."""
    db, table = _split_name(name)
    if not spark.catalog.tableExists(f"{db}.{table}"):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES `{db}`.`{table}`").collect()
    return next((r["value"] for r in rows if r["key"] == f"ledgerloom.{key}"), None)


def _empty_mark(column: str) -> str:
    return f"_{column}_is_empty"


def _text_parts(schema: StructType | None, partition_by: Sequence[str] | None) -> list[str]:
    return [c for c in partition_by or () if isinstance(schema[c].dataType, StringType)]


def _exact_parts(table: str, schema: StructType, texts: Sequence[str]) -> str:
    """A query of ``table`` in which an empty partition text is not NULL.

    Both lie in the same partition folder. Only rows from there are looked at one by one, so a
    filter on a partition column still picks its folders.
    """
    present = " AND ".join(f"`{c}` IS NOT NULL" for c in texts)
    plain = ", ".join(f"`{c}`" for c in schema.names)
    exact = ", ".join(f"IF(`{_empty_mark(c)}`, '', `{c}`) AS `{c}`" if c in texts else f"`{c}`" for c in schema.names)
    return f"SELECT {plain} FROM {table} WHERE {present} UNION ALL SELECT {exact} FROM {table} WHERE NOT ({present})"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Show the files at ``path`` as ``<database>.<table>``, in place of what it showed before.

    The database must already exist. The name is a view over one of two external tables: the one
    that it does not show is set to the new files, then the view switches to it. So the name is
    never missing, and no data is deleted. ``partition_by`` needs a ``schema``. A plain table of
    that name is left alone and raises. Returns the table read back by name.
    """
    db, table = _split_name(name)
    if not spark.catalog.databaseExists(db):
        raise ValueError(f"database {db!r} does not exist")
    part = "files_b" if shown_property(spark, name, "part") == "files_a" else "files_a"
    files = f"{db}.{table}__{part}"
    qualified = f"`{db}`.`{table}__{part}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    texts = _text_parts(schema, partition_by)
    if partition_by:
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields] + [f"`{_empty_mark(c)}` boolean" for c in texts]
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(
            f"CREATE TABLE {qualified} ({', '.join(fields)}) USING {fmt} PARTITIONED BY ({parts}) "
            f"LOCATION '{path}'"
        )
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    elif schema is not None:
        spark.catalog.createTable(files, path=path, source=fmt, schema=schema)
    else:
        spark.catalog.createTable(files, path=path, source=fmt)
    spark.catalog.refreshTable(files)
    listed = ", ".join(f"`{c}`" for c in (schema or spark.table(files).schema).names)
    show_table(spark, name, _exact_parts(qualified, schema, texts) if texts else f"SELECT {listed} FROM {qualified}", part=part)
    return spark.table(f"{db}.{table}")


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it), register it under ``name`` and verify
    that the table read back by name has the written column names and types.

    Partition folders cannot tell an empty text from NULL, so the files say which it was and the
    table read by name has both as they were.
    """
    spark = df.sparkSession
    db, _ = _split_name(name)
    if not spark.catalog.databaseExists(db):
        raise ValueError(f"database {db!r} does not exist")
    marks = {_empty_mark(c): F.coalesce(F.col(f"`{c}`") == "", F.lit(False)) for c in _text_parts(df.schema, partition_by)}
    write_parquet(df.withColumns(marks) if marks else df, path, "overwrite", partition_by)
    back = register_table(spark, name, path, schema=df.schema, partition_by=partition_by)
    verify_schema(back, df.schema, name)
    return back


def verify_schema(df: DataFrame, expected: StructType, source: str = "table") -> None:
    got = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in expected.fields}
    if got != want:
        raise ValueError(f"{source} schema mismatch: expected {want}, found {got}")
