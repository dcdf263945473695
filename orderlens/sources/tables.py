"""Declared schemas of the nine raw tables, strict reading and catalog writes.

Raw tables are read from Parquet files named ``<table>.parquet`` under one
folder. Reading checks the file's own schema against the declared one and
fails on a missing, undeclared or retyped column, instead of letting a renamed or
retyped column silently turn into NULLs. Nothing is filtered, cast or
deduplicated on read: identical rows are separate units in these tables.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.sources.shared import task_count

# Declared column names and types of each raw table.
RAW_SCHEMAS: dict[str, str] = {
    "purchases": "customer_id string, order_date date, product_id bigint",
    "menu": "product_id bigint, product_name string, price int",
    "members": "customer_id string, join_date date",
    "runners": "runner_id bigint, registration_date date",
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id bigint, "
        "exclusions string, extras string, order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, "
        "distance string, duration string, cancellation string"
    ),
    "pizza_names": "pizza_id bigint, pizza_name string",
    "pizza_recipes": "pizza_id bigint, toppings string",
    "pizza_toppings": "topping_id bigint, topping_name string",
}

# Feed of new and corrected delivery records; a higher change_id is a later change.
CHANGE_SCHEMAS: dict[str, str] = {"delivery_changes": "change_id bigint, " + RAW_SCHEMAS["runner_orders"]}

LOYALTY_TABLES = ("purchases", "menu", "members")
DELIVERY_TABLES = (
    "runners",
    "customer_orders",
    "runner_orders",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
)


class SchemaMismatchError(ValueError):
    """A raw file lacks a declared column or stores it with another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL((RAW_SCHEMAS | CHANGE_SCHEMAS)[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_problems(found_schema: StructType, expected: StructType) -> list[str]:
    """How a file's schema differs from the declared one; column order doesn't matter."""
    found = {f.name: f.dataType for f in found_schema.fields}
    problems = [f"undeclared column {name}" for name in found if name not in expected.names]
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems


def check_every_file(spark: SparkSession, base_dir: str, name: str, files: list[str] | None = None) -> None:
    """Fail if any single file of a raw table differs from the declared schema.

    Spark fills a column that one file lacks with NULLs, so the schema of the whole
    table can't show it. One job merges the footers of all files, which finds undeclared
    and retyped columns. Another notes the columns that hold nothing in a file. Only
    files that either job points at are then looked at one by one, to name the fault.
    ``files`` limits the check to some of the table's files, such as newly arrived ones.
    """
    expected = declared_schema(name)
    paths = files or [table_path(base_dir, name)]
    files = files or spark.read.parquet(*paths).inputFiles()
    merged = _merged_schema(spark, paths)
    suspects = files if merged is None or schema_problems(merged, expected) else []
    if not suspects and len(files) > 1:
        filled = [F.max(F.col(c).isNotNull()).alias(c) for c in expected.names]
        by_file = spark.read.schema(expected).parquet(*paths).groupBy(F.col("_metadata.file_path").alias("file")).agg(*filled)
        unclear = by_file.where(~reduce(and_, [F.col(c) for c in expected.names]))
        # Files without rows have no row here. They can't turn anything into NULLs.
        suspects = [row["file"] for row in unclear.select("file").toLocalIterator()]

    def problems(file: str) -> list[str]:
        return [f"{file}: {p}" for p in schema_problems(spark.read.parquet(file).schema, expected)]

    with ThreadPoolExecutor(max_workers=16) as pool:
        found = [p for own in pool.map(problems, suspects) for p in own]
    if found:
        raise SchemaMismatchError(f"{name}: " + "; ".join(found))


def _merged_schema(spark: SparkSession, paths: list[str]) -> StructType | None:
    """The columns of all files together, from footers that the executors read in one job.

    None if two files store a column with different types.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except Exception as failed:
        if "CANNOT_MERGE_SCHEMAS" not in str(failed):
            raise
        return None


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table and check it against its declared schema.

    The columns come in declared order, and Parquet column pruning still
    applies to every report built on top. The check covers the schema that
    Spark finds for the table; ``check_every_file`` covers each file.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    expected = declared_schema(name)
    problems = schema_problems(df.schema, expected)
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*expected.names)


def from_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a raw table from literal rows, typed by its declared schema.

    Values may be given as text (``'2021-01-07'``, ``'15'``) as in an SQL
    ``INSERT ... VALUES`` script: every value is taken as text first and cast
    to the declared type, so a value that does not fit raises instead of
    loading as NULL. Useful for small fixtures and hand-entered catalogs.
    """
    schema = declared_schema(name)
    as_text = ", ".join(f"{field.name} string" for field in schema.fields)
    text_rows = [tuple(None if v is None else str(v) for v in row) for row in rows]
    raw = spark.createDataFrame(text_rows, as_text)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    names = tuple(RAW_SCHEMAS) if names is None else names
    return {name: read_raw(spark, base_dir, name) for name in names}


def save_table(
    df: DataFrame,
    database: str,
    name: str,
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> str:
    """Write ``df`` as table ``database.name`` in the session catalog, replacing it.

    Each call writes a new version folder under the database location and then
    points the catalog entry at it, in one step when columns and buckets are
    unchanged. Nothing is deleted: a reader of the old
    version keeps working, a failed write leaves the previous version in
    place, a job may read a table and replace it in the same plan, and a
    catalog that forgot the table (a fresh session without a metastore) never
    blocks the write. Old versions can be cleared by a retention job.

    With ``bucket_by`` the table is bucketed (and sorted) on that column into
    ``buckets`` files (default: ``spark.sql.shuffle.partitions``, more for large tables),
    so later joins and groupings on it read already co-located rows instead
    of shuffling the table again. Returns the qualified table name.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    version = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    location = f"{root}/{name}/version={version}"
    qualified = f"`{database}`.`{name}`"
    if bucket_by is None:
        df.write.mode("errorifexists").parquet(location)
        if _keeps_entry(spark, f"{database}.{name}", df.schema, None):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.catalog.createTable(f"{database}.{name}", path=location, source="parquet")
        return qualified
    count = buckets or task_count(df)
    staging = f"`{database}`.`{name}__{version.replace('-', '_')}`"
    # Hash-partitioning into exactly ``count`` partitions on the bucket column
    # puts each bucket in one task, so the table gets one file per bucket
    # instead of one per bucket and task.
    (
        df.repartition(count, bucket_by)
        .write.mode("errorifexists").format("parquet").option("path", location)
        .bucketBy(count, bucket_by).sortBy(bucket_by).saveAsTable(staging)
    )
    if _keeps_entry(spark, f"{database}.{name}", df.schema, count):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{database}.{name}")
        spark.sql(f"DROP TABLE {staging}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {qualified}")
    return qualified


def _keeps_entry(spark: SparkSession, table: str, schema: StructType, buckets: int | None) -> bool:
    """True if the catalog entry fits the new data and only its location has to change."""
    if not spark.catalog.tableExists(table):
        return False
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    columns = [(f.name, f.dataType) for f in spark.table(table).schema.fields]
    return columns == [(f.name, f.dataType) for f in schema.fields] and details.get("Num Buckets") == (
        None if buckets is None else str(buckets)
    )
