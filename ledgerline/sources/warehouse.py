"""The published warehouse: seven named tables in a Spark catalog database.

Publishing registers external tables over stored Parquet outputs. It is a
replace-all: every one of the seven names is dropped first, so a table whose
input is missing is absent afterwards instead of stale. Dropping an external
table never deletes its files. Other names in the catalog are untouched.

A catalog may end with its session. ``publish_to_folder`` writes the tables to
a lasting folder instead, which any later session reads with ``open_folder``,
without the feeds or the run that made them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.gold import GOLD_TABLES, gold_from_sets, summary_sets

log = logging.getLogger(__name__)

SILVER_TABLE = "unified_sales"
PUBLISHED_TABLES = (SILVER_TABLE, *GOLD_TABLES)
DEFAULT_DATABASE = "sales_warehouse"

PUBLISH_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class WarehouseNotPublished(RuntimeError):
    """Raised when a report asks for a warehouse or table that has not been published."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish(spark: SparkSession, stored: dict[str, str | None], database: str = DEFAULT_DATABASE,
            location: str | None = None) -> DataFrame:
    """Publish the seven tables from their stored Parquet paths (``None`` = input missing).

    Returns one row per name: (table_name, 'loaded', rows readable now) or
    (table_name, 'skipped', null).
    """
    db = _quote(database)
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name in PUBLISHED_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{_quote(name)}")
    rows = []
    for name in PUBLISHED_TABLES:
        path = stored.get(name)
        if not path:
            log.warning("input for %s is missing; table skipped and left unpublished", name)
            rows.append((name, "skipped", None))
            continue
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        rows.append((name, "loaded", spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(rows, PUBLISH_RESULT_SCHEMA)


def scan_published(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Read a published table, raising ``WarehouseNotPublished`` when it is not there."""
    if not spark.catalog.databaseExists(database):
        raise WarehouseNotPublished(f"warehouse {database!r} has not been published; run the refresh first")
    if not spark.catalog.tableExists(f"{database}.{name}"):
        raise WarehouseNotPublished(f"table {name!r} is not published in warehouse {database!r}")
    return spark.table(f"{database}.{name}")


def is_published(spark: SparkSession, database: str = DEFAULT_DATABASE) -> bool:
    """Whether all seven tables can be read."""
    return spark.catalog.databaseExists(database) and all(
        spark.catalog.tableExists(f"{database}.{name}") for name in PUBLISHED_TABLES)


def require_warehouse(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Fail before any report runs when the warehouse is missing."""
    if not spark.catalog.databaseExists(database):
        raise WarehouseNotPublished(f"warehouse {database!r} has not been published; run the refresh first")


def publish_to_folder(silver: DataFrame, folder: str) -> None:
    """Publish silver and its six summaries to ``folder``, in place of what was published there before.

    Tables are written beside earlier ones, and a list of the current set comes last. So readers see either
    the old set or the new one, also if this is interrupted, and nothing is overwritten.
    """
    spark, edition = silver.sparkSession, f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
    silver.write.parquet(f"{edition}/{SILVER_TABLE}")
    summary_sets(spark.read.parquet(f"{edition}/{SILVER_TABLE}")).write.parquet(f"{edition}/summary_sets")
    sets = spark.read.parquet(f"{edition}/summary_sets")
    for name in GOLD_TABLES:
        gold_from_sets(sets, name).write.parquet(f"{edition}/{name}")
    number = (_editions(spark, folder) or (0, ""))[0] + 1
    listed = spark.createDataFrame([(number, edition.rsplit("/", 1)[1])], "number int, edition string")
    listed.write.parquet(f"{folder.rstrip('/')}/editions/{number:06d}")


def _editions(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and name of the latest edition in ``folder``."""
    try:
        editions = spark.read.schema("number int, edition string").option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/editions")
    except AnalysisException:
        return None
    latest = editions.agg(F.max(F.struct("number", "edition"))).first()[0]
    return (latest.number, latest.edition) if latest else None


def open_folder(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """The published tables in ``folder`` by name, as they are now; later publishing doesn't change what this reads."""
    latest = _editions(spark, folder)
    if latest is None:
        raise WarehouseNotPublished(f"nothing has been published to {folder!r}; publish silver there first")

    def table(name: str) -> DataFrame:
        if name not in PUBLISHED_TABLES:
            raise WarehouseNotPublished(f"table {name!r} is not among the published tables: {', '.join(PUBLISHED_TABLES)}")
        return spark.read.parquet(f"{folder.rstrip('/')}/tables/{latest[1]}/{name}")

    return table
