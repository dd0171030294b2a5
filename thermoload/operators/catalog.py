"""Catalog tables: create, replace, drop, list, describe and count external Parquet tables.

A target table is external: its Parquet files live at a caller-chosen
location (``<root>/<folder>/<table>``) and dropping the table keeps them.

Replacing a table is guarded, because the obvious forms lose data:

* a table is only replaced after its new query has been analyzed, so a typo
  never unregisters a good table;
* files are only overwritten at a location the table already owns, or when
  the caller says ``overwrite_location=True`` -- a location holding someone
  else's files is refused;
* a query that reads files under the target location is refused, since the
  overwrite would delete its own input;
* where a table or files are replaced, the new rows are first written in full to
  the shared work folder, so a query that fails at run time leaves the old table;
* managed tables are refused (dropping them deletes their data).

A reload therefore writes its rows twice, and a first load once.  The second
write copies finished rows; should it fail, they stay in the work folder.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.session import fresh_dir

NAME_PATTERN = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class LoadError(ValueError):
    """A load was refused before it changed the catalog or any file.

    ``code`` names the rule that refused it, e.g. ``location_not_owned``.
    """

    def __init__(self, message: str, code: str = "refused"):
        super().__init__(message)
        self.code = code


def check_name(name: str, what: str = "name") -> str:
    """Return ``name`` if it is a plain SQL identifier, else raise LoadError."""
    if name is None or not name.strip():
        raise LoadError(f"empty {what}", "empty_name")
    if not NAME_PATTERN.match(name):
        raise LoadError(f"bad {what}: {name!r}", "bad_name")
    return name


def qualified(database: str, table: str) -> str:
    return f"{check_name(database, 'database')}.{check_name(table, 'table')}"


def table_location(root: str, folder: str, table: str) -> str:
    """``root/folder/table`` with single slashes; empty or '..' segments are refused."""
    check_name(table, "table")
    segments = [s for s in folder.split("/") if s]
    if any(s == ".." for s in segments):
        raise LoadError(f"folder climbs out of its root: {folder!r}", "parent_path")
    base = root.rstrip("/")
    middle = "/".join(segments)
    return f"{base}/{middle}/{table}" if middle else f"{base}/{table}"


# -- file system -----------------------------------------------------------

def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def qualify_path(spark: SparkSession, location: str) -> str:
    """The fully qualified URI of a location (scheme and authority added)."""
    fs, path = _fs_path(spark, location)
    return str(fs.makeQualified(path).toString()).rstrip("/")


def location_has_files(spark: SparkSession, location: str) -> bool:
    """Whether the location exists and holds anything."""
    fs, path = _fs_path(spark, location)
    if not fs.exists(path):
        return False
    if fs.getFileStatus(path).isFile():
        return True
    return len(fs.listStatus(path)) > 0


def input_files(df: DataFrame) -> list[str]:
    """``df.inputFiles()`` in one call to the JVM instead of one for each file."""
    mapper = df.sparkSession.sparkContext._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return json.loads(mapper.writeValueAsString(df._jdf.inputFiles()))


def files_under(files: Iterable[str], location: str) -> list[str]:
    """Those of the files (encoded URIs) that are the location, a qualified path, or lie inside it."""

    def plain(path: str) -> str:
        return re.sub("^file:/+", "file:/", path)

    target = plain(location)
    return [f for f in files if (plain(unquote(f)) + "/").startswith(target + "/")]


# -- catalog commands ------------------------------------------------------

def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if it is missing."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": check_name(database, "database")})


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(qualified(database, table))


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Unregister the table if present.  An external table's files stay where they are."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": qualified(database, table)})


def list_databases(spark: SparkSession) -> DataFrame:
    """The session catalog's databases, one ``namespace`` per row."""
    return spark.sql("SHOW DATABASES")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database (with the session's temporary views): namespace, tableName, isTemporary."""
    return spark.sql("SHOW TABLES IN IDENTIFIER(:db)", args={"db": check_name(database, "database")})


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """One row per stored column: position from 1, col_name, data_type."""
    name = qualified(database, table)
    schema = spark.table(name).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def describe_table_raw(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Spark's own DESCRIBE TABLE output: col_name, data_type, comment."""
    return spark.sql("DESCRIBE TABLE IDENTIFIER(:t)", args={"t": qualified(database, table)})


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(qualified(database, table))


def row_count(spark: SparkSession, database: str, table: str) -> DataFrame:
    """One row, ``row_count``: the table's number of rows, 0 when empty."""
    return read_table(spark, database, table).agg(F.count(F.lit(1)).alias("row_count"))


def table_metadata(spark: SparkSession, database: str, table: str) -> tuple[str, str | None]:
    """(table type, location) of a registered table, e.g. ('EXTERNAL', 'file:/...')."""
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": qualified(database, table)}
    ).collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    return info.get("Type", ""), info.get("Location")


# -- writing ---------------------------------------------------------------

def check_columns(df: DataFrame) -> None:
    """Refuse a result with no columns or with a repeated column name."""
    names = df.columns
    if not names:
        raise LoadError("the dataset has no columns", "no_columns")
    case_sensitive = str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"
    counted = Counter(names if case_sensitive else [n.lower() for n in names])
    dups = sorted(n for n, c in counted.items() if c > 1)
    if dups:
        raise LoadError(f"repeated output columns: {dups}", "repeated_columns")


def check_not_reading_location(spark: SparkSession, df: DataFrame, location: str, extra_inputs=()) -> None:
    """Refuse a query whose input files lie under the location it would overwrite."""
    for f in files_under([*input_files(df), *extra_inputs], qualify_path(spark, location)):
        raise LoadError(f"the query reads {f}, which lies under the target {location}", "source_in_target")


def create_table(spark: SparkSession, df: DataFrame, database: str, table: str, location: str) -> bool:
    """Store ``df`` as an external Parquet table unless a table of that name exists.

    Returns True if the table was created.  An existing table and its files
    are left untouched; a location that already holds files is refused.
    """
    name = qualified(database, table)
    if spark.catalog.tableExists(name):
        return False
    check_columns(df)
    if location_has_files(spark, location):
        raise LoadError(f"location {location} already holds files", "location_not_empty")
    check_not_reading_location(spark, df, location)
    df.write.format("parquet").mode("errorifexists").option("path", location).saveAsTable(name)
    return True


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    overwrite_location: bool = False,
    extra_inputs=(),
) -> None:
    """Store ``df`` as the external Parquet table, replacing its rows and schema.

    ``extra_inputs`` are further files the query reads (such as its CSV
    source), named as ``input_files`` does, that must not lie under the location.
    """
    name = qualified(database, table)
    check_columns(df)
    owned = False
    exists = spark.catalog.tableExists(name)
    if exists:
        kind, current = table_metadata(spark, database, table)
        if kind.upper() == "MANAGED":
            raise LoadError(f"{name} is a managed table; it is not replaced", "managed_table")
        owned = current is not None and qualify_path(spark, current) == qualify_path(spark, location)
    filled = location_has_files(spark, location)
    if filled and not owned and not overwrite_location:
        raise LoadError(f"location {location} holds files that {name} does not own", "location_not_owned")
    check_not_reading_location(spark, df, location, extra_inputs)
    replacing = exists or filled
    if replacing:
        staged = fresh_dir(spark, f"reload-{table}")
        df.write.parquet(staged)
        df = spark.read.schema(df.schema).parquet(staged)
    drop_table(spark, database, table)
    df.write.format("parquet").mode("overwrite").option("path", location).saveAsTable(name)
    if replacing:
        fs, path = _fs_path(spark, staged)
        fs.delete(path, True)
