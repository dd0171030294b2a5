"""Catalog and loader jobs: stage, load, create, replace, drop, list, describe, count, export.

These jobs put the landed feeds into the session catalog as external Parquet
tables and inspect them.  Every job writes under a new folder of the shared
work root (``thermoload.session``) unless it is meant to replace an earlier
result, and none of them reads table rows back to the driver: listings and
schemas are catalog metadata, and counts are distributed aggregations.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.operators import catalog
from thermoload.operators.daily import DAILY_VALUES_SQL, valid_days
from thermoload.operators.transforms import lowest_valid, run_select
from thermoload.pipeline import LoadReport, LoadSpec, load_table
from thermoload.session import fresh_dir, shared_root
from thermoload.sources.csv import LOSSLESS_READ_OPTIONS, read_csv, register_source, stage_csv
from thermoload.sources.feeds import FEED_TABLES, feed_table, readings

DATABASE = "wx"
FULL_COPY = "SELECT * FROM _src_"


# -- staging and loading CSV ------------------------------------------------

def stage_dataset(spark: SparkSession, df: DataFrame, name: str, **options: str) -> str:
    """Stage ``df`` as headered CSV files in a new folder and return its path."""
    return stage_csv(df, fresh_dir(spark, f"staged-{name}"), **options)


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged folder back with the dataset's own schema, without loss."""
    return read_csv(spark, path, schema=schema, **LOSSLESS_READ_OPTIONS)


def stage_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage readings as headered CSV files and return them as read back with readings' schema."""
    r = readings(spark, folder)
    return read_staged(spark, stage_dataset(spark, r, "readings"), r.schema)


def warehouse_spec(spark: SparkSession, src: str, table: str, select: str = FULL_COPY) -> LoadSpec:
    """A load of ``src`` into ``wx.<table>`` under a new storage root."""
    return LoadSpec(
        src=src,
        root=fresh_dir(spark, "store"),
        folder=f"/warehouse/{DATABASE}.db/",
        database=DATABASE,
        table=table,
        select=select,
    )


def load_csv_table(spark: SparkSession, spec: LoadSpec, **csv_options: str) -> DataFrame:
    """Run the loader and return the stored table, read back by name."""
    load_table(spark, spec, **csv_options)
    return catalog.read_table(spark, spec.database, spec.table)


def load_report(spark: SparkSession, spec: LoadSpec, runs: int = 2) -> DataFrame:
    """Run the same load ``runs`` times and report the stored table after the last run."""
    report: LoadReport | None = None
    for _ in range(runs):
        report = load_table(spark, spec)
    assert report is not None
    return report.summary(spark)


def replace_with_new_select(spark: SparkSession, spec: LoadSpec, select: str) -> DataFrame:
    """Load ``spec``, then reload the same table and location with another select; return the table."""
    load_table(spark, spec)
    second = LoadSpec(spec.src, spec.root, spec.folder, spec.database, spec.table, select)
    load_table(spark, second)
    return catalog.read_table(spark, spec.database, spec.table)


def reload_after_failure(spark: SparkSession, spec: LoadSpec, failing_select: str, **csv_options: str) -> DataFrame:
    """Load ``spec``, then reload it with a select that raises an error on some rows; return the table left.

    The error must reach this caller, and the first load's table must still be registered and whole.
    """
    load_table(spark, spec, **csv_options)
    second = LoadSpec(spec.src, spec.root, spec.folder, spec.database, spec.table, failing_select)
    try:
        load_table(spark, second, **csv_options)
    except PySparkException:
        return catalog.read_table(spark, spec.database, spec.table)
    raise RuntimeError(f"the reload of {spec.table} was expected to fail")


def notebook_session(spark: SparkSession, spec: LoadSpec, k: int = 20) -> DataFrame:
    """The interactive session: load, inspect the catalog, then the ``k`` lowest real readings.

    The inspection steps run (listing databases and tables, describing and
    counting the table); the result is the ranked top-k, ties broken by
    file_id then line_no.  The top-k is a per-task bounded sort merged on the
    driver, so only ``k`` rows per task ever move.
    """
    report = load_table(spark, spec)
    catalog.list_databases(spark).collect()
    report.listing.collect()
    report.schema.collect()
    report.count.collect()
    table = catalog.read_table(spark, spec.database, spec.table)
    value = "AvgTemperature" if "AvgTemperature" in table.columns else "avg_temperature"
    top = lowest_valid(table, value, k, tie_breakers=("file_id", "line_no"))
    order = [F.col(value).asc(), F.col("file_id").asc(), F.col("line_no").asc()]
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def infer_staged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Column names and inferred types of a staged CSV folder (every value inspected)."""
    from thermoload.sources.csv import infer_csv_schema

    return infer_csv_schema(spark, path)


# -- catalog tables straight from the landed Parquet ------------------------

def _fresh_table(spark: SparkSession, table: str) -> str:
    """Forget an earlier table of that name (its files stay) and return a new location for it."""
    catalog.ensure_database(spark, DATABASE)
    catalog.drop_table(spark, DATABASE, table)
    return catalog.table_location(fresh_dir(spark, "store"), f"warehouse/{DATABASE}.db", table)


def create_table_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create wx.feed_copy from readings, then try again from countries: the second call changes nothing."""
    location = _fresh_table(spark, "feed_copy")
    catalog.create_table(spark, readings(spark, folder), DATABASE, "feed_copy", location)
    again = catalog.create_table(spark, feed_table(spark, folder, "countries"), DATABASE, "feed_copy", location)
    if again:
        raise RuntimeError("a second create replaced an existing table")
    return catalog.read_table(spark, DATABASE, "feed_copy")


def drop_table_keep_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings as wx.feed_drop, drop it twice, and count the rows left in its files."""
    location = _fresh_table(spark, "feed_drop")
    catalog.replace_table(spark, readings(spark, folder), DATABASE, "feed_drop", location)
    catalog.drop_table(spark, DATABASE, "feed_drop")
    catalog.drop_table(spark, DATABASE, "feed_drop")
    registered = catalog.table_exists(spark, DATABASE, "feed_drop")
    left = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows_in_files"))
    return left.select(F.lit(registered).alias("registered"), "rows_in_files")


def list_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store the six feed tables in database wx and list them with their stored row counts.

    The listing comes from SHOW TABLES; it is restricted to the six tables
    this job stored, since other jobs keep their own tables in wx as well.
    """
    catalog.ensure_database(spark, DATABASE)
    root = fresh_dir(spark, "store")
    counts = None
    for name in FEED_TABLES:
        location = catalog.table_location(root, f"warehouse/{DATABASE}.db", name)
        catalog.replace_table(spark, feed_table(spark, folder, name), DATABASE, name, location)
        c = catalog.row_count(spark, DATABASE, name).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    listing = catalog.list_tables(spark, DATABASE).where(~F.col("isTemporary"))
    listing = listing.where(F.col("tableName").isin(list(FEED_TABLES)))
    out = listing.join(counts, listing["tableName"] == counts["table_name"])
    return out.select(
        F.lit(DATABASE).alias("database"),
        F.col("table_name"),
        F.col("isTemporary").alias("is_temporary"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def describe_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings as wx.feed_desc and list its stored columns with their types."""
    location = _fresh_table(spark, "feed_desc")
    catalog.replace_table(spark, readings(spark, folder), DATABASE, "feed_desc", location)
    return catalog.describe_table(spark, DATABASE, "feed_desc")


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings as wx.feed_count and count its rows (one row, 0 when empty)."""
    location = _fresh_table(spark, "feed_count")
    catalog.replace_table(spark, readings(spark, folder), DATABASE, "feed_count", location)
    return catalog.row_count(spark, DATABASE, "feed_count")


# A caller's select over the loaded feed: real readings summarised per region
# and country, with the coldest and warmest value and the share of sentinels.
SAMPLE_SELECT = """
SELECT region, country,
       count(*) AS n_rows,
       count_if(avg_temperature = -99) AS n_sentinel,
       min(CASE WHEN avg_temperature <> -99 THEN avg_temperature END) AS coldest,
       max(CASE WHEN avg_temperature <> -99 THEN avg_temperature END) AS warmest
FROM _src_
GROUP BY region, country
"""


def select_transform(spark: SparkSession, folder: str, select: str = SAMPLE_SELECT) -> DataFrame:
    """Bind readings to ``_src_`` and evaluate a caller's SELECT over it."""
    register_source(readings(spark, folder))
    return run_select(spark, select)


SELECT_TRANSFORM_SQL = """
SELECT region, country, count(*) AS n_rows, count(*) FILTER (WHERE avg_temperature = -99) AS n_sentinel,
       min(CASE WHEN avg_temperature <> -99 THEN avg_temperature END) AS coldest,
       max(CASE WHEN avg_temperature <> -99 THEN avg_temperature END) AS warmest
FROM readings GROUP BY region, country
"""


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def export_daily_values(spark: SparkSession, folder: str, out: str, files_per_partition: int = 8) -> DataFrame:
    """Write current valid daily values to ``out`` partitioned by country and year, replacing
    whatever an earlier export left there, and return the export as read back.

    Before the write, rows are clustered by (country, year, city bucket):
    each (country, year) folder gets at most ``files_per_partition`` files,
    and the hot country's years are spread over that many tasks instead of
    one task each.
    """
    v = valid_days(readings(spark, folder)).select("country", "city", "year", "reading_date", "avg_temperature")
    bucket = F.pmod(F.xxhash64("city"), F.lit(files_per_partition))
    v = v.repartition("country", "year", bucket)
    v.write.mode("overwrite").partitionBy("country", "year").parquet(out)
    back = spark.read.schema(EXPORT_SCHEMA).parquet(out)
    return back.select("country", "city", "year", "reading_date", "avg_temperature")


def export_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current daily values under the shared root's ``exports/daily_by_country_year``."""
    return export_daily_values(spark, folder, f"{shared_root(spark)}/exports/daily_by_country_year")


# -- the same results stated in DuckDB SQL, for checking the jobs ------------

STAGE_FEED_CSV_SQL = "SELECT * FROM readings"

CREATE_TABLE_IF_ABSENT_SQL = "SELECT * FROM readings"

DROP_TABLE_KEEP_FILES_SQL = "SELECT false AS registered, count(*) AS rows_in_files FROM readings"

LIST_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT 'wx' AS database, '{t}' AS table_name, false AS is_temporary, count(*) AS row_count FROM {t}"
    for t in FEED_TABLES
)

DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'file_id', 'bigint'), (2, 'line_no', 'int'), (3, 'region', 'string'),
  (4, 'country', 'string'), (5, 'state', 'string'), (6, 'city', 'string'), (7, 'month', 'int'),
  (8, 'day', 'int'), (9, 'year', 'int'), (10, 'avg_temperature', 'double'), (11, 'ingested_at', 'timestamp_ntz'))
  AS t(position, col_name, data_type)
"""

TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM readings"

# A CSV round trip through the loader reads an empty string back as null.
LOAD_CSV_TABLE_SQL = """
SELECT file_id, line_no, nullif(region, '') AS region, nullif(country, '') AS country, nullif(state, '') AS state,
       nullif(city, '') AS city, month, day, year, avg_temperature, ingested_at
FROM readings
"""

REPLACE_TABLE_NEW_SCHEMA_SQL = """
SELECT nullif(country, '') AS country, nullif(city, '') AS city, year, avg_temperature
FROM readings WHERE avg_temperature IS NOT NULL AND avg_temperature <> -99
"""

EXPORT_BY_COUNTRY_YEAR_SQL = DAILY_VALUES_SQL + """
SELECT country, city, year, reading_date, avg_temperature FROM valid
"""


# -- single loader operations as jobs over the feed -------------------------

def source_view(spark: SparkSession, folder: str) -> DataFrame:
    """Bind countries, then readings, to ``_src_``: the view answers with the second binding."""
    register_source(feed_table(spark, folder, "countries"))
    register_source(readings(spark, folder))
    return run_select(spark, FULL_COPY)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings as wx.feed_scan and read three of its columns back by name.

    Only those columns are read from the Parquet files (column pruning).
    """
    location = _fresh_table(spark, "feed_scan")
    catalog.replace_table(spark, readings(spark, folder), DATABASE, "feed_scan", location)
    return catalog.read_table(spark, DATABASE, "feed_scan").select("file_id", "line_no", "avg_temperature")


def list_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Store readings in wx and list the session's databases, restricted to wx and default."""
    location = _fresh_table(spark, "feed_list")
    catalog.replace_table(spark, readings(spark, folder), DATABASE, "feed_list", location)
    return catalog.list_databases(spark).where(F.col("namespace").isin(DATABASE, "default"))


SOURCE_VIEW_SQL = "SELECT * FROM readings"
TABLE_SCAN_SQL = "SELECT file_id, line_no, avg_temperature FROM readings"
LIST_DATABASES_SQL = "SELECT * FROM (VALUES ('default'), ('wx')) AS t(namespace)"
