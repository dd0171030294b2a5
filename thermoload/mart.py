"""Dependent loads: tables built from CSV sources and from each other, published together.

A mart is a set of loads into one database.  A select reads its own source as
``_src_`` and the tables of earlier loads by their plain names.  All loads run
in dependency order into a second database, ``<database>_next``.  Only when
every one has succeeded does the mart's own database switch to the new tables,
which changes catalog entries and moves no rows.  Readers therefore never see
a new table beside an old one that it was derived from because a later load
failed.

Every refresh writes to new folders below the loads' storage roots; the files
of replaced tables stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from thermoload.operators import catalog
from thermoload.operators.catalog import LoadError
from thermoload.pipeline import LoadSpec, load_table


def load_order(loads: Sequence[LoadSpec], needs: Mapping[str, Collection[str]]) -> list[LoadSpec]:
    """The loads with each one after those that it needs, otherwise in the order given."""
    by_table = {load.table: load for load in loads}
    if len(by_table) != len(loads):
        raise LoadError("two loads store the same table", "repeated_table")
    unknown = {t for table, others in needs.items() for t in (table, *others)} - by_table.keys()
    if unknown:
        raise LoadError(f"no load stores {sorted(unknown)}", "unknown_table")
    try:
        order = list(TopologicalSorter({table: needs.get(table, ()) for table in by_table}).static_order())
    except CycleError as error:
        raise LoadError(f"loads need each other: {error.args[1]}", "circular_loads") from error
    return [by_table[table] for table in order]


def refresh_mart(
    spark: SparkSession, loads: Sequence[LoadSpec], needs: Mapping[str, Collection[str]], **csv_options: str
) -> None:
    """Run all loads and replace the mart's tables together; after a failure all former tables stay.

    ``needs`` names, for a table, the tables its select reads.  A managed table of the same name is
    refused, as in a single load.  Two refreshes of one mart must not run at the same time.
    """
    databases = {load.database for load in loads}
    if len(databases) != 1:
        raise LoadError(f"a mart is one database, not {sorted(databases)}", "several_databases")
    (database,) = databases
    ordered = load_order(loads, needs)
    former = {load.table: _registered(spark, database, load.table) for load in ordered}

    building, run = f"{database}_next", uuid.uuid4().hex[:12]
    catalog.ensure_database(spark, building)
    for load in ordered:  # left by a refresh that failed
        catalog.drop_table(spark, building, load.table)
    outer = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(building)  # plain table names in the selects
    try:
        for load in ordered:
            load_table(spark, replace(load, database=building, folder=f"{load.folder}/{run}"), **csv_options)
    finally:
        spark.catalog.setCurrentDatabase(outer)
    built = {load.table: _registered(spark, building, load.table) for load in ordered}
    _publish(spark, database, built, former)
    for table in built:
        catalog.drop_table(spark, building, table)


Registration = tuple[str, T.StructType] | None


def _registered(spark: SparkSession, database: str, table: str) -> Registration:
    """Location and schema of an external table; None if there is no such table."""
    if not catalog.table_exists(spark, database, table):
        return None
    kind, location = catalog.table_metadata(spark, database, table)
    if kind.upper() != "EXTERNAL" or location is None:
        raise LoadError(f"{database}.{table} is not an external table; it is not replaced", "managed_table")
    return location, catalog.read_table(spark, database, table).schema


def _publish(spark: SparkSession, database: str, built: Mapping[str, Registration], former: Mapping[str, Registration]) -> None:
    """Point the database's tables at their new files, or back at the former ones if the catalog fails half-way."""
    catalog.ensure_database(spark, database)
    try:
        _register(spark, database, built)
    except Exception:
        _register(spark, database, former)
        raise


def _register(spark: SparkSession, database: str, tables: Mapping[str, Registration]) -> None:
    for table, registration in tables.items():
        catalog.drop_table(spark, database, table)
        if registration is not None:
            location, schema = registration
            spark.catalog.createTable(catalog.qualified(database, table), location, source="parquet", schema=schema)
