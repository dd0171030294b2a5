"""thermoload: turn city-temperature feed files into queryable catalog tables with Spark.

The core is a schema-agnostic loader: read a headered CSV dataset, infer its
types, bind it to the view ``_src_``, evaluate a caller's SELECT over it and
store the result as an external Parquet table that a rerun replaces.  Around
it sit the jobs a data team runs over the landed feeds: cleaning and
deduplication, climate statistics, series checks, feed reconciliation and
streaming maintenance of current daily values.

Every job is a Spark DataFrame plan over a session the caller owns.
"""

__all__ = []
