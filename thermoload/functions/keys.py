"""Keys for names that feeds spell in several ways.

Feeds spell the same city in upper case, with stray spaces or in decomposed
Unicode.  A *key* is the value trimmed of spaces, put in Unicode NFC form and
lower-cased, so that all those spellings meet.

Spark SQL has no Unicode-normalization function.  Spark ships ICU4J for its
collations, and ICU's ``Normalizer.compose(text, false)`` is NFC, so the
composition runs on the JVM through the ``reflect`` SQL function.  It is only
called for values that are not plain ASCII (ASCII text is already NFC), which
keeps almost every row on the code-generated path.  Where ICU is missing, an
Arrow-batched pandas UDF does the same job.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ICU_CLASS = "com.ibm.icu.text.Normalizer"
_icu_checked: dict[int, bool] = {}


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: v if v is None or v.isascii() else unicodedata.normalize("NFC", v))


def _session() -> SparkSession | None:
    """The active session, or the context's default one (streaming and worker threads have no active one)."""
    spark = SparkSession.getActiveSession()
    if spark is None and SparkContext._active_spark_context is not None:
        spark = SparkSession.builder.getOrCreate()
    return spark


def _icu_available() -> bool:
    spark = _session()
    if spark is None:
        return False
    key = id(spark.sparkContext)
    if key not in _icu_checked:
        try:
            spark.range(1).select(
                F.expr(f"reflect('{_ICU_CLASS}', 'compose', 'é', false)")
            ).collect()
            _icu_checked[key] = True
        except Exception:
            _icu_checked[key] = False
    return _icu_checked[key]


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of a string column; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    if not _icu_available():
        return _nfc_udf(c)
    composed = F.call_function("reflect", F.lit(_ICU_CLASS), F.lit("compose"), c, F.lit(False))
    return F.when(F.length(c) == F.octet_length(c), c).otherwise(composed)


def name_key(col: Column | str) -> Column:
    """Trim spaces, compose to NFC, lower-case: the matching key of a feed name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(nfc(F.trim(c)))


def register_name_key(spark: SparkSession) -> None:
    """Make ``name_key(text)`` available to this session's SQL, for selects that match names."""
    if _icu_available():
        compose = f"reflect('{_ICU_CLASS}', 'compose', trim(name), false)"
    else:
        spark.udf.register("compose_name", _nfc_udf)
        compose = "compose_name(trim(name))"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION name_key(name STRING) RETURNS STRING "
        f"RETURN lower(CASE WHEN length(name) = octet_length(name) THEN trim(name) ELSE {compose} END)"
    )
