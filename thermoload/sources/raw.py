"""Partner feed files in non-standard layouts, landed one row per physical line.

A file's layout is only recognisable from its header: the first line that is
not empty once a leading byte-order mark and trailing white space (carriage
returns included) are removed.  Three layouts are known:

* ``semicolon_celsius``: Region;Country;State;City;Month;Day;Year;AvgTemperatureC
  (semicolons, Celsius, decimal comma);
* ``iso_date``: City,Country,Date,AvgTemperature (ISO dates, Fahrenheit);
* ``standard``: Region,Country,State,City,Month,Day,Year,AvgTemperature with
  quoted text fields (names may hold commas and doubled quotes).

Data lines are the lines after the header that are not empty once trailing
white space is removed, do not start with '#' and are not a repeat of the
header.  A line's field count is the number of delimiters outside
double-quoted sections plus one; lines whose count differs from the header's
are ragged and set aside.

Everything here is column expressions: the header of each file comes from a
grouped aggregation on file_id (partial before the shuffle), and lines meet
their header through an equi-join on file_id, which adaptive execution
broadcasts when the header table is small and splits when one file is huge.
Fields of well-formed lines are split with Spark's own CSV parser
(``from_csv``), which understands quotes and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.functions.dates import real_date

# Header names of the known layouts, compared without case, in file order.
LAYOUTS = {
    "semicolon_celsius": ["region", "country", "state", "city", "month", "day", "year", "avgtemperaturec"],
    "iso_date": ["city", "country", "date", "avgtemperature"],
    "standard": ["region", "country", "state", "city", "month", "day", "year", "avgtemperature"],
}
UNITS = {"semicolon_celsius": "C", "iso_date": "F", "standard": "F"}

# Temperature texts that mean "no reading".
MISSING_TEXTS = ["", "n/a", "nan", "-99", "-99.0"]


def clean_header_text(line: Column) -> Column:
    """A line without a leading U+FEFF and without trailing white space."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"\s+$", "")


def strip_trailing(line: Column) -> Column:
    return F.regexp_replace(line, r"\s+$", "")


def field_count(line: Column, delimiter: Column) -> Column:
    """Delimiters outside double-quoted sections, plus one.

    Each quote opens or closes a section, so removing every closed section
    ``"..."`` and then an unclosed tail ``"...`` leaves exactly the text that
    lies outside quotes; a doubled quote inside a section closes and reopens
    it, which changes nothing.
    """
    outside = F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), '"[^"]*$', "")
    return (F.length(outside) - F.length(F.replace(outside, delimiter, F.lit("")))).cast("int") + 1


def _unquote(name: Column) -> Column:
    t = F.trim(name)
    return F.regexp_replace(t, '^"(.*)"$', "$1")


def file_headers(raw_lines: DataFrame) -> DataFrame:
    """One row per file: file_id, header_line_no, header (cleaned text), delimiter,
    header_columns, layout, unit and expected_fields."""
    cleaned = raw_lines.select("file_id", "line_no", clean_header_text(F.col("line")).alias("h"))
    first = cleaned.where(F.col("h") != "").groupBy("file_id").agg(
        F.min(F.struct("line_no", "h")).alias("first")
    )
    return headers_from_first_lines(
        first.select("file_id", F.col("first.line_no").alias("header_line_no"), F.col("first.h").alias("header"))
    )


def headers_from_first_lines(h: DataFrame) -> DataFrame:
    """Delimiter, names, layout, unit and field count of headers given as (file_id, header_line_no, header)."""
    delim = F.when(F.col("header").contains(";"), F.lit(";")).otherwise(F.lit(","))
    h = h.withColumn("delimiter", delim)
    cols = F.transform(F.split(F.col("header"), F.col("delimiter")), _unquote)
    h = h.withColumn("header_columns", cols)
    lowered = F.transform(F.col("header_columns"), lambda c: F.lower(c))
    layout = F.lit("unknown")
    for name, names in reversed(list(LAYOUTS.items())):
        layout = F.when(lowered == F.array(*[F.lit(n) for n in names]), F.lit(name)).otherwise(layout)
    h = h.withColumn("layout", layout)
    unit = F.lit(None).cast("string")
    for name, u in UNITS.items():
        unit = F.when(F.col("layout") == name, F.lit(u)).otherwise(unit)
    h = h.withColumn("unit", unit)
    return h.withColumn("expected_fields", field_count(F.col("header"), F.col("delimiter")))


def data_lines(raw_lines: DataFrame, headers: DataFrame, strip_bom: bool = False) -> DataFrame:
    """Data lines joined to their file's header, with found_fields added.

    A line is cleaned of trailing white space; with ``strip_bom`` a leading
    byte-order mark is removed too, as for the header.
    """
    j = raw_lines.join(headers, "file_id")
    body = clean_header_text(F.col("line")) if strip_bom else strip_trailing(F.col("line"))
    keep = (
        (F.col("line_no") > F.col("header_line_no"))
        & (body != "")
        & ~body.startswith("#")
        & (body != F.col("header"))
    )
    d = j.where(keep).withColumn("body", body)
    return d.withColumn("found_fields", field_count(F.col("body"), F.col("delimiter")))


def _temperature(text: Column, celsius: bool) -> Column:
    t = F.trim(text)
    as_number = F.replace(t, F.lit(","), F.lit(".")) if celsius else t
    v = as_number.try_cast("double")
    ok = v.isNotNull() & ~F.isnan(v) & (v != F.lit(-99.0)) & (F.abs(v) != F.lit(float("inf")))
    ok = ok & ~F.lower(t).isin(MISSING_TEXTS)
    f = v * 9 / 5 + 32 if celsius else v
    return F.when(ok, f)


def _field(i: int) -> Column:
    return F.trim(F.col("f").getField(f"c{i}"))


_WIDE = ", ".join(f"c{i} string" for i in range(8))


def _split(sep: str) -> Column:
    opts = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    return F.from_csv(F.col("body"), _WIDE, opts)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed Fahrenheit readings from the well-formed data lines of the known layouts.

    One pass: each line is split once, with the delimiter of its layout, into
    the same eight-field struct; the fields are then picked by layout.  Region,
    State, City, Month, Day, Year, temperature sit at positions 0-7 in the
    semicolon and standard layouts; City, Country, Date, temperature at 0-3 in
    the ISO layout.
    """
    known = F.col("layout").isin(list(LAYOUTS))
    sub = lines.where(known & (F.col("found_fields") == F.col("expected_fields")))
    semi = F.col("layout") == "semicolon_celsius"
    iso = F.col("layout") == "iso_date"
    parsed = sub.select(
        "file_id", "line_no", "layout", F.when(semi, _split(";")).otherwise(_split(",")).alias("f")
    )
    y, m, d = (_field(i).try_cast("int") for i in (6, 4, 5))
    date = F.when(iso, F.try_to_date(_field(2), "yyyy-MM-dd")).otherwise(real_date(y, m, d))
    state = F.when(~iso & (_field(2) != ""), _field(2))
    temp_text = F.when(iso, F.col("f.c3")).otherwise(F.col("f.c7"))
    temp = F.when(semi, _temperature(temp_text, True)).otherwise(_temperature(temp_text, False))
    return parsed.select(
        "file_id",
        "line_no",
        _field(1).alias("country"),
        state.cast("string").alias("state"),
        F.when(iso, _field(0)).otherwise(_field(3)).alias("city"),
        date.alias("reading_date"),
        temp.alias("avg_temperature_f"),
    )


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    return lines.where(F.col("found_fields") != F.col("expected_fields")).select(
        "file_id", "line_no", "expected_fields", "found_fields", "line"
    )
