"""Daily-series checks and derived series of each city.

Rolling means, day-to-day spikes, stuck-sensor runs, heat and frost spells,
coverage gaps, short-gap interpolation, frost dates, level shifts, seasonal
decomposition and a next-day forecast.  All are windows over one city's
current daily values (see ``operators.series``), so each window partition is
bounded by the calendar and the city partitioning is shared by the windows
and aggregations that follow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.operators.daily import DAILY_VALUES_SQL, daily_values, valid_days
from thermoload.operators.series import CITY, day_number, number_runs
from thermoload.sources.feeds import readings

CITY_COLS = list(CITY)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_days(readings(spark, folder))


def rolling_7day_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-calendar-day mean for each city and valid day; missing days are skipped."""
    v = _valid(spark, folder).withColumn("_day", day_number())
    w = Window.partitionBy(*CITY_COLS).orderBy("_day").rangeBetween(-6, 0)
    return v.select(
        *CITY_COLS,
        "reading_date",
        F.count(F.lit(1)).over(w).cast("int").alias("n_window"),
        F.avg("avg_temperature").over(w).alias("avg_7d"),
    )


ROLLING_7DAY_AVG_SQL = DAILY_VALUES_SQL + """
SELECT country, city, reading_date,
       CAST(count(*) OVER w AS INT) AS n_window, avg(avg_temperature) OVER w AS avg_7d
FROM valid
WINDOW w AS (PARTITION BY country, city ORDER BY reading_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def day_spike_detection(spark: SparkSession, folder: str, min_jump: float = 30.0) -> DataFrame:
    """Valid days that differ by at least ``min_jump`` degrees from a valid previous calendar day."""
    v = _valid(spark, folder)
    w = Window.partitionBy(*CITY_COLS).orderBy("reading_date")
    s = v.select(
        *CITY_COLS,
        "reading_date",
        "avg_temperature",
        F.lag("reading_date").over(w).alias("prev_date"),
        F.lag("avg_temperature").over(w).alias("prev_temperature"),
    )
    s = s.where(F.col("prev_date") == F.date_sub("reading_date", 1))
    s = s.withColumn("jump", F.col("avg_temperature") - F.col("prev_temperature"))
    return s.where(F.abs("jump") >= min_jump).select(
        *CITY_COLS, "reading_date", "avg_temperature", "prev_temperature", "jump"
    )


DAY_SPIKE_DETECTION_SQL = DAILY_VALUES_SQL + """
SELECT a.country, a.city, a.reading_date, a.avg_temperature, b.avg_temperature AS prev_temperature,
       a.avg_temperature - b.avg_temperature AS jump
FROM valid a JOIN valid b
  ON a.country = b.country AND a.city = b.city AND b.reading_date = a.reading_date - 1
WHERE abs(a.avg_temperature - b.avg_temperature) >= 30
"""


def stuck_sensor_runs(spark: SparkSession, folder: str, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` consecutive valid days with exactly the same value."""
    v = _valid(spark, folder).select(*CITY_COLS, "reading_date", "avg_temperature")
    r = number_runs(v, F.col("prev_avg_temperature") == F.col("avg_temperature"))
    g = r.groupBy(*CITY_COLS, "run_id").agg(
        F.min("reading_date").alias("start_date"),
        F.max("reading_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.first("avg_temperature").alias("value"),
    )
    return g.where(F.col("n_days") >= min_days).drop("run_id")


STUCK_SENSOR_RUNS_SQL = DAILY_VALUES_SQL + """
, s AS (SELECT *, CASE WHEN lag(reading_date) OVER w = reading_date - 1
                        AND lag(avg_temperature) OVER w = avg_temperature THEN 0 ELSE 1 END AS st
        FROM valid WINDOW w AS (PARTITION BY country, city ORDER BY reading_date)),
r AS (SELECT *, sum(st) OVER (PARTITION BY country, city ORDER BY reading_date) AS run_id FROM s)
SELECT country, city, min(reading_date) AS start_date, max(reading_date) AS end_date,
       CAST(count(*) AS INT) AS n_days, any_value(avg_temperature) AS value
FROM r GROUP BY country, city, run_id HAVING count(*) >= 5
"""


def threshold_spells(
    spark: SparkSession, folder: str, heat: float = 90.0, frost: float = 32.0, min_days: int = 3
) -> DataFrame:
    """Heat waves (valid values >= ``heat``) and frost spells (<= ``frost``) of at least ``min_days`` days."""
    v = _valid(spark, folder)
    t = F.col("avg_temperature")
    k = v.select(
        *CITY_COLS,
        "reading_date",
        "avg_temperature",
        F.when(t >= heat, "heat").when(t <= frost, "frost").alias("kind"),
    ).where(F.col("kind").isNotNull())
    r = number_runs(k, F.col("prev_kind") == F.col("kind"))
    g = r.groupBy(*CITY_COLS, "run_id").agg(
        F.first("kind").alias("kind"),
        F.min("reading_date").alias("start_date"),
        F.max("reading_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("avg_temperature").alias("_hi"),
        F.min("avg_temperature").alias("_lo"),
    )
    g = g.where(F.col("n_days") >= min_days)
    return g.select(
        *CITY_COLS,
        "kind",
        "start_date",
        "end_date",
        "n_days",
        F.when(F.col("kind") == "heat", F.col("_hi")).otherwise(F.col("_lo")).alias("peak"),
    )


THRESHOLD_SPELLS_SQL = DAILY_VALUES_SQL + """
, k AS (SELECT *, CASE WHEN avg_temperature >= 90 THEN 'heat' WHEN avg_temperature <= 32 THEN 'frost' END AS kind
        FROM valid),
s AS (SELECT *, CASE WHEN lag(reading_date) OVER w = reading_date - 1 AND lag(kind) OVER w = kind
                     THEN 0 ELSE 1 END AS st
      FROM k WHERE kind IS NOT NULL WINDOW w AS (PARTITION BY country, city ORDER BY reading_date)),
r AS (SELECT *, sum(st) OVER (PARTITION BY country, city ORDER BY reading_date) AS run_id FROM s)
SELECT country, city, any_value(kind) AS kind, min(reading_date) AS start_date, max(reading_date) AS end_date,
       CAST(count(*) AS INT) AS n_days,
       CASE WHEN any_value(kind) = 'heat' THEN max(avg_temperature) ELSE min(avg_temperature) END AS peak
FROM r GROUP BY country, city, run_id HAVING count(*) >= 3
"""


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days without a valid value between a city's first and last valid day."""
    v = _valid(spark, folder)
    w = Window.partitionBy(*CITY_COLS).orderBy("reading_date")
    s = v.select(*CITY_COLS, "reading_date", F.lag("reading_date").over(w).alias("prev_date"))
    s = s.where(F.datediff("reading_date", "prev_date") > 1)
    return s.select(
        *CITY_COLS,
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("reading_date", 1).alias("gap_end"),
        (F.datediff("reading_date", "prev_date") - 1).cast("int").alias("n_days"),
    )


COVERAGE_GAPS_SQL = DAILY_VALUES_SQL + """
, s AS (SELECT *, lag(reading_date) OVER (PARTITION BY country, city ORDER BY reading_date) AS prev_date FROM valid)
SELECT country, city, prev_date + 1 AS gap_start, reading_date - 1 AS gap_end,
       CAST(reading_date - prev_date - 1 AS INT) AS n_days
FROM s WHERE reading_date - prev_date > 1
"""


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of each city's record between its first and last valid day."""
    d = daily_values(readings(spark, folder)).select(*CITY_COLS, "reading_date", "valid")
    w = Window.partitionBy(*CITY_COLS)
    d = d.select(
        "*",
        F.min(F.when(F.col("valid"), F.col("reading_date"))).over(w).alias("first_date"),
        F.max(F.when(F.col("valid"), F.col("reading_date"))).over(w).alias("last_date"),
    ).where(F.col("first_date").isNotNull())
    in_span = F.col("reading_date").between(F.col("first_date"), F.col("last_date"))
    g = d.groupBy(*CITY_COLS, "first_date", "last_date").agg(
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid") & in_span, 1)).alias("n_invalid"),
    )
    g = g.withColumn("n_expected", (F.datediff("last_date", "first_date") + 1).cast("bigint"))
    return g.select(
        *CITY_COLS,
        "first_date",
        "last_date",
        "n_valid",
        "n_expected",
        "n_invalid",
        (F.col("n_valid") / F.col("n_expected")).alias("coverage"),
    )


COVERAGE_REPORT_SQL = DAILY_VALUES_SQL + """
, span AS (SELECT country, city, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS n_valid
           FROM valid GROUP BY ALL)
SELECT s.country, s.city, s.first_date, s.last_date, s.n_valid,
       CAST(s.last_date - s.first_date + 1 AS BIGINT) AS n_expected,
       (SELECT count(*) FROM daily d WHERE d.country = s.country AND d.city = s.city AND NOT d.valid
          AND d.reading_date BETWEEN s.first_date AND s.last_date) AS n_invalid,
       s.n_valid / (s.last_date - s.first_date + 1) AS coverage
FROM span s
"""


def impute_short_gaps(spark: SparkSession, folder: str, max_gap: int = 3) -> DataFrame:
    """Straight-line values for runs of 1 to ``max_gap`` days without a valid value between two valid days."""
    v = _valid(spark, folder)
    w = Window.partitionBy(*CITY_COLS).orderBy("reading_date")
    s = v.select(
        *CITY_COLS,
        F.col("reading_date").alias("d1"),
        F.col("avg_temperature").alias("v1"),
        F.lag("reading_date").over(w).alias("d0"),
        F.lag("avg_temperature").over(w).alias("v0"),
    )
    gap = F.datediff("d1", "d0") - 1
    s = s.where(gap.between(1, max_gap))
    e = s.select(
        *CITY_COLS, "d0", "d1", "v0", "v1",
        F.explode(F.sequence(F.date_add("d0", 1), F.date_sub("d1", 1))).alias("reading_date"),
    )
    frac = F.datediff("reading_date", "d0") / F.datediff("d1", "d0")
    return e.select(
        *CITY_COLS,
        "reading_date",
        (F.col("v0") + (F.col("v1") - F.col("v0")) * frac).alias("imputed"),
    )


IMPUTE_SHORT_GAPS_SQL = DAILY_VALUES_SQL + """
, s AS (SELECT country, city, reading_date AS d1, avg_temperature AS v1,
               lag(reading_date) OVER w AS d0, lag(avg_temperature) OVER w AS v0
        FROM valid WINDOW w AS (PARTITION BY country, city ORDER BY reading_date)),
g AS (SELECT * FROM s WHERE d1 - d0 - 1 BETWEEN 1 AND 3),
e AS (SELECT country, city, d0, d1, v0, v1, CAST(unnest(generate_series(d0 + 1, d1 - 1, INTERVAL 1 DAY)) AS DATE) AS reading_date FROM g)
SELECT country, city, reading_date, v0 + (v1 - v0) * (reading_date - d0) / (d1 - d0) AS imputed FROM e
"""


def frost_dates_growing_season(spark: SparkSession, folder: str, frost: float = 32.0) -> DataFrame:
    """Last spring frost (before July 1), first autumn frost (from July 1) and days strictly between."""
    v = _valid(spark, folder)
    is_frost = F.col("avg_temperature") <= frost
    july = F.make_date(F.col("year"), F.lit(7), F.lit(1))
    g = v.groupBy(*CITY_COLS, "year").agg(
        F.max(F.when(is_frost & (F.col("reading_date") < july), F.col("reading_date"))).alias("last_spring_frost"),
        F.min(F.when(is_frost & (F.col("reading_date") >= july), F.col("reading_date"))).alias("first_autumn_frost"),
    )
    return g.withColumn(
        "growing_days", (F.datediff("first_autumn_frost", "last_spring_frost") - 1).cast("int")
    )


FROST_DATES_GROWING_SEASON_SQL = DAILY_VALUES_SQL + """
, g AS (SELECT country, city, year,
               max(reading_date) FILTER (WHERE avg_temperature <= 32 AND month < 7) AS last_spring_frost,
               min(reading_date) FILTER (WHERE avg_temperature <= 32 AND month >= 7) AS first_autumn_frost
        FROM valid GROUP BY ALL)
SELECT *, CAST(first_autumn_frost - last_spring_frost - 1 AS INT) AS growing_days FROM g
"""


# -- jobs whose output is not fixed by a rule --------------------------------

def level_shifts(x: np.ndarray, min_length: int, min_shift: float, min_t: float) -> list[tuple]:
    """Every significant shift of level in ``x``: (index, mean before, mean after, t statistic, length before, after).

    The split with the largest two-sample t statistic is a shift when it is large enough; then the parts on
    both sides are split in turn.  Means and lengths are those of the part that was split.
    """
    found, parts = [], [(0, len(x))]
    while parts:
        start, stop = parts.pop()
        n = stop - start
        k = np.arange(min_length, n - min_length + 1)
        if not len(k):
            continue
        part = x[start:stop]
        s1, s2 = np.cumsum(part), np.cumsum(part * part)
        before, after = s1[k - 1] / k, (s1[-1] - s1[k - 1]) / (n - k)
        within = s2[-1] - k * before**2 - (n - k) * after**2
        t = np.abs(after - before) / np.sqrt(np.maximum(within / max(n - 2, 1), 1e-12) * (1 / k + 1 / (n - k)))
        t[np.abs(after - before) < min_shift] = -1.0
        best = int(np.argmax(t))
        if t[best] >= min_t:
            split = start + int(k[best])
            found.append((split, before[best], after[best], t[best], split - start, stop - split))
            parts += [(start, split), (split, stop)]
    return sorted(found)


def changepoint_detection(
    spark: SparkSession, folder: str, min_months: int = 12, min_shift: float = 3.0, min_t: float = 6.0
) -> DataFrame:
    """Every significant level shift of each city's deseasonalised monthly series.

    Daily values minus the city's calendar-month normal are averaged per month.
    Splits leave at least ``min_months`` on both sides, and count when the means
    differ by ``min_shift`` degrees with a t statistic of ``min_t``.  A task holds
    one city's months at a time (at most 144), so no group grows.
    """
    v = _valid(spark, folder)
    anom = v.withColumn(
        "a", F.col("avg_temperature") - F.avg("avg_temperature").over(Window.partitionBy(*CITY_COLS, "month"))
    )
    m = anom.groupBy(*CITY_COLS, F.make_date("year", "month", F.lit(1)).alias("month_start")).agg(F.avg("a").alias("x"))

    def shifts(city: tuple, months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month_start")
        starts = months["month_start"].to_list()
        rows = [
            (*city, starts[i], before, after, after - before, t, n_before, n_after)
            for i, before, after, t, n_before, n_after in level_shifts(months["x"].to_numpy(), min_months, min_shift, min_t)
        ]
        return pd.DataFrame(rows, columns=[*CITY_COLS, "change_date", "mean_before", "mean_after", "shift", "t_stat",
                                           "months_before", "months_after"])

    return m.groupBy(*CITY_COLS).applyInPandas(
        shifts,
        "country string, city string, change_date date, mean_before double, mean_after double, shift double, "
        "t_stat double, months_before int, months_after int",
    )


def seasonal_decomposition(spark: SparkSession, folder: str, half_window: int = 182) -> DataFrame:
    """Classical additive decomposition of each city's valid daily series.

    trend: centred moving average over ``half_window`` calendar days each side;
    seasonal: the mean detrended value of the calendar month, centred so the
    city's twelve monthly effects average zero; residual: what remains.
    """
    v = _valid(spark, folder).withColumn("_day", day_number())
    # Sums up to both ends of the window, which grow by a day at a time, instead of a new sum over the window for each day.
    # A value that isn't a number would stay in all later sums, so it is counted apart.
    upto = Window.partitionBy(*CITY_COLS).orderBy("_day")
    odd = F.isnan(F.col("avg_temperature") - F.col("avg_temperature"))
    parts = {"_sum": F.when(odd, 0.0).otherwise(F.col("avg_temperature")), "_odd": odd.cast("int"), "_n": F.lit(1)}
    inside = {}
    for name, part in parts.items():
        end, before = (F.sum(part).over(upto.rangeBetween(Window.unboundedPreceding, days)) for days in (half_window, -half_window - 1))
        inside[name] = end - F.coalesce(before, F.lit(0))
    d = v.withColumns(inside).withColumn("trend", F.when(F.col("_odd") > 0, float("nan")).otherwise(F.col("_sum") / F.col("_n")))
    d = d.withColumn("detrended", F.col("avg_temperature") - F.col("trend"))
    wm = Window.partitionBy(*CITY_COLS, "month")
    d = d.withColumn("s_m", F.avg("detrended").over(wm)).withColumn("n_m", F.count(F.lit(1)).over(wm))
    wc = Window.partitionBy(*CITY_COLS)
    centre = F.sum(F.col("s_m") / F.col("n_m")).over(wc) / F.sum(1 / F.col("n_m")).over(wc)
    d = d.withColumn("seasonal", F.col("s_m") - centre)
    return d.select(
        *CITY_COLS,
        "reading_date",
        "avg_temperature",
        "trend",
        "seasonal",
        (F.col("avg_temperature") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def next_day_pairs(v: DataFrame) -> DataFrame:
    """Consecutive valid days of each city as (anomaly today, anomaly tomorrow) pairs.

    Anomalies are taken from the city's calendar-month normals over ``v``.
    """
    normal = F.avg("avg_temperature").over(Window.partitionBy(*CITY_COLS, "month"))
    a = v.withColumn("normal", normal).withColumn("anom", F.col("avg_temperature") - F.col("normal"))
    w = Window.partitionBy(*CITY_COLS).orderBy("reading_date")
    return a.select(
        *CITY_COLS,
        "reading_date",
        "month",
        "avg_temperature",
        "normal",
        "anom",
        F.lag("reading_date").over(w).alias("prev_date"),
        F.lag("anom").over(w).alias("prev_anom"),
        F.lag("avg_temperature").over(w).alias("prev_value"),
    )


def fit_next_day_model(v: DataFrame) -> DataFrame:
    """Per city: normals by month and a first-order autoregression of daily anomalies.

    Columns: country, city, intercept, coef, n_pairs, and m1..m12 normals.
    """
    p = next_day_pairs(v)
    pairs = p.where(F.col("prev_date") == F.date_sub("reading_date", 1))
    ar = pairs.groupBy(*CITY_COLS).agg(
        F.regr_intercept("anom", "prev_anom").alias("intercept"),
        F.regr_slope("anom", "prev_anom").alias("coef"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    normals = v.groupBy(*CITY_COLS).pivot("month", list(range(1, 13))).agg(F.avg("avg_temperature"))
    normals = normals.select(*CITY_COLS, *[F.col(str(m)).alias(f"m{m}") for m in range(1, 13)])
    return ar.join(normals, CITY_COLS)


def _normal_of(month_col) -> F.Column:
    return F.element_at(F.array(*[F.col(f"m{m}") for m in range(1, 13)]), month_col)


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's forecast for the day after its last valid day.

    forecast = normal of that day's month + intercept + coef * (last anomaly),
    an AR(1) model of departures from the monthly normals fitted by least
    squares on every pair of consecutive valid days.  Cities too short to fit
    fall back to the monthly normal (coef and intercept 0).
    """
    v = _valid(spark, folder)
    model = fit_next_day_model(v)
    last = v.groupBy(*CITY_COLS).agg(F.max(F.struct("reading_date", "avg_temperature", "month")).alias("l"))
    j = last.join(model, CITY_COLS, "left")
    target = F.date_add("l.reading_date", 1)
    last_anom = F.col("l.avg_temperature") - _normal_of(F.col("l.month"))
    coef = F.coalesce(F.col("coef"), F.lit(0.0))
    icpt = F.coalesce(F.col("intercept"), F.lit(0.0))
    base = F.coalesce(_normal_of(F.month(target)), F.col("l.avg_temperature"))
    return j.select(
        *CITY_COLS,
        F.col("l.reading_date").alias("last_date"),
        F.col("l.avg_temperature").alias("last_temperature"),
        target.alias("forecast_date"),
        (base + icpt + coef * F.coalesce(last_anom, F.lit(0.0))).alias("forecast"),
        coef.alias("ar_coef"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).alias("n_pairs"),
    )


def forecast_backtest(spark: SparkSession, folder: str, holdout_from: str = "2021-01-01") -> DataFrame:
    """Held-out accuracy of the next-day model: fit before ``holdout_from``, score after it.

    One row per city with held-out pairs: n_test, mae_model, and mae_normal,
    the error of predicting the monthly normal alone (the climatology baseline).
    """
    v = _valid(spark, folder)
    cut = F.lit(holdout_from).cast("date")
    model = fit_next_day_model(v.where(F.col("reading_date") < cut))
    p = next_day_pairs(v).where((F.col("prev_date") == F.date_sub("reading_date", 1)) & (F.col("reading_date") >= cut))
    j = p.join(model, CITY_COLS)
    prev_normal = _normal_of(F.month("prev_date"))
    today_normal = _normal_of(F.col("month"))
    pred = today_normal + F.col("intercept") + F.col("coef") * (F.col("prev_value") - prev_normal)
    scored = j.where(today_normal.isNotNull() & prev_normal.isNotNull()).select(
        *CITY_COLS,
        F.abs(pred - F.col("avg_temperature")).alias("err_model"),
        F.abs(today_normal - F.col("avg_temperature")).alias("err_normal"),
    )
    return scored.groupBy(*CITY_COLS).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("err_model").alias("mae_model"),
        F.avg("err_normal").alias("mae_normal"),
    )
