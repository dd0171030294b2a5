"""Physical plan shapes the jobs rely on at scale: map-side combining, shuffle reuse, pushdown, broadcasts."""

from __future__ import annotations

import re

from thermoload.operators.daily import daily_values
from thermoload.plans import climate, quality, series
from thermoload.sources.feeds import readings


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan)


def test_current_values_combine_copies_before_the_shuffle(spark, odd):
    plan = daily_values(readings(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert len(exchanges(plan)) == 1


def test_per_city_window_and_aggregate_share_one_shuffle(spark, odd):
    for job in (climate.hot_day_counts_above_p95, series.coverage_report, series.stuck_sensor_runs):
        plan = executed(job(spark, odd))
        assert len(exchanges(plan)) == 2, job.__name__


def test_sentinel_filter_is_pushed_to_the_scan(spark, odd):
    plan = executed(climate.region_country_rollup(spark, odd))
    assert "PushedFilters: [IsNotNull(avg_temperature), Not(EqualTo(avg_temperature,-99.0))]" in plan
    assert "ReadSchema: struct<region:string,country:string,avg_temperature:double>" in plan


def test_spelling_matches_are_broadcast_to_the_readings(spark, odd):
    plan = executed(quality.enrich_readings_with_cities(spark, odd))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan.split("BroadcastHashJoin")[0]


def test_top_k_report_never_sorts_globally(spark, odd):
    plan = executed(climate.top_hottest_cities(spark, odd))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
