"""Comparisons of feed providers against SQL over the parsed partner lines."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from thermoload.plans import feeds, providers

CASES = [
    (providers.partner_files_on_arrival, providers.PARTNER_FILES_ON_ARRIVAL_SQL),
    (providers.provider_bias, providers.PROVIDER_BIAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "small"])
def test_matches_sql(spark, request, tmp_path, tables, job, sql):
    folder = request.getfixturevalue(tables)
    partner = f"{tmp_path}/partner"
    feeds.parse_raw_feed_lines(spark, folder).write.parquet(partner)
    assert assert_same(job(spark, folder), folder, sql, partner=f"{partner}/*.parquet") > 0
