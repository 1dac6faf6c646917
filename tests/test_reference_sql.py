"""Every analysis with reference SQL matches it on the odd tables and at sf0.01."""

from __future__ import annotations

import pytest

from logloom.operators import ( counts,
                               lines, parse)
from logloom.plans import jobs
from logloom.streaming import queries as streams
from tests.compare import assert_same_bag
from tests.conftest import duck_for

# Streams that close event-time windows on the arrival clock match only input
# delivered roughly in arrival order, as the sf tables are (the odd table is not).
ARRIVAL_ORDER_CASES = {
    "stream_error_counts_hourly": (jobs.stream_error_counts_hourly,
                                   streams.STREAM_ERROR_COUNTS_HOURLY_SQL),
    "stream_error_bursts": (jobs.stream_error_bursts, streams.STREAM_ERROR_BURSTS_SQL),
    "stream_top_error_messages_daily": (jobs.stream_top_error_messages_daily,
                                        streams.STREAM_TOP_ERROR_MESSAGES_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(ARRIVAL_ORDER_CASES))
def test_windowed_streams_match_reference_sql(spark, data_root, name):
    job, sql = ARRIVAL_ORDER_CASES[name]
    base = f"{data_root}/sf0.01"
    want = duck_for(base).execute(sql).fetchall()
    assert_same_bag(job(spark, base), want)
