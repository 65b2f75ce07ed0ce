from __future__ import annotations

import pytest

from contrail.plans import breakdowns as B
from tests.oracle import assert_same_rows

CASES = [
    (B.route_delay_rates_from_tables, B.ROUTE_DELAY_RATES_SQL),
    (B.delay_cause_totals_from_tables, B.DELAY_CAUSE_TOTALS_SQL),
    (B.cancellation_code_mix_from_tables, B.CANCELLATION_CODE_MIX_SQL),
    (B.hourly_delay_profile_from_tables, B.HOURLY_DELAY_PROFILE_SQL),
    (B.average_arrival_delay_from_tables, B.AVERAGE_ARRIVAL_DELAY_SQL),
    (B.carrier_market_share_from_tables, B.CARRIER_MARKET_SHARE_SQL),
    (B.monthly_cancel_trend_from_tables, B.MONTHLY_CANCEL_TREND_SQL),
    (B.rolling_cancel_rate_from_tables, B.ROLLING_CANCEL_RATE_SQL),
    (B.carrier_rank_changes_from_tables, B.CARRIER_RANK_CHANGES_SQL),
    (B.airport_traffic_rank_from_tables, B.AIRPORT_TRAFFIC_RANK_SQL),
    (B.top_routes_per_year_from_tables, B.TOP_ROUTES_PER_YEAR_SQL),
    (B.state_cancel_rates_from_tables, B.STATE_CANCEL_RATES_SQL),
    (B.tail_day_rotation_from_tables, B.TAIL_DAY_ROTATION_SQL),
    (B.on_time_performance_from_tables, B.ON_TIME_PERFORMANCE_SQL),
    (B.taxi_out_by_airport_from_tables, B.TAXI_OUT_BY_AIRPORT_SQL),
    (B.diverted_flight_rates_from_tables, B.DIVERTED_FLIGHT_RATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_breakdown_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_rotation_breaks_follow_flown_legs_only(spark):
    schema = ("TailNum string, Year int, Month int, DayofMonth int, CRSDepTime int, FlightNum int, "
              "Origin string, Dest string, Cancelled int")
    rows = [
        ("N1", 2000, 1, 1, 800, 1, "AAA", "BBB", 0),
        ("N1", 2000, 1, 1, 900, 2, "BBB", "CCC", 1),  # cancelled: not part of the chain
        ("N1", 2000, 1, 1, 1000, 3, "BBB", "DDD", 0),
        ("N1", 2000, 1, 1, 1100, 4, "EEE", "AAA", 0),  # break
        ("N1", 2000, 1, 1, 1200, 5, None, "AAA", 0),  # NULL origin equals nothing: break
        ("UNKNOW", 2000, 1, 1, 1200, 5, "X", "Y", 0),
    ]
    out = B.tail_day_rotation(spark.createDataFrame(rows, schema)).collect()
    assert [(r.TailNum, r.legs, r.cancelled_legs, r.breaks) for r in out] == [("N1", 5, 1, 2)]


def test_trend_pairs_only_the_previous_calendar_year(spark):
    schema = "UniqueCarrier string, Year int, Month int, Cancelled int"
    rows = [(None, 2000, 1, 1), (None, 2001, 1, 0), ("AA", 1998, 1, 1), ("AA", 2000, 1, 0)]
    out = {(r.UniqueCarrier, r.year): r for r in B.monthly_cancel_trend(spark.createDataFrame(rows, schema)).collect()}
    assert out[(None, 2001)].prev_percent == 100.0 and out[(None, 2001)].yoy_change == -100.0
    assert out[("AA", 2000)].prev_percent is None
