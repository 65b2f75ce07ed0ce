from __future__ import annotations

import pytest
from pyspark.sql import Row

from contrail.plans import reports as R
from tests.oracle import assert_same_rows, plan_text

CASES = [
    (R.worst_carrier_years_from_tables, R.WORST_CARRIER_YEARS_SQL),
    (R.monthly_origin_carrier_rank_from_tables, R.MONTHLY_ORIGIN_CARRIER_RANK_SQL),
    (R.weekday_carrier_report_from_tables, R.WEEKDAY_CARRIER_REPORT_SQL),
    (R.total_flights_from_tables, R.TOTAL_FLIGHTS_SQL),
    (R.flights_in_year_from_tables, R.FLIGHTS_IN_YEAR_SQL),
    (R.available_years_from_tables, R.AVAILABLE_YEARS_SQL),
    (R.worst_carriers_from_tables, R.WORST_CARRIERS_SQL),
    (R.worst_carriers_by_month_from_tables, R.WORST_CARRIERS_BY_MONTH_SQL),
    (R.worst_airports_from_tables, R.WORST_AIRPORTS_SQL),
    (R.worst_airports_every_year_from_tables, R.WORST_AIRPORTS_EVERY_YEAR_SQL),
    (R.carrier_year_ranking_from_tables, R.CARRIER_YEAR_RANKING_SQL),
    (R.heatmap_dataset_from_tables, R.HEATMAP_DATASET_SQL),
    (R.rank_chart_dataset_from_tables, R.RANK_CHART_DATASET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_report_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def _facts(spark, rows):
    schema = "Year int, Month int, UniqueCarrier string, Origin string, Cancelled int, IsArrDelayed string, DayOfWeek int"
    return spark.createDataFrame([Row(*r) for r in rows], schema)


def test_ties_at_the_cut_keep_every_tied_row(spark):
    # rates 50, 40, 40, 10 with k = 2 give three rows ranked 1, 2, 2
    rows = []
    for code, cancelled, total in [("AA", 5, 10), ("BB", 4, 10), ("CC", 2, 5), ("DD", 1, 10)]:
        rows += [(2000, 1, code, "X", 1, "NO", 1)] * cancelled + [(2000, 1, code, "X", 0, "NO", 1)] * (total - cancelled)
    out = R.worst_carrier_years(_facts(spark, rows), k=2).orderBy("canceled_rank", "UniqueCarrier").collect()
    assert [(r.UniqueCarrier, r.canceled_rank) for r in out] == [("AA", 1), ("BB", 2), ("CC", 2)]


def test_null_flags_are_ignored_and_all_null_ranks_last(spark):
    rows = [
        (2000, 1, "AA", "X", 1, "YES", 1),
        (2000, 1, "AA", "X", None, "yes", 1),
        (2000, 1, "BB", "X", None, None, 1),
        (2000, 1, "CC", "X", 0, "NO", 1),
    ]
    out = {r.UniqueCarrier: r for r in R.worst_carrier_years(_facts(spark, rows)).collect()}
    assert out["AA"].nb_cancelled == 1 and out["AA"].percent_cancelled == 50.0
    assert out["BB"].nb_cancelled is None and out["BB"].percent_cancelled is None
    assert out["BB"].canceled_rank == 3
    weekday = R.weekday_carrier_report(_facts(spark, rows), 2000).collect()
    assert {r.UniqueCarrier: r.nb_delayed for r in weekday}["AA"] == 1


def test_orphan_carrier_takes_no_rank_but_duplicate_dimension_rows_double(spark):
    rows = [(2000, 1, "ZZ", "X", 1, "NO", 1)] * 3 + [(2000, 1, "AA", "X", 1, "NO", 1), (2000, 1, "AA", "X", 0, "NO", 1)]
    airlines = spark.createDataFrame([("AA", "Alpha"), ("AA", "Alpha")], "UniqueCode string, Description string")
    out = R.worst_carriers(_facts(spark, rows), airlines, 2000).collect()
    assert [(r.UniqueCarrier, r.nb_cancelled, r.percent_cancelled, r.rank_airline) for r in out] == [
        ("AA", 2, 50.0, "1_AA")
    ]


def test_empty_year_counts_zero(spark):
    rows = [(2000, 1, "AA", "X", 1, "NO", 1)]
    assert R.flights_in_year(_facts(spark, rows), 1999).collect()[0].row_count == 0
    assert R.monthly_origin_carrier_rank(_facts(spark, rows), 1999).count() == 0


def test_year_filter_reaches_the_scan(spark, sf_small):
    plan = plan_text(R.flights_in_year_from_tables(spark, sf_small))
    assert "EqualTo(Year,1991)" in plan and "PushedFilters" in plan


def test_dimension_join_is_broadcast(spark, sf_small):
    plan = plan_text(R.worst_carriers_from_tables(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_dashboard_datasets_cover_five_widgets(spark, sf_small):
    widgets = {r.widget for r in R.dashboard_datasets_from_tables(spark, sf_small).collect()}
    assert {"total_flights", "flights_in_year", "worst_airports", "heatmap", "rank_chart"} <= widgets


def test_broadcast_needs_both_the_row_and_the_byte_bound(spark):
    from contrail.operators.joins import bounded_broadcast

    dim = spark.createDataFrame([("AA", "x" * 100), ("BB", None), ("CC", "y")], "code string, name string")

    def hinted(df):
        return "strategy=broadcast" in plan_text(df, "extended")

    assert hinted(bounded_broadcast(dim))
    assert not hinted(bounded_broadcast(dim, max_rows=2))
    # 3 rows x 16 overhead + 6 code bytes + 101 name bytes = 155 estimated bytes
    assert hinted(bounded_broadcast(dim, max_bytes=155))
    assert not hinted(bounded_broadcast(dim, max_bytes=154))
