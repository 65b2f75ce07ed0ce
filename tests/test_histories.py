from __future__ import annotations

import pytest

from contrail.plans import histories as M
from tests.oracle import assert_same_rows

CASES = [
    (M.dashboard_cube_from_tables, M.DASHBOARD_CUBE_SQL),
    (M.monthly_figure_revisions_from_tables, M.MONTHLY_FIGURE_REVISIONS_SQL),
    (M.route_service_periods_from_tables, M.ROUTE_SERVICE_PERIODS_SQL),
    (M.knock_on_delays_from_tables, M.KNOCK_ON_DELAYS_SQL),
    (M.rebooking_waits_from_tables, M.REBOOKING_WAITS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_histories_match_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
