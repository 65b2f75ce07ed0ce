from __future__ import annotations

import collections

import pytest

from contrail.plans import policies as P
from contrail.sources import tables
from tests.oracle import assert_same_rows, rows_of_spark


def _inputs(spark, d):
    return tables.flights(spark, d), tables.airports(spark, d), tables.access_rules(spark, d)


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_view_for_an_unlisted_reader_shows_all_joined_rows(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(P.secured_flights_from_tables(spark, d), d, P.SECURED_FLIGHTS_SQL)


@pytest.mark.parametrize("principal", ["analyst02@example.org", "Analyst03@Example.org", "  analyst05@example.org",
                                       "auditor@example.org", "nobody@example.org"])
def test_explicit_principals_match_sql(spark, odd_dir, principal):
    out = P.secured_flights(spark, *_inputs(spark, odd_dir), principal=principal)
    assert_same_rows(out, odd_dir, P.secured_flights_sql("'" + principal + "'"))


def test_preview_is_a_sub_multiset(spark, sf_small):
    principal = "analyst02@example.org"
    full = collections.Counter(rows_of_spark(P.secured_flights(spark, *_inputs(spark, sf_small), principal=principal)))
    preview = rows_of_spark(P.secured_flights_preview(spark, *_inputs(spark, sf_small), principal=principal))
    assert len(preview) == min(10, sum(full.values()))
    assert not collections.Counter(preview) - full


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_visible_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(P.principal_visible_counts_from_tables(spark, d), d, P.PRINCIPAL_VISIBLE_COUNTS_SQL)


def test_deny_by_default_hides_everything_from_unlisted_principals(spark, odd_dir):
    inputs = _inputs(spark, odd_dir)
    assert P.secured_flights(spark, *inputs, principal="nobody@example.org", allow_unlisted=False).count() == 0
    listed = "analyst02@example.org"
    assert rows_of_spark(P.secured_flights(spark, *inputs, principal=listed, allow_unlisted=False)) == rows_of_spark(
        P.secured_flights(spark, *inputs, principal=listed)
    )
    counts = {r.principal: r.visible_rows for r in P.principal_visible_counts(*inputs, allow_unlisted=False).collect()}
    assert counts[None] == 0 and counts[listed] > 0
