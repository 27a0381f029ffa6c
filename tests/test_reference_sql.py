"""Every report with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from listing_analytics import jobs
from listing_analytics.plans import reference_sql
from tests.conftest import assert_same_rows, location


def check(spark, con, folder, name):
    report = getattr(jobs, name)(spark, folder)
    result = con.execute(reference_sql.statement(name))
    columns = [d[0] for d in result.description]
    expected = result.fetchall()
    assert report.columns == columns
    assert_same_rows([tuple(r) for r in report.collect()], expected)


@pytest.mark.parametrize("name", reference_sql.names())
def test_report_matches_reference_sql(spark, duck, name):
    check(spark, duck, location("sf0.01"), name)


@pytest.mark.parametrize("name", reference_sql.names())
def test_report_matches_reference_sql_on_odd_tables(spark, duck_odd, name):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    check(spark, duck_odd, location("odd"), name)


def test_row_accounting_ends_at_the_activity_total(spark):
    stages = jobs.activity_report_row_accounting(spark, location("sf0.01")).collect()
    segments = jobs.activity_segments(spark, location("sf0.01")).collect()
    assert [s.stage_num for s in stages] == list(range(1, 8))
    assert stages[-1].listing_count == sum(r.listing_count for r in segments)
    assert all(s.dropped >= 0 for s in stages)
