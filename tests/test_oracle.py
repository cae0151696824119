"""Each job against its reference SQL in DuckDB, over the same raw tables at sf0.01."""

import pytest

from fieldbook.plans import loans, trips, vitals
from tests.oracle_cases import CASES
from tests.support import compare_with_sql, duck, scale_dir



@pytest.fixture(scope="module")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, sf001, con, job, sql):
    ok, msg = compare_with_sql(job(spark, sf001), sql, con)
    assert ok, msg


def test_quantiles_are_group_values_within_rank_error(spark, sf001, con):
    """Approximate quantiles: each is a value of its group within 1% of the target rank."""
    got = {r["partner"]: r for r in trips.partner_delay_quantiles(spark, sf001).collect()}
    values = {}
    for partner, delay in con.execute(
        f"SELECT partner, delay_hours FROM ({trips.TRIP_METRICS_SQL}) WHERE status = 'Completed'"
    ).fetchall():
        values.setdefault(partner, []).append(delay)
    assert set(got) == set(values)
    for partner, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[partner]["trip_count"] == n
        for q, col in ((0.5, "p50_delay_hours"), (0.9, "p90_delay_hours")):
            v = got[partner][col]
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks, f"{v} is not a value of {partner}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heart_rate_quantiles_within_rank_error(spark, sf001, con):
    got = {r["care_team"]: r for r in vitals.care_team_heart_rate_quantiles(spark, sf001).collect()}
    values = {}
    for team, hr in con.execute(
        f"SELECT p.care_team, c.heart_rate FROM ({vitals.CLASSIFIED_SQL}) c "
        "JOIN patients p ON c.patient_id = p.patient_id WHERE c.heart_rate IS NOT NULL"
    ).fetchall():
        values.setdefault(team, []).append(hr)
    assert set(got) == set(values)
    for team, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[team]["reading_count"] == n
        for q, col in ((0.5, "p50_heart_rate"), (0.95, "p95_heart_rate")):
            v = got[team][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_category_reach_within_five_percent(spark, sf001, con):
    got = {r["category"]: r for r in loans.category_member_reach(spark, sf001).collect()}
    exact = dict(
        (c, (b, m))
        for c, b, m in con.execute(
            f"SELECT category, COUNT(*), COUNT(DISTINCT member_id) FROM ({loans.VALID_LOANS_SQL}) GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for c, (borrows, members) in exact.items():
        assert got[c]["borrows"] == borrows
        assert abs(got[c]["approx_members"] - members) <= 0.05 * members
