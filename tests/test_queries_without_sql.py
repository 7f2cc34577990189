"""Jobs without reference SQL, checked against brute-force computations over the same tables:
approximate estimates within their stated error, statistics recomputed in plain Python, the null
profile against Arrow, and whole-run pipelines against the jobs they are made of."""

from __future__ import annotations

import math
import os
from statistics import NormalDist

import pyarrow.parquet as pq
import pytest

from compare import duckdb_over
from ledgerkite.plans import marketplace, outreach, outreach_sql, pipelines


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.is_dir():
        pytest.skip(f"{path} is missing")
    return str(path)


def test_approx_category_quartiles_within_rank_error(spark, folder):
    con = duckdb_over(folder)
    groups: dict = {}
    for cat, price in con.sql(
        "SELECT p.product_category_name, l.price FROM order_lines l LEFT JOIN products p USING (product_id)"
    ).fetchall():
        groups.setdefault(cat, []).append(price)
    got = {r.product_category_name: r for r in marketplace.approx_category_price_quartiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[cat]
        assert row.lines == n
        for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
            assert q in prices
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(prices) if v == q]
            # An occurring value can be no closer than the nearest rank, half a rank at worst.
            assert min(abs(i - target) for i in ranks) <= max(0.01 * n, 0.5) + 1e-9, (cat, p)
        assert row.iqr == pytest.approx(row.q3 - row.q1)
        assert row.low_fence == pytest.approx(row.q1 - 1.5 * row.iqr)


def test_approx_distinct_sellers_within_five_percent(spark, folder):
    con = duckdb_over(folder)
    exact = dict(
        con.sql(
            """SELECT CAST(date_trunc('month', CAST(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE)) AS DATE) AS m,
                      COUNT(DISTINCT l.seller_id) FROM order_lines l JOIN purchases o USING (order_id) GROUP BY 1"""
        ).fetchall()
    )
    total = con.sql("SELECT COUNT(DISTINCT seller_id) FROM order_lines").fetchall()[0][0]
    got = {r.month: r.sellers_estimate for r in marketplace.approx_distinct_order_sellers(spark, folder).collect()}
    assert set(got) == {m for m in exact} | {None}
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
    assert abs(got[None] - total) <= 0.05 * total


def test_column_null_profile_matches_arrow(spark, folder):
    got = {(r.table_name, r.column_name): r for r in marketplace.column_null_profile(spark, folder).collect()}
    tables = ("leads", "deals", "purchases", "order_lines", "products", "category_translation", "outreach_log")
    expected = {}
    for t in tables:
        table = pq.read_table(os.path.join(folder, f"{t}.parquet"))
        for name in table.column_names:
            nulls = table.column(name).null_count
            expected[(t, name)] = (nulls, table.num_rows - nulls)
    assert set(got) == set(expected)
    for key, (nulls, non_null) in expected.items():
        r = got[key]
        assert (r.null_count, r.non_null_count) == (nulls, non_null)
        assert r.null_rate == pytest.approx(nulls / (nulls + non_null))
        assert r.data_type in ("string", "bigint", "double")


def _midranks(values):
    order = sorted(values)
    first: dict = {}
    count: dict = {}
    for i, v in enumerate(order):
        first.setdefault(v, i)
        count[v] = count.get(v, 0) + 1
    return {v: first[v] + (count[v] + 1) / 2 for v in first}, count


def test_reach_compliance_rate_test_matches_python(spark, folder):
    con = duckdb_over(folder)
    pairs = con.sql(f"WITH {outreach_sql.ELIGIBLE_CTE} SELECT screening_type, compliance_rate, was_reached FROM pairs").fetchall()
    got = {r.screening_type: r for r in outreach.reach_compliance_rate_test(spark, folder).collect()}
    for t in ("BCS", "CBP", "COL", "EED"):
        g1 = [r for s, r, w in pairs if s == t and w]
        g0 = [r for s, r, w in pairs if s == t and not w]
        row = got[t]
        assert (row.n_reached, row.n_not_reached) == (len(g1), len(g0))
        if not g1 or not g0:
            assert row.p_value is None and row.hedges_g is None and row.small_sample
            continue
        ranks, ties = _midranks(g1 + g0)
        n1, n0 = len(g1), len(g0)
        n = n1 + n0
        u = sum(ranks[v] for v in g1) - n1 * (n1 + 1) / 2
        tie = sum(c**3 - c for c in ties.values())
        sigma = math.sqrt(n1 * n0 / 12 * ((n + 1) - tie / (n * (n - 1))))
        assert row.u == pytest.approx(u)
        if sigma == 0:
            assert row.p_value is None
            continue
        z = (abs(u - n1 * n0 / 2) - 0.5) / sigma
        assert row.z == pytest.approx(z)
        assert row.p_value == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), abs=1e-12)
        assert row.p_corrected == pytest.approx(min(4 * row.p_value, 1.0))
        m1, m0 = sum(g1) / n1, sum(g0) / n0
        if n1 > 1 and n0 > 1:
            v1 = sum((x - m1) ** 2 for x in g1) / (n1 - 1)
            v0 = sum((x - m0) ** 2 for x in g0) / (n0 - 1)
            s = math.sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n - 2))
            if s > 0:
                assert row.hedges_g == pytest.approx((m1 - m0) / s * (1 - 3 / (4 * n - 9)))
        assert row.small_sample == (n1 <= 8 or n0 <= 8)


def test_power_and_sample_gap_match_python(spark, folder):
    con = duckdb_over(folder)
    counts = dict(
        con.sql(f"WITH {outreach_sql.ELIGIBLE_CTE} SELECT screening_type, COUNT(*) FROM pairs WHERE screening_type IN ('BCS','CBP','COL','EED') GROUP BY 1").fetchall()
    )
    z = NormalDist().inv_cdf(1 - 0.0125 / 2)
    power = {r.screening_type: r for r in outreach.power_by_type(spark, folder).collect()}
    gap = {r.screening_type: r for r in outreach.sample_size_gap(spark, folder).collect()}
    assert set(power) == set(counts) == set(gap)
    for t, n in counts.items():
        expected = NormalDist().cdf(0.3 * math.sqrt(n) - z) + NormalDist().cdf(-0.3 * math.sqrt(n) - z)
        assert power[t].n_total == n and power[t].power == pytest.approx(expected, rel=1e-9)
        assert gap[t].required_n == 124 and gap[t].shortfall == max(124 - n, 0) and gap[t].powered == (n >= 124)


def test_pipelines_write_what_the_jobs_return(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    inventory = dict(tuple(r) for r in pipelines.outreach_analysis(spark, folder).collect())
    assert inventory["clean_outreach"] == outreach.clean_outreach(spark, folder).count()
    assert inventory["weekday_reach_test"] == outreach.weekday_reach_test(spark, folder).count()
    reports = dict(tuple(r) for r in pipelines.funnel_reporting(spark, folder).collect())
    assert reports["funnel_fact"] == marketplace.funnel_fact(spark, folder).count()
    assert reports["channel_conversion"] == marketplace.channel_conversion(spark, folder).count()
    assert reports["funnel_overview"] == 3
