"""Adjusted effects against a plain fit row by row, intervals against a plain bootstrap, and the laws of
the trial assignment."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import duckdb_over
from ledgerkite.operators.logistic import fit_grouped_logistic
from ledgerkite.outreach import effects
from ledgerkite.outreach.cleaning import clean_outreach
from ledgerkite.plans import outreach, outreach_sql
from ledgerkite.sources.schemas import OUTREACH_LOG
from ledgerkite.sources.tables import read_table

TERMS = "intercept reached CBP COL EED 15-40 41-90 90+ Tuesday Wednesday Thursday Friday Saturday Sunday number_unique_types".split()


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_adjusted_effect_solves_the_model_over_single_rows(spark, data_dir, size):
    folder = str(data_dir / size)
    rows = duckdb_over(folder).sql(
        f"""WITH {outreach_sql.ELIGIBLE_CTE} SELECT screening_completed_ind, reached_ind, screening_type, day_bin, dayname(latest_call_date), number_unique_types
        FROM timed JOIN day_bins ON days_between BETWEEN lo AND hi JOIN patients p ON p.patient_id IS NOT DISTINCT FROM timed.patient_id WHERE screening_type IN ('BCS', 'CBP', 'COL', 'EED')"""
    ).fetchall()
    x = np.array([[1, r[1], *[t in r[2:5] for t in TERMS[2:-1]], r[5]] for r in rows], float)
    y = np.array([r[0] for r in rows], float)
    got = {r.term: r for r in outreach.adjusted_outreach_effect(spark, folder).collect()}
    assert set(got) == set(TERMS) and len(rows) > 50
    b = np.array([got[t].coefficient for t in TERMS])
    chance = 1 / (1 + np.exp(-x @ b))
    # At the maximum the slope is zero, and the errors come from the curvature there.
    assert np.abs(x.T @ (y - chance) - 0.01 * b).max() < 1e-7
    errors = np.sqrt(np.diag(np.linalg.inv((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(15))))
    assert [got[t].std_error for t in TERMS] == pytest.approx(errors.tolist())
    for r in got.values():
        assert r.odds_ratio == pytest.approx(math.exp(r.coefficient))
        assert r.p_value == pytest.approx(math.erfc(abs(r.coefficient / r.std_error) / math.sqrt(2)))


def test_adjusted_effect_without_rows(spark):
    nothing = clean_outreach(spark.createDataFrame([], OUTREACH_LOG))
    got = effects.adjusted_outreach_effect(nothing, nothing).collect()
    assert [r.term for r in got] == TERMS
    assert all(r.coefficient == 0 and r.std_error == pytest.approx(10) and r.p_value == 1 for r in got)


def test_logistic_fit_stays_finite_when_outcomes_are_certain():
    b, errors = fit_grouped_logistic([[1, 0], [1, 1]], [0, 10**9], [10**9, 10**9], 0.005)
    assert np.isfinite(b).all() and np.isfinite(errors).all() and b[0] < -10 < 10 < b[1]


def test_weekday_intervals_agree_with_a_plain_bootstrap(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    calls = duckdb_over(folder).sql(
        f"WITH {outreach_sql.ELIGIBLE_CTE} SELECT patient_id, isodow(latest_call_date) - 1, reached_ind FROM eligible WHERE reached_ind IS NOT NULL AND latest_call_date IS NOT NULL"
    ).fetchall()
    ids = {p: i for i, p in enumerate({c[0] for c in calls})}
    per_patient = np.zeros((len(ids), 2, 7))
    for patient, day, reached in calls:
        per_patient[ids[patient], :, day] += (1, reached)
    draw = np.random.default_rng(1)
    totals = np.array([per_patient[draw.integers(0, len(ids), len(ids))].sum(axis=0) for _ in range(3000)])
    got = outreach.weekday_reach_intervals(spark, folder).collect()
    again = outreach.weekday_reach_intervals(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again)) and len(got) == 7
    order = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    compared = 0
    for r in got:
        day = order.index(r.weekday)
        n, hits = per_patient[:, :, day].sum(axis=0)
        assert (r.calls, r.patients) == (n, (per_patient[:, 0, day] > 0).sum())
        if not r.calls:
            assert r.diff is None and r.low is None and r.notable is None
            continue
        assert r.diff == pytest.approx(hits / n - per_patient[:, 1].sum() / per_patient[:, 0].sum())
        assert r.low <= r.high and r.notable == (r.low > 0 or r.high < 0)
        if r.patients >= 100:
            some = totals[:, 0, day] > 0
            diff = totals[some, 1, day] / totals[some, 0, day] - totals[some, 1].sum(axis=1) / totals[some, 0].sum(axis=1)
            low, high = np.quantile(diff, [0.025, 0.975])
            assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)
            compared += 1
    assert compared


def test_weekday_intervals_without_calls(spark):
    got = effects.weekday_reach_intervals(clean_outreach(spark.createDataFrame([], OUTREACH_LOG))).collect()
    assert len(got) == 7 and all((r.calls, r.patients, r.reach_rate, r.low, r.notable) == (0, 0, None, None, None) for r in got)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_trial_assignment_is_balanced_and_repeatable(spark, data_dir, size):
    folder = str(data_dir / size)
    types = defaultdict(set)
    for patient, t in duckdb_over(folder).sql(f"WITH {outreach_sql.ELIGIBLE_CTE} SELECT patient_id, screening_type FROM eligible WHERE screening_type IN ('BCS', 'CBP', 'COL', 'EED')").fetchall():
        types[patient].add(t)
    got = outreach.trial_assignment(spark, folder).collect()
    assert {r.patient_id: r.stratum for r in got} == {p: "+".join(sorted(t)) for p, t in types.items()} and len(got) == len(types)
    arms = Counter((r.stratum, r.arm) for r in got)
    assert all(abs(arms[s, "outreach"] - arms[s, "control"]) <= 1 for s, _ in arms)
    raw = read_table(spark, folder, "outreach_log")
    again = effects.trial_assignment(clean_outreach(raw.unionByName(raw).repartition(7))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    other = {r.patient_id: r.arm for r in effects.trial_assignment(clean_outreach(raw), seed=5).collect()}
    moved = sum(other[r.patient_id] != r.arm for r in got)
    assert 0.35 * len(got) < moved < 0.65 * len(got)
    sizes = {(r.screening_type, r.arm): r for r in effects.trial_sizes(spark.createDataFrame(got)).collect()}
    for (t, arm), r in sizes.items():
        assert r.patients == sum(t in g.stratum.split("+") and g.arm == arm for g in got) and r.enough == (r.patients >= 124)
    assert len(sizes) == 8
