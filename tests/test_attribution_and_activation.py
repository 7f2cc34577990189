"""Channel removal effects against journeys walked in plain Python and a chain solved by hand, and the
product-limit estimate on a worked example."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from compare import duckdb_over
from ledgerkite.marketplace.activation import product_limit
from ledgerkite.marketplace.attribution import channel_removal_effect, removal_effects
from ledgerkite.plans import marketplace, marketplace_sql


def test_hand_solved_chain():
    # Half of the journeys start with a: two thirds of those win, the others go on to b. From b, a third wins.
    steps = {("start", "a"): 3, ("start", "b"): 3, ("a", "won"): 2, ("a", "b"): 1, ("b", "won"): 1, ("b", "not won"): 2, ("b", "b"): 1}
    # Wins: from b 1/3 (its own loop doesn't matter), from a 2/3 + 1/9 = 7/9, altogether 5/9.
    # Without a: 1/2 * 1/3 = 1/6. Without b: 1/2 * 2/3 = 1/3.
    got = removal_effects(steps, ["a", "b"])
    assert got == pytest.approx({"a": 1 - (1 / 6) / (5 / 9), "b": 1 - (1 / 3) / (5 / 9)})
    assert removal_effects({("start", "a"): 2, ("a", "not won"): 2}, ["a"]) == {"a": None}


def walked(folder):
    """Steps, channels of each lead and won leads, lead by lead."""
    con = duckdb_over(folder)
    recode = lambda c: {None: "unknown", "other": "other_publicities"}.get(c, c)
    touches = defaultdict(list)
    for lead, at, channel in con.sql("SELECT DISTINCT mql_id, touched_at, channel FROM lead_touches").fetchall():
        touches[lead].append((at, recode(channel)))
    won_on = dict(con.sql("SELECT mql_id, substr(won_date, 1, 10) FROM deals").fetchall())
    steps, seen, won = Counter(), defaultdict(set), 0
    for lead, origin in con.sql(f"WITH {marketplace_sql.STAGED_LEADS_CTE} SELECT mql_id, origin FROM staged_leads").fetchall():
        path = [c for at, c in sorted(touches[lead]) if lead not in won_on or at[:10] <= won_on[lead]] or [origin]
        won += lead in won_on
        ends = ["start", *path, "won" if lead in won_on else "not won"]
        steps.update(zip(ends, ends[1:]))
        for c in set(path):
            seen[c].add(lead)
    return steps, seen, won, won_on


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_removal_effect_matches_walked_journeys(spark, data_dir, size):
    folder = str(data_dir / size)
    steps, seen, won, won_on = walked(folder)
    effects = removal_effects(steps, sorted(seen))
    got = {r.channel: r for r in marketplace.channel_removal_effect(spark, folder).collect()}
    assert set(got) == set(seen)
    for channel, leads in seen.items():
        row = got[channel]
        assert (row.journeys, row.won_journeys) == (len(leads), len(leads & set(won_on)))
        assert row.removal_effect == pytest.approx(effects[channel])
    assert sum(r.credit for r in got.values()) == pytest.approx(won)


def test_removal_effect_without_wins(spark):
    leads = spark.createDataFrame([("m", "email")], "mql_id string, origin string")
    deals = spark.createDataFrame([], "mql_id string, won_date date")
    touches = spark.createDataFrame([], "mql_id string, touched_at string, channel string")
    assert [tuple(r) for r in channel_removal_effect(leads, deals, touches).collect()] == [("email", 1, 0, None, None)]
    assert channel_removal_effect(leads.limit(0), deals, touches).count() == 0


def test_product_limit_worked_example(spark):
    # Six subjects: events on days 2, 2 and 5, one lost on day 2 and one on day 4; the last one ends on day 7.
    rows = [("g", 2, True), ("g", 2, True), ("g", 2, False), ("g", 4, False), ("g", 5, True), ("g", 7, True)]
    got = product_limit(spark.createDataFrame(rows, "g string, day int, happened boolean"), "g", "day", "happened").orderBy("day").collect()
    assert [(r.day, r.at_risk, r.ended) for r in got] == [(2, 6, 2), (5, 2, 1), (7, 1, 1)]
    assert [r.remaining for r in got] == pytest.approx([2 / 3, 1 / 3, 0])
    assert got[0].std_error == pytest.approx(2 / 3 * (2 / 24) ** 0.5)
    assert got[1].std_error == pytest.approx(1 / 3 * (2 / 24 + 1 / 2) ** 0.5) and got[2].std_error is None
