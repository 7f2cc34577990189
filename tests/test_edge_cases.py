"""Hand-built edge cases for staging, seller summary, outliers, funnel and outreach cleaning.

All rows here are made up for the tests; ids are short readable strings rather than real ids.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerkite.functions.dates import bin_values
from ledgerkite.marketplace import funnel, lines, sellers, staging
from ledgerkite.outreach import cleaning, metrics, significance
from ledgerkite.sources.schemas import DEALS, LEADS, ORDER_LINES, OUTREACH_LOG, PRODUCTS, PURCHASES, CATEGORY_TRANSLATION

D = dt.date


def _orders(spark, rows):
    return spark.createDataFrame(rows, PURCHASES)


def _lines(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES)


def test_stage_leads_recodes_origin(spark):
    raw = spark.createDataFrame(
        [("m1", "2018-01-02", "p", None), ("m2", "2018-01-02", "p", "other"), ("m3", "2018-01-02", "p", "social"),
         ("m3", "2018-01-02", "p", "social"), ("m4", "2018-01-03", "p", "Other ")],
        LEADS,
    )
    got = {r.mql_id: r.origin for r in staging.stage_leads(raw).collect()}
    assert got == {"m1": "unknown", "m2": "other_publicities", "m3": "social", "m4": "Other "}


def test_stage_leads_fails_on_bad_date(spark):
    raw = spark.createDataFrame([("m1", "2018-13-45", "p", "social")], LEADS)
    with pytest.raises(Exception):
        staging.stage_leads(raw).collect()


def test_stage_orders_nulls_early_carrier_only(spark):
    raw = _orders(
        spark,
        [
            # carrier 09:00 before purchase 10:00 the same day -> carrier date nulled, row kept
            ("o1", "c", "delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00", "2018-01-01 09:00:00", None, "2018-01-09 00:00:00"),
            # purchase, then carrier, then approval -> nothing nulled
            ("o2", "c", "delivered", "2018-01-01 10:00:00", "2018-01-03 10:00:00", "2018-01-02 10:00:00", None, "2018-01-09 00:00:00"),
        ],
    )
    got = {r.order_id: r for r in staging.stage_orders(raw).collect()}
    assert got["o1"].order_delivered_carrier_date is None and got["o1"].order_purchase_date == D(2018, 1, 1)
    assert got["o2"].order_delivered_carrier_date == D(2018, 1, 2) and got["o2"].order_approved_at_date == D(2018, 1, 3)


def test_stage_order_lines_cutoff_and_money(spark):
    raw = _lines(
        spark,
        [
            ("o1", 1, "p", "s", "2018-12-30 23:59:59", 10.005, 1.0),
            ("o1", 2, "p", "s", "2018-12-31 00:00:00", 3.0, 0.0),
            ("o1", 2, "p", "s", "2018-12-31 00:00:00", 3.0, 0.0),
        ],
    )
    got = staging.stage_order_lines(raw).orderBy("order_item_id").collect()
    assert len(got) == 3
    assert got[0].shipping_limit_date == D(2018, 12, 30) and got[1].shipping_limit_date is None
    assert str(got[0].price) in ("10.01", "10.00") and got[0].price.as_tuple().exponent == -2


def _summary_inputs(spark):
    orders = _orders(
        spark,
        [
            ("o1", "c", "delivered", "2018-01-01 10:00:00", None, None, None, "2018-01-09 00:00:00"),
            ("o2", "c", "delivered", "2018-02-01 10:00:00", None, None, None, "2018-02-09 00:00:00"),
            ("o3", "c", "canceled", "2018-03-01 10:00:00", None, None, None, "2018-03-09 00:00:00"),
            ("o4", "c", "shipped", "2018-04-01 10:00:00", None, None, None, "2018-04-09 00:00:00"),
            # a re-export gives o5 both statuses
            ("o5", "c", "delivered", "2018-05-01 10:00:00", None, None, None, "2018-05-09 00:00:00"),
            ("o5", "c", "canceled", "2018-05-02 10:00:00", None, None, None, "2018-05-09 00:00:00"),
            ("o5", "c", "canceled", "2018-05-02 10:00:00", None, None, None, "2018-05-09 00:00:00"),
        ],
    )
    order_lines = _lines(
        spark,
        [
            ("o1", 1, "p1", "sA", "2018-01-05 00:00:00", 10.0, 1.0),
            ("o1", 2, "p2", "sA", "2018-01-05 00:00:00", 5.5, 1.0),  # two lines, one order
            ("o1", 2, "p2", "sA", "2018-01-05 00:00:00", 5.5, 1.0),  # exact repeat, counted once
            ("o2", 1, "p1", "sA", "2018-02-05 00:00:00", 7.0, 1.0),
            ("o2", 2, "p1", "sB", "2018-02-05 00:00:00", 8.0, 1.0),  # one order, two sellers
            ("o3", 1, "p1", "sC", "2018-03-05 00:00:00", 9.0, 1.0),  # canceled-only seller
            ("o4", 1, "p1", "sD", "2018-04-05 00:00:00", 4.0, 1.0),  # shipped-only seller
            ("o9", 1, "p1", "sE", "2018-04-05 00:00:00", 4.0, 1.0),  # orphan line
            ("o5", 1, "p1", "sF", "2018-05-05 00:00:00", 2.0, 1.0),
        ],
    )
    return staging.stage_order_lines(order_lines), staging.stage_orders(orders)


def test_seller_order_summary_cases(spark):
    staged_lines, staged_orders = _summary_inputs(spark)
    got = {r.seller_id: r for r in sellers.seller_order_summary(staged_lines, staged_orders).collect()}
    assert set(got) == {"sA", "sB", "sC", "sF"}
    a = got["sA"]
    assert (a.t_orders_delivered, a.t_orders_canceled) == (2, 0)
    assert float(a.t_price_delivered) == pytest.approx(22.5) and a.t_price_canceled is None
    assert (a.first_order_date_delivered, a.last_order_date_delivered) == (D(2018, 1, 1), D(2018, 2, 1))
    c = got["sC"]
    assert (c.t_orders_delivered, c.t_orders_canceled) == (0, 1)
    assert c.t_price_delivered is None and c.first_order_date_delivered is None and float(c.t_price_canceled) == 9.0
    f = got["sF"]
    assert (f.t_orders_delivered, f.t_orders_canceled) == (1, 1)
    assert f.first_order_date_canceled == D(2018, 5, 2) and f.first_order_date_delivered == D(2018, 5, 1)
    kpis = {r.seller_id: r for r in sellers.seller_kpis(sellers.seller_order_summary(staged_lines, staged_orders)).collect()}
    assert kpis["sC"].canc_rate == 1.0 and kpis["sC"].aov is None
    assert kpis["sA"].aov == pytest.approx(11.25)


def test_funnel_fact_won_before_contact(spark):
    staged_lines, staged_orders = _summary_inputs(spark)
    summary = sellers.seller_order_summary(staged_lines, staged_orders)
    leads = staging.stage_leads(
        spark.createDataFrame(
            [("m1", "2018-01-10", "p", "social"), ("m2", "2017-12-01", "p", None), ("m3", "2017-12-01", "p", "email")], LEADS
        )
    )
    deals = staging.stage_deals(
        spark.createDataFrame(
            [
                # won two days before first contact -> won, cycle null, row kept
                ("m1", "sA", "d", "r1", "2018-01-08 12:00:00", None, None, None, None),
                ("m2", "sZ", "d", "r1", "2017-12-05 00:00:00", None, None, "reseller", 0.0),
            ],
            DEALS,
        )
    )
    fact = {r.mql_id: r for r in funnel.funnel_fact(leads, deals, summary).collect()}
    assert len(fact) == 3
    assert fact["m1"].is_won == 1 and fact["m1"].sales_cycle_days is None and fact["m1"].activated == 1
    assert fact["m1"].days_to_activation == (D(2018, 1, 1) - D(2018, 1, 8)).days
    assert fact["m2"].is_won == 1 and fact["m2"].activated == 0 and fact["m2"].sales_cycle_days == 4
    assert fact["m2"].gmv is None and fact["m2"].t_orders_delivered is None and fact["m2"].gmv_tier is None
    assert fact["m3"].is_won == 0 and fact["m3"].sales_cycle_days is None
    for r in fact.values():
        assert r.activated <= r.is_won
    overview = {r.stage: r for r in funnel.funnel_overview(funnel.funnel_fact(leads, deals, summary), D(2017, 12, 31)).collect()}
    assert overview["activated"].step_rate == 0.0  # only m2 was won by the cutoff, and it never sold


def test_price_outliers_fence_and_null_category(spark):
    prices = [10.0, 10.0, 10.0, 10.0, 20.0, 20.0, 20.0, 20.0]  # q1 10, q3 20, fences -5 and 35
    rows = [("o", i, "pa", "s", "2018-01-01 00:00:00", p, 1.0) for i, p in enumerate(prices)]
    rows.append(("o", 90, "pa", "s", "2018-01-01 00:00:00", 35.0, 1.0))  # on the fence: not an outlier
    rows.append(("o", 91, "pa", "s", "2018-01-01 00:00:00", 36.0, 1.0))  # above the fence
    rows += [("o", 100 + i, "pn", "s", "2018-01-01 00:00:00", 1.0, 1.0) for i in range(6)]
    rows.append(("o", 200, "pn", "s", "2018-01-01 00:00:00", 999.0, 1.0))  # extreme, null category
    order_lines = _lines(spark, rows)
    products = spark.createDataFrame([("pa", "cat", 1, 1, 1, 1.0), ("pn", None, None, None, None, None)], PRODUCTS)
    translation = spark.createDataFrame([("cat", "en_cat")], CATEGORY_TRANSLATION)
    got = sorted((r.product_id, r.price, r.product_category_name, r.product_category_name_english) for r in lines.price_outliers(order_lines, lines.priced_products(order_lines, products), translation).collect())
    assert got == [("pa", 36.0, "cat", "en_cat"), ("pn", 999.0, None, None)]


def test_price_outliers_with_one_product_on_most_lines(spark):
    """A very common outlying product returns each of its lines."""
    cheap = _lines(spark, [("o", 1, "cheap", "s", "2018-01-01 00:00:00", 10.0 + i / 100, 1.0) for i in range(400)])
    # Most lines are of one uncategorised product, whose usual price is another one.
    common = spark.range(300_000).selectExpr(
        "'o' order_id", "id order_item_id", "'hot' product_id", "'s' seller_id", "'2018-01-01 00:00:00' shipping_limit_date", "if(id % 5 = 0, 900.0D, 1.0D) price", "1.0D freight_value"
    )
    order_lines = cheap.unionByName(common)
    products = spark.createDataFrame([("cheap", "cat", 1, 1, 1, 1.0)], PRODUCTS)
    translation = spark.createDataFrame([("cat", "en_cat")], CATEGORY_TRANSLATION)
    outliers = lines.price_outliers(order_lines, lines.priced_products(order_lines, products), translation)
    assert {(r.product_id, r.price): r["count"] for r in outliers.groupBy("product_id", "price").count().collect()} == {("hot", 900.0): 60_000}
    assert "explode" not in outliers._jdf.queryExecution().optimizedPlan().toString()


def test_reach_compliance_rate_test_lists_every_type(spark):
    log = [(str(i), "BCS", "1.0", "2023-03-01", "2023-02-20", "1.0" if i % 2 else "0.0") for i in range(30)]
    for rows, counted in ((log, {"BCS"}), ([], set())):
        pairs = metrics.patient_type_compliance(cleaning.targeted(cleaning.clean_outreach(_log(spark, rows))))
        got = {r.screening_type: r for r in significance.reach_compliance_rate_test(pairs).collect()}
        assert set(got) == {"BCS", "CBP", "COL", "EED"}
        assert {t for t, r in got.items() if r.n_reached} == counted
        assert all(r.p_value is None and r.small_sample and r.n_not_reached == 0 for t, r in got.items() if t not in counted)


def _log(spark, rows):
    return spark.createDataFrame(rows, OUTREACH_LOG)


def test_clean_outreach_steps(spark):
    raw = _log(
        spark,
        [
            ("1001", "BCS", "1.0", "2023-03-01", "2023-2-20", "1.0"),
            ("1001", "BCS", "1.0", "2023-03-01", "2023-2-20", "1.0"),  # exact copy: one kept
            (" 1001\t", "BCS", "1.0", "2023-03-01", "2023-2-20", "1.0"),  # equal only after stripping: kept
            ("1002", None, "s", "not a date", None, "1 and reached"),  # null type kept
            ("1003", "A1C", "1.0", "2023-03-01", None, None),  # stray type dropped
            ("1004", "COL", None, "2023-03-01", None, None),  # no completion flag: dropped
            ("1005", "COL", "1", "2023-03-01", "2023-03-01", "0.0"),  # '1' is not a done token
            ("1006", "EED", "0.0", "2023-03-01", "2023-03-02", "yes"),  # unknown reach token
        ],
    )
    got = cleaning.clean_outreach(raw).collect()
    assert len(got) == 5
    ids = sorted(r.patient_id for r in got)
    assert ids == ["1001", "1001", "1002", "1005", "1006"]
    by_id = {r.patient_id: r for r in got}
    assert by_id["1002"].screening_type is None and by_id["1002"].screening_completed_ind is True
    assert by_id["1002"].screening_date is None and by_id["1002"].reached_ind is True
    assert by_id["1005"].screening_completed_ind is False and by_id["1005"].reached_ind is False
    assert by_id["1006"].reached_ind is None
    assert by_id["1001"].latest_call_date == D(2023, 2, 20)


def test_patient_never_called_counts(spark):
    eligible = cleaning.clean_outreach(
        _log(
            spark,
            [
                ("1", "BCS", "1.0", "2023-03-01", "2023-02-27", "1.0"),
                ("1", "COL", "0.0", "2023-03-01", None, "0.0"),
                ("2", "BCS", "1.0", "2023-03-01", None, None),  # never called
            ],
        )
    )
    targeting = {r.screening_type: r for r in metrics.targeting_by_type(eligible).collect()}
    assert targeting["BCS"].patients == 2 and targeting["BCS"].t_calls == 1
    reach = metrics.patient_reach_rate(eligible).first()
    assert (reach.targeted_patients, reach.reached_patients, reach.reach_pct) == (1, 1, 100.0)
    patients = {r.patient_id: r for r in metrics.patient_compliance(cleaning.targeted(eligible)).collect()}
    assert set(patients) == {"1"} and patients["1"].compliance_rate == 0.5 and patients["1"].fully_compliant is False


def test_lead_time_bins(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 14, 15, 40, 41, 90, 91, 365, 366)], "d int")
    got = [r.b for r in df.select(bin_values("d", metrics.LEAD_TIME_BINS).alias("b")).collect()]
    assert got == [None, "0-14", "0-14", "15-40", "15-40", "41-90", "41-90", "90+", "90+", None]


def test_uplift_test_skips_small_tables_but_keeps_family(spark):
    rows = []
    # BCS: every cell at least 5; CBP: one cell of 4 -> omitted.
    for t, (a, b, c, d) in {"BCS": (30, 10, 12, 20), "CBP": (30, 10, 4, 20)}.items():
        rows += [(f"{t}{i}", t, "1.0", "2023-01-01", "2023-01-01", "1.0") for i in range(a)]
        rows += [(f"{t}b{i}", t, "0.0", "2023-01-01", "2023-01-01", "1.0") for i in range(b)]
        rows += [(f"{t}c{i}", t, "1.0", "2023-01-01", "2023-01-01", "0.0") for i in range(c)]
        rows += [(f"{t}d{i}", t, "0.0", "2023-01-01", "2023-01-01", "0.0") for i in range(d)]
    targeted = cleaning.targeted(cleaning.clean_outreach(_log(spark, rows)))
    got = significance.screening_uplift_test(targeted).collect()
    assert [r.screening_type for r in got] == ["BCS"]
    r = got[0]
    assert r.rate_reached == pytest.approx(30 / 40) and r.rate_not_reached == pytest.approx(12 / 32)
    assert r.p_corrected == pytest.approx(min(4 * r.p_value, 1.0))
    assert r.significant == (r.p_value < 0.0125)


def test_reach_by_weekday_has_all_days(spark):
    eligible = cleaning.clean_outreach(_log(spark, [("1", "BCS", "1.0", "2023-03-01", "2024-01-01", "1.0")]))
    got = {r.weekday: r for r in metrics.reach_by_weekday(eligible).collect()}
    assert len(got) == 7 and got["Monday"].t_calls == 1 and got["Monday"].weekday_no == 1
    assert got["Sunday"].t_calls == 0 and got["Sunday"].reach_rate is None and got["Sunday"].weekday_no == 7


def test_compliance_by_lead_time_keeps_empty_bins(spark):
    eligible = cleaning.clean_outreach(_log(spark, [("1", "BCS", "1.0", "2023-03-10", "2023-03-01", "1.0")]))
    got = {r.day_bin: r for r in metrics.compliance_by_lead_time(cleaning.timed(eligible)).collect()}
    assert set(got) == {"0-14", "15-40", "41-90", "90+", "All"}
    assert got["0-14"].completed == 1 and got["90+"].total == 0 and got["90+"].rate is None and got["All"].total == 1


def test_untouched_columns_pass_through(spark):
    raw = spark.createDataFrame([("m1", "s1", "d1", "r1", "2018-01-01 00:00:00", " seg ", None, None, None)], DEALS)
    got = staging.stage_deals(raw).first()
    assert got.business_segment == " seg " and got.won_date == D(2018, 1, 1)
