r"""Reference SQL (DuckDB dialect) for the marketplace jobs, used to test them.

Each statement reads the raw tables as views named ``leads``, ``deals``, ``purchases``,
``order_lines``, ``products`` and ``category_translation`` and computes, independently of the
Spark code, what the job of the same name returns. Shared steps (staging, seller summary,
funnel fact) are common table expressions composed below.
"""

from __future__ import annotations

# Staging rules, written once as CTE bodies.
STAGED_LEADS_CTE = r"""
staged_leads AS (
  SELECT DISTINCT mql_id, landing_page_id,
         CASE WHEN origin IS NULL THEN 'unknown' WHEN origin = 'other' THEN 'other_publicities' ELSE origin END AS origin,
         CAST(strptime(first_contact_date, '%Y-%m-%d') AS DATE) AS first_contact_date
  FROM leads)"""

STAGED_DEALS_CTE = r"""
staged_deals AS (
  SELECT mql_id, seller_id, sdr_id, sr_id,
         CAST(strptime(won_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS won_date,
         business_segment, lead_type, business_type, declared_monthly_revenue
  FROM deals)"""

STAGED_ORDERS_CTE = r"""
staged_orders AS (
  SELECT order_id, customer_id, order_status,
         CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_purchase_date,
         CAST(strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_approved_at_date,
         CASE WHEN strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') < strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
              THEN NULL ELSE CAST(strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS order_delivered_carrier_date,
         CAST(strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_delivered_customer_date,
         CAST(strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_estimated_delivery_date
  FROM purchases)"""

STAGED_LINES_CTE = r"""
staged_lines AS (
  SELECT order_id, order_item_id, product_id, seller_id,
         CASE WHEN CAST(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2018-12-31' THEN NULL
              ELSE CAST(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS shipping_limit_date,
         CAST(price AS DECIMAL(18,2)) AS price,
         CAST(freight_value AS DECIMAL(18,2)) AS freight_value
  FROM order_lines)"""

SELLER_SUMMARY_CTES = (
    STAGED_ORDERS_CTE
    + ","
    + STAGED_LINES_CTE
    + r""",
order_values AS (
  SELECT order_id, seller_id, SUM(price) AS order_value
  FROM (SELECT DISTINCT * FROM staged_lines) GROUP BY order_id, seller_id),
order_flags AS (
  SELECT order_id,
         bool_or(order_status = 'delivered') AS is_delivered,
         bool_or(order_status = 'canceled') AS is_canceled,
         MIN(CASE WHEN order_status = 'delivered' THEN order_purchase_date END) AS first_d,
         MAX(CASE WHEN order_status = 'delivered' THEN order_purchase_date END) AS last_d,
         MIN(CASE WHEN order_status = 'canceled' THEN order_purchase_date END) AS first_c,
         MAX(CASE WHEN order_status = 'canceled' THEN order_purchase_date END) AS last_c
  FROM staged_orders WHERE order_status IN ('delivered', 'canceled') GROUP BY order_id),
seller_summary AS (
  SELECT seller_id,
         CAST(count_if(is_delivered) AS BIGINT) AS t_orders_delivered,
         CAST(count_if(is_canceled) AS BIGINT) AS t_orders_canceled,
         CAST(SUM(CASE WHEN is_delivered THEN order_value END) AS DECIMAL(28,2)) AS t_price_delivered,
         CAST(SUM(CASE WHEN is_canceled THEN order_value END) AS DECIMAL(28,2)) AS t_price_canceled,
         MIN(first_d) AS first_order_date_delivered, MAX(last_d) AS last_order_date_delivered,
         MIN(first_c) AS first_order_date_canceled, MAX(last_c) AS last_order_date_canceled
  FROM order_values JOIN order_flags USING (order_id) GROUP BY seller_id),
seller_kpis AS (
  SELECT seller_id, t_orders_delivered, t_orders_canceled,
         t_price_delivered AS gmv,
         CAST(t_price_delivered AS DOUBLE) / NULLIF(t_orders_delivered, 0) AS aov,
         CAST(t_orders_canceled AS DOUBLE) / NULLIF(t_orders_delivered + t_orders_canceled, 0) AS canc_rate,
         first_order_date_delivered
  FROM seller_summary)"""
)

FUNNEL_FACT_CTES = (
    STAGED_LEADS_CTE
    + ","
    + STAGED_DEALS_CTE
    + ","
    + SELLER_SUMMARY_CTES
    + r""",
fact_base AS (
  SELECT l.mql_id, l.first_contact_date, l.landing_page_id, l.origin,
         d.seller_id, d.sdr_id, d.sr_id, d.business_segment, d.lead_type, d.business_type, d.won_date,
         CASE WHEN d.mql_id IS NOT NULL THEN 1 ELSE 0 END AS is_won,
         CASE WHEN d.mql_id IS NOT NULL AND k.t_orders_delivered > 0 THEN 1 ELSE 0 END AS activated,
         k.t_orders_delivered, k.t_orders_canceled, k.gmv, k.aov, k.canc_rate, k.first_order_date_delivered
  FROM staged_leads l LEFT JOIN staged_deals d USING (mql_id) LEFT JOIN seller_kpis k ON k.seller_id = d.seller_id),
cuts AS (
  SELECT quantile_cont(CAST(gmv AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(gmv AS DOUBLE), 0.5) AS q2,
         quantile_cont(CAST(gmv AS DOUBLE), 0.75) AS q3
  FROM fact_base WHERE activated = 1),
funnel_fact AS (
  SELECT mql_id, first_contact_date, landing_page_id, origin, seller_id, sdr_id, sr_id, business_segment,
         lead_type, business_type, won_date, CAST(is_won AS INTEGER) AS is_won, CAST(activated AS INTEGER) AS activated,
         CAST(CASE WHEN is_won = 1 AND won_date - first_contact_date >= 0 THEN won_date - first_contact_date END AS INTEGER) AS sales_cycle_days,
         CAST(CASE WHEN activated = 1 THEN first_order_date_delivered - won_date END AS INTEGER) AS days_to_activation,
         t_orders_delivered, t_orders_canceled,
         CASE WHEN activated = 1 THEN gmv END AS gmv,
         CASE WHEN activated = 1 THEN aov END AS aov,
         CASE WHEN activated = 1 THEN canc_rate END AS canc_rate,
         CASE WHEN activated = 1 THEN
           CASE WHEN CAST(gmv AS DOUBLE) <= q1 THEN 'Q1 Low' WHEN CAST(gmv AS DOUBLE) <= q2 THEN 'Q2 Medium'
                WHEN CAST(gmv AS DOUBLE) <= q3 THEN 'Q3 High' ELSE 'Q4 Top' END END AS gmv_tier
  FROM fact_base, cuts)"""
)

STAGE_LEADS = f"WITH {STAGED_LEADS_CTE} SELECT mql_id, landing_page_id, origin, first_contact_date FROM staged_leads"
STAGE_DEALS = f"WITH {STAGED_DEALS_CTE} SELECT * FROM staged_deals"
STAGE_ORDERS = f"WITH {STAGED_ORDERS_CTE} SELECT * FROM staged_orders"
STAGE_ORDER_LINES = f"WITH {STAGED_LINES_CTE} SELECT * FROM staged_lines"

SELLER_ORDER_SUMMARY = f"""WITH {SELLER_SUMMARY_CTES}
SELECT seller_id, t_orders_delivered, t_orders_canceled, t_price_delivered, t_price_canceled,
       first_order_date_delivered, last_order_date_delivered, first_order_date_canceled, last_order_date_canceled
FROM seller_summary"""

SELLER_KPIS = f"WITH {SELLER_SUMMARY_CTES} SELECT seller_id, t_orders_delivered, t_orders_canceled, gmv, aov, canc_rate FROM seller_kpis"

ENRICH_LEADS = f"""WITH {STAGED_LEADS_CTE}, {STAGED_DEALS_CTE}
SELECT l.mql_id, l.landing_page_id, l.origin, l.first_contact_date, d.seller_id, d.sdr_id, d.sr_id, d.won_date,
       d.business_segment, d.lead_type, d.business_type, d.declared_monthly_revenue
FROM staged_leads l LEFT JOIN staged_deals d USING (mql_id)"""

FUNNEL_FACT = f"WITH {FUNNEL_FACT_CTES} SELECT * FROM funnel_fact"

FUNNEL_OVERVIEW = f"""WITH {FUNNEL_FACT_CTES},
v AS (SELECT COUNT(*) AS mql, CAST(count_if(is_won = 1) AS BIGINT) AS won, CAST(count_if(activated = 1) AS BIGINT) AS act FROM funnel_fact)
SELECT 'mql' AS stage, mql AS volume, CAST(NULL AS DOUBLE) AS step_rate, CAST(mql AS DOUBLE) / NULLIF(mql, 0) AS overall_rate FROM v
UNION ALL SELECT 'won', won, CAST(won AS DOUBLE) / NULLIF(mql, 0), CAST(won AS DOUBLE) / NULLIF(mql, 0) FROM v
UNION ALL SELECT 'activated', act, CAST(act AS DOUBLE) / NULLIF(won, 0), CAST(act AS DOUBLE) / NULLIF(mql, 0) FROM v"""

CHANNEL_CONVERSION = f"""WITH {FUNNEL_FACT_CTES}
SELECT origin, COUNT(*) AS leads, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS lead_share,
       CAST(count_if(is_won = 1) AS BIGINT) AS won, CAST(count_if(activated = 1) AS BIGINT) AS activated,
       CAST(count_if(is_won = 1) AS DOUBLE) / COUNT(*) AS win_rate,
       CAST(count_if(activated = 1) AS DOUBLE) / NULLIF(count_if(is_won = 1), 0) AS activation_rate
FROM funnel_fact GROUP BY origin"""

LANDING_PAGE_CONVERSION = f"""WITH {FUNNEL_FACT_CTES}
SELECT landing_page_id, COUNT(*) AS leads, CAST(count_if(is_won = 1) AS BIGINT) AS won,
       CAST(count_if(activated = 1) AS BIGINT) AS activated,
       CAST(count_if(is_won = 1) AS DOUBLE) / COUNT(*) AS win_rate,
       CAST(count_if(activated = 1) AS DOUBLE) / NULLIF(count_if(is_won = 1), 0) AS activation_rate,
       count_if(is_won = 1) = 0 AS no_wins
FROM funnel_fact GROUP BY landing_page_id HAVING COUNT(*) >= 20"""

LANDING_PAGE_COVERAGE = f"""WITH {FUNNEL_FACT_CTES},
pages AS (SELECT landing_page_id, COUNT(*) AS leads FROM funnel_fact GROUP BY landing_page_id),
bands AS (SELECT 'at_least_min' AS band UNION ALL SELECT 'below_min'),
per AS (SELECT CASE WHEN leads >= 20 THEN 'at_least_min' ELSE 'below_min' END AS band, COUNT(*) AS pages, SUM(leads) AS leads
        FROM pages GROUP BY 1),
tot AS (SELECT COUNT(*) AS p, SUM(leads) AS l FROM pages)
SELECT b.band, COALESCE(per.pages, 0) AS pages, CAST(COALESCE(per.leads, 0) AS BIGINT) AS leads,
       CAST(COALESCE(per.pages, 0) AS DOUBLE) / NULLIF(tot.p, 0) AS page_share,
       CAST(COALESCE(per.leads, 0) AS DOUBLE) / NULLIF(tot.l, 0) AS lead_share
FROM bands b LEFT JOIN per USING (band), tot"""

SALES_CYCLE_SUMMARY = f"""WITH {FUNNEL_FACT_CTES}
SELECT COUNT(sales_cycle_days) AS n, MIN(sales_cycle_days) AS min_days,
       quantile_cont(sales_cycle_days, 0.25) AS q1, quantile_cont(sales_cycle_days, 0.5) AS median,
       quantile_cont(sales_cycle_days, 0.75) AS q3, MAX(sales_cycle_days) AS max_days, AVG(sales_cycle_days) AS mean_days
FROM funnel_fact"""

SALES_CYCLE_BY_ORIGIN = f"""WITH {FUNNEL_FACT_CTES}
SELECT origin, COUNT(sales_cycle_days) AS n_cycles, quantile_cont(sales_cycle_days, 0.5) AS median_days,
       AVG(sales_cycle_days) AS mean_days
FROM funnel_fact WHERE sales_cycle_days IS NOT NULL GROUP BY origin"""

REP_PERFORMANCE_CTE = r""",
rep_performance AS (
  SELECT sr_id, COUNT(*) AS won, CAST(count_if(activated = 1) AS BIGINT) AS activated,
         quantile_cont(sales_cycle_days, 0.5) AS median_cycle_days,
         CAST(count_if(activated = 1) AS DOUBLE) / COUNT(*) AS activation_rate,
         AVG(CASE WHEN activated = 1 THEN CAST(gmv AS DOUBLE) END) AS gmv_per_activated,
         AVG(CASE WHEN activated = 1 THEN canc_rate END) AS mean_canc_rate
  FROM funnel_fact WHERE is_won = 1 AND sr_id IS NOT NULL GROUP BY sr_id HAVING COUNT(*) >= 10)"""

REP_PERFORMANCE = f"WITH {FUNNEL_FACT_CTES}{REP_PERFORMANCE_CTE} SELECT * FROM rep_performance"

REP_CYCLE_CORRELATION = f"""WITH {FUNNEL_FACT_CTES}{REP_PERFORMANCE_CTE},
r AS (SELECT * FROM rep_performance WHERE median_cycle_days IS NOT NULL)
SELECT COUNT(*) AS n_reps,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(median_cycle_days) > 0 AND stddev_samp(activation_rate) > 0
            THEN covar_samp(median_cycle_days, activation_rate) / (stddev_samp(median_cycle_days) * stddev_samp(activation_rate)) END AS pearson_r
FROM r"""

SELLER_GMV_TIERS = f"""WITH {FUNNEL_FACT_CTES}
SELECT seller_id, gmv, gmv_tier, q1, q2, q3 FROM funnel_fact, cuts WHERE activated = 1"""

ZOMBIE_SELLERS = f"""WITH {STAGED_DEALS_CTE}, {SELLER_SUMMARY_CTES}
SELECT d.mql_id, d.seller_id, d.won_date,
       EXISTS (SELECT 1 FROM order_lines o WHERE o.seller_id = d.seller_id) AS has_any_line
FROM staged_deals d WHERE d.seller_id NOT IN (SELECT seller_id FROM seller_summary)"""

FUNNEL_QUALITY = f"""WITH {FUNNEL_FACT_CTES}
SELECT COUNT(*) AS leads, CAST(count_if(is_won = 1) AS BIGINT) AS won,
       CAST(count_if(is_won = 1 AND won_date < first_contact_date) AS BIGINT) AS negative_cycles,
       CAST(count_if(is_won = 1 AND activated = 0) AS BIGINT) AS not_activated,
       CAST(count_if(is_won = 1 AND seller_id NOT IN (SELECT seller_id FROM seller_summary)) AS BIGINT) AS zombies,
       (SELECT MAX(order_purchase_date) FROM staged_orders) AS order_data_end,
       CAST(count_if(is_won = 1 AND won_date > (SELECT MAX(order_purchase_date) FROM staged_orders)) AS BIGINT) AS won_after_order_end,
       (SELECT COUNT(DISTINCT mql_id) FROM leads WHERE origin IS NULL) AS null_origin_raw
FROM funnel_fact"""

SELLER_JOIN_COVERAGE = r"""
WITH d AS (SELECT DISTINCT seller_id FROM deals WHERE seller_id IS NOT NULL),
     o AS (SELECT DISTINCT seller_id FROM order_lines WHERE seller_id IS NOT NULL),
     b AS (SELECT seller_id FROM d INTERSECT SELECT seller_id FROM o)
SELECT (SELECT COUNT(*) FROM d) AS deal_sellers, (SELECT COUNT(*) FROM o) AS order_sellers,
       (SELECT COUNT(*) FROM b) AS in_both,
       (SELECT COUNT(*) FROM d) - (SELECT COUNT(*) FROM b) AS deals_only,
       (SELECT COUNT(*) FROM o) - (SELECT COUNT(*) FROM b) AS orders_only"""

# Audits of raw tables.

TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _untrimmed(c: str) -> str:
    return f"({c} <> {TRIM.format(c=c)})"


CHRONOLOGY_CTE = r"""
parsed AS (
  SELECT strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p, strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS a,
         strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS c, strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS d,
         strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS e
  FROM purchases)"""

ORDER_CHRONOLOGY_VIOLATIONS = f"""WITH {CHRONOLOGY_CTE}
SELECT 'purchase_after_approval' AS rule, CAST(count_if(p > a) AS BIGINT) AS violations FROM parsed
UNION ALL SELECT 'purchase_after_carrier', CAST(count_if(p > c) AS BIGINT) FROM parsed
UNION ALL SELECT 'approval_after_carrier', CAST(count_if(a > c) AS BIGINT) FROM parsed
UNION ALL SELECT 'approval_after_customer_delivery', CAST(count_if(a > d) AS BIGINT) FROM parsed
UNION ALL SELECT 'approval_after_both', CAST(count_if(a > d AND a > c) AS BIGINT) FROM parsed
UNION ALL SELECT 'approval_after_estimate', CAST(count_if(a > e) AS BIGINT) FROM parsed"""

ORDER_QUALITY_REPORT = f"""WITH {CHRONOLOGY_CTE},
ids AS (SELECT order_id, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS nc, COUNT(DISTINCT order_status) AS ns FROM purchases GROUP BY order_id)
SELECT 'rows' AS "check", (SELECT COUNT(*) FROM purchases) AS count
UNION ALL SELECT 'duplicate_order_ids', (SELECT COUNT(*) FROM ids WHERE n > 1)
UNION ALL SELECT 'conflicting_customer_ids', (SELECT COUNT(*) FROM ids WHERE nc > 1)
UNION ALL SELECT 'conflicting_statuses', (SELECT COUNT(*) FROM ids WHERE ns > 1)
UNION ALL SELECT 'untrimmed_order_id', (SELECT CAST(count_if({_untrimmed('order_id')}) AS BIGINT) FROM purchases)
UNION ALL SELECT 'untrimmed_customer_id', (SELECT CAST(count_if({_untrimmed('customer_id')}) AS BIGINT) FROM purchases)
UNION ALL SELECT 'untrimmed_status', (SELECT CAST(count_if({_untrimmed('order_status')}) AS BIGINT) FROM purchases)
UNION ALL SELECT 'null_approved', (SELECT CAST(count_if(order_approved_at IS NULL) AS BIGINT) FROM purchases)
UNION ALL SELECT 'null_carrier', (SELECT CAST(count_if(order_delivered_carrier_date IS NULL) AS BIGINT) FROM purchases)
UNION ALL SELECT 'null_customer_delivery', (SELECT CAST(count_if(order_delivered_customer_date IS NULL) AS BIGINT) FROM purchases)
UNION ALL SELECT 'purchase_after_approval', (SELECT CAST(count_if(p > a) AS BIGINT) FROM parsed)
UNION ALL SELECT 'purchase_after_carrier', (SELECT CAST(count_if(p > c) AS BIGINT) FROM parsed)
UNION ALL SELECT 'approval_after_carrier', (SELECT CAST(count_if(a > c) AS BIGINT) FROM parsed)
UNION ALL SELECT 'approval_after_customer_delivery', (SELECT CAST(count_if(a > d) AS BIGINT) FROM parsed)
UNION ALL SELECT 'approval_after_both', (SELECT CAST(count_if(a > d AND a > c) AS BIGINT) FROM parsed)
UNION ALL SELECT 'approval_after_estimate', (SELECT CAST(count_if(a > e) AS BIGINT) FROM parsed)"""

DUPLICATE_ORDER_IDS = r"""
SELECT order_id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases p2 WHERE p2.order_id = p.order_id)) AS distinct_rows
FROM purchases p GROUP BY order_id HAVING COUNT(*) > 1"""

CONFLICTING_ORDER_VALUES = r"""
SELECT order_id, COUNT(DISTINCT customer_id) AS n_customers, COUNT(DISTINCT order_status) AS n_statuses,
       list_sort(list_distinct(list(order_status))) AS statuses
FROM purchases GROUP BY order_id HAVING COUNT(DISTINCT customer_id) > 1 OR COUNT(DISTINCT order_status) > 1"""

ORDER_COMPLETENESS_BY_STATUS = r"""
SELECT order_status, COUNT(*) AS total, COUNT(order_approved_at) AS approved,
       COUNT(order_delivered_carrier_date) AS carrier, COUNT(order_delivered_customer_date) AS customer
FROM purchases GROUP BY order_status"""

LEAD_ORIGIN_VALUES = "SELECT origin, COUNT(*) AS rows FROM leads GROUP BY origin"

LEAD_QUALITY_REPORT = r"""
SELECT COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM leads)) AS distinct_rows,
       COUNT(DISTINCT mql_id) AS distinct_mql_ids,
       (SELECT COUNT(*) FROM (SELECT mql_id FROM leads WHERE mql_id IS NOT NULL GROUP BY mql_id HAVING COUNT(*) > 1)) AS duplicate_mql_ids,
       CAST(count_if(origin IS NULL) AS BIGINT) AS null_origin,
       CAST(count_if(origin = 'other') AS BIGINT) AS origin_other,
       CAST(count_if(origin = 'other_publicities') AS BIGINT) AS origin_other_publicities,
       CAST(count_if(origin = 'unknown') AS BIGINT) AS origin_unknown,
       CAST(count_if(first_contact_date IS NULL) AS BIGINT) AS null_contact_date,
       CAST(count_if(first_contact_date IS NOT NULL AND (NOT regexp_full_match(first_contact_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(first_contact_date, '%Y-%m-%d') IS NULL)) AS BIGINT) AS bad_contact_date
FROM leads"""

ORDER_LINE_RULE_COUNTS = r"""
WITH last AS (SELECT MAX(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS t FROM purchases)
SELECT 'limit_after_last_purchase' AS rule, CAST(count_if(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') > last.t) AS BIGINT) AS matches FROM order_lines, last
UNION ALL SELECT 'limit_past_cutoff', CAST(count_if(CAST(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2018-12-31') AS BIGINT) FROM order_lines
UNION ALL SELECT 'zero_freight', CAST(count_if(freight_value = 0) AS BIGINT) FROM order_lines"""

PRODUCTS_MISSING_CATEGORY = r"""
SELECT (SELECT COUNT(DISTINCT l.product_id) FROM order_lines l JOIN products p USING (product_id) WHERE p.product_category_name IS NULL) AS products_null_category,
       (SELECT COUNT(DISTINCT l.product_id) FROM order_lines l WHERE l.product_id NOT IN (SELECT product_id FROM products)) AS products_absent,
       (SELECT COUNT(*) FROM order_lines l JOIN products p USING (product_id) WHERE p.product_category_name IS NULL) AS lines_null_category,
       (SELECT COUNT(*) FROM products WHERE product_category_name IS NULL) AS catalog_null_category"""

ORDER_LINE_QUALITY_REPORT = f"""
SELECT COUNT(*) AS rows, MIN(order_item_id) AS min_item_id, MAX(order_item_id) AS max_item_id,
       MIN(price) AS min_price, MAX(price) AS max_price, MIN(freight_value) AS min_freight, MAX(freight_value) AS max_freight,
       CAST(count_if(coalesce({_untrimmed('order_id')}, false) OR coalesce({_untrimmed('product_id')}, false)
            OR coalesce({_untrimmed('seller_id')}, false)) AS BIGINT) AS untrimmed_ids,
       CAST(count_if(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') >
            (SELECT MAX(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) FROM purchases)) AS BIGINT) AS limit_after_last_purchase,
       CAST(count_if(CAST(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2018-12-31') AS BIGINT) AS limit_past_cutoff,
       CAST(count_if(freight_value = 0) AS BIGINT) AS zero_freight,
       CAST(count_if(order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)) AS BIGINT) AS lines_without_order,
       (SELECT COUNT(DISTINCT l.product_id) FROM order_lines l JOIN products p USING (product_id)
         WHERE p.product_category_name IS NULL) AS products_without_category
FROM order_lines"""

UNTRIMMED_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if(coalesce({_untrimmed(c)}, false)) AS BIGINT) AS untrimmed_rows FROM {t}"
    for t, cols in (
        ("purchases", ("order_id", "customer_id", "order_status")),
        ("order_lines", ("order_id", "product_id", "seller_id")),
        ("products", ("product_id", "product_category_name")),
        ("outreach_log", ("patient_id", "screening_type")),
    )
    for c in cols
)


def _parsed_ts(c: str) -> str:
    return f"CASE WHEN length({c}) = 10 THEN strptime({c}, '%Y-%m-%d') ELSE strptime({c}, '%Y-%m-%d %H:%M:%S') END"


DATE_RANGE_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, MIN({_parsed_ts(c)}) AS min_value, MAX({_parsed_ts(c)}) AS max_value, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t, c in (
        ("leads", "first_contact_date"),
        ("deals", "won_date"),
        ("purchases", "order_purchase_timestamp"),
        ("purchases", "order_approved_at"),
        ("purchases", "order_delivered_carrier_date"),
        ("purchases", "order_delivered_customer_date"),
        ("purchases", "order_estimated_delivery_date"),
        ("order_lines", "shipping_limit_date"),
    )
)

CARRIER_BEFORE_APPROVAL_TOP40 = r"""
SELECT CAST(row_number() OVER (ORDER BY strptime(order_approved_at, '%Y-%m-%d %H:%M:%S'), order_id, order_status, customer_id,
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date) AS INTEGER) AS rank, *
FROM purchases
WHERE strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') < strptime(order_approved_at, '%Y-%m-%d %H:%M:%S')
QUALIFY rank <= 40"""

STAGING_RECONCILIATION = f"""WITH {STAGED_ORDERS_CTE}, {STAGED_LINES_CTE},
raw_o AS (SELECT COUNT(*) AS n,
                 count_if(order_purchase_timestamp IS NULL) AS n1, count_if(order_approved_at IS NULL) AS n2,
                 count_if(order_delivered_carrier_date IS NULL) AS n3, count_if(order_delivered_customer_date IS NULL) AS n4,
                 count_if(order_estimated_delivery_date IS NULL) AS n5,
                 count_if(strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') < strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS rep
          FROM purchases),
st_o AS (SELECT COUNT(*) AS n, count_if(order_purchase_date IS NULL) AS n1, count_if(order_approved_at_date IS NULL) AS n2,
                count_if(order_delivered_carrier_date IS NULL) AS n3, count_if(order_delivered_customer_date IS NULL) AS n4,
                count_if(order_estimated_delivery_date IS NULL) AS n5 FROM staged_orders),
raw_l AS (SELECT COUNT(*) AS n, count_if(shipping_limit_date IS NULL) AS n1,
                 count_if(CAST(strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2018-12-31') AS rep FROM order_lines),
st_l AS (SELECT COUNT(*) AS n, count_if(shipping_limit_date IS NULL) AS n1 FROM staged_lines),
cols AS (
  SELECT 'stage_orders' AS table_name, 'order_purchase_date' AS column_name, r.n AS rb, s.n AS ra, r.n1 AS nb, s.n1 AS na, 0 AS ex FROM raw_o r, st_o s
  UNION ALL SELECT 'stage_orders', 'order_approved_at_date', r.n, s.n, r.n2, s.n2, 0 FROM raw_o r, st_o s
  UNION ALL SELECT 'stage_orders', 'order_delivered_carrier_date', r.n, s.n, r.n3, s.n3, r.rep FROM raw_o r, st_o s
  UNION ALL SELECT 'stage_orders', 'order_delivered_customer_date', r.n, s.n, r.n4, s.n4, 0 FROM raw_o r, st_o s
  UNION ALL SELECT 'stage_orders', 'order_estimated_delivery_date', r.n, s.n, r.n5, s.n5, 0 FROM raw_o r, st_o s
  UNION ALL SELECT 'stage_order_lines', 'shipping_limit_date', r.n, s.n, r.n1, s.n1, r.rep FROM raw_l r, st_l s)
SELECT table_name, column_name, CAST(rb AS BIGINT) AS rows_before, CAST(ra AS BIGINT) AS rows_after,
       CAST(nb AS BIGINT) AS nulls_before, CAST(na AS BIGINT) AS nulls_after, CAST(na - nb AS BIGINT) AS repaired,
       rb = ra AND na - nb = ex AS ok
FROM cols"""

LATE_LINES_WITH_ORDERS = f"""WITH {STAGED_ORDERS_CTE}
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
       o.order_status, o.order_purchase_date, o.order_delivered_customer_date
FROM order_lines l LEFT JOIN staged_orders o ON o.order_id = l.order_id
WHERE CAST(strptime(l.shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2018-12-31'"""

LINES_WITH_CATEGORY = r"""
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       p.product_category_name, t.product_category_name_english
FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name"""

FREE_FREIGHT_PRICES = r"""
SELECT COUNT(*) AS lines, MIN(price) AS min_price, AVG(price) AS mean_price, MAX(price) AS max_price
FROM order_lines WHERE freight_value = 0 HAVING COUNT(*) > 0"""

FREIGHT_MIX = r"""
SELECT product_id, CAST(count_if(freight_value = 0) AS BIGINT) AS free_freight_lines,
       CAST(count_if(freight_value <> 0) AS BIGINT) AS paid_freight_lines
FROM order_lines GROUP BY product_id HAVING count_if(freight_value = 0) > 0"""

CATEGORY_FENCES_CTE = r"""
cat_lines AS (SELECT p.product_category_name, l.price, l.product_id FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id),
fences AS (
  SELECT product_category_name, COUNT(*) AS lines, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM cat_lines GROUP BY product_category_name)"""

CATEGORY_PRICE_QUARTILES = f"""WITH {CATEGORY_FENCES_CTE}
SELECT product_category_name, lines, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM fences"""

PRICE_OUTLIERS = f"""WITH {CATEGORY_FENCES_CTE}
SELECT c.product_id, c.price, 'outlier' AS price_flag, c.product_category_name, t.product_category_name_english
FROM cat_lines c JOIN fences f ON f.product_category_name IS NOT DISTINCT FROM c.product_category_name
LEFT JOIN category_translation t ON t.product_category_name = c.product_category_name
WHERE c.price < f.q1 - 1.5 * (f.q3 - f.q1) OR c.price > f.q3 + 1.5 * (f.q3 - f.q1)"""

SELLER_ACTIVATION_COHORTS = f"""WITH {FUNNEL_FACT_CTES},
w AS (SELECT CAST(date_trunc('month', won_date) AS DATE) AS won_month, * FROM funnel_fact WHERE is_won = 1)
SELECT won_month, COUNT(*) AS won, CAST(count_if(activated = 1) AS BIGINT) AS activated,
       CAST(count_if(activated = 1 AND days_to_activation <= 30) AS BIGINT) AS activated_within_30d,
       CAST(count_if(activated = 1 AND days_to_activation <= 60) AS BIGINT) AS activated_within_60d,
       CAST(count_if(activated = 1 AND days_to_activation <= 90) AS BIGINT) AS activated_within_90d,
       CAST(count_if(activated = 1) AS DOUBLE) / COUNT(*) AS activation_rate,
       quantile_cont(CASE WHEN activated = 1 THEN days_to_activation END, 0.5) AS median_days_to_activation
FROM w GROUP BY won_month"""

CATEGORY_REVENUE_MIX = f"""WITH {STAGED_ORDERS_CTE}, {STAGED_LINES_CTE},
d AS (SELECT DISTINCT l.* FROM staged_lines l WHERE l.order_id IN (SELECT order_id FROM staged_orders WHERE order_status = 'delivered')),
c AS (SELECT coalesce(t.product_category_name_english, p.product_category_name) AS category, d.order_id, d.price
      FROM d LEFT JOIN products p ON p.product_id = d.product_id
      LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
a AS (SELECT category, CAST(SUM(price) AS DECIMAL(28,2)) AS delivered_value, COUNT(DISTINCT order_id) AS delivered_orders,
             COUNT(*) AS lines, AVG(CAST(price AS DOUBLE)) AS mean_line_price FROM c GROUP BY category)
SELECT category, delivered_value, CAST(delivered_value AS DOUBLE) / SUM(CAST(delivered_value AS DOUBLE)) OVER () AS value_share,
       delivered_orders, lines, mean_line_price FROM a"""

REP_SEGMENT_CONVERSION = f"""WITH {FUNNEL_FACT_CTES},
a AS (SELECT sr_id, business_segment, COUNT(*) AS won, CAST(count_if(activated = 1) AS BIGINT) AS activated,
             AVG(CASE WHEN activated = 1 THEN CAST(gmv AS DOUBLE) END) AS gmv_per_activated
      FROM funnel_fact WHERE is_won = 1 AND sr_id IS NOT NULL GROUP BY sr_id, business_segment),
r AS (SELECT *, CAST(SUM(won) OVER (PARTITION BY sr_id) AS BIGINT) AS rep_won FROM a)
SELECT sr_id, business_segment, rep_won, won, activated, CAST(activated AS DOUBLE) / won AS activation_rate, gmv_per_activated
FROM r WHERE rep_won >= 10"""

CLOSED_LEADS_CTE = r""",
closed AS (
  SELECT mql_id, origin, sdr_id, sr_id, is_won, activated, sales_cycle_days FROM funnel_fact WHERE is_won = 1
  UNION ALL
  SELECT f.mql_id, f.origin, l.sdr_id, l.sr_id, 0, 0, NULL FROM funnel_fact f JOIN lost_leads l USING (mql_id) WHERE f.is_won = 0)"""

SDR_PERFORMANCE = f"""WITH {FUNNEL_FACT_CTES}{CLOSED_LEADS_CTE}
SELECT sdr_id, SUM(is_won) AS won, SUM(1 - is_won) AS lost, AVG(CAST(is_won AS DOUBLE)) AS win_rate,
       COUNT(sales_cycle_days) AS n_cycles, quantile_cont(sales_cycle_days, 0.25) AS q1_days,
       quantile_cont(sales_cycle_days, 0.5) AS median_days, quantile_cont(sales_cycle_days, 0.75) AS q3_days,
       SUM(activated) AS activated, CAST(SUM(activated) AS DOUBLE) / NULLIF(SUM(is_won), 0) AS activation_rate
FROM closed GROUP BY sdr_id"""

REP_ORIGIN_CONVERSION = f"""WITH {FUNNEL_FACT_CTES}{CLOSED_LEADS_CTE},
own AS (SELECT sr_id, origin, SUM(is_won) AS won, SUM(1 - is_won) AS lost, SUM(activated) AS activated
        FROM closed WHERE sr_id IS NOT NULL GROUP BY ALL)
SELECT sr_id, origin, won, lost, CAST(won AS DOUBLE) / (won + lost) AS win_rate, activated,
       CAST(activated AS DOUBLE) / NULLIF(won, 0) AS activation_rate,
       (won + lost) * CAST(SUM(won) OVER o AS DOUBLE) / SUM(won + lost) OVER o AS expected_won,
       COALESCE(won * CAST(SUM(activated) OVER o AS DOUBLE) / NULLIF(SUM(won) OVER o, 0), 0) AS expected_activated
FROM own WINDOW o AS (PARTITION BY origin)"""

LANDING_PAGE_CYCLE_OUTLIERS = f"""WITH {FUNNEL_FACT_CTES},
pages AS (SELECT landing_page_id, COUNT(*) AS leads, COUNT(sales_cycle_days) AS n_cycles, quantile_cont(sales_cycle_days, 0.5) AS median_days
          FROM funnel_fact GROUP BY landing_page_id),
q AS (SELECT quantile_cont(median_days, 0.25) AS q1, quantile_cont(median_days, 0.75) AS q3 FROM pages WHERE n_cycles > 0)
SELECT landing_page_id, leads, n_cycles, median_days, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM pages, q WHERE median_days < q1 - 1.5 * (q3 - q1) OR median_days > q3 + 1.5 * (q3 - q1)"""

MULTI_TOUCH_ATTRIBUTION = f"""WITH {FUNNEL_FACT_CTES},
wins AS (SELECT mql_id, origin, won_date, COALESCE(gmv, 0) AS gmv FROM funnel_fact WHERE is_won = 1),
seen AS (SELECT w.mql_id, w.gmv, t.touched_at,
                CASE WHEN t.channel IS NULL THEN 'unknown' WHEN t.channel = 'other' THEN 'other_publicities' ELSE t.channel END AS channel
         FROM wins w JOIN (SELECT DISTINCT * FROM lead_touches) t USING (mql_id) WHERE CAST(substr(t.touched_at, 1, 10) AS DATE) <= w.won_date),
journeys AS (SELECT * FROM seen UNION ALL SELECT mql_id, gmv, '', origin FROM wins WHERE mql_id NOT IN (SELECT mql_id FROM seen)),
ends AS (SELECT *, touched_at = MIN(touched_at) OVER j AS is_first, touched_at = MAX(touched_at) OVER j AS is_last, COUNT(*) OVER j AS n
         FROM journeys WINDOW j AS (PARTITION BY mql_id)),
credits AS (SELECT channel, mql_id, gmv, 1.0::DOUBLE / n AS linear,
                   CAST(is_first AS INT)::DOUBLE / SUM(CAST(is_first AS INT)) OVER j AS first_touch,
                   CAST(is_last AS INT)::DOUBLE / SUM(CAST(is_last AS INT)) OVER j AS last_touch
            FROM ends WINDOW j AS (PARTITION BY mql_id)),
per_channel AS (SELECT channel, COUNT(DISTINCT mql_id) AS touched_wins, SUM(first_touch) AS first_touch, SUM(last_touch) AS last_touch,
                       SUM(linear) AS linear, SUM(linear * gmv) AS linear_gmv FROM credits GROUP BY channel),
per_origin AS (SELECT origin AS channel, COUNT(*) AS origin_wins FROM wins GROUP BY origin)
SELECT channel, COALESCE(origin_wins, 0) AS origin_wins, COALESCE(touched_wins, 0) AS touched_wins, COALESCE(first_touch, 0) AS first_touch,
       COALESCE(last_touch, 0) AS last_touch, COALESCE(linear, 0) AS linear, COALESCE(linear_gmv, 0) AS linear_gmv
FROM per_channel FULL JOIN per_origin USING (channel)"""

LOSS_REASONS_BY_ORIGIN = f"""WITH {STAGED_LEADS_CTE},
lost AS (
  SELECT s.origin, l.sr_id, CAST(substr(l.lost_date, 1, 10) AS DATE) - s.first_contact_date AS days,
         COALESCE(NULLIF(lower(trim(l.loss_reason)), ''), 'unknown') AS loss_reason
  FROM staged_leads s JOIN lost_leads l USING (mql_id) WHERE s.mql_id NOT IN (SELECT mql_id FROM deals WHERE mql_id IS NOT NULL))
SELECT origin, loss_reason, COUNT(*) AS lost, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY origin) AS share,
       COUNT(sr_id) AS reached_rep, quantile_cont(CASE WHEN days >= 0 THEN days END, 0.5) AS median_days
FROM lost GROUP BY origin, loss_reason"""

SELLER_DELIVERY_SCORECARD = f"""WITH {STAGED_ORDERS_CTE},
arrived AS (SELECT order_id, MAX(order_delivered_customer_date) AS arrival, MAX(order_estimated_delivery_date) AS promise
            FROM staged_orders WHERE order_status = 'delivered' GROUP BY order_id),
sold AS (SELECT DISTINCT seller_id, order_id FROM order_lines WHERE seller_id IS NOT NULL),
reviewed AS (SELECT seller_id, COUNT(*) AS reviews, AVG(review_score) AS mean_score
             FROM sold JOIN arrived USING (order_id) JOIN order_reviews USING (order_id) GROUP BY seller_id)
SELECT s.seller_id, COUNT(*) AS delivered, COUNT(arrival) AS timed, count_if(arrival > promise) AS late,
       CAST(count_if(arrival > promise) AS DOUBLE) / NULLIF(COUNT(arrival), 0) AS late_rate,
       COALESCE(ANY_VALUE(r.reviews), 0) AS reviews, ANY_VALUE(r.mean_score) AS mean_score
FROM sold s JOIN arrived USING (order_id) LEFT JOIN reviewed r USING (seller_id) GROUP BY s.seller_id"""

ORDER_TABLE_REPAIR = f"""WITH {STAGED_ORDERS_CTE.replace("FROM purchases", "FROM single")}
SELECT * FROM staged_orders""".replace("WITH", """WITH single AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchases) QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1),""", 1)

ACTIVATION_SURVIVAL_BY_ORIGIN = f"""WITH {FUNNEL_FACT_CTES},
data_end AS (SELECT MAX(order_purchase_date) AS day FROM staged_orders),
won AS (SELECT row_number() OVER () AS id, origin, seller_id, won_date, (SELECT day FROM data_end) AS last_day FROM funnel_fact
        WHERE is_won = 1 AND won_date <= (SELECT day FROM data_end)),
firsts AS (SELECT w.id, MIN(o.order_purchase_date) AS day FROM won w JOIN order_lines l USING (seller_id) JOIN staged_orders o USING (order_id)
           WHERE o.order_status = 'delivered' AND o.order_purchase_date >= w.won_date GROUP BY w.id),
sellers AS (SELECT w.origin, COALESCE(f.day, w.last_day) - w.won_date AS day, f.day IS NOT NULL AS activated FROM won w LEFT JOIN firsts f USING (id)),
days AS (SELECT DISTINCT origin, day FROM sellers WHERE activated),
curve AS (SELECT d.origin, d.day, COUNT(*) AS at_risk, count_if(s.day = d.day AND s.activated) AS activated
          FROM days d JOIN sellers s ON s.origin = d.origin AND s.day >= d.day GROUP BY d.origin, d.day)
SELECT c.origin, c.day, c.at_risk, c.activated, product(1 - p.activated / p.at_risk) AS not_activated,
       CASE WHEN c.at_risk > c.activated THEN product(1 - p.activated / p.at_risk)
         * sqrt(SUM(CASE WHEN p.at_risk > p.activated THEN p.activated / (CAST(p.at_risk AS DOUBLE) * (p.at_risk - p.activated)) END)) END AS std_error
FROM curve c JOIN curve p ON p.origin = c.origin AND p.day <= c.day GROUP BY c.origin, c.day, c.at_risk, c.activated"""

REFERENCE_SQL: dict[str, str] = {
    "activation_survival_by_origin": ACTIVATION_SURVIVAL_BY_ORIGIN,
    "order_table_repair": ORDER_TABLE_REPAIR,
    "rep_segment_conversion": REP_SEGMENT_CONVERSION,
    "seller_activation_cohorts": SELLER_ACTIVATION_COHORTS,
    "category_revenue_mix": CATEGORY_REVENUE_MIX,
    "stage_leads": STAGE_LEADS,
    "stage_deals": STAGE_DEALS,
    "stage_orders": STAGE_ORDERS,
    "stage_order_lines": STAGE_ORDER_LINES,
    "seller_order_summary": SELLER_ORDER_SUMMARY,
    "seller_kpis": SELLER_KPIS,
    "enrich_leads": ENRICH_LEADS,
    "funnel_fact": FUNNEL_FACT,
    "funnel_overview": FUNNEL_OVERVIEW,
    "channel_conversion": CHANNEL_CONVERSION,
    "landing_page_conversion": LANDING_PAGE_CONVERSION,
    "landing_page_coverage": LANDING_PAGE_COVERAGE,
    "sales_cycle_summary": SALES_CYCLE_SUMMARY,
    "sales_cycle_by_origin": SALES_CYCLE_BY_ORIGIN,
    "rep_performance": REP_PERFORMANCE,
    "rep_cycle_correlation": REP_CYCLE_CORRELATION,
    "seller_gmv_tiers": SELLER_GMV_TIERS,
    "zombie_sellers": ZOMBIE_SELLERS,
    "funnel_quality": FUNNEL_QUALITY,
    "sdr_performance": SDR_PERFORMANCE,
    "multi_touch_attribution": MULTI_TOUCH_ATTRIBUTION,
    "rep_origin_conversion": REP_ORIGIN_CONVERSION,
    "landing_page_cycle_outliers": LANDING_PAGE_CYCLE_OUTLIERS,
    "loss_reasons_by_origin": LOSS_REASONS_BY_ORIGIN,
    "seller_delivery_scorecard": SELLER_DELIVERY_SCORECARD,
    "seller_join_coverage": SELLER_JOIN_COVERAGE,
    "order_chronology_violations": ORDER_CHRONOLOGY_VIOLATIONS,
    "order_quality_report": ORDER_QUALITY_REPORT,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS,
    "conflicting_order_values": CONFLICTING_ORDER_VALUES,
    "order_completeness_by_status": ORDER_COMPLETENESS_BY_STATUS,
    "lead_origin_values": LEAD_ORIGIN_VALUES,
    "lead_quality_report": LEAD_QUALITY_REPORT,
    "order_line_rule_counts": ORDER_LINE_RULE_COUNTS,
    "products_missing_category": PRODUCTS_MISSING_CATEGORY,
    "order_line_quality_report": ORDER_LINE_QUALITY_REPORT,
    "untrimmed_value_counts": UNTRIMMED_VALUE_COUNTS,
    "date_range_profile": DATE_RANGE_PROFILE,
    "carrier_before_approval_top40": CARRIER_BEFORE_APPROVAL_TOP40,
    "staging_reconciliation": STAGING_RECONCILIATION,
    "late_lines_with_orders": LATE_LINES_WITH_ORDERS,
    "lines_with_category": LINES_WITH_CATEGORY,
    "free_freight_prices": FREE_FREIGHT_PRICES,
    "freight_mix": FREIGHT_MIX,
    "category_price_quartiles": CATEGORY_PRICE_QUARTILES,
    "price_outliers": PRICE_OUTLIERS,
}
