r"""Reference SQL (DuckDB dialect) for the outreach jobs, used to test them.

Each statement reads the raw call log as the view ``outreach_log`` and computes, independently
of the Spark code, what the job of the same name returns. Chi-square upper tails use the series
of the regularized lower incomplete gamma function (DuckDB has ``lgamma`` but no ``erfc``).
"""

from __future__ import annotations

_DATE = r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"

ELIGIBLE_CTE = rf"""
eligible AS (
  SELECT regexp_replace(patient_id, '^\s+|\s+$', '', 'g') AS patient_id,
         screening_type,
         coalesce(screening_completed_ind IN ('1.0', 's'), false) AS screening_completed_ind,
         {_DATE.format(c="screening_date")} AS screening_date,
         {_DATE.format(c="latest_call_date")} AS latest_call_date,
         CASE WHEN reached_ind IN ('1.0', '1 and reached') THEN true WHEN reached_ind = '0.0' THEN false END AS reached_ind
  FROM (SELECT DISTINCT * FROM outreach_log)
  WHERE (screening_type IS NULL OR screening_type <> 'A1C') AND screening_completed_ind IS NOT NULL),
targeted AS (SELECT * FROM eligible WHERE reached_ind IS NOT NULL),
timed AS (SELECT *, screening_date - latest_call_date AS days_between FROM targeted
          WHERE screening_date IS NOT NULL AND latest_call_date IS NOT NULL),
patients AS (
  SELECT patient_id, COUNT(screening_type) AS num_eligible, CAST(count_if(screening_completed_ind) AS BIGINT) AS num_completed,
         CAST(count_if(screening_completed_ind) AS DOUBLE) / NULLIF(COUNT(screening_type), 0) AS compliance_rate,
         count_if(screening_completed_ind) = COUNT(screening_type) AS fully_compliant,
         COUNT(DISTINCT screening_type) AS number_unique_types,
         bool_or(reached_ind) AS reached
  FROM targeted GROUP BY patient_id),
pairs AS (
  SELECT patient_id, screening_type, COUNT(*) AS num_eligible, CAST(count_if(screening_completed_ind) AS BIGINT) AS num_completed,
         CAST(count_if(screening_completed_ind) AS DOUBLE) / COUNT(*) AS compliance_rate,
         count_if(screening_completed_ind) = COUNT(*) AS fully_compliant,
         bool_or(reached_ind) AS was_reached
  FROM targeted WHERE screening_type IS NOT NULL GROUP BY patient_id, screening_type),
weekdays AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
                                   ('Saturday', 6), ('Sunday', 7)) w(weekday, weekday_no)),
day_bins AS (SELECT * FROM (VALUES ('0-14', 0, 14), ('15-40', 15, 40), ('41-90', 41, 90), ('90+', 91, 365)) b(day_bin, lo, hi))"""


def chi2_tail(x: str, k: str) -> str:
    """Upper tail of chi-square with ``k`` dof at ``x`` (SQL expression, correlated subquery)."""
    x, k = f"({x})", f"({k})"
    return (
        f"(CASE WHEN {x} IS NULL OR {k} IS NULL OR {k} < 1 THEN NULL WHEN {x} <= 0 THEN 1.0 ELSE "
        f"(SELECT greatest(0.0, least(1.0, 1.0 - SUM(exp(({k} / 2.0 + g.n) * ln({x} / 2.0) - {x} / 2.0 - lgamma({k} / 2.0 + g.n + 1))))) "
        f"FROM range(0, 2000) g(n)) END)"
    )


def _with(body: str) -> str:
    return f"WITH {ELIGIBLE_CTE} {body}"


def _chi_cells(table: str, row: str, col_name: str) -> str:
    """Chi-square cells over ``table`` with columns (row, o_true, o_false)."""
    return rf""",
t AS (SELECT {row} AS r, o_true, o_false FROM {table} WHERE o_true + o_false > 0),
cells AS (SELECT r, true AS c, o_true AS o FROM t UNION ALL SELECT r, false, o_false FROM t),
rt AS (SELECT r, SUM(o) AS rtot FROM cells GROUP BY r),
ct AS (SELECT c, SUM(o) AS ctot FROM cells GROUP BY c),
n AS (SELECT SUM(o) AS n, COUNT(DISTINCT r) AS nr FROM cells),
nc AS (SELECT COUNT(*) AS nc FROM ct WHERE ctot > 0),
e AS (SELECT cells.r, cells.c, cells.o, CAST(rtot AS DOUBLE) * ctot / n.n AS ex, CAST((n.nr - 1) * (nc.nc - 1) AS INTEGER) AS dof
      FROM cells JOIN rt USING (r) JOIN ct USING (c), n, nc WHERE ctot > 0),
stat AS (SELECT SUM(CASE WHEN dof = 1 THEN power(greatest(abs(o - ex) - 0.5, 0), 2) ELSE power(o - ex, 2) END / ex) AS chi2 FROM e),
fin AS (SELECT e.*, CASE WHEN dof > 0 THEN stat.chi2 END AS chi2 FROM e, stat)
SELECT r AS {row}, c AS {col_name}, CAST(o AS BIGINT) AS observed, ex AS expected, (o - ex) / sqrt(ex) AS residual,
       abs((o - ex) / sqrt(ex)) > 2 AS large_residual, chi2, dof, {chi2_tail("chi2", "dof")} AS p_value"""


def _yates(a: str = "a", b: str = "b", c: str = "c", d: str = "d") -> str:
    n = f"({a} + {b} + {c} + {d})"
    cells = [
        (a, f"({a} + {b})", f"({a} + {c})"),
        (b, f"({a} + {b})", f"({b} + {d})"),
        (c, f"({c} + {d})", f"({a} + {c})"),
        (d, f"({c} + {d})", f"({b} + {d})"),
    ]
    terms = " + ".join(f"power(greatest(abs({o} - CAST({r} AS DOUBLE) * {k} / {n}) - 0.5, 0), 2) / (CAST({r} AS DOUBLE) * {k} / {n})" for o, r, k in cells)
    zero = f"({a} + {b} = 0 OR {c} + {d} = 0 OR {a} + {c} = 0 OR {b} + {d} = 0)"
    return f"CASE WHEN {zero} THEN NULL ELSE {terms} END"


CLEAN_OUTREACH = _with("SELECT * FROM eligible")

OUTREACH_TOKEN_VALUES = r"""
SELECT 'screening_type' AS column_name, screening_type AS value, COUNT(*) AS rows,
       CASE WHEN screening_type = 'A1C' THEN 'dropped' ELSE 'kept' END AS treated_as
FROM outreach_log GROUP BY screening_type
UNION ALL
SELECT 'screening_completed_ind', screening_completed_ind, COUNT(*),
       CASE WHEN screening_completed_ind IS NULL THEN 'dropped' WHEN screening_completed_ind IN ('1.0', 's') THEN 'true' ELSE 'false' END
FROM outreach_log GROUP BY screening_completed_ind
UNION ALL
SELECT 'reached_ind', reached_ind, COUNT(*),
       CASE WHEN reached_ind IN ('1.0', '1 and reached') THEN 'true' WHEN reached_ind = '0.0' THEN 'false' ELSE 'null' END
FROM outreach_log GROUP BY reached_ind"""

COMPLETION_BY_TYPE = _with(
    """SELECT screening_type, COUNT(*) AS eligible_rows, CAST(count_if(screening_completed_ind) AS BIGINT) AS completed_rows,
       CAST(count_if(screening_completed_ind) AS DOUBLE) / COUNT(*) AS completion_rate
FROM eligible WHERE screening_type IS NOT NULL GROUP BY screening_type"""
)


def _reach_by_weekday(type_filter: str) -> str:
    return _with(
        f""", calls AS (SELECT dayname(latest_call_date) AS weekday, reached_ind FROM eligible
                WHERE latest_call_date IS NOT NULL {type_filter}),
agg AS (SELECT weekday, COUNT(reached_ind) AS t, count_if(reached_ind) AS s FROM calls GROUP BY weekday)
SELECT w.weekday, w.weekday_no, CAST(coalesce(s, 0) AS BIGINT) AS succ_calls, CAST(coalesce(t, 0) - coalesce(s, 0) AS BIGINT) AS unsucc_calls,
       CAST(coalesce(t, 0) AS BIGINT) AS t_calls, CAST(s AS DOUBLE) / NULLIF(t, 0) AS reach_rate
FROM weekdays w LEFT JOIN agg USING (weekday)"""
    )


REACH_BY_WEEKDAY = _reach_by_weekday("")
REACH_BY_WEEKDAY_BCS = _reach_by_weekday("AND screening_type = 'BCS'")

REACH_MATRIX = _with(
    ", c AS (SELECT screening_type, dayname(latest_call_date) AS wd, CAST(reached_ind AS INTEGER) AS r FROM eligible "
    "WHERE reached_ind IS NOT NULL AND latest_call_date IS NOT NULL AND screening_type IS NOT NULL AND screening_type <> 'OMW') "
    "SELECT screening_type, "
    + ", ".join(f"AVG(CASE WHEN wd = '{d}' THEN CAST(r AS DOUBLE) END) AS {d.lower()}" for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"))
    + " FROM c GROUP BY screening_type"
)

CALL_REACH_RATE = _with(
    """SELECT CAST(count_if(reached_ind) AS BIGINT) AS succ_calls, COUNT(reached_ind) AS t_calls,
       100.0 * count_if(reached_ind) / NULLIF(COUNT(reached_ind), 0) AS reach_pct FROM eligible"""
)

PATIENT_REACH_RATE = _with(
    """, p AS (SELECT patient_id, bool_or(reached_ind IS NOT NULL) AS tg, coalesce(bool_or(reached_ind), false) AS rc FROM eligible GROUP BY patient_id)
SELECT CAST(count_if(tg) AS BIGINT) AS targeted_patients, CAST(count_if(rc) AS BIGINT) AS reached_patients,
       100.0 * count_if(rc) / NULLIF(count_if(tg), 0) AS reach_pct FROM p"""
)

TARGETING_BY_TYPE = _with(
    """SELECT screening_type, COUNT(DISTINCT patient_id) AS patients, COUNT(*) AS scr_av,
       CAST(count_if(reached_ind) AS BIGINT) AS succ_calls, COUNT(reached_ind) AS t_calls,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT patient_id) AS scr_per_p,
       CAST(count_if(reached_ind) AS DOUBLE) / NULLIF(COUNT(reached_ind), 0) AS reach_rate,
       CAST(COUNT(reached_ind) AS DOUBLE) / COUNT(DISTINCT patient_id) AS call_per_p
FROM eligible WHERE screening_type IS NOT NULL GROUP BY screening_type"""
)

REPEATED_INCOMPLETE = _with(
    """SELECT patient_id, screening_type, COUNT(*) AS incomplete_rows FROM targeted
WHERE NOT screening_completed_ind AND screening_type IS NOT NULL GROUP BY patient_id, screening_type HAVING COUNT(*) >= 2"""
)

SCREENING_TYPE_COUNTS = _with(
    """SELECT screening_type, COUNT(*) AS rows, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM eligible WHERE screening_type IS NOT NULL GROUP BY screening_type"""
)

PATIENT_COMPLIANCE = _with("SELECT patient_id, num_eligible, num_completed, compliance_rate, fully_compliant FROM patients")

COMPLIANCE_OVERVIEW = _with(
    """SELECT COUNT(*) AS patients, AVG(compliance_rate) AS mean_compliance_rate,
       CAST(count_if(fully_compliant) AS BIGINT) AS fully_compliant_patients,
       CAST(count_if(fully_compliant) AS DOUBLE) / NULLIF(COUNT(*), 0) AS fully_compliant_share FROM patients"""
)

COMPLIANCE_RATE_DISTRIBUTION = _with(
    """SELECT COUNT(compliance_rate) AS n, AVG(compliance_rate) AS mean, stddev_samp(compliance_rate) AS std, MIN(compliance_rate) AS min,
       quantile_cont(compliance_rate, 0.25) AS q1, quantile_cont(compliance_rate, 0.5) AS median,
       quantile_cont(compliance_rate, 0.75) AS q3, MAX(compliance_rate) AS max FROM patients"""
)

COMPLIANCE_RATE_HISTOGRAM = _with(
    """, bins AS (SELECT CAST(i AS INTEGER) AS bin, (i - 1) / 10.0 AS lo, i / 10.0 AS hi FROM range(1, 11) r(i))
SELECT bin, lo, hi, (SELECT COUNT(*) FROM patients p WHERE p.compliance_rate >= lo
       AND (p.compliance_rate < hi OR (bin = 10 AND p.compliance_rate <= hi))) AS patients FROM bins"""
)

ROWS_PER_PATIENT_TYPE_SUMMARY = _with(
    """, s AS (SELECT patient_id, screening_type, COUNT(*) AS k FROM targeted WHERE screening_type IS NOT NULL GROUP BY ALL)
SELECT COUNT(k) AS pairs, AVG(k) AS mean, stddev_samp(k) AS std, MIN(k) AS min, quantile_cont(k, 0.25) AS q1,
       quantile_cont(k, 0.5) AS median, quantile_cont(k, 0.75) AS q3, MAX(k) AS max FROM s"""
)

PATIENT_TYPE_COMPLIANCE = _with("SELECT * FROM pairs")

FULL_COMPLIANCE_BY_TYPE = _with(
    """SELECT screening_type, CAST(count_if(fully_compliant) AS BIGINT) AS fcompliant, CAST(count_if(NOT fully_compliant) AS BIGINT) AS nf_patients
FROM pairs GROUP BY screening_type"""
)

COMPLIANCE_BY_REACH = _with(
    """SELECT screening_type, CAST(count_if(was_reached) AS BIGINT) AS n_reached, AVG(CASE WHEN was_reached THEN compliance_rate END) AS mean_reached,
       CAST(count_if(NOT was_reached) AS BIGINT) AS n_not_reached, AVG(CASE WHEN NOT was_reached THEN compliance_rate END) AS mean_not_reached,
       AVG(CASE WHEN was_reached THEN compliance_rate END) - AVG(CASE WHEN NOT was_reached THEN compliance_rate END) AS mean_diff
FROM pairs GROUP BY screening_type"""
)

PATIENT_TYPE_COUNTS = _with("SELECT patient_id, num_eligible, num_completed, compliance_rate, fully_compliant, number_unique_types FROM patients")

COMPLIANCE_BY_TYPE_COUNT = _with(
    """SELECT number_unique_types, COUNT(*) AS patients, AVG(compliance_rate) AS mean_compliance_rate,
       CAST(count_if(fully_compliant) AS DOUBLE) / COUNT(*) AS fully_compliant_share, AVG(num_eligible) AS mean_num_eligible
FROM patients GROUP BY number_unique_types"""
)

OUTREACH_UPLIFT = _with(
    """, a AS (SELECT screening_type, count_if(reached_ind) AS nr, count_if(NOT reached_ind) AS nn,
          count_if(reached_ind AND screening_completed_ind) AS dr, count_if(NOT reached_ind AND screening_completed_ind) AS dn
          FROM targeted WHERE screening_type IS NOT NULL GROUP BY screening_type)
SELECT screening_type, CAST(nr AS BIGINT) AS rows_reached, CAST(nn AS BIGINT) AS rows_not_reached,
       CAST(dr AS DOUBLE) / NULLIF(nr, 0) AS rate_reached, CAST(dn AS DOUBLE) / NULLIF(nn, 0) AS rate_not_reached,
       CAST(dr AS DOUBLE) / NULLIF(nr, 0) - CAST(dn AS DOUBLE) / NULLIF(nn, 0) AS uplift FROM a"""
)

CALL_LEAD_TIME = _with(
    """SELECT COUNT(days_between) AS n, AVG(days_between) AS mean, stddev_samp(days_between) AS std, MIN(days_between) AS min,
       quantile_cont(days_between, 0.25) AS q1, quantile_cont(days_between, 0.5) AS median, quantile_cont(days_between, 0.75) AS q3,
       MAX(days_between) AS max FROM timed"""
)

LEAD_TIME_BOX_SUMMARY = _with(
    """, q AS (SELECT quantile_cont(days_between, 0.25) AS q1, quantile_cont(days_between, 0.5) AS median,
                 quantile_cont(days_between, 0.75) AS q3 FROM timed),
f AS (SELECT q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q1, median, q3, iqr, MIN(CASE WHEN days_between >= lo THEN days_between END) AS lower_whisker,
       MAX(CASE WHEN days_between <= hi THEN days_between END) AS upper_whisker,
       CAST(count_if(days_between < lo) AS BIGINT) AS low_outliers, CAST(count_if(days_between > hi) AS BIGINT) AS high_outliers
FROM timed, f GROUP BY q1, median, q3, iqr"""
)

_LEAD_TIME_TABLE = """, binned AS (SELECT b.day_bin, t.screening_completed_ind FROM timed t JOIN day_bins b ON t.days_between BETWEEN b.lo AND b.hi),
per AS (SELECT b.day_bin, CAST(count_if(x.screening_completed_ind) AS BIGINT) AS completed,
               CAST(count_if(NOT x.screening_completed_ind) AS BIGINT) AS not_completed
        FROM day_bins b LEFT JOIN binned x USING (day_bin) GROUP BY b.day_bin),
tab AS (SELECT * FROM per UNION ALL SELECT 'All', CAST(SUM(completed) AS BIGINT), CAST(SUM(not_completed) AS BIGINT) FROM per)"""

COMPLIANCE_BY_LEAD_TIME = _with(
    _LEAD_TIME_TABLE
    + """
SELECT day_bin, completed, not_completed, completed + not_completed AS total,
       CAST(completed AS DOUBLE) / NULLIF(completed + not_completed, 0) AS rate FROM tab"""
)

CALL_AFTER_SCREENING_ROWS = _with(
    """SELECT *, CAST(latest_call_date - screening_date AS INTEGER) AS days_late FROM eligible
WHERE screening_date IS NOT NULL AND latest_call_date IS NOT NULL AND latest_call_date > screening_date"""
)

WEEKDAY_REACH_TEST = _with(
    """, wk AS (SELECT dayname(latest_call_date) AS weekday, count_if(reached_ind) AS o_true, count_if(NOT reached_ind) AS o_false
        FROM eligible WHERE latest_call_date IS NOT NULL AND reached_ind IS NOT NULL GROUP BY 1)"""
    + _chi_cells("wk", "weekday", "reached")
    + " FROM fin"
)

TYPE_REACH_TEST = _with(
    """, ty AS (SELECT screening_type, count_if(reached_ind) AS o_true, count_if(NOT reached_ind) AS o_false
        FROM eligible WHERE reached_ind IS NOT NULL AND screening_type IS NOT NULL AND screening_type <> 'OMW' GROUP BY 1)"""
    + _chi_cells("ty", "screening_type", "reached")
    + " FROM fin"
)

TYPE_COMPLIANCE_TEST = _with(
    """, ty AS (SELECT screening_type, count_if(fully_compliant) AS o_true, count_if(NOT fully_compliant) AS o_false FROM pairs GROUP BY 1)"""
    + _chi_cells("ty", "screening_type", "fully_compliant")
    + " FROM fin"
)

LEAD_TIME_COMPLIANCE_TEST = _with(
    _LEAD_TIME_TABLE
    + """, lt AS (SELECT day_bin, completed AS o_true, not_completed AS o_false FROM per)"""
    + _chi_cells("lt", "day_bin", "completed")
    + f", {chi2_tail('chi2', 'dof + 1')} AS p_value_with_margin_row FROM fin"
)

_FOUR = "('BCS', 'CBP', 'COL', 'EED')"

REACH_FULL_COMPLIANCE_TEST = _with(
    f""", k AS (SELECT screening_type, CAST(count_if(was_reached AND fully_compliant) AS BIGINT) AS a,
          CAST(count_if(was_reached AND NOT fully_compliant) AS BIGINT) AS b, CAST(count_if(NOT was_reached AND fully_compliant) AS BIGINT) AS c,
          CAST(count_if(NOT was_reached AND NOT fully_compliant) AS BIGINT) AS d FROM pairs WHERE screening_type IN {_FOUR} GROUP BY 1),
s AS (SELECT *, {_yates()} AS chi2 FROM k)
SELECT screening_type, a, b, c, d, chi2, 1 AS dof, {chi2_tail("chi2", "1")} AS p_value FROM s"""
)

OVERALL_REACH_COMPLIANCE_TEST = _with(
    f""", k AS (SELECT CAST(count_if(reached AND fully_compliant) AS BIGINT) AS a, CAST(count_if(reached AND NOT fully_compliant) AS BIGINT) AS b,
          CAST(count_if(NOT reached AND fully_compliant) AS BIGINT) AS c, CAST(count_if(NOT reached AND NOT fully_compliant) AS BIGINT) AS d FROM patients),
s AS (SELECT *, {_yates()} AS chi2 FROM k)
SELECT a, b, c, d, chi2, 1 AS dof, {chi2_tail("chi2", "1")} AS p_value FROM s"""
)

WITHIN_PATIENT_UPLIFT = _with(
    f""", k AS (SELECT patient_id, CAST(COUNT(*) AS DOUBLE) AS n, CAST(count_if(reached_ind) AS DOUBLE) AS r1, CAST(count_if(NOT reached_ind) AS DOUBLE) AS r0,
          CAST(count_if(screening_completed_ind) AS DOUBLE) AS c1, CAST(count_if(NOT screening_completed_ind) AS DOUBLE) AS c0,
          CAST(count_if(reached_ind AND screening_completed_ind) AS DOUBLE) AS a FROM targeted GROUP BY patient_id),
m AS (SELECT COUNT(*) AS compared, SUM(r1 * r0 / n * (a / r1 - (c1 - a) / r0)) / NULLIF(SUM(r1 * r0 / n), 0) AS uplift,
             pow(greatest(abs(SUM(a - r1 * c1 / n)) - 0.5, 0), 2) / NULLIF(SUM(r1 * r0 * c1 * c0 / (n * n * (n - 1))), 0) AS chi2
      FROM k WHERE r1 > 0 AND r0 > 0),
t AS (SELECT COUNT(*) AS patients, SUM(a) / NULLIF(SUM(r1), 0) - SUM(c1 - a) / NULLIF(SUM(r0), 0) AS raw_uplift FROM k)
SELECT patients, compared, raw_uplift, uplift, chi2, {chi2_tail("chi2", "1")} AS p_value FROM t, m"""
)

SCREENING_UPLIFT_TEST = _with(
    f""", k AS (SELECT screening_type, count_if(reached_ind AND screening_completed_ind) AS a, count_if(reached_ind AND NOT screening_completed_ind) AS b,
          count_if(NOT reached_ind AND screening_completed_ind) AS c, count_if(NOT reached_ind AND NOT screening_completed_ind) AS d
          FROM targeted WHERE screening_type IN {_FOUR} GROUP BY 1),
s AS (SELECT *, {_yates()} AS chi2 FROM k WHERE least(a, b, c, d) >= 5),
p AS (SELECT *, {chi2_tail("chi2", "1")} AS p_value FROM s),
e AS (SELECT *, (a + b + c + d) AS n FROM p)
SELECT screening_type, CAST(c AS DOUBLE) / (c + d) AS rate_not_reached, CAST(a AS DOUBLE) / (a + b) AS rate_reached,
       CAST(a AS DOUBLE) / (a + b) - CAST(c AS DOUBLE) / (c + d) AS uplift, chi2, p_value, least(4 * p_value, 1.0) AS p_corrected,
       p_value < 0.0125 AS significant,
       greatest(abs(a - (a + b) * (a + c) / n) / sqrt((a + b) * (a + c) / n), abs(b - (a + b) * (b + d) / n) / sqrt((a + b) * (b + d) / n),
                abs(c - (c + d) * (a + c) / n) / sqrt((c + d) * (a + c) / n), abs(d - (c + d) * (b + d) / n) / sqrt((c + d) * (b + d) / n)) AS max_abs_residual
FROM e"""
)

TYPE_COUNT_TESTS = _with(
    """, m AS (
  SELECT 'compliance_rate' AS measure, number_unique_types AS g, compliance_rate AS v FROM patients WHERE number_unique_types IN (1, 2, 3)
  UNION ALL SELECT 'num_eligible', number_unique_types, CAST(num_eligible AS DOUBLE) FROM patients WHERE number_unique_types IN (1, 2, 3)
  UNION ALL SELECT 'fully_compliant', number_unique_types, CAST(CAST(fully_compliant AS INTEGER) AS DOUBLE) FROM patients WHERE number_unique_types IN (1, 2, 3)),
mv AS (SELECT * FROM m WHERE v IS NOT NULL),
vc AS (SELECT measure, v, COUNT(*) AS t FROM mv GROUP BY ALL),
vr AS (SELECT measure, v, t, SUM(t) OVER (PARTITION BY measure ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM vc),
ranked AS (SELECT mv.measure, mv.g, coalesce(vr.below, 0) + (vr.t + 1) / 2.0 AS rk FROM mv JOIN vr USING (measure, v)),
grp AS (SELECT measure, g, COUNT(*) AS n, SUM(rk) AS r FROM ranked GROUP BY ALL),
ties AS (SELECT measure, SUM(CAST(t AS DOUBLE) * t * t - t) AS tt FROM vc GROUP BY measure),
tot AS (SELECT measure, SUM(n) AS nn, COUNT(*) AS k, SUM(r * r / n) AS s FROM grp GROUP BY measure),
h AS (SELECT tot.measure, k, CASE WHEN k >= 2 AND 1 - tt / (CAST(nn AS DOUBLE) * nn * nn - nn) > 0 THEN
        (12.0 / (nn * (nn + 1)) * s - 3 * (nn + 1)) / (1 - tt / (CAST(nn AS DOUBLE) * nn * nn - nn)) END AS h
      FROM tot JOIN ties USING (measure)),
cnt AS (SELECT measure, coalesce(SUM(CASE WHEN g = 1 THEN n END), 0) AS n1, coalesce(SUM(CASE WHEN g = 2 THEN n END), 0) AS n2,
               coalesce(SUM(CASE WHEN g = 3 THEN n END), 0) AS n3 FROM grp GROUP BY measure)
SELECT measure, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, CAST(n3 AS BIGINT) AS n3, h, CAST(k - 1 AS INTEGER) AS dof,
       """
    + chi2_tail("h", "(k - 1)")
    + """ AS p_value FROM h JOIN cnt USING (measure)"""
)

REACH_REPORT = _with(
    """, calls AS (SELECT isodow(latest_call_date) AS day, reached_ind FROM eligible WHERE reached_ind IS NOT NULL AND latest_call_date IS NOT NULL),
counts AS (
  SELECT CAST(w.weekday_no AS INTEGER) AS position, w.weekday, COUNT(c.day) AS t_calls, count_if(c.reached_ind) AS succ_calls
  FROM weekdays w LEFT JOIN calls c ON c.day = w.weekday_no GROUP BY ALL
  UNION ALL SELECT 8, 'All', COUNT(*), count_if(reached_ind) FROM calls)
SELECT *, round_even(100.0::DOUBLE * succ_calls / NULLIF(t_calls, 0), 1) AS reach_pct FROM counts"""
)

REFERENCE_SQL: dict[str, str] = {
    "reach_report": REACH_REPORT,
    "clean_outreach": CLEAN_OUTREACH,
    "outreach_token_values": OUTREACH_TOKEN_VALUES,
    "completion_by_type": COMPLETION_BY_TYPE,
    "reach_by_weekday": REACH_BY_WEEKDAY,
    "reach_by_weekday_bcs": REACH_BY_WEEKDAY_BCS,
    "reach_matrix": REACH_MATRIX,
    "call_reach_rate": CALL_REACH_RATE,
    "patient_reach_rate": PATIENT_REACH_RATE,
    "targeting_by_type": TARGETING_BY_TYPE,
    "repeated_incomplete": REPEATED_INCOMPLETE,
    "screening_type_counts": SCREENING_TYPE_COUNTS,
    "patient_compliance": PATIENT_COMPLIANCE,
    "compliance_overview": COMPLIANCE_OVERVIEW,
    "compliance_rate_distribution": COMPLIANCE_RATE_DISTRIBUTION,
    "compliance_rate_histogram": COMPLIANCE_RATE_HISTOGRAM,
    "rows_per_patient_type_summary": ROWS_PER_PATIENT_TYPE_SUMMARY,
    "patient_type_compliance": PATIENT_TYPE_COMPLIANCE,
    "full_compliance_by_type": FULL_COMPLIANCE_BY_TYPE,
    "compliance_by_reach": COMPLIANCE_BY_REACH,
    "patient_type_counts": PATIENT_TYPE_COUNTS,
    "compliance_by_type_count": COMPLIANCE_BY_TYPE_COUNT,
    "outreach_uplift": OUTREACH_UPLIFT,
    "call_lead_time": CALL_LEAD_TIME,
    "lead_time_box_summary": LEAD_TIME_BOX_SUMMARY,
    "compliance_by_lead_time": COMPLIANCE_BY_LEAD_TIME,
    "call_after_screening_rows": CALL_AFTER_SCREENING_ROWS,
    "weekday_reach_test": WEEKDAY_REACH_TEST,
    "type_reach_test": TYPE_REACH_TEST,
    "type_compliance_test": TYPE_COMPLIANCE_TEST,
    "lead_time_compliance_test": LEAD_TIME_COMPLIANCE_TEST,
    "reach_full_compliance_test": REACH_FULL_COMPLIANCE_TEST,
    "overall_reach_compliance_test": OVERALL_REACH_COMPLIANCE_TEST,
    "screening_uplift_test": SCREENING_UPLIFT_TEST,
    "type_count_tests": TYPE_COUNT_TESTS,
    "within_patient_uplift": WITHIN_PATIENT_UPLIFT,
}
