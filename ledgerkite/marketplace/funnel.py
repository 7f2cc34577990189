"""Lead -> won -> activated funnel: the one-row-per-lead fact and the reports read from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkite.functions.dates import days_between
from ledgerkite.functions.stats import safe_ratio
from ledgerkite.marketplace.sellers import seller_kpis
from ledgerkite.operators.describe import with_share
from ledgerkite.operators.ranks import exact_quantiles, join_on_keys

GMV_TIERS = ("Q1 Low", "Q2 Medium", "Q3 High", "Q4 Top")

DEAL_COLUMNS = (
    "seller_id",
    "sdr_id",
    "sr_id",
    "won_date",
    "business_segment",
    "lead_type",
    "business_type",
    "declared_monthly_revenue",
)

FACT_COLUMNS = (
    "mql_id",
    "first_contact_date",
    "landing_page_id",
    "origin",
    "seller_id",
    "sdr_id",
    "sr_id",
    "business_segment",
    "lead_type",
    "business_type",
    "won_date",
    "is_won",
    "activated",
    "sales_cycle_days",
    "days_to_activation",
    "t_orders_delivered",
    "t_orders_canceled",
    "gmv",
    "aov",
    "canc_rate",
    "gmv_tier",
)


def enrich_leads(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Every staged lead with its staged deal's fields (null when not won)."""
    return leads.join(deals, "mql_id", "left").select("mql_id", "landing_page_id", "origin", "first_contact_date", *DEAL_COLUMNS)


def funnel_fact(leads: DataFrame, deals: DataFrame, summary: DataFrame, with_tier: bool = True) -> DataFrame:
    """One row per lead: won and activated flags, sales cycle, days to activation, KPIs, GMV tier.

    Deals carry a marker so a won lead is recognised even when a deal column is null. KPIs join
    on the seller; GMV, AOV and cancellation rate are kept only for activated sellers, and the
    tier cut points are exact quartiles of GMV over activated rows. Reports that never read the
    tier pass ``with_tier=False`` and skip the quartile computation (``gmv_tier`` is then null).
    """
    kpis = seller_kpis(summary, keep=("first_order_date_delivered",))
    marked = deals.withColumn("_won", F.lit(1))
    enriched = leads.join(marked, "mql_id", "left")
    # Most leads are never won and carry a null seller: joined by seller they would all hash to
    # one partition. They take null KPI columns directly; only won leads join the KPIs.
    kpi_cols = [c for c in kpis.columns if c != "seller_id"]
    unsold = enriched.where(F.col("seller_id").isNull()).withColumns(
        {c: F.lit(None).cast(kpis.schema[c].dataType) for c in kpi_cols}
    )
    sold = enriched.where(F.col("seller_id").isNotNull()).join(kpis, "seller_id", "left")
    fact = sold.unionByName(unsold)
    is_won = F.coalesce(F.col("_won"), F.lit(0)).cast("int")
    activated = F.when((is_won == 1) & (F.col("t_orders_delivered") > 0), 1).otherwise(0).cast("int")
    cycle = days_between("first_contact_date", "won_date")
    fact = fact.select(
        "mql_id",
        "first_contact_date",
        "landing_page_id",
        "origin",
        "seller_id",
        "sdr_id",
        "sr_id",
        "business_segment",
        "lead_type",
        "business_type",
        "won_date",
        is_won.alias("is_won"),
        activated.alias("activated"),
        F.when((is_won == 1) & (cycle >= 0), cycle).cast("int").alias("sales_cycle_days"),
        F.when(activated == 1, days_between("won_date", "first_order_date_delivered")).cast("int").alias("days_to_activation"),
        "t_orders_delivered",
        "t_orders_canceled",
        F.when(activated == 1, F.col("gmv")).cast("decimal(28,2)").alias("gmv"),
        F.when(activated == 1, F.col("aov")).alias("aov"),
        F.when(activated == 1, F.col("canc_rate")).alias("canc_rate"),
    )
    if not with_tier:
        return fact.withColumn("gmv_tier", F.lit(None).cast("string")).select(*FACT_COLUMNS)
    return with_gmv_tier(fact).select(*FACT_COLUMNS)


def gmv_cut_points(fact: DataFrame) -> DataFrame:
    """One row: exact 25/50/75% cut points (q1, q2, q3) of GMV over activated rows."""
    activated = fact.where(F.col("activated") == 1).select("gmv")
    return exact_quantiles(activated, "gmv", (0.25, 0.5, 0.75), names=["q1", "q2", "q3"]).drop("n")


def with_gmv_tier(fact: DataFrame) -> DataFrame:
    """Attach ``gmv_tier`` (activated rows only) and the cut points q1, q2, q3.

    The cut points are a global aggregate of at most one row, broadcast to the fact; no join
    back on the lead key is needed.
    """
    joined = join_on_keys(fact, gmv_cut_points(fact), [], how="left")
    v = F.col("gmv").cast("double")
    tier = (
        F.when((F.col("activated") != 1) | v.isNull(), F.lit(None).cast("string"))
        .when(v <= F.col("q1"), F.lit(GMV_TIERS[0]))
        .when(v <= F.col("q2"), F.lit(GMV_TIERS[1]))
        .when(v <= F.col("q3"), F.lit(GMV_TIERS[2]))
        .otherwise(F.lit(GMV_TIERS[3]))
    )
    return joined.withColumn("gmv_tier", tier)


def seller_gmv_tiers(fact: DataFrame) -> DataFrame:
    """Activated sellers labelled by exact GMV quartile cut points, cut points repeated per row."""
    # One row per seller: a seller won through several leads carries the same GMV on each.
    activated = fact.where(F.col("activated") == 1).select("seller_id", "gmv", "activated").dropDuplicates(["seller_id"])
    return with_gmv_tier(activated).select("seller_id", "gmv", "gmv_tier", "q1", "q2", "q3")


def funnel_overview(fact: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Volumes per stage with step and end-to-end rates; an optional cutoff restricts the
    activation step to sellers won on or before it (both terms)."""
    won, act = F.col("is_won") == 1, F.col("activated") == 1
    in_window = F.lit(True) if cutoff is None else (F.col("won_date") <= F.lit(cutoff))
    agg = fact.agg(
        F.count(F.lit(1)).alias("mql"),
        F.count_if(won).alias("won"),
        F.count_if(act).alias("activated"),
        F.count_if(won & in_window).alias("_won_c"),
        F.count_if(act & in_window).alias("_act_c"),
    )
    rows = F.array(
        F.struct(F.lit("mql").alias("stage"), F.col("mql").alias("volume"), F.lit(None).cast("double").alias("step_rate")),
        F.struct(F.lit("won").alias("stage"), F.col("won").alias("volume"), safe_ratio("won", "mql").alias("step_rate")),
        F.struct(F.lit("activated").alias("stage"), F.col("activated").alias("volume"), safe_ratio("_act_c", "_won_c").alias("step_rate")),
    )
    return agg.select("mql", F.inline(rows)).select("stage", "volume", "step_rate", safe_ratio("volume", "mql").alias("overall_rate"))


def conversion_by(fact: DataFrame, key: str) -> DataFrame:
    """Leads, won and activated counts with win and activation rates per value of ``key``."""
    won, act = F.col("is_won") == 1, F.col("activated") == 1
    agg = fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(won).alias("won"), F.count_if(act).alias("activated")
    )
    return agg.withColumn("win_rate", safe_ratio("won", "leads")).withColumn("activation_rate", safe_ratio("activated", "won"))


def channel_conversion(fact: DataFrame) -> DataFrame:
    conv = with_share(conversion_by(fact, "origin"), "leads", "lead_share")
    return conv.select("origin", "leads", "lead_share", "won", "activated", "win_rate", "activation_rate")


def landing_page_conversion(fact: DataFrame, min_leads: int = 20) -> DataFrame:
    conv = conversion_by(fact, "landing_page_id").where(F.col("leads") >= min_leads)
    return conv.select(
        "landing_page_id", "leads", "won", "activated", "win_rate", "activation_rate", (F.col("won") == 0).alias("no_wins")
    )


def landing_page_coverage(fact: DataFrame, min_leads: int = 20) -> DataFrame:
    pages = fact.groupBy("landing_page_id").agg(F.count(F.lit(1)).alias("leads"))
    above = F.col("leads") >= min_leads
    agg = pages.agg(
        F.count_if(above).alias("_p1"),
        F.sum(F.when(above, F.col("leads")).otherwise(0)).alias("_l1"),
        F.count_if(~above).alias("_p0"),
        F.sum(F.when(~above, F.col("leads")).otherwise(0)).alias("_l0"),
        F.count(F.lit(1)).alias("_pages"),
        F.coalesce(F.sum("leads"), F.lit(0)).alias("_leads"),
    )
    rows = F.array(
        F.struct(F.lit("at_least_min").alias("band"), F.col("_p1").alias("pages"), F.coalesce("_l1", F.lit(0)).cast("long").alias("leads")),
        F.struct(F.lit("below_min").alias("band"), F.col("_p0").alias("pages"), F.coalesce("_l0", F.lit(0)).cast("long").alias("leads")),
    )
    return agg.select("_pages", "_leads", F.inline(rows)).select(
        "band",
        "pages",
        "leads",
        safe_ratio("pages", "_pages").alias("page_share"),
        safe_ratio("leads", "_leads").alias("lead_share"),
    )


def sales_cycle_summary(fact: DataFrame) -> DataFrame:
    """One row describing the valid sales cycles; every statistic is null when there are none."""
    c = F.col("sales_cycle_days")
    moments = fact.agg(
        F.count(c).alias("n"), F.min(c).alias("min_days"), F.max(c).alias("max_days"), F.avg(c).alias("mean_days")
    )
    qs = exact_quantiles(fact.select("sales_cycle_days"), "sales_cycle_days", (0.25, 0.5, 0.75), names=["q1", "median", "q3"])
    out = join_on_keys(moments, qs.drop("n"), [], how="left")
    return out.select("n", F.col("min_days").cast("int"), "q1", "median", "q3", F.col("max_days").cast("int"), "mean_days")


def sales_cycle_by_origin(fact: DataFrame) -> DataFrame:
    cycles = fact.where(F.col("sales_cycle_days").isNotNull())
    med = exact_quantiles(cycles, "sales_cycle_days", [0.5], ["origin"], names=["median_days"])
    means = cycles.groupBy("origin").agg(F.avg("sales_cycle_days").alias("mean_days"))
    return join_on_keys(med, means, ["origin"]).select(F.col("origin"), F.col("n").alias("n_cycles"), "median_days", "mean_days")


def rep_performance(fact: DataFrame, min_won: int = 10) -> DataFrame:
    won = fact.where((F.col("is_won") == 1) & F.col("sr_id").isNotNull())
    act = F.col("activated") == 1
    agg = won.groupBy("sr_id").agg(
        F.count(F.lit(1)).alias("won"),
        F.count_if(act).alias("activated"),
        F.avg(F.when(act, F.col("gmv").cast("double"))).alias("gmv_per_activated"),
        F.avg(F.when(act, F.col("canc_rate"))).alias("mean_canc_rate"),
    ).where(F.col("won") >= min_won)
    med = exact_quantiles(won, "sales_cycle_days", [0.5], ["sr_id"], names=["median_cycle_days"]).drop("n")
    joined = agg.join(med, "sr_id", "left")
    return joined.select(
        "sr_id",
        "won",
        "activated",
        "median_cycle_days",
        safe_ratio("activated", "won").alias("activation_rate"),
        "gmv_per_activated",
        "mean_canc_rate",
    )


def rep_cycle_correlation(reps: DataFrame) -> DataFrame:
    """Unweighted Pearson correlation across reps of median cycle and activation rate.

    Computed from covariance and deviations so a zero-variance column gives null, not an error.
    """
    r = reps.where(F.col("median_cycle_days").isNotNull())
    x, y = F.col("median_cycle_days"), F.col("activation_rate")
    agg = r.agg(F.count(F.lit(1)).alias("n_reps"), F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    denom = F.col("_sx") * F.col("_sy")
    pearson = F.when((F.col("n_reps") >= 2) & (denom > 0), F.try_divide(F.col("_cov"), denom))
    # Clamp rounding noise into [-1, 1]; greatest/least skip nulls, so keep a null result null.
    clamped = F.when(pearson.isNotNull(), F.least(F.greatest(pearson, F.lit(-1.0)), F.lit(1.0)))
    return agg.select("n_reps", clamped.alias("pearson_r"))


def funnel_quality(fact: DataFrame, staged_orders: DataFrame, raw_leads: DataFrame) -> DataFrame:
    """Negative cycles, never-activated and zombie sellers, wins after the order data ends.

    A won lead without a delivered-order count has no row in the seller summary the fact was built on.
    """
    won = F.col("is_won") == 1
    order_end = staged_orders.agg(F.max("order_purchase_date").alias("order_data_end"))
    null_origin = raw_leads.agg(F.count_distinct(F.when(F.col("origin").isNull(), F.col("mql_id"))).alias("null_origin_raw"))
    counts = join_on_keys(fact, order_end, []).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(won).alias("won"),
        F.count_if(won & (F.col("won_date") < F.col("first_contact_date"))).alias("negative_cycles"),
        F.count_if(won & (F.col("activated") == 0)).alias("not_activated"),
        F.count_if(won & F.col("t_orders_delivered").isNull()).alias("zombies"),
        F.count_if(won & (F.col("won_date") > F.col("order_data_end"))).alias("won_after_order_end"),
    )
    return join_on_keys(join_on_keys(counts, order_end, []), null_origin, []).select("leads", "won", "negative_cycles", "not_activated", "zombies", "order_data_end", "won_after_order_end", "null_origin_raw")


def zombie_sellers(deals: DataFrame, summary: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Won sellers with no delivered or canceled order data, flagged when they have any line at all."""
    zombies = deals.join(summary.select("seller_id"), "seller_id", "left_anti")
    line_sellers = raw_lines.select("seller_id").distinct().withColumn("has_any_line", F.lit(True))
    out = zombies.join(line_sellers, "seller_id", "left")
    return out.select("mql_id", "seller_id", "won_date", F.coalesce("has_any_line", F.lit(False)).alias("has_any_line"))


def seller_activation_cohorts(fact: DataFrame, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of winning: won sellers, activated sellers, activated within each horizon of
    days, activation rate and the exact median days from win to first delivered order.

    A seller whose first delivered order predates the win counts as activated within every
    horizon (negative days).
    """
    won = fact.where(F.col("is_won") == 1).withColumn("won_month", F.trunc("won_date", "month"))
    act = F.col("activated") == 1
    days = F.col("days_to_activation")
    agg = won.groupBy("won_month").agg(
        F.count(F.lit(1)).alias("won"),
        F.count_if(act).alias("activated"),
        *[F.count_if(act & (days <= h)).alias(f"activated_within_{h}d") for h in horizons],
    )
    median = exact_quantiles(won.where(act), "days_to_activation", [0.5], ["won_month"], names=["median_days_to_activation"]).drop("n")
    out = join_on_keys(agg, median, ["won_month"], how="left")
    return out.select(
        "won_month",
        "won",
        "activated",
        *[f"activated_within_{h}d" for h in horizons],
        safe_ratio("activated", "won").alias("activation_rate"),
        "median_days_to_activation",
    )


def rep_segment_conversion(fact: DataFrame, min_won: int = 10) -> DataFrame:
    """Per sales rep and declared business segment, for reps with at least ``min_won`` won
    sellers overall: won, activated, activation rate and mean GMV per activated seller.

    Won rows are aggregated per (rep, segment) first; the rep totals that decide which reps
    qualify are a window over that small aggregate, not over the fact.
    """
    won = fact.where((F.col("is_won") == 1) & F.col("sr_id").isNotNull())
    act = F.col("activated") == 1
    agg = won.groupBy("sr_id", "business_segment").agg(
        F.count(F.lit(1)).alias("won"),
        F.count_if(act).alias("activated"),
        F.avg(F.when(act, F.col("gmv").cast("double"))).alias("gmv_per_activated"),
    )
    rep_won = F.sum("won").over(Window.partitionBy("sr_id"))
    qualified = agg.withColumn("rep_won", rep_won.cast("long")).where(F.col("rep_won") >= min_won)
    return qualified.select(
        "sr_id",
        "business_segment",
        "rep_won",
        "won",
        "activated",
        safe_ratio("activated", "won").alias("activation_rate"),
        "gmv_per_activated",
    )
