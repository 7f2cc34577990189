"""Won and lost leads together: who wins them, why they are lost, and how sellers then deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkite.functions.dates import days_between, parse_datetime_to_date
from ledgerkite.functions.stats import safe_ratio
from ledgerkite.functions.text import strip_text
from ledgerkite.operators.ranks import exact_quantiles, join_on_keys


def closed_leads(fact: DataFrame, lost_leads: DataFrame) -> DataFrame:
    """One row per won or lost lead with the reps of its outcome; a lead lost and later won is won."""
    won = F.col("is_won") == 1
    kept = ("mql_id", "origin", "sdr_id", "sr_id", "is_won", "activated", "sales_cycle_days")
    lost = fact.where(~won).drop("sdr_id", "sr_id").join(lost_leads.select("mql_id", "sdr_id", "sr_id"), "mql_id")
    return fact.where(won).select(*kept).unionByName(lost.select(*kept))


def _outcomes(closed: DataFrame, *keys: str) -> DataFrame:
    won = F.col("is_won") == 1
    return closed.groupBy(*keys).agg(
        F.count_if(won).alias("won"), F.count_if(~won).alias("lost"), F.count_if(won & (F.col("activated") == 1)).alias("activated")
    )


def sdr_performance(fact: DataFrame, lost_leads: DataFrame) -> DataFrame:
    """Per development rep: win rate, quartiles of the sales cycle and activation of the sellers won."""
    closed = closed_leads(fact, lost_leads)
    cycles = exact_quantiles(closed, "sales_cycle_days", (0.25, 0.5, 0.75), ["sdr_id"], names=["q1_days", "median_days", "q3_days"])
    return join_on_keys(_outcomes(closed, "sdr_id"), cycles, ["sdr_id"], how="left").select(
        "sdr_id",
        "won",
        "lost",
        safe_ratio("won", F.col("won") + F.col("lost")).alias("win_rate"),
        F.coalesce("n", F.lit(0)).alias("n_cycles"),
        "q1_days",
        "median_days",
        "q3_days",
        "activated",
        safe_ratio("activated", "won").alias("activation_rate"),
    )


def rep_origin_conversion(fact: DataFrame, lost_leads: DataFrame) -> DataFrame:
    """Per closing rep and lead origin: results beside what the origin's overall rates would give."""
    own = _outcomes(closed_leads(fact, lost_leads).where(F.col("sr_id").isNotNull()), "sr_id", "origin")
    overall = own.groupBy("origin").agg(*[F.sum(c).alias(f"all_{c}") for c in ("won", "lost", "activated")])
    closed = F.col("won") + F.col("lost")
    usual_win = safe_ratio("all_won", F.col("all_won") + F.col("all_lost"))
    usual_activation = F.coalesce(safe_ratio("all_activated", "all_won"), F.lit(0.0))
    return join_on_keys(own, overall, ["origin"]).select(
        "sr_id",
        "origin",
        "won",
        "lost",
        safe_ratio("won", closed).alias("win_rate"),
        "activated",
        safe_ratio("activated", "won").alias("activation_rate"),
        (closed * usual_win).alias("expected_won"),
        (F.col("won") * usual_activation).alias("expected_activated"),
    )


def page_cycles(fact: DataFrame) -> DataFrame:
    """Per landing page: leads, valid sales cycles ``n`` and their median; pages without cycles are absent."""
    medians = exact_quantiles(fact, "sales_cycle_days", [0.5], ["landing_page_id"], names=["median_days"])
    return join_on_keys(medians, fact.groupBy("landing_page_id").agg(F.count(F.lit(1)).alias("leads")), ["landing_page_id"])


def landing_page_cycle_outliers(pages: DataFrame, k: float = 1.5) -> DataFrame:
    """Of the pages of :func:`page_cycles`, those whose median lies strictly outside ``k`` IQR of all medians."""
    spread = exact_quantiles(pages, "median_days", (0.25, 0.75), names=["q1", "q3"]).select(
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("low_fence"), (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("high_fence")
    )
    return join_on_keys(pages, spread, []).where("median_days < low_fence or median_days > high_fence").select(
        "landing_page_id", "leads", F.col("n").alias("n_cycles"), "median_days", "low_fence", "high_fence"
    )


def loss_reasons_by_origin(leads: DataFrame, deals: DataFrame, lost_leads: DataFrame) -> DataFrame:
    """Per origin and reason: leads lost for good, how many had reached a closing rep, and how soon."""
    reason = F.lower(strip_text(F.col("loss_reason")))
    lost = (
        leads.join(lost_leads, "mql_id")
        .join(deals.select("mql_id"), "mql_id", "left_anti")
        .select(
            "origin",
            F.when(reason != "", reason).otherwise("unknown").alias("loss_reason"),
            "sr_id",
            days_between("first_contact_date", parse_datetime_to_date("lost_date")).alias("days"),
        )
    )
    keys = ["origin", "loss_reason"]
    counts = lost.groupBy(*keys).agg(F.count(F.lit(1)).alias("lost"), F.count("sr_id").alias("reached_rep"))
    totals = counts.groupBy("origin").agg(F.sum("lost").alias("all_lost"))
    medians = exact_quantiles(lost.where("days >= 0"), "days", [0.5], keys, names=["median_days"]).drop("n")
    joined = join_on_keys(join_on_keys(counts, totals, ["origin"]), medians, keys, how="left")
    return joined.select(*keys, "lost", safe_ratio("lost", "all_lost").alias("share"), "reached_rep", "median_days")


def seller_delivery_scorecard(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller with delivered orders: how many arrived after the promised date, and buyers' scores.

    Orders and reviews are reduced to one row per order before they meet the sellers' orders.
    """
    delivered = (
        orders.where("order_status = 'delivered'")
        .groupBy("order_id")
        .agg(F.max("order_delivered_customer_date").alias("arrival"), F.max("order_estimated_delivery_date").alias("promise"))
    )
    scores = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    sold = lines.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    rows = sold.join(delivered, "order_id").join(scores, "order_id", "left")
    totals = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count("arrival").alias("timed"),
        F.count_if(F.col("arrival") > F.col("promise")).alias("late"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.sum("score").alias("score"),
    )
    return totals.select(
        "seller_id", "delivered", "timed", "late", safe_ratio("late", "timed").alias("late_rate"), "reviews", safe_ratio("score", "reviews").alias("mean_score")
    )
