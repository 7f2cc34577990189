"""How soon won sellers activate, without counting recent wins as failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerkite.functions.dates import days_between
from ledgerkite.marketplace.sellers import DELIVERED
from ledgerkite.operators.ranks import join_on_keys


def product_limit(events: DataFrame, by: str, day: str, happened: str) -> DataFrame:
    """Kaplan-Meier estimate per ``by``: one row for every day on which something happened.

    ``events`` has one row per subject: its last observed ``day`` and whether it ``happened`` then.
    Subjects are counted per day first, so the running totals go over days, not subjects. The share
    ``remaining`` comes with Greenwood's standard error, which is undefined once nobody remains.
    """
    per_day = events.groupBy(by, day).agg(F.count(F.lit(1)).alias("left_risk"), F.count_if(F.col(happened)).alias("ended"))
    at_risk = F.sum("left_risk").over(W.partitionBy(by).orderBy(F.desc(day)))
    counted = per_day.withColumn("at_risk", at_risk).where("ended > 0")
    so_far = W.partitionBy(by).orderBy(day)
    n, d = F.col("at_risk").cast("double"), F.col("ended").cast("double")
    remaining = F.product((n - d) / n).over(so_far)
    variance = F.sum(F.try_divide(d, n * (n - d))).over(so_far)
    return counted.select(by, day, "at_risk", "ended", remaining.alias("remaining"), F.when(n > d, remaining * F.sqrt(variance)).alias("std_error"))


def activation_survival(leads: DataFrame, deals: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per lead origin and day since winning: sellers at risk, activated, and the share not yet activated.

    A seller activates with the first delivered order bought on or after the day of winning, and is
    otherwise observed until the last purchase of the data. Sellers won after that are left out.
    Orders are reduced to one row per seller and day before they meet the deals.
    """
    won = leads.join(deals, "mql_id").select("mql_id", "origin", "seller_id", "won_date")
    bought = orders.where(F.col("order_status") == DELIVERED).select("order_id", "order_purchase_date").distinct()
    sold = lines.select("order_id", "seller_id").distinct().join(won.select("seller_id"), "seller_id", "left_semi")
    days = sold.join(bought, "order_id").select("seller_id", "order_purchase_date").distinct()
    first = won.join(days, "seller_id").where("order_purchase_date >= won_date").groupBy("mql_id", "seller_id").agg(F.min("order_purchase_date").alias("activated_on"))
    end = orders.agg(F.max("order_purchase_date").alias("data_end"))
    observed = join_on_keys(won.join(first, ["mql_id", "seller_id"], "left"), end, []).where("won_date <= data_end")
    events = observed.select("origin", days_between("won_date", F.coalesce("activated_on", "data_end")).alias("day"), F.col("activated_on").isNotNull().alias("activated"))
    curve = product_limit(events, "origin", "day", "activated")
    return curve.select("origin", "day", "at_risk", F.col("ended").alias("activated"), F.col("remaining").alias("not_activated"), "std_error")
