"""Credit for won sellers, shared among the channels that touched them before the win."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerkite.functions.dates import parse_datetime_to_date
from ledgerkite.functions.text import recode
from ledgerkite.marketplace.staging import ORIGIN_MISSING, ORIGIN_RECODES


def multi_touch_attribution(fact: DataFrame, deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Per channel: wins by lead origin beside first-touch, last-touch and linear credit.

    A win's journey is its distinct touches up to the day it was won; without any, its origin is
    the only touch. Every win gives one credit per model, split equally among the touches that
    count. Touches are reduced to one row per win and channel before they meet the funnel fact, so
    a lead with very many touches costs no more than another one from there on.
    """
    before_win = touches.join(deals.select("mql_id", "won_date"), "mql_id").where(parse_datetime_to_date("touched_at") <= F.col("won_date"))
    steps = (
        before_win.select("mql_id", "channel", "touched_at")
        .distinct()
        .groupBy("mql_id", "channel")
        .agg(F.count(F.lit(1)).alias("touches"), F.min("touched_at").alias("first_at"), F.max("touched_at").alias("last_at"))
    )
    wins = fact.where("is_won = 1").select("mql_id", "origin", F.coalesce("gmv", F.lit(0)).cast("double").alias("gmv"))
    journey = W.partitionBy("mql_id")

    def share(weight: F.Column) -> F.Column:
        return weight / F.sum(weight).over(journey)

    untouched = F.col("touches").isNull()
    # A channel is touched at most once at a time, so the ends of a journey are counted by channel.
    at_end = lambda c, end: F.when(untouched | (F.col(c) == end(c).over(journey)), 1.0).otherwise(0.0)
    credited = wins.join(steps, "mql_id", "left").select(
        "mql_id",
        "origin",
        "gmv",
        F.when(untouched, F.col("origin")).otherwise(recode("channel", ORIGIN_RECODES, null_as=ORIGIN_MISSING)).alias("channel"),
        share(at_end("first_at", F.min)).alias("first_touch"),
        share(at_end("last_at", F.max)).alias("last_touch"),
        share(F.coalesce("touches", F.lit(1)).cast("double")).alias("linear"),
        (F.row_number().over(journey.orderBy("channel")) == 1).alias("counts_origin"),
    )
    none = F.lit(0.0)
    touched = F.struct(F.col("channel"), F.lit(0).alias("origin_win"), F.col("mql_id").alias("touched"), "first_touch", "last_touch", "linear", (F.col("linear") * F.col("gmv")).alias("linear_gmv"))
    by_origin = F.struct(
        F.col("origin").alias("channel"),
        F.col("counts_origin").cast("int").alias("origin_win"),
        F.lit(None).cast("string").alias("touched"),
        *[none.alias(c) for c in ("first_touch", "last_touch", "linear", "linear_gmv")],
    )
    return (
        credited.select(F.inline(F.array(touched, by_origin)))
        .groupBy("channel")
        .agg(
            F.sum("origin_win").alias("origin_wins"),
            F.count_distinct("touched").alias("touched_wins"),
            *[F.sum(c).alias(c) for c in ("first_touch", "last_touch", "linear", "linear_gmv")],
        )
    )


START, WON, NOT_WON = "start", "won", "not won"


def journey_steps(leads: DataFrame, deals: DataFrame, touches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps of all leads' journeys, and the channels of each lead.

    The first table counts ``(source, target, steps)`` between channels and from :data:`START` to
    :data:`WON` or :data:`NOT_WON`; the second has one row per lead and channel. A lead's touches are
    put in order day by day, and the days then joined, so a lead with very many touches isn't sorted as
    a whole in one task.
    """
    ended = leads.select("mql_id", "origin").join(deals.select("mql_id", "won_date", F.lit(True).alias("is_won")), "mql_id", "left")
    ended = ended.withColumn("is_won", F.coalesce("is_won", F.lit(False)))
    counted = touches.select("mql_id", "channel", "touched_at").distinct().join(ended.drop("origin"), "mql_id")
    counted = counted.where(~F.col("is_won") | (parse_datetime_to_date("touched_at") <= F.col("won_date")))
    place = F.struct("touched_at", recode("channel", ORIGIN_RECODES, null_as=ORIGIN_MISSING).alias("channel"))
    placed = counted.select("mql_id", F.substring("touched_at", 1, 10).alias("day"), place.alias("place"))

    within = placed.select(F.col("place.channel").alias("source"), F.lead("place.channel").over(W.partitionBy("mql_id", "day").orderBy("place")).alias("target"))
    ends = placed.groupBy("mql_id", "day").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    journey = W.partitionBy("mql_id").orderBy("day")
    joined = ends.select("mql_id", F.col("first.channel").alias("first"), F.col("last.channel").alias("last"), F.lead("first.channel").over(journey).alias("next"), F.lag("day").over(journey).isNull().alias("begins"))
    untouched = ended.join(ends.select("mql_id"), "mql_id", "left_anti").select("mql_id", F.col("origin").alias("first"), F.col("origin").alias("last"), F.lit(None).cast("string").alias("next"), F.lit(True).alias("begins"))
    result = F.when(F.col("is_won"), WON).otherwise(NOT_WON)
    step = lambda source, target: F.struct(source.alias("source"), target.alias("target"))
    between = joined.unionByName(untouched).join(ended.select("mql_id", "is_won"), "mql_id").select(
        F.inline(F.array(step(F.col("last"), F.coalesce("next", result)), step(F.lit(START), F.when(F.col("begins"), F.col("first")))))
    )
    steps = within.unionByName(between).where("target is not null").groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps"))
    seen = placed.select("mql_id", F.col("place.channel").alias("channel")).distinct().unionByName(untouched.select("mql_id", F.col("first").alias("channel")))
    return steps, seen.join(ended.select("mql_id", "is_won"), "mql_id")


def removal_effects(steps: dict[tuple[str, str], int], channels: list[str]) -> dict[str, float | None]:
    """For each channel, the share of wins lost when every walk that reaches it ends unwon; null without wins."""
    number = {name: i for i, name in enumerate([START, *channels])}
    onward, won = np.zeros((len(number), len(number))), np.zeros(len(number))
    leaving = np.zeros(len(number))
    for (source, target), count in steps.items():
        leaving[number[source]] += count
        if target in number:
            onward[number[source], number[target]] += count
        elif target == WON:
            won[number[source]] += count
    scale = np.maximum(leaving, 1)
    onward, won = onward / scale[:, None], won / scale

    def chance(without: int | None = None) -> float:
        passing, ending = onward.copy(), won.copy()
        if without is not None:
            passing[without], ending[without] = 0, 0
        return float(np.linalg.solve(np.eye(len(number)) - passing, ending)[0])

    whole = chance()
    return {c: 1 - chance(number[c]) / whole if whole > 0 else None for c in channels}


def channel_removal_effect(leads: DataFrame, deals: DataFrame, touches: DataFrame) -> DataFrame:
    """Per channel: journeys with it, those won, the share of wins it can't be spared for, and its credit.

    Journeys of won and unwon leads are steps of one Markov chain. Only its step counts, a row per
    pair of channels, reach the driver, which solves it once per channel.
    """
    steps, seen = journey_steps(leads, deals, touches)
    counts = seen.groupBy("channel").agg(F.count(F.lit(1)).alias("journeys"), F.count_if("is_won").alias("won_journeys")).collect()
    won = leads.join(deals, "mql_id").count()
    effects = removal_effects({(r.source, r.target): r.steps for r in steps.collect()}, sorted(r.channel for r in counts))
    total = sum(e for e in effects.values() if e is not None)
    share = lambda effect: None if effect is None else won * effect / total
    rows = [(r.channel, r.journeys, r.won_journeys, effects[r.channel], share(effects[r.channel])) for r in counts]
    return leads.sparkSession.createDataFrame(rows, "channel string, journeys long, won_journeys long, removal_effect double, credit double")
