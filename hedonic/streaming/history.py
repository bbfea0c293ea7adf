"""Past states of listings, each with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.sources.tables import KEY
from hedonic.streaming.feed import ATTRIBUTES, KINDS, distinct_events, utc_day


def listing_periods(feed: DataFrame, base: DataFrame) -> DataFrame:
    """One row for each listing and time at which it changed: its state from then on.

    ``valid_to`` is the time of the next change, null for the latest state. Events apply in the
    order of event time and ``feed_id``, so a late event splits the period that it falls
    into, and the order of arrival changes nothing. Attributes that no event has set yet come
    from the listing's row in ``base``. A withdrawal keeps the attributes and ends the status ``active``.

    A listing may have very many events. They are first reduced to one row for each time, then
    to one for each day; only the days of a listing are walked through in order, and each day
    then starts from the state that the days before it left.
    """
    sets = F.col("kind").isin("list", "revise")
    times = (distinct_events(feed).filter(F.col("kind").isin(*KINDS))
             .groupBy(KEY, "event_time")
             .agg(*[F.max_by(a, F.when(sets & F.col(a).isNotNull(), F.col("feed_id"))).alias(a) for a in ATTRIBUTES],
                  F.max_by("kind", "feed_id").alias("kind"))
             .withColumn("day", utc_day("event_time")))
    days = times.groupBy(KEY, "day").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("event_time"))).alias(a) for a in ATTRIBUTES],
        F.min("event_time").alias("first_time"))
    by_day = Window.partitionBy(KEY).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(KEY, "day", F.lead("first_time").over(by_day).alias("next_time"),
                       *[F.last(a, ignorenulls=True).over(earlier).alias(f"before_{a}") for a in ATTRIBUTES])
    start = base.select(KEY, *[F.col(a).alias(f"base_{a}") for a in ATTRIBUTES])
    within = Window.partitionBy(KEY, "day").orderBy("event_time")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = times.select(KEY, "day", "event_time", "kind", F.lead("event_time").over(within).alias("later"),
                          *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in ATTRIBUTES])
    return (states.join(days.join(start, KEY, "left"), [KEY, "day"])
            .select(KEY, F.col("event_time").alias("valid_from"), F.coalesce("later", "next_time").alias("valid_to"),
                    F.when(F.col("kind") == "withdraw", "withdrawn").otherwise("active").alias("status"),
                    *[F.coalesce(a, f"before_{a}", f"base_{a}").alias(a) for a in ATTRIBUTES]))
