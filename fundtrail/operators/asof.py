"""As-of join at day granularity."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join


def join_nearest_days(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str] = (),
    tie_break: Callable[[str], Column] = F.min,
) -> DataFrame:
    """As-of join `df` to `events` on `keys`, matching the nearest event in each direction from each row's `day`.

    Adds the structs `before` (the latest event on or before the day) and `after` (the earliest on or
    after it). Each holds the event's `day` and `value_cols`, or is null if there is no match. `tie_break`
    chooses among same-day events by `value_cols`. Null keys and days never match.

    Both sides are first aggregated to one row per key and day. This avoids a many-to-many join and bounds
    each window partition by the number of distinct days. `df` is scanned several times, `events` once.
    """
    join_keys = [*keys, "day"]
    query_days = df.select(*join_keys).dropna()
    candidate_events = lookup_join(
        events, query_days.select(*keys).distinct(), keys, "left_semi"
    ).dropna(subset="day")
    timeline = (
        union_by_name(
            [
                query_days.withColumn("asked", F.lit(True)),
                candidate_events.select(
                    *join_keys, F.struct("day", *value_cols).alias("event")
                ),
            ]
        )
        .groupBy(*join_keys)
        .agg(F.max("asked").alias("asked"), tie_break("event").alias("event"))
    )

    def get_last_event(order: Column) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last("event", ignorenulls=True).over(window)

    nearest = timeline.withColumns(
        {"before": get_last_event(F.asc("day")), "after": get_last_event(F.desc("day"))}
    )
    return lookup_join(
        df, nearest.filter("asked").select(*join_keys, "before", "after"), join_keys
    )
