"""A forward as-of join that avoids a per-key cross product of probes and events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each key's timeline is bucketed into slices of this length to spread a hot key across many tasks.
SLICE_SECONDS = 60


def with_next_event(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, *event_columns: str
) -> DataFrame:
    """Add an `event` struct with the key's first event at or after the probe's `time_col`, or null if there is none.

    The first event column is the event time; the others break ties. Probes and events are deduplicated by key and
    timestamp. One window finds the next event within a slice, and a second, over one row per slice, finds
    the first event in any later slice.
    """
    event_structs = events.select(
        key,
        F.col(event_columns[0]).alias(time_col),
        F.struct(*event_columns).alias("event"),
    )
    timeline = event_structs.unionByName(
        probes.select(key, time_col), allowMissingColumns=True
    )
    timeline = timeline.groupBy(key, time_col).agg(F.min("event").alias("event"))
    timeline = timeline.withColumn(
        "slice", F.floor(F.unix_seconds(time_col) / SLICE_SECONDS)
    )

    slices = timeline.groupBy(key, "slice").agg(F.min("event").alias("event"))
    next_after_slice = slices.select(
        key, "slice", _first_event([key], "slice", -1).alias("later")
    )
    next_in_slice = timeline.select(
        key,
        "slice",
        time_col,
        _first_event([key, "slice"], time_col, 0).alias("within"),
    )
    next_events = next_in_slice.join(next_after_slice, [key, "slice"]).select(
        key, time_col, F.coalesce("within", "later").alias("event")
    )
    return probes.join(next_events, [key, time_col])


def _first_event(partition_columns: list[str], time_col: str, frame_end: int) -> Column:
    descending_window = Window.partitionBy(*partition_columns).orderBy(F.desc(time_col))
    return F.min("event").over(
        descending_window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
