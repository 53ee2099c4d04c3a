"""What changed in the bars after a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.schemas import BAR_VALUE_COLUMNS


def past_states(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """``symbol, date, since, until, change``: when a bar was other than it is now.

    From ``since`` (null: ever) until just before ``until`` the bar was still
    missing (``added``), had other values (``changed``), or was there though it
    is gone now (``removed``).  ``bars`` hold one good bar per key with its
    ``loaded_at``; ``updates`` are corrections, the latest of which overrides the
    loaded bar whenever that arrives.
    """
    values = F.struct(*[F.col(c).cast("double").alias(c) for c in BAR_VALUE_COLUMNS])
    loaded = bars.select("symbol", "date", F.col("loaded_at").alias("at"), F.lit(-1).cast("long").alias("id"),
                         values.alias("loaded"), F.lit(None).cast("boolean").alias("is_kept"), F.lit(None).cast(
                             "struct<" + ",".join(f"{c}:double" for c in BAR_VALUE_COLUMNS) + ">").alias("corrected"))
    corrected = updates.select("symbol", "date", F.col("updated_at").alias("at"), F.col("update_id").alias("id"), F.lit(None).alias("loaded"),
                               (F.col("action") == "upsert").alias("is_kept"), values.alias("corrected"))
    key = Window.partitionBy("symbol", "date")
    order = key.orderBy("at", "id")

    def state(window):
        last = lambda name: F.last(name, ignorenulls=True).over(window)
        return F.when(last("is_kept").isNull(), last("loaded")).when(last("is_kept"), last("corrected"))

    events = loaded.unionByName(corrected).select(
        "symbol", "date", "at", F.lag("at").over(order).alias("since"),
        state(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        state(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"))
    change = (F.when(F.col("before").isNull() & F.col("now").isNotNull(), "added")
              .when(F.col("before").isNotNull() & F.col("now").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("now")), "changed"))
    return events.select("symbol", "date", "since", F.col("at").alias("until"), change.alias("change")).where("change IS NOT NULL")
