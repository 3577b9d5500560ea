"""Operators for tables with one row per ``month`` and key, so window size is bounded by the number of months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_index


def value_at_month_offset(
    column: str, month_offset: int, keys: Sequence[str] = ()
) -> Column:
    """Return the value ``month_offset`` calendar months later (earlier if negative); null if that month has no row."""
    window = Window.partitionBy(*keys).orderBy("month")
    target_month = F.add_months("month", month_offset)
    # Months can be missing, so check every row offset up to the month offset.
    row_offsets = (
        range(month_offset, 0) if month_offset < 0 else range(1, month_offset + 1)
    )
    candidates = [
        (F.lead("month", offset).over(window), F.lead(column, offset).over(window))
        for offset in row_offsets
    ]
    return F.coalesce(
        *[F.when(month == target_month, value) for month, value in candidates]
    )


def fill_missing_months(
    df: DataFrame, keys: Sequence[str] = (), through: Column | None = None
) -> DataFrame:
    """Add zero-filled rows for each key's missing months, from its first month to its last or to ``through``."""
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    fill_end = F.coalesce(
        F.add_months(next_month, -1), F.col("month") if through is None else through
    )
    gaps_df = df.withColumn("_gap", month_index(fill_end) - month_index("month"))
    measures = [name for name in df.columns if name != "month" and name not in keys]
    return (
        gaps_df.withColumn("_offset", F.explode(F.sequence(F.lit(0), "_gap")))
        .withColumn("month", F.add_months("month", "_offset"))
        .withColumns(
            {
                name: F.when(F.col("_offset") == 0, F.col(name)).otherwise(0)
                for name in measures
            }
        )
        .drop("_gap", "_offset")
    )
