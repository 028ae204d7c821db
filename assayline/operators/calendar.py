"""Calendar periods and contiguous date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.times import period_start


def get_date_bounds(df: DataFrame, column: str = "event_date") -> tuple[Column, Column]:
    """Eagerly compute a column's min and max dates as literals. Both are null for empty input."""
    epoch_day = F.unix_date(column)
    min_day, max_day = df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    return _date_literal(min_day), _date_literal(max_day)


def explode_periods(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one per ``grain``, with the ``period_start`` of its ``event_date``."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("event_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return df.select("*", F.inline(F.array(*periods)))


def _date_literal(epoch_day: int | None) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day).cast("int"))
