"""Calendar dimension: one row per day of each month present in a date column.

Built from column functions only: month bounds with ``trunc`` and
``last_day``, an inclusive day sequence exploded into rows, and the usual
date parts. Week numbers follow ISO 8601 and weekdays count from Monday = 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_bounds(day: Column) -> tuple[Column, Column]:
    """First and last day of ``day``'s month."""
    return F.trunc(day, "MM"), F.last_day(day)


def iso_weekday(day: Column) -> Column:
    """ISO weekday: Monday = 1 ... Sunday = 7."""
    return F.weekday(day) + 1


def days_of_month(day: Column) -> Column:
    """Inclusive array of every day in ``day``'s month."""
    first, last = month_bounds(day)
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def calendar_dimension(days: DataFrame, day_col: str = "day") -> DataFrame:
    """Every day of every month in ``days[day_col]``, with nine calendar columns.

    The distinct months are taken first (a few hundred at most for any real
    history), so the expansion is small however large the input is.
    """
    months = days.select(F.trunc(F.col(day_col), "MM").alias("_m")).where(F.col("_m").isNotNull()).distinct()
    d = F.col("d")
    return (
        months.select(F.explode(days_of_month(F.col("_m"))).alias("d"))
        .select(
            F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd")).alias("data"),
            F.date_format(d, "yyyyMMdd").alias("anomesdia"),
            F.dayofmonth(d).alias("dia"),
            F.weekofyear(d).alias("semana_ano"),
            iso_weekday(d).alias("dia_semana"),
            F.date_format(d, "EEEE").alias("nome_dia"),
            F.quarter(d).alias("trimestre"),
            F.year(d).alias("ano"),
            F.month(d).alias("mes"),
        )
        .orderBy(F.col("data").asc_nulls_last())
    )
