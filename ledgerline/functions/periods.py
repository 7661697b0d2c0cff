"""Calendar-month helpers: literals, guarded month series and month step functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import col


def date_value(value: dt.date | str | None) -> dt.date:
    """A calendar date from a date, an ISO text or None (today, read once)."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: dt.date | str | None) -> Column:
    return F.lit(date_value(value))


def timestamp_value(value: dt.datetime | str | None) -> dt.datetime:
    """A UTC instant from an aware datetime, an ISO text or None (now, read once).

    Naive values are taken as UTC.
    """
    if value is None:
        ts = dt.datetime.now(dt.timezone.utc)
    elif isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def timestamp_lit(value: dt.datetime | str | None) -> Column:
    ts = timestamp_value(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def months_from(lo: str | Column, hi: str | Column) -> Column:
    """Whole months from month lo to month hi (both first-of-month dates)."""
    return F.months_between(col(hi), col(lo)).cast("int")


def month_series(lo: str | Column, hi: str | Column) -> Column:
    """Array of first-of-month dates from lo to hi inclusive.

    NULL (so no rows once exploded) when a bound is NULL or lo > hi; Spark's
    sequence would raise on a reversed range.
    """
    lo, hi = col(lo), col(hi)
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))


def covering_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Per key and calendar month, totals over the month intervals that cover it.

    ``intervals`` holds ``keys``, ``lo`` and ``hi`` (first-of-month dates, lo <= hi)
    and the numeric ``values``. The result has one row per key and month covered by
    at least one interval, with ``n`` (covering intervals), and for each value its
    sum over the non-NULL covering values and ``<value>_n`` (their count).

    Instead of exploding every interval into months, each interval becomes a +1 at
    its first month and a -1 after its last; those deltas are summed per month,
    turned into running totals and only then expanded into the months between two
    consecutive change points. The work is proportional to the number of distinct
    change months per key, which the calendar bounds, not to intervals x months; an
    open-ended 9999-12-31 end date costs one delta row, not 96,000 rows.
    """
    starts = [F.lit(1).alias("d_n")]
    ends = [F.lit(-1).alias("d_n")]
    for v in values:
        present = F.col(v).isNotNull().cast("int")
        starts += [F.col(v).alias(f"d_{v}"), present.alias(f"d_{v}_n")]
        ends += [(-F.col(v)).alias(f"d_{v}"), (-present).alias(f"d_{v}_n")]
    changes = intervals.select(*keys, F.col("lo").alias("m"), *starts).unionByName(
        intervals.select(*keys, F.add_months("hi", 1).alias("m"), *ends)
    )
    return totals_from_changes(changes, keys, values)


def totals_from_changes(changes: DataFrame, keys: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """Monthly totals from what changes at the start of months; see ``covering_totals`` for the result.

    ``changes`` holds ``keys``, the month ``m``, ``d_n`` (intervals that begin less those that have ended) and
    for each value ``d_<value>`` and ``d_<value>_n`` alike.
    """
    keys = list(keys)
    by_month = Window.partitionBy(*keys).orderBy("m")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ["n", *[c for v in values for c in (v, f"{v}_n")]]
    summed = changes.groupBy(*keys, "m").agg(*[F.sum(f"d_{c}").alias(f"d_{c}") for c in totals])
    running = summed.select(
        *keys, "m", F.lead("m").over(by_month).alias("next_m"), *[F.sum(f"d_{c}").over(so_far).alias(c) for c in totals]
    )
    return running.where(F.col("n") > 0).select(
        *keys, F.explode(month_series(F.col("m"), F.add_months("next_m", -1))).alias("month_start"), *totals
    )
