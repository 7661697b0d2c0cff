"""Versions of subscriptions, built from the log of saved changes.

Every change record holds a subscription's whole state from ``changed_at`` on. Records that can't
be placed in time are no part of the history; ``unusable_changes`` lists them with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import from_twelfths, monthly_twelfths
from ledgerline.functions.neighbours import with_value_before
from ledgerline.functions.periods import covering_totals, date_lit, month_start
from ledgerline.functions.text import parse_utc_timestamp, trim_spaces
from ledgerline.operators.cleaning import subscription_columns

STATE = ["customer_id", "plan_type", "start_date", "end_date", "amount", "currency"]


def typed_changes(raw_changes: DataFrame) -> DataFrame:
    """Change records trimmed and typed, row for row; ``changed_at`` is NULL unless it is a real UTC time."""
    return raw_changes.select(
        *subscription_columns(), trim_spaces("currency").alias("currency"), parse_utc_timestamp("changed_at").alias("changed_at")
    )


def _saved_states(raw_changes: DataFrame) -> DataFrame:
    """Per subscription and time, the smallest and largest state saved; they differ where records conflict."""
    state = F.struct(*STATE)
    return typed_changes(raw_changes).groupBy("sub_id", "changed_at").agg(F.min(state).alias("_state"), F.max(state).alias("_other"))


def subscription_versions(raw_changes: DataFrame) -> DataFrame:
    """(sub_id, _state, valid_from): each state of a subscription that differs from the one before it."""
    placed = _saved_states(raw_changes).where("sub_id IS NOT NULL AND changed_at IS NOT NULL AND _state = _other")
    before = with_value_before(placed.drop("_other"), "sub_id", "changed_at", F.col("_state"), "_before")
    return before.where(~F.col("_state").eqNullSafe(F.col("_before"))).select("sub_id", "_state", F.col("changed_at").alias("valid_from"))


def subscription_history(raw_changes: DataFrame) -> DataFrame:
    """One row per version of a subscription, in force from ``valid_from`` until ``valid_to``.

    A subscription's versions leave no gaps and don't overlap; the latest has no ``valid_to``. The
    order in which records arrive doesn't matter, and saves that changed nothing are no versions.
    """
    versions = subscription_versions(raw_changes).withColumn("_back", -F.unix_micros("valid_from"))
    ended = with_value_before(versions, "sub_id", "_back", F.col("valid_from"), "valid_to")
    return ended.select("sub_id", *[F.col(f"_state.{c}").alias(c) for c in STATE], "valid_from", "valid_to")


def unusable_changes(raw_changes: DataFrame) -> DataFrame:
    """The quarantine of the history: change records as delivered, with the reason they are no part of it."""
    conflicts = (
        _saved_states(raw_changes)
        .where("sub_id IS NOT NULL AND changed_at IS NOT NULL AND _state <> _other")
        .select(F.col("sub_id").alias("_sub"), F.col("changed_at").alias("_at"))
    )
    placed = raw_changes.select("*", trim_spaces("sub_id").alias("_id"), parse_utc_timestamp("changed_at").alias("_time"))
    known = placed.join(conflicts, (F.col("_id") == F.col("_sub")) & (F.col("_time") == F.col("_at")), "left")
    reason = (
        F.when(F.col("_id").isNull(), "no sub_id")
        .when(F.col("_time").isNull(), "no valid changed_at")
        .when(F.col("_sub").isNotNull(), "conflicting records at one time")
    )
    return known.select(*raw_changes.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def _month_on_or_after(day: Column) -> Column:
    """The first month start that isn't before the day."""
    return F.when(day > month_start(day), F.add_months(month_start(day), 1)).otherwise(day)


def _month_pairs(raw_changes: DataFrame) -> DataFrame:
    """Per subscription, the months [lo, hi] over which it goes from one version to another or keeps its own.

    A version counts from the first month that begins while it is in force. From there to the month
    before the next such version it faces itself, and in that last month the next version.
    """
    # The first midnight, in UTC, that a version sees; its month counts only if that is the month's first day.
    seen = F.date_from_unix_date(F.ceil(F.unix_seconds("valid_from") / F.lit(86400)).cast("int"))
    history = subscription_history(raw_changes).select("*", _month_on_or_after(seen).alias("opens"))
    by_month = history.groupBy("sub_id", "opens").agg(F.max_by(F.struct("plan_type", "currency", "amount"), "valid_from").alias("terms"))
    latest = history.where("valid_to IS NULL").select("sub_id", "start_date", "end_date")
    # A month has one version at most, so the calendar bounds the rows of a subscription.
    own = Window.partitionBy("sub_id").orderBy("opens")
    faced = by_month.select("*", F.lead("opens").over(own).alias("next_opens"), F.lead("terms").over(own).alias("next_terms"))
    stays = faced.select("sub_id", F.col("terms").alias("old"), F.col("terms").alias("new"), F.col("opens").alias("lo"), F.add_months("next_opens", -2).alias("hi"))
    turns = faced.where("next_opens IS NOT NULL").select(
        "sub_id", F.col("terms").alias("old"), F.col("next_terms").alias("new"), F.add_months("next_opens", -1).alias("lo"), F.add_months("next_opens", -1).alias("hi")
    )
    return stays.unionByName(turns).join(latest, "sub_id")


#: Months after a price change in which an ended subscription is counted with it.
MONTHS_WATCHED = 3


def price_change_outcomes(raw_changes: DataFrame, as_of=None) -> DataFrame:
    """Per month, currency and kind of price change: subscriptions, MRR before and after, and how many ended soon.

    ``change`` compares the prices in force at the start of the month and of the next: raise, cut or
    none. ``ended`` counts subscriptions that end within the next three months, and is NULL while
    those months lie partly after ``as_of``.
    """
    day = date_lit(as_of)
    last_month = F.add_months(month_start("end_date"), -1)
    same_terms = F.col("old.plan_type").eqNullSafe(F.col("new.plan_type")) & F.col("old.currency").eqNullSafe(F.col("new.currency"))
    change = F.when(F.col("new.amount") > F.col("old.amount"), "raise").when(F.col("new.amount") < F.col("old.amount"), "cut").otherwise("none")
    running = _month_pairs(raw_changes).where(same_terms & F.col("start_date").isNotNull() & F.col("old.amount").isNotNull() & F.col("new.amount").isNotNull()).select(
        F.col("old.currency").alias("currency"),
        change.alias("change"),
        monthly_twelfths("old.amount", "old.plan_type").alias("old12"),
        monthly_twelfths("new.amount", "new.plan_type").alias("new12"),
        F.greatest("lo", _month_on_or_after(F.col("start_date"))).alias("lo"),
        F.least("hi", last_month, month_start(day)).alias("hi"),
        F.add_months(last_month, 1 - MONTHS_WATCHED).alias("watched"),
    )
    # Each stretch of months is cut where its subscription comes within reach of its end.
    calm = F.struct("lo", F.least("hi", F.add_months("watched", -1)).alias("hi"), F.lit(0).alias("ending"))
    ending = F.when(F.col("watched").isNotNull(), F.struct(F.greatest("lo", "watched").alias("lo"), "hi", F.lit(1).alias("ending")))
    cut = running.select("currency", "change", "old12", "new12", F.explode(F.array(calm, ending)).alias("m")).select("*", "m.*").drop("m")
    totals = covering_totals(cut.where("lo <= hi"), ["currency", "change"], ["old12", "new12", "ending"])
    watched_until = F.date_sub(F.add_months("month_start", MONTHS_WATCHED + 1), 1)
    return totals.select(
        "month_start",
        "currency",
        "change",
        F.col("n").cast("bigint").alias("subscriptions"),
        from_twelfths("old12").alias("old_mrr"),
        from_twelfths("new12").alias("new_mrr"),
        F.when(watched_until <= day, F.col("ending").cast("bigint")).alias("ended"),
    )
