"""Money actually moved, from the payment provider's charges.

Payments carry no amount. The provider's report does: one charge per payment, found by its trimmed
tx_id. A tx_id whose charges still differ after cleaning is never guessed: it counts as uncharged in
the reports of cash and prices, and ``payment_charge_reconciliation`` lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.neighbours import with_value_before
from ledgerline.functions.periods import month_start
from ledgerline.functions.text import parse_amount, trim_spaces
from ledgerline.operators.cleaning import keep_consistent, key_consistency
from ledgerline.operators.history import subscription_versions

CASH = "decimal(28,2)"
MOVES_MONEY = ("Success", "Refunded")


def typed_charges(raw_charges: DataFrame) -> DataFrame:
    """Charges trimmed and typed, row for row."""
    return raw_charges.select(
        trim_spaces("tx_id").alias("tx_id"), parse_amount("charged_amount").alias("charged_amount"), trim_spaces("currency").alias("currency")
    )


def clean_charges(raw_charges: DataFrame) -> DataFrame:
    """One charge per tx_id, consistent ones only."""
    return keep_consistent(typed_charges(raw_charges), "tx_id")


def customer_cash_by_month(subscriptions: DataFrame, transactions: DataFrame, raw_charges: DataFrame) -> DataFrame:
    """Per customer, month and currency: cash charged for successful payments, and cash paid back.

    A charge counts once: where several payments share its tx_id, for the first by date, subscription
    and status. Charges are summed per subscription and month before customers are looked up, so
    a subscription with very many payments joins as a few rows.
    """
    by_date = F.struct("tx_date", F.col("sub_id").isNull().alias("no_sub"), "sub_id", "status")
    first = (
        transactions.where(F.col("status").isin(*MOVES_MONEY) & F.col("tx_date").isNotNull() & F.col("tx_id").isNotNull())
        .groupBy(trim_spaces("tx_id").alias("tx_id"))
        .agg(F.min(by_date).alias("p"))
    )
    charged = clean_charges(raw_charges).where("charged_amount IS NOT NULL").join(first, "tx_id")
    by_subscription = charged.groupBy(
        F.col("p.sub_id").alias("sub_id"), month_start("p.tx_date").alias("month_start"), "currency", F.col("p.status").alias("status")
    ).agg(F.sum("charged_amount").alias("cash"))
    owned = by_subscription.join(subscriptions.select("sub_id", "customer_id"), "sub_id", "left")

    def total(status: str):
        return F.sum(F.when(F.col("status") == status, F.col("cash")).otherwise(F.lit(0))).cast(CASH)

    return owned.groupBy("customer_id", "month_start", "currency").agg(
        total("Success").alias("charged"), total("Refunded").alias("refunded")
    )


def billing_price_audit(transactions: DataFrame, raw_changes: DataFrame, raw_charges: DataFrame) -> DataFrame:
    """Successful payments whose charge differs from the subscription's price on that day.

    The price in force is the last version saved by the end of the payment's day. Versions and payments
    are put in one order per subscription and each payment takes the version before it, so no
    payment meets more than one version and a busy subscription spreads over many tasks.
    """
    paid = transactions.where("status = 'Success' AND tx_date IS NOT NULL").select(
        "sub_id",
        "tx_date",
        "tx_id",
        F.lit(None).cast("struct<amount:decimal(12,2),currency:string>").alias("terms"),
        (F.unix_date("tx_date").cast("bigint") * 86400 + 86399).alias("second"),
        F.lit(1).alias("is_payment"),
    )
    versions = subscription_versions(raw_changes).select(
        "sub_id",
        F.lit(None).cast("date").alias("tx_date"),
        F.lit(None).cast("string").alias("tx_id"),
        F.struct(F.col("_state.amount").alias("amount"), F.col("_state.currency").alias("currency")).alias("terms"),
        F.unix_seconds("valid_from").alias("second"),
        F.lit(0).alias("is_payment"),
    )
    in_order = versions.unionByName(paid).withColumn("at", F.col("second") * 2 + F.col("is_payment"))
    priced = with_value_before(in_order, "sub_id", "at", F.col("terms"), "price_then").where("is_payment = 1")
    charges = clean_charges(raw_charges).select(
        F.col("tx_id").alias("charge_id"), "charged_amount", F.col("currency").alias("charged_currency")
    )
    met = priced.join(charges, trim_spaces("tx_id") == F.col("charge_id"), "left").select(
        "sub_id", "tx_date", "tx_id", "charged_amount", "charged_currency",
        F.col("price_then.amount").alias("price"), F.col("price_then.currency").alias("price_currency"),
    )
    finding = (
        F.when(F.col("charged_amount").isNull(), "no_charge")
        .when(F.col("price").isNull(), "no_price")
        .when(~F.col("charged_currency").eqNullSafe(F.col("price_currency")), "currency")
        .when(F.col("charged_amount") != F.col("price"), "amount")
    )
    return met.withColumn("finding", finding).where("finding IS NOT NULL").select(
        "sub_id", "tx_date", "tx_id", "finding", "charged_amount", "charged_currency", "price", "price_currency"
    )


def payment_charge_reconciliation(raw_transactions: DataFrame, transactions: DataFrame, raw_charges: DataFrame) -> DataFrame:
    """Ids on which payments and charges disagree, with the first finding that applies.

    Every table adds what it knows of an id, and one aggregation with map-side combining brings it
    together, so nothing is joined.
    """
    charge = "struct<charged_amount:decimal(12,2),currency:string>"

    def known(rows: DataFrame, **facts) -> DataFrame:
        defaults = {"charge": F.lit(None).cast(charge), "conflict": F.lit(False), "delivered": F.lit(False), "kept": F.lit(False), "moved": F.lit(False)}
        return rows.select("tx_id", *[v.alias(k) for k, v in (defaults | facts).items()])

    delivered = known(raw_transactions.select(trim_spaces("tx_id").alias("tx_id")), delivered=F.lit(True))
    kept = known(
        transactions.select(trim_spaces("tx_id").alias("tx_id"), F.coalesce(F.col("status").isin(*MOVES_MONEY), F.lit(False)).alias("_moves")),
        kept=F.lit(True), moved=F.col("_moves"),
    )
    charged = known(key_consistency(typed_charges(raw_charges), "tx_id"), charge=F.col("_lo"), conflict=~F.col("consistent"))
    ids = (
        charged.unionByName(delivered).unionByName(kept).where("tx_id IS NOT NULL").groupBy("tx_id").agg(
            F.max("charge").alias("charge"), *[F.bool_or(c).alias(c) for c in ("conflict", "delivered", "kept", "moved")]
        )
    )
    has_charge = F.col("charge").isNotNull()
    finding = (
        F.when(F.col("conflict"), "conflicting_charges")
        .when(has_charge & ~F.col("delivered"), "unknown_payment")
        .when(has_charge & ~F.col("kept"), "duplicate_dropped")
        .when(has_charge & ~F.col("moved"), "wrong_status")
        .when(F.col("moved") & F.col("charge.charged_amount").isNull(), "no_charge")
    )
    agreed = F.when(~F.col("conflict"), F.col("charge"))
    return ids.select("tx_id", finding.alias("finding"), agreed.alias("charge")).where("finding IS NOT NULL").select(
        "tx_id", "finding", "charge.charged_amount", "charge.currency"
    )
