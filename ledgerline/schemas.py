"""Schemas of the raw CRM exports, the warehouse tables and the report outputs.

Raw exports are all text: every column is a nullable string and gets its
type only when the cleaning operators load it. Warehouse and report schemas are fixed
here so that every writer and reader agrees on names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RAW_CUSTOMERS = _strings("customer_id", "company_name", "country", "signup_date")
RAW_SUBSCRIPTIONS = _strings(
    "sub_id", "customer_id", "plan_type", "start_date", "end_date", "amount"
)
RAW_TRANSACTIONS = _strings("tx_id", "sub_id", "tx_date", "status")

RAW_SUBSCRIPTION_CHANGES = _strings(
    "sub_id", "customer_id", "plan_type", "start_date", "end_date", "amount", "currency", "changed_at"
)
RAW_CHARGES = _strings("tx_id", "charged_amount", "currency")

RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_subscription_changes": RAW_SUBSCRIPTION_CHANGES,
    "raw_charges": RAW_CHARGES,
}

AMOUNT = T.DecimalType(12, 2)
MONEY = T.DecimalType(28, 6)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("company_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("signup_date", T.DateType(), True),
    ]
)
SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("sub_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("plan_type", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("amount", AMOUNT, True),
    ]
)
TRANSACTIONS = T.StructType(
    [
        T.StructField("tx_id", T.StringType(), True),
        T.StructField("sub_id", T.StringType(), True),
        T.StructField("tx_date", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)
ISSUES = T.StructType(
    [
        T.StructField("issue_type", T.StringType(), True),
        T.StructField("sub_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("tx_id", T.StringType(), True),
        T.StructField("details", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)
QUARANTINE = _strings("table_name", "row_key", "reason", "column_name", "raw_value")
CHECKS = _strings("check_name", "status", "details")

ISSUE_COLUMNS = ["issue_type", "sub_id", "customer_id", "tx_id", "details"]
