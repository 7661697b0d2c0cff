"""ledgerline: a subscription-revenue warehouse on Spark.

It turns raw CRM exports (customers, subscriptions, payments) into typed,
deduplicated warehouse tables, logs data-quality issues, and reports a sales mart,
monthly recurring revenue, customer lifetime value and PASS/FAIL checks. Operators
are functions from DataFrames to DataFrames built from native Spark expressions.
"""

__version__ = "0.1.0"
