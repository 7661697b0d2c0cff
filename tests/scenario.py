"""Records made up for these tests.

The first group breaks no rule, so the results of reports can be followed by hand. Each record of the second group
breaks one rule and is named for it.
"""

from __future__ import annotations

from ledgerline.plans.jobs import Warehouse
from ledgerline.sources.raw import raw_from_rows

CUSTOMERS = [
    ("k1", "Tidal Press", "Norway", "2023-11-05"),
    ("k2", "Osprey Freight", "Chile", "2024-01-31"),
    ("k3", "Lumen Dental", "Norway", "2024-03-02"),
]
SUBSCRIPTIONS = [
    ("m1", "k1", "Monthly", "2023-11-10", "2024-02-09", "60"),
    ("m2", "k1", "Monthly", "2024-02-10", None, "75"),
    ("y1", "k2", "Annual", "2024-02-01", "2025-01-31", "240"),
    ("y2", "k3", "Annual", "2024-03-15", None, "1200"),
]
TRANSACTIONS = [
    ("A7", "m1", "2023-11-10", "Success"),
    ("A8", "m1", "2023-12-10", "Failed"),
    ("A9", "m1", "2023-12-13", "Success"),
    ("B1", "m2", "2024-02-10", "Success"),
    ("B2", "m2", "2024-03-10", "Success"),
    ("B3", "m2", "2024-03-10", "Refunded"),
    ("C1", "y1", "2024-02-01", "Success"),
    ("D1", "y2", "2024-03-15", "Failed"),
    ("D2", "y2", "2024-04-20", "Success"),
]
FAULTY_SUBSCRIPTIONS = [
    ("ends_early", "k1", "Monthly", "2024-05-02", "2024-04-30", "5"),
    ("nobodys", "k9", "Monthly", "2024-05-01", "2024-05-31", "5"),
]
FAULTY_TRANSACTIONS = [("unknown", "zz", "2024-05-03", "Success"), ("late", "m1", "2024-02-10", "Success")]

#: While three plans run, and after one of them has ended.
AS_OF, LATER = "2024-05-20", "2025-03-10"


def sound_warehouse(spark) -> Warehouse:
    return Warehouse(raw_from_rows(spark, CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS))


def faulty_raw(spark):
    return raw_from_rows(spark, CUSTOMERS, SUBSCRIPTIONS + FAULTY_SUBSCRIPTIONS, TRANSACTIONS + FAULTY_TRANSACTIONS)
