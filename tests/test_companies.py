"""Accounts of one company, against a version that compares every two names."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from ledgerline.operators import cleaning, companies
from ledgerline.sources.raw import load_raw

WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
CUSTOMERS = "customer_id string, company_name string, country string, signup_date date"


def groups_by_pairs(accounts):
    """customer_id -> (group, size), by comparing the piece sets of all names with one another."""
    owners = {}
    for a in accounts:
        name = re.sub(WHITE, " ", (a.company_name or "").lower()).strip(" ")
        if name:
            owners.setdefault(name, []).append(a.customer_id)
    names = list(owners)
    pieces = [{n[i : i + 3] for i in range(len(n) - 2)} or {n} for n in names]
    group = list(range(len(names)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(pieces):
        for j in range(i):
            y = pieces[j]
            if 4 * len(x) <= 5 * len(y) and 4 * len(y) <= 5 * len(x) and 5 * len(x & y) >= 4 * len(x | y):
                group[top(i)] = top(j)
    members = {}
    for i, n in enumerate(names):
        members.setdefault(top(i), []).extend(owners[n])
    return {c: (min(m, key=str.encode), len(m)) for m in members.values() if len(m) > 1 for c in m}


def found(frame):
    rows = frame.collect()
    out = {r.customer_id: (r.account_group, r.accounts) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_exports(spark, name):
    customers = cleaning.clean_customers(load_raw(spark, data_dir(name)).customers)
    expected = groups_by_pairs(customers.collect())
    assert expected and found(companies.duplicate_company_accounts(customers)) == expected


def test_odd_names(spark):
    """Made-up names: short, repeated, white, beyond the basic plane, and around the sizes where matching changes."""
    long = "".join(chr(0x4E00 + i) for i in range(60))
    names = [None, "", "  \t", "ab", " AB ", "abc", "aaaa", "aaaaaaa", "a  b", "A B", "\U0001f600\U0001f601\U0001f602x", "\U0001f600\U0001f601\U0001f602X"]
    names += [long[:n] for n in range(36, 60)] + [long[:30] + "x" + long[31:n] for n in range(38, 60, 3)] + ["Hollin Trade"] * 40
    rows = [(f"C{i:03}", n, None, None) for i, n in enumerate(names)]
    customers = spark.createDataFrame(rows, CUSTOMERS)
    expected = groups_by_pairs(customers.collect())
    assert found(companies.duplicate_company_accounts(customers)) == expected
    assert expected["C003"] == ("C003", 2) and expected["C006"] == ("C006", 2) and "C005" not in expected


def test_no_accounts(spark):
    assert companies.duplicate_company_accounts(spark.createDataFrame([], CUSTOMERS)).collect() == []
