"""Chargeback matching against reference SQL and a brute-force greedy."""

import math
import os

import pytest

from starforge.operators import matching as ops
from starforge.plans import matching
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL
from tests.compare import duck, spark_vs_sql
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["chargeback_match", "chargeback_rate_by_gateway"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    spark_vs_sql(getattr(matching, name)(spark, tables), getattr(matching, f"{name.upper()}_SQL"), tables)


def brute_force_one_to_one(pays, cbs):
    """Literal greedy: chargebacks in id order, each scanning every payment of
    its token and day."""
    by_group = {}
    for p in pays:
        by_group.setdefault((p["token_customer"], p["payment_date"]), []).append(p)
    taken, out = set(), {}
    for c in sorted(cbs, key=lambda r: r["chargebacks_id"]):
        best = None
        for p in by_group.get((c["token_customer"], c["payment_date"]), []):
            if p["payment_id"] in taken or c["token_customer"] is None:
                continue
            if p["token_customer"] != c["token_customer"] or p["payment_date"] != c["payment_date"]:
                continue
            if c["currency_code"] is not None and p["currency_code"] != c["currency_code"]:
                continue
            pa, ca = p["amount"], c["amount"]
            known = pa is not None and ca is not None
            if known and pa < ca:
                continue
            rank = (0 if known and pa == ca else 1, p["payment_id"])
            if best is None or rank < best[0]:
                best = (rank, p["payment_id"])
        out[c["chargebacks_id"]] = None if best is None else best[1]
        if best is not None:
            taken.add(best[1])
    return out


def _records(df):
    rows = df.to_dict("records")
    for r in rows:
        for k, v in r.items():
            if isinstance(v, float) and math.isnan(v):
                r[k] = None
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_to_one_equals_brute_force(spark, folder):
    tables = os.path.join(data_root(), folder)
    con = duck(tables)
    pays = _records(con.sql(WAREHOUSE_ROWS_SQL + " SELECT * FROM pay_accepted").df())
    cbs = _records(con.sql(WAREHOUSE_ROWS_SQL + " SELECT * FROM cb_accepted").df())
    expected = brute_force_one_to_one(pays, cbs)
    got = {r.chargebacks_id: r.payment_id
           for r in matching.one_to_one_chargeback_matching(spark, tables).collect()}
    assert got == expected
    assigned = [v for v in got.values() if v is not None]
    assert len(assigned) == len(set(assigned))


def test_one_to_one_edge_rows(spark):
    # Made-up rows: contested payments, NULL amounts and currencies, no token.
    pays = [(1, "t", 20220101, "BRL", 10.0), (2, "t", 20220101, "BRL", 5.0),
            (3, "t", 20220101, "ARS", None), (4, "t", 20220101, "BRL", 5.0),
            (5, None, 20220101, "BRL", 5.0), (6, "u", 20220102, "BRL", 1.0)]
    cbs = [(10, "t", 20220101, "BRL", 5.0), (11, "t", 20220101, "BRL", 5.0),
           (12, "t", 20220101, "BRL", 5.0), (13, "t", 20220101, None, None),
           (14, None, 20220101, "BRL", 5.0), (15, "u", 20220102, "BRL", 2.0),
           (16, "t", 20220101, "BRL", 3.0)]
    p = spark.createDataFrame(pays, "payment_id long, token_customer string, payment_date long, "
                                    "currency_code string, amount double")
    c = spark.createDataFrame(cbs, "chargebacks_id long, token_customer string, payment_date long, "
                                   "currency_code string, amount double")
    got = {r.chargebacks_id: r.payment_id for r in ops.one_to_one(p, c).collect()}
    cols = ["payment_id", "token_customer", "payment_date", "currency_code", "amount"]
    ccols = ["chargebacks_id", "token_customer", "payment_date", "currency_code", "amount"]
    expected = brute_force_one_to_one([dict(zip(cols, r)) for r in pays], [dict(zip(ccols, r)) for r in cbs])
    assert got == expected
    assert got == {10: 2, 11: 4, 12: 1, 13: 3, 14: None, 15: None, 16: None}
    best = {r.chargebacks_id: (r.payment_id, r.match_kind) for r in ops.chargeback_match(p, c).collect()}
    assert best[10] == (2, "full") and best[13] == (1, "partial") and best[14] == (None, None)
    assert best[15] == (None, None) and best[16] == (1, "partial")
