"""Linking chargebacks to the payments they reverse.

A chargeback carries no payment id. A payment is a *candidate* for a
chargeback when the customer token is equal and not NULL, the payment date is
equal, the currency is equal unless the chargeback's is NULL, and the payment
amount is at least the chargeback amount when both are known.

:func:`best_candidates` picks, per chargeback, the candidate with an equal
amount first, then the smallest payment id, without ever forming
chargeback-payment pairs, since one customer and day can hold a large share of
all rows:

* equal-amount matches join to payments aggregated to their smallest id per
  (token, date, currency, amount), one row per key;
* "smallest id with amount at least mine" is a sweep: payments and
  chargebacks of a group, ordered by amount descending (payments first on
  ties), carry a running minimum of payment ids, which each chargeback reads;
* payments without an amount, and chargebacks without one, are candidates by
  rule and resolve through per-group minimum ids.

:func:`one_to_one` assigns payments greedily in chargeback id order, so that
no payment is reversed twice. That order is inherently sequential within a
(token, date) group, so groups are solved by a small Python helper inside
``applyInPandas``: groups are hashed into a few buckets per shuffle partition
(one Arrow batch per bucket, not per group), and each step of a contested
group is answered in logarithmic time by a segment tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.prefilter import mark_keys

GROUP = ["token_customer", "payment_date"]


def _candidates_inputs(payments: DataFrame, chargebacks: DataFrame):
    p = (payments.where(F.col("token_customer").isNotNull())
         .select("payment_id", *GROUP, "currency_code", "amount"))
    c = (chargebacks.where(F.col("token_customer").isNotNull())
         .select("chargebacks_id", *GROUP, "currency_code", "amount"))
    # Payments of a customer and day without chargebacks are candidates for none.
    group = F.xxhash64(*GROUP)
    return mark_keys(p, group, c.select(group), "_wanted").where("_wanted").drop("_wanted"), c


def _min_id(p: DataFrame, keys: list[str], name: str) -> DataFrame:
    return p.groupBy(*keys).agg(F.min("payment_id").alias(name))


def _sweep(p: DataFrame, c: DataFrame, keys: list[str]) -> DataFrame:
    """Per chargeback with a known amount: the smallest id of a payment of
    its group with amount >= the chargeback amount."""
    pay = p.where(F.col("amount").isNotNull()).select(
        *keys, "amount", F.lit(0).alias("_kind"), "payment_id",
        F.lit(None).cast("long").alias("chargebacks_id"))
    cb = c.where(F.col("amount").isNotNull()).select(
        *keys, "amount", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("payment_id"),
        "chargebacks_id")
    upto = (Window.partitionBy(*keys).orderBy(F.desc("amount"), F.asc("_kind"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pay.unionByName(cb).withColumn("_ge", F.min("payment_id").over(upto))
            .where(F.col("_kind") == 1).select("chargebacks_id", "_ge"))


def best_candidates(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """One row per chargeback with a token-bearing input row: chargebacks_id,
    payment_id (NULL without candidates) and match_kind ('full' for an equal
    amount, 'partial' otherwise, NULL without a match)."""
    p, c = _candidates_inputs(payments, chargebacks)
    parts = []
    for with_currency in (True, False):
        keys = GROUP + (["currency_code"] if with_currency else [])
        cc = c.where(F.col("currency_code").isNotNull() if with_currency else F.col("currency_code").isNull())
        known = p.where(F.col("amount").isNotNull())
        full = _min_id(known, keys + ["amount"], "_full")
        per_group = p.groupBy(*keys).agg(
            F.min(F.when(F.col("amount").isNull(), F.col("payment_id"))).alias("_no_amount"),
            F.min("payment_id").alias("_any"))
        ge = _sweep(p, cc, keys)
        m = (cc.join(full, keys + ["amount"], "left")
             .join(per_group, keys, "left")
             .join(ge, "chargebacks_id", "left"))
        partial = F.when(F.col("amount").isNull(), F.col("_any")).otherwise(F.least("_ge", "_no_amount"))
        chosen = F.coalesce("_full", partial)
        kind = F.when(F.col("_full").isNotNull(), F.lit("full")).when(chosen.isNotNull(), F.lit("partial"))
        parts.append(m.select("chargebacks_id", chosen.alias("payment_id"), kind.alias("match_kind")))
    return reduce(DataFrame.unionByName, parts)


def chargeback_match(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Every chargeback with its most likely payment (see module doc)."""
    found = best_candidates(payments, chargebacks)
    return (chargebacks.select("chargebacks_id").join(found, "chargebacks_id", "left")
            .select("chargebacks_id", F.col("payment_id").cast("long"), "match_kind"))


class _MaxTree:
    """Segment tree over payments in id order; each leaf holds the payment's
    amount while it is free (NULL amount as +inf, taken as -inf). Finds the
    leftmost free payment with amount >= a in O(log n)."""

    def __init__(self, values):
        import math

        n = 1
        while n < max(1, len(values)):
            n *= 2
        self.n = n
        self.t = [-math.inf] * (2 * n)
        for i, v in enumerate(values):
            self.t[n + i] = v
        for i in range(n - 1, 0, -1):
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])

    def take(self, i):
        import math

        i += self.n
        self.t[i] = -math.inf
        i //= 2
        while i:
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])
            i //= 2

    def leftmost_at_least(self, a):
        if self.t[1] < a:
            return None
        i = 1
        while i < self.n:
            i = 2 * i if self.t[2 * i] >= a else 2 * i + 1
        return i - self.n


def _greedy_one_group(ids, curs, amts, cbs):
    """Greedy assignment inside one (token, date) group.

    ``ids``/``curs``/``amts`` describe the group's payments in id order
    (NULL amount as +inf); ``cbs`` lists (chargebacks_id, currency, amount)
    in id order. Returns [(chargebacks_id, payment_id or None)].
    """
    import heapq
    import math
    import sys

    if len(cbs) == 1:
        cid, cur, a = cbs[0]
        best = None
        for pid, pcur, pa in zip(ids, curs, amts):
            if cur is not None and pcur != cur:
                continue
            if a is not None and pa < a:
                continue
            rank = (0 if a is not None and pa == a else 1, pid)
            if best is None or rank < best:
                best = rank
        return [(cid, None if best is None else best[1])]

    all_tree = _MaxTree(amts)
    by_currency = {}
    for cur in set(c for c in curs if c is not None):
        pos = [i for i, c in enumerate(curs) if c == cur]
        by_currency[cur] = (pos, _MaxTree([amts[i] for i in pos]))
    equal = {}
    for i, (cur, a) in enumerate(zip(curs, amts)):
        if a != math.inf:
            if cur is not None:
                equal.setdefault((cur, a), []).append(i)
            equal.setdefault((None, a), []).append(i)
    taken = [False] * len(ids)
    out = []
    for cid, cur, a in cbs:
        pick = None
        if a is not None:
            heap = equal.get((cur, a))
            while heap and taken[heap[0]]:
                heapq.heappop(heap)
            if heap:
                pick = heap[0]
        if pick is None:
            threshold = -sys.float_info.max if a is None else a
            if cur is None:
                pick = all_tree.leftmost_at_least(threshold)
            elif cur in by_currency:
                pos, tree = by_currency[cur]
                j = tree.leftmost_at_least(threshold)
                pick = None if j is None else pos[j]
        if pick is not None:
            taken[pick] = True
            all_tree.take(pick)
            if curs[pick] in by_currency:
                pos, tree = by_currency[curs[pick]]
                tree.take(_bisect(pos, pick))
        out.append((cid, None if pick is None else ids[pick]))
    return out


def _greedy_bucket(pdf):
    """Greedy assignment for every (token, date) group of one hash bucket.

    Payment indexes in a group are in id order, so the heaps of equal-amount
    payments hold indexes and pop the smallest id first.
    """
    import math

    import pandas as pd

    pdf = pdf.sort_values(["token_customer", "payment_date", "_kind", "payment_id", "chargebacks_id"])
    tok = pdf["token_customer"].tolist()
    day = pdf["payment_date"].tolist()
    kind = pdf["_kind"].tolist()
    pid = pdf["payment_id"].tolist()
    cid = pdf["chargebacks_id"].tolist()
    cur = [None if (c is None or c != c) else c for c in pdf["currency_code"].tolist()]
    amt = [None if (a is None or a != a) else float(a) for a in pdf["amount"].tolist()]
    out = []
    i, n = 0, len(tok)
    while i < n:
        j = i
        while j < n and tok[j] == tok[i] and day[j] == day[i]:
            j += 1
        ids, curs, amts, cbs = [], [], [], []
        for r in range(i, j):
            if kind[r] == 0:
                ids.append(int(pid[r]))
                curs.append(cur[r])
                amts.append(math.inf if amt[r] is None else amt[r])
            else:
                cbs.append((int(cid[r]), cur[r], amt[r]))
        if cbs:
            out.extend(_greedy_one_group(ids, curs, amts, cbs))
        i = j
    return pd.DataFrame(out, columns=["chargebacks_id", "payment_id"]).astype(
        {"chargebacks_id": "int64", "payment_id": "Int64"})


def _bisect(pos, i):
    import bisect

    return bisect.bisect_left(pos, i)


def one_to_one(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Greedy assignment in chargeback id order: each chargeback takes, among
    candidates no earlier chargeback took, the equal amount first, then the
    smallest payment id. Groups without chargebacks are dropped before the
    shuffle."""
    p, c = _candidates_inputs(payments, chargebacks)
    p = p.join(c.select(*GROUP).distinct(), GROUP, "left_semi")
    # Ids without a value are 0, not NULL: pandas would read the column as floats,
    # which lose the last digits of large ids.
    rows = (p.select(*GROUP, "currency_code", "amount", "payment_id",
                     F.lit(0).cast("long").alias("chargebacks_id"), F.lit(0).alias("_kind"))
            .unionByName(c.select(*GROUP, "currency_code", "amount",
                                  F.lit(0).cast("long").alias("payment_id"), "chargebacks_id",
                                  F.lit(1).alias("_kind"))))
    schema = T.StructType([T.StructField("chargebacks_id", T.LongType()),
                           T.StructField("payment_id", T.LongType())])
    buckets = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    bucket = F.pmod(F.xxhash64(*GROUP), F.lit(int(buckets) * 4))
    assigned = rows.groupBy(bucket.alias("_bucket")).applyInPandas(_greedy_bucket, schema)
    return (chargebacks.select("chargebacks_id").join(assigned, "chargebacks_id", "left")
            .select("chargebacks_id", F.col("payment_id").cast("long")))
