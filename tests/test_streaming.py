"""Streaming jobs on small made-up inputs: restarts, late rows, clean folders."""

import datetime as dt
import os

import pyarrow as pa

from starforge.sources.feeds import CHARGEBACKS, PAYMENTS
from starforge.streaming import dedupe, ingest, watermark
from starforge.streaming.staged import staged_schema


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_drop_folder_stream_restarts_without_repeats(spark, scratch):
    # Made-up feed files: good lines, a malformed line, a blank line, a CR line.
    drop = os.path.join(scratch, "drop")
    _write(os.path.join(drop, "payments", "p1.csv"),
           "1;BRL;ADYEN;CASH;20220101;tok;Y;N;1.5\n2;BRL;ADYEN\n\n3;ARS;;;20220102;tok;N;Y;2\r\n")
    _write(os.path.join(drop, "payments", "notes.txt"), "not a feed file\n")
    _write(os.path.join(drop, "payments", "empty.csv"), "")
    staging, quarantine = os.path.join(scratch, "stg"), os.path.join(scratch, "q")
    ck = os.path.join(scratch, "ck")
    ingest.stream_feed_files(spark, drop, PAYMENTS, ck, staging, quarantine).awaitTermination()
    _write(os.path.join(drop, "payments", "p2.csv"), "4;UYP;KALA;BONO;20220103;tok2;Y;N;3\n")
    ingest.stream_feed_files(spark, drop, PAYMENTS, ck, staging, quarantine).awaitTermination()
    ingest.stream_feed_files(spark, drop, PAYMENTS, ck, staging, quarantine).awaitTermination()
    got = sorted((r.source_file, r.line_no, r.payment_id, r.amount)
                 for r in spark.read.parquet(staging).collect())
    assert got == [("payments/p1.csv", 1, 1, 1.5), ("payments/p1.csv", 4, 3, 2.0),
                   ("payments/p2.csv", 1, 4, 3.0)]
    bad = [(r.file_path, r.line_no) for r in spark.read.parquet(quarantine).collect()]
    assert bad == [("payments/p1.csv", 2)]
    assert os.path.exists(os.path.join(drop, "payments", "p1.csv"))


def test_watermark_drops_rows_of_closed_days(spark, scratch):
    folder = os.path.join(scratch, "cb")
    t0 = dt.datetime(2024, 1, 1)
    # Made-up chargebacks: the third batch brings a row for a day long closed.
    batches = [
        [(1, 20240101, 20240105, 0, "BRL", "t", 1.0, "N")],
        [(2, 20240101, 20240120, 0, "BRL", "t", 1.0, "N")],
        [(3, 20240101, 20240106, 0, "BRL", "t", 1.0, "Y"), (4, 20240101, 20240130, 0, "BRL", "t", 1.0, "N")],
    ]
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame([r + ("cb/f%d.csv" % i, t0) for r in rows], staged_schema(CHARGEBACKS)) \
            .write.mode("append").parquet(os.path.join(folder, f"b{i}"))
        watermark.start_daily_counts(spark, folder + "/*", ck, out, allowance="3 days").awaitTermination()
    got = {r.notification_day: r.chargebacks for r in spark.read.parquet(out).collect()}
    assert got.get(dt.date(2024, 1, 5)) == 1
    assert dt.date(2024, 1, 6) not in got


def _payment(source_id, currency="BRL", amount=1.0, day=20240105, file="payments/a.csv", hour=0, token="t"):
    """A made-up staged payment."""
    return (source_id, currency, "ADYEN", "CASH", day, token, "Y", "N", amount, file, dt.datetime(2024, 2, 1, hour))


def test_first_arrivals_stay_across_restarts(spark, scratch):
    nan = float("nan")
    batches = [[_payment(1, amount=5.0, hour=1), _payment(1, amount=9.0), _payment(1, amount=nan, file="payments/b.csv"),
                _payment(2, amount=3.0), _payment(2, amount=None), _payment(None)],
               [_payment(1, amount=0.5), _payment(3, amount=nan), _payment(3, token="s")]]
    folder, ck, out = (os.path.join(scratch, n) for n in ("in", "ck", "out"))
    for rows in batches:
        spark.createDataFrame(rows, staged_schema(PAYMENTS)).coalesce(1).write.mode("append").parquet(folder)
        query = dedupe.start_dedupe(spark, folder, ck, out)
        query.awaitTermination()
        # Spark's own operator keeps the ids, so no Python runs for each of them.
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]
    got = sorted((r.payment_id, r.amount, r.token_customer) for r in spark.read.parquet(out).collect())
    assert got == [(1, 9.0, "t"), (2, None, "t"), (3, 1.0, "s")]


def test_first_rows_are_cut_while_they_gather(monkeypatch):
    monkeypatch.setattr(dedupe, "_GATHERED_ROWS", 3)
    columns = [*PAYMENTS.names, "source_file", "file_modified"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(columns, _payment(i % 4, amount=float(a + i))))
                                           for i in range(6)]) for a in (5, 3, 7)]
    got = [r for b in dedupe._first_arrivals(iter(batches)) for r in b.to_pylist()]
    assert [(r["payment_id"], r["amount"]) for r in got] == [(0, 3.0), (1, 4.0), (2, 5.0), (3, 6.0)]
