"""The raw-file source: names, ranges and line numbers, and staging a drop folder."""

import os

import pytest

from starforge.plans.drop_folder import stage_drop_folder
from starforge.sources.folder_lines import read_folder_lines

# Made-up files; the second has a line longer than any range, the third no newline at its end.
FILES = {"payments/a.csv": b"one\ntwo\r\n\n\nlast\n", "payments/_b.csv": b"x" * 500 + b"\n" + b"y\n" * 40,
         "payments/.c.csv": "é;\"open\nñ".encode(), "payments/empty.csv": b"", "payments/newline.csv": b"\n",
         "chargebacks/d.csv": b"z\n" * 33, "payments/NO.CSV": b"no\n", "payments/sub/no.csv": b"no\n", "other/no.csv": b"no\n"}


@pytest.fixture()
def folder(scratch):
    for name, data in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(data)
    return scratch


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_every_line_has_its_number(spark, folder, range_bytes):
    got = {}
    for r in read_folder_lines(spark, folder, ["payments", "chargebacks", "absent"], range_bytes=range_bytes).collect():
        assert r.file_size == len(FILES[r.file_path]) and r.modified_at is not None
        got.setdefault(r.file_path, {})[r.line_no] = r.line
    expected = {}
    for name, data in FILES.items():
        if name.count("/") == 1 and name.endswith(".csv") and not name.startswith("other") and data:
            lines = data.decode().removesuffix("\n").split("\n")
            expected[name] = dict(enumerate(lines, 1))
    assert got == expected


def test_a_large_file_is_read_by_several_tasks(spark, folder):
    lines = read_folder_lines(spark, folder, ["payments"], range_bytes=100)
    assert lines.rdd.getNumPartitions() > 1
    assert read_folder_lines(spark, folder, ["absent"]).count() == 0


def test_small_files_share_tasks(spark, scratch):
    # Made-up files, many more than there are tasks.
    os.makedirs(os.path.join(scratch, "payments"))
    for i in range(200):
        with open(os.path.join(scratch, "payments", f"{i}.csv"), "w") as file:
            file.write(f"{i}\nend\n")
    lines = read_folder_lines(spark, scratch, ["payments"])
    assert lines.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert {(r.file_path, r.line_no, r.line) for r in lines.collect()} == {
        (f"payments/{i}.csv", n, line) for i in range(200) for n, line in ((1, str(i)), (2, "end"))}


def test_a_drop_folder_is_staged(spark, scratch):
    # Made-up feed files.
    os.makedirs(os.path.join(scratch, "drop", "payments"))
    with open(os.path.join(scratch, "drop", "payments", "_p.csv"), "w") as file:
        file.write("1;BRL;ADYEN;CASH;20220101;t;Y;N;1\r\n\nbad\n1;BRL;ADYEN;CASH;20220101;t;Y;N;1\n")
    got = stage_drop_folder(spark, os.path.join(scratch, "drop"), os.path.join(scratch, "load"), range_bytes=16)
    good = "1;BRL;ADYEN;CASH;20220101;t;Y;N;1"
    assert [tuple(r) for r in got.orderBy("line_no").collect()] == [
        ("payments/_p.csv", 1, "payments", "staged", good), ("payments/_p.csv", 2, "payments", "blank", ""),
        ("payments/_p.csv", 3, "payments", "malformed", "bad"), ("payments/_p.csv", 4, "payments", "staged", good)]
    staged = spark.read.parquet(os.path.join(scratch, "load", "staging", "stg_payments"))
    assert sorted((r.payment_id, r.source_file, r.line_no) for r in staged.collect()) == [
        (1, "payments/_p.csv", 1), (1, "payments/_p.csv", 4)]
    bad = spark.read.parquet(os.path.join(scratch, "load", "quarantine", "payments")).collect()
    assert [(r.file_path, r.line_no, r.line) for r in bad] == [("payments/_p.csv", 3, "bad")]
