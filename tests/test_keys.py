"""Dense key numbering: bucketed paths agree with a plain ranking."""

from starforge.operators import keys

def test_quantile_buckets_number_like_a_global_sort(spark):
    # Made-up ids: clustered ranges, large gaps and negative values.
    ids = [i * 7 for i in range(3000)] + [10**12 + i for i in range(500)] + [-5, -3, 2**53 + 10]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    got = keys.number_rows_by_quantiles(df, "id", "k", start=100, rows_per_bucket=250)
    rows = {r.id: r.k for r in got.collect()}
    expected = {v: 100 + i + 1 for i, v in enumerate(sorted(ids))}
    assert rows == expected


def test_text_buckets_follow_code_point_order(spark):
    # Made-up codes: case and space variants, accents, an empty string.
    codes = ["BRL", "brl", " BRL", "ARS", "Árs", "zz", "", "B", "BR", "aa", "~x", "é"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r.code: r.k for r in keys.number_rows(df, "code", "k", 10, keys.first_character_bucket("code")).collect()}
    ordered = sorted(codes, key=lambda s: s.encode("utf-8"))
    assert got == {c: 10 + i + 1 for i, c in enumerate(ordered)}


def test_single_bucket_path(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "id long")
    got = {r.id: r.k for r in keys.number_rows(df, "id", "k", 5).collect()}
    assert got == {1: 6, 2: 7, 3: 8}
