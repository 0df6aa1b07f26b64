"""Constraint checks re-aimed as reports.

Parquet tables enforce no NOT NULL, length, primary or foreign key rule, so
each rule becomes an operator that returns the offending rows or values.
Checks that count values aggregate first and test the rule on the distinct
values, so the rule runs once per value rather than once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import compact_date
from starforge.functions.text import trimmed_length
from starforge.operators.prefilter import mark_keys, repeated_keys
from starforge.sources.feeds import FeedSpec


def _lit_name(name: str) -> Column:
    return F.lit(name)


def not_null_violations(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """One row per staged row and required column holding NULL:
    table_name, record_id, source_file, column_name."""
    required = [feed.id_column, *feed.required]
    hits = F.filter(F.array(*[F.when(F.col(c).isNull(), _lit_name(c)) for c in required]),
                    lambda x: x.isNotNull())
    return (staged.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]))
            .select(F.lit(feed.staging_table).alias("table_name"),
                    F.col(feed.id_column).cast("long").alias("record_id"), "source_file",
                    F.explode(hits).alias("column_name")))


def length_violations(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """One row per staged row and column longer than declared (trailing spaces
    free): table_name, record_id, source_file, column_name, length."""
    over = [F.when(trimmed_length(c) > n, F.struct(_lit_name(c).alias("column_name"),
                                                    trimmed_length(c).cast("int").alias("length")))
            for c, n in feed.lengths.items()]
    any_over = reduce(lambda a, b: a | b, [F.coalesce(trimmed_length(c) > n, F.lit(False))
                                           for c, n in feed.lengths.items()])
    return (staged.where(any_over)
            .select(F.lit(feed.staging_table).alias("table_name"),
                    F.col(feed.id_column).cast("long").alias("record_id"), "source_file",
                    F.explode(F.filter(F.array(*over), lambda x: x.isNotNull())).alias("v"))
            .select("table_name", "record_id", "source_file", "v.column_name", "v.length"))


def duplicate_keys(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """Ids on two or more staged rows: copies, distinct versions (feed columns,
    NaN amount as NULL) and distinct source files."""
    key = feed.id_column
    a = F.col(feed.amount_column)
    rows = staged.where(F.col(key).isNotNull()).withColumn(feed.amount_column, F.when(~F.isnan(a), a))
    version = [c for c in feed.names if c != key]
    shared = mark_keys(rows, F.col(key), repeated_keys(rows.select(key)), "_shared").where("_shared")
    return (shared.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*version)).alias("versions"),
                 F.count_distinct("source_file").alias("files"))
            .where(F.col("copies") >= 2)
            .select(F.lit(feed.staging_table).alias("table_name"), F.col(key).cast("long").alias("record_id"),
                    "copies", "versions", "files"))


def value_counts(staged: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows per table, column and distinct non-NULL value of ``columns``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in columns]))
    return (staged.select(pairs.alias("p")).select("p.column_name", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))


def invalid_dates(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """Distinct non-NULL date values that are no ``yyyyMMdd`` calendar day
    (0 allowed where the feed allows it), with their row counts."""
    counts = value_counts(staged, feed.staging_table, feed.date_columns)
    zero_ok = F.col("column_name").isin(list(feed.zero_dates)) & (F.col("value") == 0)
    return counts.where(compact_date("value").isNull() & ~zero_ok)


def parsed_dates(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """Each distinct non-NULL date value with the day it names (NULL if none);
    0 is the sentinel day where the feed allows it."""
    counts = value_counts(staged, feed.staging_table, feed.date_columns)
    zero_ok = F.col("column_name").isin(list(feed.zero_dates)) & (F.col("value") == 0)
    from starforge.functions.dates import SENTINEL_DATE
    fecha = F.when(zero_ok, F.lit(SENTINEL_DATE)).otherwise(compact_date("value"))
    return counts.select("table_name", "column_name", F.col("value").cast("long"), fecha.alias("fecha"))


def unmapped_codes(staged: DataFrame, table: str, codebooks: dict[str, dict[int, str]]) -> DataFrame:
    """Distinct non-NULL codes outside their codebook, with row counts."""
    counts = value_counts(staged, table, list(codebooks))
    outside = reduce(lambda a, b: a | b, [
        (F.col("column_name") == c) & ~F.col("value").isin(list(book.values()))
        for c, book in codebooks.items()])
    return counts.where(outside)


def orphan_keys(fact: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL fact keys missing from their dimension, with fact row counts.

    ``references`` maps a fact column to (dimension, key column). Keys are
    counted first (one row per distinct key), then anti-joined to the union of
    the dimensions' keys, which is small and broadcast after a size check.
    """
    from starforge.operators.facts import sized_for_join

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("long").alias("key_value"))
                                for c in references]))
    counts = (fact.select(pairs.alias("p")).select("p.column_name", "p.key_value")
              .where(F.col("key_value").isNotNull())
              .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("rows")))
    known = reduce(lambda a, b: a.unionByName(b), [
        dim.select(F.lit(c).alias("column_name"), F.col(k).cast("long").alias("key_value"))
        for c, (dim, k) in references.items()])
    return counts.join(sized_for_join(known), ["column_name", "key_value"], "left_anti")
