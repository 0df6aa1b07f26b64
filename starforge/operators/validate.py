"""Row validation of a staged feed: accepted, skipped or rejected.

Checks run in a fixed order and the first failing one names the reason:

* ``missing_id``   the source id is NULL
* ``missing_flag`` a required column is NULL
* ``too_long``     a value is over its declared length (trailing spaces free)
* ``bad_date``     a date is not a ``yyyyMMdd`` calendar day where one is needed

Rows that pass and whose id is already in the warehouse are ``loaded``
(skipped). The rest group by id. A *version* is a distinct tuple of the feed
columns (a NaN amount counts as NULL). The smallest version, comparing columns
in feed order with NULL first and text by code point, wins; its earliest copy
by ``file_modified`` then ``source_file`` is ``accepted`` and its other copies
are ``repeat``. Other versions of the id are ``duplicate_id``.

Most ids occur on one staged row and nowhere in the warehouse. Such a row is accepted
where it lies; only the others are shuffled and compared (see
:mod:`starforge.operators.prefilter`).

The winner of each other id is found with one ``min(struct(...))`` aggregate, which
Spark combines map-side before the shuffle, so an id that holds a large share
of the rows never reaches one task whole. Per-row statuses come from joining
the rows back to the one winner row of their id; adaptive execution splits a
skewed id on the row side of that join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import compact_date
from starforge.functions.text import trimmed_length
from starforge.operators.facts import BROADCAST_MAX_ROWS
from starforge.operators.prefilter import mark_keys, repeated_keys
from starforge.session import materialize
from starforge.sources.feeds import FeedSpec
from starforge.sources.tables import ROW_ID_COLUMNS

REJECT_STATUSES = ("missing_id", "missing_flag", "too_long", "bad_date", "duplicate_id")
SKIP_STATUSES = ("repeat", "loaded")
LINEAGE = ("file_modified", "source_file")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def normalized(staged: DataFrame, feed: FeedSpec) -> DataFrame:
    """The staged rows with a NaN amount read as NULL."""
    a = F.col(feed.amount_column)
    return staged.withColumn(feed.amount_column, F.when(~F.isnan(a), a))


def reject_reason(feed: FeedSpec) -> Column:
    """The first failing check of a row, or NULL when the row passes."""
    too_long = _any([F.coalesce(trimmed_length(c) > n, F.lit(False))
                     for c, n in feed.lengths.items()])
    bad_dates = [compact_date(c).isNull() for c in feed.required_dates]
    for c in feed.optional_dates:
        col = F.col(c)
        bad = col.isNotNull() & compact_date(col).isNull()
        if c in feed.zero_dates:
            bad = bad & (col != 0)
        bad_dates.append(bad)
    return (F.when(F.col(feed.id_column).isNull(), F.lit("missing_id"))
            .when(_any([F.col(c).isNull() for c in feed.required]), F.lit("missing_flag"))
            .when(too_long, F.lit("too_long"))
            .when(_any(bad_dates), F.lit("bad_date")))


def _split(staged: DataFrame, feed: FeedSpec, loaded_ids: DataFrame | None):
    """Rejected rows, loaded ones, rows that are alone with a new id, and other new ones."""
    rows = normalized(staged, feed).withColumn("_reason", reject_reason(feed))
    rejected = rows.where(F.col("_reason").isNotNull())
    passing = rows.where(F.col("_reason").isNull())
    key = feed.id_column
    known = [] if loaded_ids is None else [loaded_ids.select(key)]
    marked = mark_keys(passing, F.col(key), repeated_keys(passing.select(key), *known), "_shared")
    alone = marked.where(~F.col("_shared")).drop("_shared")
    shared = marked.where("_shared").drop("_shared")
    if loaded_ids is None:
        return rejected, passing.limit(0), alone, shared
    ids = loaded_ids.select(key).where(F.col(key).isNotNull())
    return rejected, shared.join(ids, key, "left_semi"), alone, shared.join(ids, key, "left_anti")


def classify(staged: DataFrame, feed: FeedSpec, loaded_ids: DataFrame | None = None,
             row_id: tuple[str, ...] = ROW_ID_COLUMNS) -> DataFrame:
    """Every staged row, repeats kept, with a ``status`` column.

    ``staged`` must carry a row identity (``row_id``) that tells identical
    copies apart, so that exactly one copy of a winning version is accepted.
    """
    key = feed.id_column
    rejected, loaded, alone, fresh = _split(staged, feed, loaded_ids)
    version = [c for c in feed.names if c != key]
    winners = fresh.groupBy(key).agg(
        F.min(F.struct(*version, *LINEAGE, *row_id)).alias("_w"))
    judged = fresh.join(winners, key, "inner")
    same_copy = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.col(f"_w.{c}")) for c in version + list(LINEAGE) + list(row_id)])
    same_version = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.col(f"_w.{c}")) for c in version])
    status = (F.when(same_copy, F.lit("accepted"))
              .when(same_version, F.lit("repeat"))
              .otherwise(F.lit("duplicate_id")))
    columns = staged.columns
    return (rejected.select(*columns, F.col("_reason").alias("status"))
            .unionByName(loaded.select(*columns, F.lit("loaded").alias("status")))
            .unionByName(alone.select(*columns, F.lit("accepted").alias("status")))
            .unionByName(judged.select(*columns, status.alias("status"))))


def accepted_rows(staged: DataFrame, feed: FeedSpec,
                  loaded_ids: DataFrame | None = None) -> DataFrame:
    """The accepted row of each id: feed columns plus its lineage.

    Same rule as :func:`classify`, computed with the aggregate alone (no join
    back), since identical copies give identical rows.
    """
    key = feed.id_column
    _, _, alone, fresh = _split(staged, feed, loaded_ids)
    version = [c for c in feed.names if c != key]
    winners = fresh.groupBy(key).agg(F.min(F.struct(*version, *LINEAGE)).alias("_w"))
    return alone.select(key, *version, *LINEAGE).unionByName(
        winners.select(key, *[F.col(f"_w.{c}").alias(c) for c in version + list(LINEAGE)]))


def loaded_among(staged: DataFrame, feed: FeedSpec, loaded_ids: DataFrame) -> DataFrame:
    """The loaded ids that staged rows repeat, which is all that validation needs of
    them. The ids of a small load go to the loaded ones, so these are not shuffled,
    however many earlier loads have brought. Many staged ids leave them as they are."""
    key = feed.id_column
    ids = staged.select(key).where(F.col(key).isNotNull())
    if ids.count() > BROADCAST_MAX_ROWS:
        return loaded_ids
    return materialize(loaded_ids.select(key).join(F.broadcast(ids), key, "left_semi"))


def rejects(classified: DataFrame) -> DataFrame:
    """Rows of a classification that go to the rejects table, with the reason."""
    return (classified.where(F.col("status").isin(list(REJECT_STATUSES)))
            .withColumnRenamed("status", "reason"))
