"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it, such
that each source's tokens add up to a target while the rates stay as close to 1
as possible in relative entropy. The solution tilts rates exponentially by size,
``rate = exp(tilt * size)`` up to the greatest number of repeats, with one tilt per
source. The tilts solve a convex dual problem, here by Newton's method: each
iteration sums the tilted tokens and their slope per source and corrects its tilt.
Documents of one source and size have one rate, so the sums run over counts per
source and size, not over documents. They are decimal, so reruns agree.

Rates are then rounded into whole copies. Documents of a source are dealt into
buckets of bounded size and ordered by size in each; a document's rate is added
to a running total, and it gets a copy for every whole number the total passes.
So neighbours in size stand in for each other. What is still missing from or
beyond the target is mended by one copy of one document per source, the one whose
size comes closest.

Sources take weights from a repeating list, in code point order, NULL last. No
target exceeds ``max_repeats`` times its source's size; what is beyond goes to the
other sources by weight. Documents without words are taken 0 times. Rows that agree
in id and source are taken together, equally often. An empty table gives an empty
mix, and columns named like a result are replaced by it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import WORD_PATTERN
from starforge.session import materialize
from starforge.sources.tables import read_table

_BUCKET_ROWS = 5000
# A table with a row per source is broadcast up to this many rows, a few MB.
_BROADCAST_SOURCES = 100_000


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source. A few sources are broadcast, so
    that the rows of a large one stay where they are."""
    return rows.join(F.broadcast(sources) if sources.count() <= _BROADCAST_SOURCES else sources, "place")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """(source, total) with the column ``target``: shares of the sum of all totals
    by weight, none above ``max_repeats`` times its total."""
    # One row per source, far fewer than documents; a plain ranking will do.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = materialize(sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                                         (place % len(weights)).cast("int")))
                        .withColumn("cap", F.col("total") * float(max_repeats)))
    total = float(table.agg(F.sum("total")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        # Sources that reach their cap at this level stay there; the rest share what is left.
        full = F.col("cap") <= F.col("weight") * level
        row = table.agg(F.count(F.when(full, 1)), F.sum(F.when(full, F.col("cap"))),
                        F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return table.withColumn("target", F.least("cap", F.col("weight") * level)).select("source", "total", "target")


def _rate(max_repeats: float) -> Column:
    """How often the mix should take a document of ``size`` under ``tilt``."""
    return F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_repeats)))).otherwise(0.0)


def balanced_tilts(cells: DataFrame, targets: DataFrame, max_repeats: float, tolerance: float = 1e-6,
                   max_steps: int = 60) -> DataFrame:
    """(place, tilt) solving the dual for ``cells`` (place, size, n), the number of
    documents per source and size, and ``targets`` (place, target)."""
    cells = cells.where("size > 0")
    sources = cells.groupBy("place").agg(F.sum(F.col("size") * F.col("n")).alias("total"), F.min("size").alias("least"))
    share = F.col("target") / F.col("total")
    # The smallest documents bound the tilt: it is between 0 and the one that gives
    # them the target's share, or the most repeats, by themselves.
    state = materialize(targets.join(sources, "place").select(
        "place", "target",
        F.when(share <= 0, float("-inf")).when(share >= max_repeats * (1 - 1e-12), float("inf")).otherwise(0.0).alias("tilt"),
        F.when(share < 1, F.log(share) / F.col("least")).otherwise(0.0).alias("low"),
        F.when(share < 1, 0.0).otherwise(math.log(max_repeats) / F.col("least")).alias("high"), F.lit(False).alias("done"))
        .withColumn("done", F.abs("tilt") == float("inf")))
    for _ in range(max_steps):
        if state.where("not done").isEmpty():
            break
        tokens = F.col("size") * F.col("n") * _rate(max_repeats)
        slope = F.when(F.col("tilt") * F.col("size") < math.log(max_repeats), tokens * F.col("size")).otherwise(0.0)
        sums = _join_sources(cells, state.where("not done").select("place", "tilt")).groupBy("place").agg(
            *(F.sum(x.cast("decimal(28,6)")).cast("double").alias(name) for x, name in ((tokens, "tokens"), (slope, "slope"))))
        off = F.log(F.col("tokens") / F.col("target"))
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - off * F.col("tokens") / F.col("slope")
        done = F.col("done") | (F.abs(off) < tolerance)
        state = materialize(
            state.join(sums, "place", "left").select(
                "place", "target", "tilt", low.alias("low"), high.alias("high"), done.alias("done"),
                F.when(F.col("slope") > 0, newton).alias("newton"))
            # A step that leaves the bounds gives way to their middle.
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).when(
                (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2)).drop("newton"))
    return state.select("place", "tilt")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
        weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (the source's) and
    ``copies``, how often the mix takes the document, at most ``max_repeats``.
    ``size`` is an expression over ``docs``, by default the words of ``text``."""
    if size is None:
        size = F.regexp_count("text", F.lit(WORD_PATTERN))
    rest = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(*rest, F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(id_col, source_col).alias("_unit"))
    # Rates and copies need no texts, so these stay out of all but the last join.
    units = materialize(sized.groupBy("_unit").agg(F.first(source_col).alias("source"), F.sum("size").alias("size")))
    return sized.join(_copies(units, weights, max_repeats), "_unit").drop("_unit")


def _copies(units: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """(_unit, source_size, target, copies) for ``units`` (_unit, source, size)."""
    cells = materialize(units.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("place", F.xxhash64("source")))
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total"), F.sum("n").alias("n"))
    targets = materialize(source_targets(sources.select("source", "total"), list(weights), max_repeats)
                          .withColumn("place", F.xxhash64("source")))
    tilts = balanced_tilts(cells, targets.select("place", "target"), max_repeats)
    counts = cells.groupBy("place").agg(F.ceil(F.sum("n") / _BUCKET_ROWS).alias("buckets"))
    plan = materialize(targets.join(counts, "place").join(tilts, "place", "left").select(
        "place", "target", F.col("total").alias("source_size"), "tilt", "buckets"))

    # One key for source and bucket: rows placed by source alone would not do.
    planned = (_join_sources(units.select("_unit", "size", F.xxhash64("source").alias("place")), plan)
               .withColumn("rate", _rate(max_repeats))
               .withColumn("bucket", F.xxhash64("place", F.pmod("_unit", "buckets"))))
    by_size = Window.partitionBy("bucket").orderBy(F.desc("size"), "_unit")
    # Half a copy ahead, so that the totals are rounded, not cut. A tiny amount
    # keeps sums of thirds and the like from missing a whole number.
    passed = F.floor(F.sum("rate").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) + 0.5 + 1e-9)
    dealt = materialize(planned.withColumn("passed", passed).withColumn("copies", F.when(F.col("size") > 0, F.least(
        F.col("passed") - F.lag("passed", 1, 0).over(by_size), F.lit(max_repeats))).otherwise(0).cast("int"))
        .select("_unit", "size", "place", "target", "source_size", "copies"))

    # The one document per source whose size is nearest to what is missing.
    gap = dealt.groupBy("place", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).select(
        "place", (F.col("target") - F.col("taken")).alias("gap"))
    off = F.abs(F.abs("gap") - F.col("size"))
    fits = _join_sources(dealt, materialize(gap)).where(
        (F.col("size") > 0) & F.when(F.col("gap") > 0, F.col("copies") < max_repeats).otherwise(F.col("copies") > 0)
        & (off < F.abs("gap")))
    mended = fits.groupBy("place").agg(F.min(F.struct(off.alias("off"), "_unit", F.signum("gap").cast("int")
                                                      .alias("change"))).alias("mend")).select("mend.*").drop("off")
    return dealt.join(mended, "_unit", "left").select(
        "_unit", "source_size", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document."""
    size = F.regexp_count("text", F.lit(WORD_PATTERN))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(size, F.lit(0)).alias("words"))
    return mix(materialize(docs), size=F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
