"""N-gram Jaccard join: which documents share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct word
n-grams reaches a threshold t. The join finds every link between different sets
without comparing all pairs:

* **Equal sets** are one node of the graph from the start, so thousands of
  copies cost no more than one.
* **Rare-first prefixes.** All sets are sorted by one order, rare n-grams first.
  Two sets of similarity t share an n-gram within their first
  ``n - ceil(t n) + 1`` ones, so only these prefixes are joined. How common an
  n-gram is comes from a table of counters of fixed size, filled from all
  documents; shared counters blur the order a little, which any order allows.
* **Length, positional and suffix filters** drop candidates whose sizes differ
  too much, whose shared n-grams come too late in the order or are too few for the
  prefixes, or whose n-grams fall too differently into 256 ranges.
  Sets too large for parities to tell apart are held against each other by how
  many n-grams they have in each range.
* **Verification** intersects the whole sets, once per pair.

A group of near copies has about as many links as pairs, and naming them all is
pointless when the question is which documents belong together. So candidates
are first taken between each document and the few documents that head most of its
shared n-grams, which is linear in the input, and what links is contracted. Then every n-gram whose
documents still lie in several groups is joined in full between these groups.
No link is lost: a pair that is not compared is connected already.

N-grams are compared by 64-bit hashes. NULL and empty texts have an empty set and
link with nothing. A text with fewer than n words has its whole word sequence as
its only n-gram. Rows may repeat, in ids as in texts: links follow the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.sketch import key_bitmap, perhaps_in
from starforge.llm.tables import list_array
from starforge.llm.words import find_words, mix, ngram_hashes, run_hashes, run_starts, signed, text_groups
from starforge.session import materialize
from starforge.sources.tables import read_table

COUNTER_BITS = 22
_COUNTER_PARTS = 32
_RANGES = 256
_HEADS = 3


class GramSets(NamedTuple):
    """Sorted distinct n-gram hashes per row: row i of the group that begins at
    row ``first`` of its batch has values[bounds[i]:bounds[i + 1]]."""
    first: int
    values: np.ndarray
    bounds: np.ndarray


def gram_sets(column: pa.Array, n: int) -> Iterator[GramSets]:
    """The set of n-grams of each text; A-Z count as a-z."""
    for group in text_groups(column):
        words = find_words(group, lower=True)
        starts = run_starts(words.bounds, n)
        grams = ngram_hashes(words.hashes, n)[starts] if len(starts) else np.zeros(0, np.uint64)
        counts = np.diff(words.bounds)
        sizes = np.maximum(counts - n + 1, 0)
        short = np.flatnonzero((counts > 0) & (counts < n))
        if len(short):
            whole = run_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])
            grams = np.insert(grams, np.concatenate([[0], np.cumsum(sizes)])[short], whole)
            sizes[short] = 1
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        for a, b in zip(bounds[:-1], bounds[1:]):
            grams[a:b].sort()
        new = np.ones(len(grams), dtype=bool)
        new[1:] = grams[1:] != grams[:-1]
        new[bounds[:-1][sizes > 0]] = True
        yield GramSets(group.first, grams[new], np.concatenate([[0], np.cumsum(new)])[bounds])


def set_keys(sets: GramSets) -> np.ndarray:
    """Key of each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.values), dtype=np.uint64)])
    return mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]] + np.diff(sets.bounds).astype(np.uint64))


def gram_commonness(docs: DataFrame, n: int, bits: int = COUNTER_BITS) -> np.ndarray:
    """How many documents hold the n-grams of each counter, on a logarithmic
    scale of one byte. An n-gram's counter is the top ``bits`` bits of its hash."""
    part = (1 << bits) // _COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << bits, dtype=np.uint32)
        for batch in batches:
            for sets in gram_sets(batch.column("text"), n):
                np.add.at(counters, (sets.values >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
        for i in range(_COUNTER_PARTS):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array(
                [zlib.compress(counters[i * part:(i + 1) * part].tobytes(), 1)], pa.binary())], names=["part", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, own in zip(batch.column("part").to_pylist(), batch.column("counters").to_pylist()):
                totals[i] = totals.get(i, 0) + np.frombuffer(zlib.decompress(own), dtype=np.uint32).astype(
                    np.uint64)
        if totals:
            scaled = [np.round(4 * np.log2(1.0 + t)).astype(np.uint8).tobytes() for t in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(scaled, pa.binary())],
                                             names=["part", "counters"])

    schema = "part int, counters binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    out = np.zeros(1 << bits, dtype=np.uint8)
    for row in parts:
        out[row.part * part:(row.part + 1) * part] = np.frombuffer(row.counters, dtype=np.uint8)
    return out


def _enough(percent: int, size_a: Column, size_b: Column) -> Column:
    """The smallest intersection that lets sets of these sizes link."""
    return F.ceil(F.lit(percent) * (size_a + size_b) / F.lit(100 + percent)).cast("int")


def _alike(percent: int, parity_a: str, parity_b: str, size_a: str, size_b: str) -> Column:
    """False where the parities alone show that two sets differ too much: a range
    whose count is odd in one and even in the other holds a difference."""
    apart = sum((F.bit_count(F.col(f"{parity_a}.p{i}").bitwiseXOR(F.col(f"{parity_b}.p{i}")))
                 for i in range(_RANGES // 64)), F.lit(0))
    return apart <= F.col(size_a) + F.col(size_b) - 2 * _enough(percent, F.col(size_a), F.col(size_b))


def _near_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose counts per range differ by at most ``most``, as do all pairs that
    link. Small sets have no counts; their parities say as much."""
    for batch in batches:
        known = np.flatnonzero(batch.column("counts_a").is_valid().to_numpy(False)
                               & batch.column("counts_b").is_valid().to_numpy(False))
        a, b = (np.frombuffer(b"".join(batch.column(c).take(pa.array(known)).to_pylist()), dtype=np.uint8)
                .reshape(-1, _RANGES).astype(np.int16) for c in ("counts_a", "counts_b"))
        near = np.ones(len(batch), dtype=bool)
        near[known] = np.abs(a - b).sum(axis=1) <= batch.column("most").to_numpy()[known]
        yield batch.select(["a", "b"]).filter(pa.array(near))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per document: the size of its n-gram set
    and the smallest id reachable by links of at least ``percent`` similarity,
    its own included. Rows with a NULL id are reported and never name a group
    that has another id."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    commonness = spark.sparkContext.broadcast(gram_commonness(docs, n))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in gram_sets(batch.column("text"), n):
                sizes = np.diff(sets.bounds)
                # Commonness first, then the hash: the order of all prefixes.
                order = (commonness.value[(sets.values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                         .astype(np.uint64) << np.uint64(56)) | (sets.values & np.uint64(2**56 - 1))
                lengths = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                prefixes = [np.sort(order[a:b])[:k] for a, b, k in zip(sets.bounds[:-1], sets.bounds[1:], lengths)]
                rows = np.repeat(np.arange(len(sizes)), sizes)
                ranges = np.bincount(rows * _RANGES + (sets.values & np.uint64(_RANGES - 1)).astype(np.int64),
                                     minlength=len(sizes) * _RANGES)
                parity = np.packbits((ranges & 1).astype(np.uint8), bitorder="little").view(np.int64).reshape(
                    len(sizes), -1)
                counts = np.minimum(ranges, 255).astype(np.uint8).reshape(len(sizes), -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(sets.first, len(sizes)), pa.array(signed(set_keys(sets))),
                     pa.array(sizes.astype(np.int32)),
                     list_array(signed(np.concatenate(prefixes)), np.concatenate([[0], np.cumsum(lengths)])),
                     pa.StructArray.from_arrays([pa.array(parity[:, i].copy()) for i in range(_RANGES // 64)],
                                                names=[f"p{i}" for i in range(_RANGES // 64)]),
                     pa.array([own.tobytes() if size > _RANGES else None for own, size in zip(counts, sizes)],
                              pa.binary())],
                    names=["id", "key", "size", "prefix", "parity", "counts"])

    indexed = materialize(docs.mapInArrow(
        index, f"id {id_type}, key long, size int, prefix array<long>, "
               "parity struct<p0: long, p1: long, p2: long, p3: long>, counts binary"))
    members = indexed.select("id", "key", "size")
    # One row stands for all documents with its set.
    parts = [f"p{i}" for i in range(_RANGES // 64)]
    sets_of = indexed.where("size > 0").select("key", "id", "size", "parity.*").groupBy("key")
    heads = sets_of.agg(F.min("id").alias("id"))
    sizes = sets_of.agg(F.max("size").alias("size"), *[F.max(p).alias(p) for p in parts]).select(
        "key", "size", F.struct(*parts).alias("parity"))
    repeated = materialize(indexed.select("key", F.explode("prefix").alias("gram")).groupBy("gram")
                           .agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("gram"))
    seen = spark.sparkContext.broadcast(key_bitmap(repeated, "gram"))

    def shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of the prefix n-grams that are perhaps repeated; few are.
        Copies within a batch list theirs once."""
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch.column("key").to_numpy(), return_index=True)[1]))
            prefix = batch.column("prefix")
            bounds, grams = prefix.offsets.to_numpy(), prefix.flatten().to_numpy()
            hit = np.flatnonzero(perhaps_in(seen.value, grams))
            bounds = bounds - bounds[0]
            row = np.searchsorted(bounds, hit, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), batch.column("size").take(pa.array(row)),
                 pa.array((hit - bounds[row]).astype(np.int32)), pa.array(grams[hit])],
                names=["key", "size", "at", "gram"])

    grams = indexed.select("key", "size", "prefix").mapInArrow(shared_grams, "key long, size int, at int, gram long")
    shared = materialize(grams.join(repeated, "gram").distinct())

    def counts_of(pairs: DataFrame) -> DataFrame:
        """(key, counts) of the large sets that pairs name, and of a few others."""
        keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b"))
        named = spark.sparkContext.broadcast(key_bitmap(keys, "key"))

        def of_named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(perhaps_in(named.value, batch.column("key").to_numpy())))

        return (indexed.where("counts is not null").select("key", "counts")
                .mapInArrow(of_named, "key long, counts binary").groupBy("key").agg(F.max("counts").alias("counts")))

    def verified(pairs: DataFrame) -> DataFrame:
        """The distinct pairs (a, b) that link."""
        pairs = (pairs.join(sizes.toDF("a", "size_a", "parity_a"), "a").join(sizes.toDF("b", "size_b", "parity_b"), "b")
                 .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
                 .where(_alike(percent, "parity_a", "parity_b", "size_a", "size_b"))
                 .select("a", "b", (F.col("size_a") + F.col("size_b") - 2 * _enough(
                     percent, F.col("size_a"), F.col("size_b"))).alias("most")))
        pairs = materialize(pairs)
        counts = counts_of(pairs)
        pairs = materialize(pairs.join(counts.toDF("a", "counts_a"), "a", "left").join(counts.toDF("b", "counts_b"), "b", "left")
                            .mapInArrow(_near_counts, "a long, b long"))
        keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        wanted = heads.join(keys, "key", "left_semi").select(F.xxhash64("id").alias("id"))
        bitmap = spark.sparkContext.broadcast(key_bitmap(wanted, "id"))

        def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(perhaps_in(bitmap.value, batch.column("hash").to_numpy())))
                for sets in gram_sets(batch.column("text"), n):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(set_keys(sets))), list_array(signed(sets.values), sets.bounds)],
                        names=["key", "grams"])

        # The bitmap may let a few other sets through; no pair names them.
        full = docs.select(F.xxhash64("id").alias("hash"), "text").mapInArrow(
            whole_sets, "key long, grams array<long>").dropDuplicates(["key"])
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        return materialize(
            pairs.join(full.toDF("a", "grams_a"), "a").join(full.toDF("b", "grams_b"), "b")
            .where(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b"))

    # An n-gram is headed by the set with most repeated n-grams: an edited copy has
    # some of its own, the original has none. Each set is held against the heads
    # it shares most n-grams with; what this leaves apart is compared in full below.
    headed = shared.select("gram", "key", F.count(F.lit(1)).over(Window.partitionBy("key")).alias("n"))
    head = headed.groupBy("gram").agg(F.max_by("key", F.struct("n", "key")).alias("head"))
    # Dealt by key, which both the counts and their ranks can use; a key has no
    # more rows than its document has n-grams.
    heads_of = (shared.select("gram", "key").join(head, "gram").where("key != head").select("key", "head")
                .repartition("key").groupBy("key", "head").agg(F.count(F.lit(1)).alias("n")))
    nearest = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n"), "head"))
    first = materialize(heads_of.withColumn("rank", nearest).where(F.col("rank") <= _HEADS)
                        .select(F.least("head", "key").alias("a"), F.greatest("head", "key").alias("b")).distinct())
    links = verified(first)
    groups = connected_components(links)

    # What still lies in several groups: all pairs between the largest group of
    # the n-gram and the others, and among the others.
    placed = shared.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    main = (placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("gram")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("gram", "main"))
    placed = materialize(placed.join(main, "gram")).join(sizes.select("key", "parity"), "key")
    x, y = placed.where("component != main").alias("x"), placed.alias("y")
    # Two sets with enough in common share an n-gram from which on both still have
    # enough; n-grams that come later in either set join nothing.
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    rest = (x.join(y, F.expr("x.gram = y.gram and x.component != y.component and "
                             "(y.component = y.main or x.key < y.key)")
                   & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
                   & (left >= _enough(percent, F.col("x.size"), F.col("y.size")))
                   & _alike(percent, "x.parity", "y.parity", "x.size", "y.size"))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    links = links.unionByName(verified(rest))
    groups = connected_components(links)

    named = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    least = named.where("size > 0").groupBy("component").agg(F.min("id").alias("least"))
    return (named.join(least, "component", "left")
            .select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n=4, percent=85)
