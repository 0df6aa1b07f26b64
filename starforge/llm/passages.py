"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. A word goes if a
window covering it has a word sequence that also starts in a document with a
smaller id. All windows are judged on the input.

Comparing every window with every other one would shuffle the corpus many times
over, so work is narrowed in steps, each of which keeps every repeated window:

1. Each window is filed under its *anchor*, the run of ``gram`` words in it with
   the smallest hash. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so there are far fewer anchors than windows. An anchor that
   occurs in one document only cannot belong to a repeated window.
2. Around the other anchors, the words of neighbouring windows are cut out as
   short pieces. Equal pieces are merged within each batch before they are
   shuffled by anchor, so a passage that a third of all documents share does not
   arrive a third of all documents at a time.
3. Each task then holds a shard of the anchors. Hashes tell which windows may recur.
   The task confirms these whole, compiles them into an Aho-Corasick automaton over
   words (each distinct word is one symbol), and streams its pieces through it, which
   finds every occurrence along with the smallest document id that has the window.
4. These findings are joined to the places where each piece occurs, and the
   covered words are taken out of their documents.

A shard builds one automaton for a small block of anchors at a time, and keeps nothing
beyond a block. Very common anchors do not go to a shard: their windows are shuffled
one by one, by their words, so no task needs all pieces of an anchor.

NULL texts have no words. A NULL id counts as larger than all others. Rows that
agree in id and text are one document; rows with equal ids and different texts
never remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.sketch import key_bitmap, key_bitmaps, perhaps_in
from starforge.llm.tables import WORD_PATTERN, list_array, row_key, small_batches
from starforge.llm.words import (TextGroup, Words, find_words, mix, ngram_hashes, run_hashes, run_starts, signed,
                                 text_groups)
from starforge.session import drop_unused_shuffles, materialize
from starforge.sources.tables import read_table

_LAST = 2**63 - 1
# Anchors with over twice as many pieces have their windows dealt one by one.
_BLOCK_PIECES = 20_000
# Pieces for one automaton: its first step searches all first words, so small ones are faster.
_AUTOMATON_PIECES = 1_000
# Bytes of text in work at a time; the arrays per word take many times as much.
_GROUP_BYTES = 1 << 18


def _anchors(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows and the anchor of each."""
    starts = run_starts(words.bounds, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    least, width, wanted = ngram_hashes(words.hashes, gram), 1, window - gram + 1
    while width < wanted:  # the minimum over twice the width, until it is wide enough
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return starts, least[starts]


def _runs(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: row, anchor, first word, windows."""
    starts, anchors = _anchors(words, window, gram)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(starts)))
    rows = np.searchsorted(words.bounds, starts[first], side="right") - 1
    # Starts of neighbouring rows are window - 1 words apart, so no run crosses rows.
    return rows, anchors[first], starts[first], sizes


def _merge(piece: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each distinct piece, with its smallest and largest id."""
    if not len(piece):
        return np.zeros(0, np.int64), low, high
    order = np.argsort(piece, kind="stable")
    new = np.flatnonzero(np.append(True, piece[order][1:] != piece[order][:-1]))
    return order[new], np.minimum.reduceat(low[order], new), np.maximum.reduceat(high[order], new)


def _merged_pieces(anchors: np.ndarray, piece: np.ndarray, low: np.ndarray, high: np.ndarray,
                   texts: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    """The distinct pieces of all ``texts``, which hold their words in order, as one
    batch for each text array. These are emptied on the way, so no text is held twice."""
    once, low, high = _merge(piece, low, high)
    order = np.argsort(once)
    once, low, high = once[order], low[order], high[order]
    start = 0
    texts.reverse()
    while texts:
        text = texts.pop()
        own = slice(*np.searchsorted(once, [start, start + len(text)]))
        at = once[own]
        if len(at):
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(anchors[at])), pa.array(signed(piece[at])), pa.array(low[own]), pa.array(high[own]),
                 text.take(pa.array(at - start))], names=["anchor", "piece", "id", "last", "words"])
        start += len(text)


def _joined_words(group: TextGroup, words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each begins."""
    sizes = words.ends - words.starts
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.full(int(begins[-1]), 0x20, dtype=np.uint8)
    inside = np.ones(int(begins[-1]), dtype=bool)
    inside[begins[1:] - 1] = False
    source = np.repeat(words.starts - begins[:-1], sizes + 1) + np.arange(begins[-1])
    out[inside] = group.data[source[inside]]
    return out.tobytes(), begins


def window_starts(at: np.ndarray) -> np.ndarray:
    """The word numbers packed in ``at``, see :func:`repeated_windows`."""
    at = np.unique(at)
    which, offset = np.nonzero(at[:, None] >> np.arange(32) & 1)
    return np.unique((at >> 32)[which] + offset)


def repeated_windows(docs: DataFrame, window: int = 13, gram: int = 6) -> DataFrame:
    """Places of repeated windows: (key, at), the row and the numbers of the words
    at which windows start that also start in a document with a smaller id.
    Neighbouring windows mostly repeat together, so 32 places are packed in one
    ``at``: the number of the first word, and a bit for each word from there.
    ``docs`` has the columns id, key and text."""
    spark = docs.sparkSession

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text"), _GROUP_BYTES):
                rows, anchors, _, _ = _runs(find_words(group), window, gram)
                bounds = np.searchsorted(rows, np.arange(len(group.offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(group.first, len(group.offsets) - 1),
                     list_array(signed(anchors), bounds)], names=["id", "anchors"])

    recurring = (docs.mapInArrow(list_anchors, "id long, anchors array<long>")
                 .select("id", F.explode("anchors").alias("anchor"))
                 .groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                        F.count(F.lit(1)).alias("n"))
                 .where("first < last"))
    every, large = key_bitmaps(recurring, "anchor", [F.lit(True), F.col("n") > 2 * _BLOCK_PIECES])
    bitmap, common = spark.sparkContext.broadcast(every), spark.sparkContext.broadcast(large)
    del recurring
    drop_unused_shuffles(spark)

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Runs with a recurring anchor: group, words, and columns per run."""
        for group in text_groups(batch.column("text"), _GROUP_BYTES):
            words = find_words(group)
            rows, anchors, first, sizes = _runs(words, window, gram)
            hit = perhaps_in(bitmap.value, anchors)
            rows, anchors, first, sizes = rows[hit], anchors[hit], first[hit], sizes[hit]
            last = first + sizes + window - 1
            yield group, words, rows, anchors, first, last, run_hashes(words.hashes, first, last)

    def cut_pieces(from_common: bool):
        """Distinct pieces of each batch, around the common anchors or the others."""
        def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("id").to_numpy()
                found, texts = [], []
                for group, words, rows, anchors, first, last, piece in pieces(batch):
                    wanted = perhaps_in(common.value, anchors) == from_common
                    rows, anchors, first, last, piece = (x[wanted] for x in (rows, anchors, first, last, piece))
                    text, begins = _joined_words(group, words)
                    own = ids[rows + group.first]
                    once, low, high = _merge(piece, own, own)
                    cut = [text[a:b - 1] for a, b in zip(begins[first[once]], begins[last[once]])]
                    found.append((anchors[once], piece[once], low, high))
                    texts.append(pa.array(cut, pa.binary()).cast(pa.string()))
                if found:
                    yield from _merged_pieces(*(np.concatenate(c) for c in zip(*found)), texts)
        return docs.mapInArrow(cut_batches, "anchor long, piece long, id long, last long, words string")

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            for group, words, rows, anchors, first, _, piece in pieces(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(anchors)), pa.array(signed(piece)), pa.array(ids[rows + group.first]),
                     pa.array(keys[rows + group.first]), pa.array((first - words.bounds[rows]).astype(np.int32))],
                    names=["anchor", "piece", "id", "key", "start"])

    shards = cut_pieces(False).repartition("anchor").sortWithinPartitions("anchor", "id")
    sources = shards.mapInArrow(_locate(window), "anchor long, piece long, sources array<long>")
    if large.any():
        sources = sources.unionByName(_window_sources(cut_pieces(True), window))
    places = docs.mapInArrow(list_places, "anchor long, piece long, id long, key long, start int")
    return (places.join(sources, ["anchor", "piece"])
            .select("key", F.explode(F.expr("""
                transform(sequence(0, size(sources) - 1, 32), i -> shiftleft(cast(start + i as bigint), 32)
                    | aggregate(reverse(slice(sources, i + 1, 32)), 0L, (bits, s) -> 2 * bits + if(s < id, 1L, 0L)))"""))
                    .alias("at"))
            .where("(at & 4294967295L) != 0"))


def _window_sources(pieces: DataFrame, window: int) -> DataFrame:
    """What ``_locate`` finds, by a shuffle of single windows."""
    windows = pieces.withColumn("words", F.split("words", " ")).select(
        "anchor", "piece", "id", "last", F.posexplode(F.expr(
            f"transform(sequence(1, size(words) - {window - 1}), i -> array_join(slice(words, i, {window}), ' '))"))
        .alias("at", "words"))
    # Grouped by size as well, this is dealt anew for the join, which lets Spark
    # split the places of a very common window over several tasks.
    first = (windows.groupBy("words", F.length("words").alias("size"))
             .agg(F.min("id").alias("source"), F.max("last").alias("last")).where("source < last").select("words", "source"))
    found = F.struct("at", F.coalesce("source", F.lit(_LAST)).alias("source"))
    return (windows.select("anchor", "piece", "at", "words").join(first, "words", "left")
            .groupBy("anchor", "piece").agg(F.array_sort(F.collect_set(found)).alias("found"))
            .select("anchor", "piece", F.col("found.source").alias("sources"))
            .where(F.array_min("sources") < _LAST))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by anchor, in small blocks that never part those of one
    anchor; anchors with very many pieces are not dealt to shards at all."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), _AUTOMATON_PIECES):
            held.append(batch.slice(start, _AUTOMATON_PIECES))
            if sum(map(len, held)) < _AUTOMATON_PIECES:
                continue
            rows = pa.concat_batches(held)
            anchors = rows.column("anchor").to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))
            if end:
                yield rows.slice(0, end)
            held = [rows.slice(end)]
    if held:
        yield pa.concat_batches(held)


def _as_characters(pieces: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """All pieces as one string with a character for each distinct word and one
    after each piece; also the characters' numbers, and where each piece begins."""
    words = pc.split_pattern(pieces, " ")
    sizes = pc.list_value_length(words).to_numpy()
    symbols = words.flatten().dictionary_encode().indices.to_numpy().astype(np.uint32) + np.uint32(2)
    symbols[symbols >= 0xD800] += np.uint32(0x800)  # surrogates are no characters
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.ones(int(bounds[-1]), dtype=np.uint32)
    out[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols
    return out.astype("<u4").tobytes().decode("utf-32-le"), out, bounds


def _locate(window: int):
    """For each distinct piece of a shard, sorted by anchor and document id: per
    window, the smallest id of a document that has it (the largest long where
    only this one does). Pieces without a recurring window are left out."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        for block in _whole_anchors(batches):
            if not len(block):
                continue
            text, symbols, bounds = _as_characters(block.column("words"))
            counts = np.diff(bounds) - window  # windows per piece, at least one
            piece = np.repeat(np.arange(len(block)), counts)
            firsts = np.concatenate([[0], np.cumsum(counts)])
            starts = bounds[piece] + np.arange(len(piece)) - firsts[piece]
            low, high = (block.column(c).to_numpy()[piece] for c in ("id", "last"))

            # Hashes leave out nearly all windows of one document; the others are compared whole.
            hashes = ngram_hashes(mix(symbols.astype(np.uint64)), window)[starts]
            order = np.argsort(hashes, kind="stable")
            new = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
            several = np.minimum.reduceat(low[order], new) < np.maximum.reduceat(high[order], new)
            likely = np.sort(order[np.repeat(several, np.diff(np.append(new, len(order))))])
            first: dict[str, int] = {}
            recurring = set()
            for start, doc, last in zip(starts[likely].tolist(), low[likely].tolist(), high[likely].tolist()):
                own = text[start:start + window]
                if first.setdefault(own, doc) != last:
                    recurring.add(own)
            if not recurring:
                continue

            automaton = ahocorasick.Automaton()
            for own in recurring:
                automaton.add_word(own, first[own])
            automaton.make_automaton()
            found = np.fromiter(automaton.iter(text), dtype=[("end", np.int64), ("source", np.int64)])
            sources = np.full(len(text), _LAST)
            sources[found["end"] - window + 1] = found["source"]
            sources = sources[starts]
            hit = np.minimum.reduceat(sources, firsts[:-1]) < _LAST
            yield pa.RecordBatch.from_arrays(
                [block.column("anchor").filter(pa.array(hit)), block.column("piece").filter(pa.array(hit)),
                 list_array(sources[np.repeat(hit, counts)], np.concatenate([[0], np.cumsum(counts[hit])]))],
                names=["anchor", "piece", "sources"])

    return locate


def _rows_in(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, wanted: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose key is perhaps in the bitmap, or those whose key certainly is not, a
    few texts at a time: the JVM holds each batch whole, outside its heap."""
    for batch in small_batches(batches, "text"):
        yield batch.filter(pa.array(perhaps_in(bitmap, batch.column("key").to_numpy()) == wanted))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                    gram: int = 6) -> DataFrame:
    """Each document without the words of repeated windows: its id, ``n_words``,
    ``n_removed`` and ``kept_text``, the words that stay joined by one space."""
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
                        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    windows = repeated_windows(keyed.select("id", "key", "text"), window, gram)
    covered = materialize(windows.groupBy("key").agg(F.collect_list("at").alias("at")))
    del windows
    drop_unused_shuffles(docs.sparkSession)
    touched = docs.sparkSession.sparkContext.broadcast(key_bitmap(covered, "key"))

    def select(wanted: bool):
        """Rows that perhaps lose words, or those that certainly keep all."""
        return lambda batches: _rows_in(batches, touched.value, wanted)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        find = re.compile(WORD_PATTERN).findall
        for batch in small_batches(batches, "text"):
            counts, removed, kept = [], [], []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("at")):
                words = find(text or "")
                counts.append(len(words))
                if at.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int32)
                    starts = window_starts(at.values.to_numpy())
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    words = [w for w, stays in zip(words, (np.cumsum(edges) == 0).tolist()) if stays]
                removed.append(counts[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc", "n_words", "n_removed", "kept_text"])

    def keep_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both steps at once for rows that lose nothing: each Python step of a task
        would hold a worker process of its own."""
        return remove(pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text"), pa.nulls(len(batch), pa.list_(pa.int32()))],
            names=["doc", "text", "at"]) for batch in select(False)(batches))

    # Only texts that lose words are moved to where their windows are.
    slim = keyed.select("doc", "key", "text")
    losing = (slim.mapInArrow(select(True), f"doc {id_type}, key long, text string")
              .join(covered, "key", "left").select("doc", "text", "at"))
    result = f"doc {id_type}, n_words long, n_removed long, kept_text string"
    return (losing.mapInArrow(remove, result).unionByName(slim.mapInArrow(keep_whole, result))
            .withColumnRenamed("doc", id_col))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of the text that is left
    when passages of 13 words or more go wherever an earlier document has them."""
    left = remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
