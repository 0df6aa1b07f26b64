"""Collocations: phrases whose words occur together more often than apart.

Texts are read in lower case and cut into pieces at punctuation and line ends, and
phrases of two to ``max_words`` words are counted within pieces, per language. Only
phrases with ``min_count`` occurrences matter, and every part of such a phrase is as
frequent, so three passes over the texts narrow the search without losing any:

1. Words are counted under a short hash. Words that share a hash are counted
   together, which can only let a rare word through.
2. Each shard of texts, reduced to its runs of remaining words, becomes a bidirectional
   FM-index over word numbers. Starting from single words, the intervals of all
   phrases are extended by one word at a time, to the right and to the left in turn.
   An interval's length is the phrase's count. Most phrases are rare, so these counts
   are added up over the shards under short hashes as well, in packed form.
3. The same index, over what then remains, gives the frequent phrases by name. Their
   counts are added up over the shards, and only now is decided what is frequent.

What remains reaches the next pass as a bitmap, whose size follows the number of keys
up to a limit; a fuller one lets more rare phrases through to the final counts and
changes no result. Shards are bounded, and a frequent phrase arrives once per shard
at most, so neither a very common phrase nor a language with most texts burdens one
task.

NULL and empty texts have no words, and a NULL language reads ``und``. Repeated rows
each count. A very long text is a shard of its own. An empty table gives an empty
result. Only the two named columns are read, so further columns can have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm import words
from starforge.llm.sketch import key_bitmap, perhaps_in
from starforge.llm.tables import small_batches
from starforge.session import materialize
from starforge.sources.tables import read_table

# Bytes of text in a shard.
SHARD_BYTES = 6 << 20
# Bits of the hashes under which words and phrases are first counted.
KEY_BITS = 40
# Largest bitmap of frequent keys, in bits.
MAX_BITMAP_BITS = 1 << 30

_BLANKS, _PIECE_ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LETTER, _BLANK, _END = 0, 1, 2
_KIND = np.full(256, _LETTER, dtype=np.int8)
_KIND[list(_BLANKS)], _KIND[list(_PIECE_ENDS)] = _BLANK, _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Shard(NamedTuple):
    """Words of several texts in order, as numbers, and the piece each is in. Word
    number i is ``texts[i]`` in language ``langs[i]``, and ``keys[i]`` its hash."""
    numbers: np.ndarray
    pieces: np.ndarray
    texts: pa.Array
    langs: pa.Array
    keys: np.ndarray


def _hashes(texts: pa.Array) -> np.ndarray:
    """Hash of each of several distinct strings."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), dtype=np.uint8)
    return words.hash_ranges(data, np.cumsum(sizes) - sizes, np.cumsum(sizes))


def read_shard(texts: list[str], langs: list[str]) -> Shard:
    """Find and number the words of texts; equal words of two languages differ."""
    data = _LOWER[np.frombuffer("\n".join(texts).encode(), dtype=np.uint8)]
    kind = _KIND[data]
    letters = kind == _LETTER
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    found = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[letters])])
    found, lang = found.dictionary_encode(), pa.array(langs, pa.string()).dictionary_encode()

    text_ends = np.cumsum([len(text.encode()) + 1 for text in texts])
    lang_of = lang.indices.to_numpy()[np.searchsorted(text_ends, starts, side="right")]
    both = found.indices.to_numpy().astype(np.int64) * len(lang.dictionary) + lang_of
    both, numbers = np.unique(both, return_inverse=True)
    word, lang_of = np.divmod(both, max(len(lang.dictionary), 1))
    keys = words.mix(_hashes(found.dictionary)[word] ^ words.mix(_hashes(lang.dictionary))[lang_of])
    return Shard(numbers, np.cumsum(kind == _END)[starts], found.dictionary.take(pa.array(word)),
                 lang.dictionary.take(pa.array(lang_of)), keys)


def map_shards(docs: DataFrame, text_col: str, lang_col: str, schema: str,
               of_shard: Callable[[Shard], Iterator[pa.RecordBatch]], shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The rows that ``of_shard`` gives for each shard of the texts."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, size = [], [], 0
        for batch in small_batches(batches, "text"):
            texts += batch.column("text").to_pylist()
            langs += batch.column("lang").to_pylist()
            size += batch.column("text").nbytes
            if size >= shard_bytes:
                yield from of_shard(read_shard(texts, langs))
                texts, langs, size = [], [], 0
        if texts:
            yield from of_shard(read_shard(texts, langs))

    return docs.where(F.col(text_col) != "").select(
        F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang")).mapInArrow(shards, schema)


def short_hash(keys: np.ndarray) -> np.ndarray:
    """``KEY_BITS`` of a hash: enough to tell most phrases apart, and no more bytes to
    shuffle than that takes."""
    return keys >> np.uint64(64 - KEY_BITS)


def pack(values: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed; small ones take little room."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` compressed."""
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.uint64)


def perhaps_frequent(docs: DataFrame, keys_of: Callable[[Shard], tuple[np.ndarray, np.ndarray]], min_count: int,
                     text_col: str, lang_col: str, **options) -> np.ndarray:
    """Bitmap of the short hashes that add up to ``min_count`` or more over all shards.
    ``keys_of`` gives the hashes in a shard and how often each occurs.

    Hashes are dealt by their first bits into twice as many parts as the session has
    shuffle partitions, and each part travels sorted, as packed differences.
    """
    spark = docs.sparkSession
    part_bits = max(8, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    low_bits = np.uint64(KEY_BITS - part_bits)

    def deal(shard: Shard) -> Iterator[pa.RecordBatch]:
        keys, n = keys_of(shard)
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        bounds = np.searchsorted(keys, np.arange((1 << part_bits) + 1, dtype=np.uint64) << low_bits)
        rows = [(part, end - start, pack(np.diff(keys[start:end], prepend=np.uint64(part) << low_bits)),
                 pack(n[start:end]))
                for part, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if start < end]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows) if rows else [()] * 4, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
            names=["part", "size", "steps", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts.setdefault(row["part"], []).append(row)
        for part, rows in parts.items():
            keys = np.concatenate([np.cumsum(unpack(row["steps"], row["size"])) for row in rows])
            keys, place = np.unique(keys + (np.uint64(part) << low_bits), return_inverse=True)
            n = np.bincount(place, np.concatenate([unpack(row["n"], row["size"]) for row in rows]))
            yield pa.RecordBatch.from_arrays([pa.array(words.signed(keys[n >= min_count]))], names=["key"])

    dealt = map_shards(docs, text_col, lang_col, "part int, size long, steps binary, n binary", deal, **options)
    keys = materialize(dealt.repartition(1 << part_bits, "part").mapInArrow(add_up, "key long"))
    # About 1 bit in 16 is set, up to the largest size.
    bits = min(max(1 << (16 * keys.count()).bit_length(), 1 << 16), MAX_BITMAP_BITS)
    return key_bitmap(keys, "key", bits)


def word_keys(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of a shard's words, and how often each occurs."""
    return short_hash(shard.keys), np.bincount(shard.numbers, minlength=len(shard.keys))


class Phrases(NamedTuple):
    """Phrases of one length: their words' numbers (a column per word), where their
    intervals start in either order of the index, and how often each occurs."""
    words: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray


class WordIndex:
    """Bidirectional FM-index of a sequence of word numbers from 1; 0 stands between
    runs, and at the end. Suffixes are sorted by ``depth`` words, which is all that
    phrases up to that length need."""

    def __init__(self, sequence: np.ndarray, depth: int) -> None:
        self.symbols, counts = np.unique(sequence, return_counts=True)
        self.counts = counts
        # To go right, the same index over the sequence read backwards.
        self.sides = [self._order(sequence, depth), self._order(sequence[::-1], depth)]

    @staticmethod
    def _order(sequence: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each suffix, in order of the suffixes, and where the
        suffix stands that starts with it."""
        rank, known = sequence.astype(np.int64), 1
        while known < depth:  # ranks by twice as many words each time
            pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -known)
            rank = np.unique(pairs, return_inverse=True)[1]
            known *= 2
        before = np.roll(sequence, 1)[np.argsort(rank, kind="stable")]
        step = np.empty(len(before), dtype=np.int64)
        step[np.argsort(before, kind="stable")] = np.arange(len(before))
        return before, step

    def single_words(self) -> Phrases:
        starts = np.cumsum(self.counts) - self.counts
        real = self.symbols > 0
        return Phrases(self.symbols[real][:, None], (starts[real], starts[real]), self.counts[real])

    def extend(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases of one word more, added on the left or on the right."""
        before, step = self.sides[0 if left else 1]
        own, other = phrases.starts if left else phrases.starts[::-1]
        ends = np.cumsum(phrases.counts)
        phrase = np.repeat(np.arange(len(own)), phrases.counts)
        place = np.arange(len(phrase)) + (own - ends + phrases.counts)[phrase]
        width = int(self.symbols[-1]) + 1
        found, first, counts = np.unique(phrase * width + before[place], return_index=True, return_counts=True)
        phrase, word = np.divmod(found, width)
        # In the other order, the words before sort the interval: smaller ones come first.
        smaller = np.cumsum(counts) - counts
        starts = step[place[first]], other[phrase] + smaller - (ends - phrases.counts)[phrase]
        real = word > 0
        phrase, word = phrase[real], word[real][:, None]
        columns = [word, phrases.words[phrase]] if left else [phrases.words[phrase], word]
        starts = starts[0][real], starts[1][real]
        return Phrases(np.concatenate(columns, axis=1), starts if left else starts[::-1], counts[real])


def phrases_of(sequence: np.ndarray, max_words: int) -> Iterator[Phrases]:
    """All phrases of 2 to ``max_words`` words in a sequence as ``WordIndex`` takes."""
    if len(sequence):
        index = WordIndex(sequence, max_words)
        phrases = index.single_words()
        for size in range(2, max_words + 1):
            phrases = index.extend(phrases, left=size % 2 == 1)
            yield phrases


def joined_hash(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hash of phrases that are one word longer."""
    return words.mix(keys * np.uint64(3) + more)


def shard_phrases(shard: Shard, max_words: int, frequent: np.ndarray,
                  known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of a shard, one length after the other: the numbers of their words (a
    column per word), their counts and their short hashes. All words are perhaps
    frequent by the bitmap, and so are the phrases where that of ``known`` ones is given."""
    good = perhaps_in(frequent, short_hash(shard.keys))[shard.numbers]
    at = np.flatnonzero(good[:-1] & good[1:] & (shard.pieces[:-1] == shard.pieces[1:]))
    if known is not None:
        pairs = joined_hash(shard.keys[shard.numbers[at]], shard.keys[shard.numbers[at + 1]])
        at = at[perhaps_in(known, short_hash(pairs))]
    # A run of pairs that overlap gives its words in order, then a 0.
    last = np.diff(at, append=-1) != 1
    sequence = np.zeros(len(at) + 2 * last.sum(), dtype=np.int64)
    place = np.arange(len(at)) + 2 * (np.cumsum(last) - last)
    sequence[place] = shard.numbers[at] + 1
    sequence[place[last] + 1] = shard.numbers[at[last] + 1] + 1
    for phrases in phrases_of(sequence, max_words):
        numbers = phrases.words - 1
        keys = short_hash(reduce(joined_hash, shard.keys[numbers].T))
        kept = slice(None) if known is None else perhaps_in(known, keys)
        yield numbers[kept], phrases.counts[kept], keys[kept]


def count_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, text_col: str = "text",
                  lang_col: str = "lang", **options) -> DataFrame:
    """Words and phrases of up to ``max_words`` words that occur ``min_count`` times
    or more: (lang, phrase, size, n). The rows without a phrase hold the number of
    all words of a language."""
    context = docs.sparkSession.sparkContext
    columns = text_col, lang_col
    frequent = context.broadcast(perhaps_frequent(docs, word_keys, min_count, *columns, **options))

    def phrase_keys(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        found = [(keys, n) for _, n, keys in shard_phrases(shard, max_words, frequent.value)]
        keys, counts = zip(*found) if found else ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
        return np.concatenate(keys), np.concatenate(counts)

    known = context.broadcast(perhaps_frequent(docs, phrase_keys, min_count, *columns, **options))

    def batch(langs: pa.Array, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [langs, phrases.cast(pa.string()), pa.array(np.full(len(counts), size, np.int32)), pa.array(counts)],
            names=["lang", "phrase", "size", "n"])

    def count(shard: Shard) -> Iterator[pa.RecordBatch]:
        n = np.bincount(shard.numbers, minlength=len(shard.keys))
        lang = shard.langs.dictionary_encode()
        totals = np.bincount(lang.indices.to_numpy(), n, len(lang.dictionary)).astype(np.int64)
        yield batch(lang.dictionary, pa.nulls(len(totals), pa.string()), 0, totals)
        single = np.flatnonzero(perhaps_in(frequent.value, short_hash(shard.keys)))
        yield batch(shard.langs.take(pa.array(single)), shard.texts.take(pa.array(single)), 1, n[single])
        for numbers, n, _ in shard_phrases(shard, max_words, frequent.value, known.value):
            own = [shard.texts.take(pa.array(column)) for column in numbers.T]
            yield batch(shard.langs.take(pa.array(numbers[:, 0])),
                        pc.binary_join_element_wise(*own, pa.scalar(" ", pa.large_string())), len(own), n)

    return materialize(map_shards(docs, *columns, "lang string, phrase string, size int, n long", count, **options)
                       .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
                       .where((F.col("n") >= min_count) | F.col("phrase").isNull()))


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, covered_percent: int = 80,
                 per_language: int = 2000, text_col: str = "text", lang_col: str = "lang", **options) -> DataFrame:
    """The ``per_language`` phrases of each language that hold together best.

    Cut in two, a phrase that occurs ``a`` times and whose parts occur ``l`` and
    ``r`` times scores 2,000,000 a / (l + r), rounded down; its worst cut counts.
    A phrase goes if a longer frequent one that holds it occurs ``covered_percent``
    of the times that it does. Equal scores are ordered by count, then by phrase.
    """
    counts = count_phrases(docs, min_count, max_words, text_col, lang_col, **options)
    known = counts.where(F.col("phrase").isNotNull())
    phrases = known.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              # Decimals, since the product may not fit a long.
              .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div "
                                          "(cast(l as decimal(20)) + cast(r as decimal(20)))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut"))
              .select("lang", "phrase", "cut.*"))
    # A longer phrase that covers one covers all in between, so one word more will do.
    longer = phrases.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20)) >= {covered_percent} * cast(a as decimal(20))")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "k"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents")).drop("k")
