"""Quality rules for documents: hard limits and distribution divergence.

Hard limits catch very short and very repetitive texts. Beyond them, a document
is compared with its language: the share of its characters in each character
class and the share of its words in a list of common words are held against the
same histograms taken over all documents of each known language, by
Jensen-Shannon distance (0: the same distribution, 1: nothing in common). A
text that is far from every language, such as shouted text, tables of cells,
symbol noise or word salad, is rejected. Short texts have noisy histograms, so
each comparison has a minimum length below which it decides nothing.

The references come from the corpus: every document with a language label that
meets the hard limits adds its shares to that language's. Only these few histograms
reach the Spark driver. A document is compared with all references, and the nearest
counts, so a wrong label does no harm. But a comparison decides nothing for a label
that has no reference for it, because its documents are too few or its common words
are not listed, nor for documents without a label: clean texts in a rare language stay.

NULL and empty texts have no words, so they fail. Every row gets its own verdict,
repeated rows the same one. An empty table gives an empty result. Columns named like
a result are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.tables import list_array
from starforge.llm.words import _IS_WORD, find_words, hash_ranges, mix, ngram_hashes, run_starts, text_groups
from starforge.session import materialize
from starforge.sources.tables import read_table

# Frequent function words per language.
COMMON_WORDS = {
    "en": "the of and to a in is that was for as on with by it are this which or not from his at be",
    "fr": "de la le et les des un une que en du dans est qui pour sur par au il ne pas plus avec ce",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an wird",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}
SYMBOLS = b"#*$%&|<>"

# Character classes: lower case, upper case, digits, white space, sentence
# punctuation, other ASCII, letters and signs beyond ASCII.
_CLASSES = 7
_CHAR_CLASS = np.full(256, 5, dtype=np.uint8)
_CHAR_CLASS[97:123] = 0
_CHAR_CLASS[65:91] = 1
_CHAR_CLASS[48:58] = 2
_CHAR_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CHAR_CLASS[list(b".,;:?'\"()-")] = 4
_CHAR_CLASS[128:192] = _CLASSES  # continuation bytes are no character of their own
_CHAR_CLASS[192:] = 6
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring bounds; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and not for the first time?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    later[order[1:][same]] = True
    return any_, later


def measure(docs: DataFrame, text_col: str = "text", window: int = 5,
            common_words: dict[str, str] = COMMON_WORDS) -> DataFrame:
    """``docs`` without its text, with counts and histograms per document:
    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in windows of ``window`` words that the text holds
    more than once; ``char_counts`` per character class; ``common_counts``, the
    occurrences of each common word, language after language."""
    added = StructType.fromDDL("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                               "char_counts array<int>, common_counts array<int>")
    kept = [f for f in docs.schema if f.name not in (text_col, *added.names)]
    keep = [f.name for f in kept]
    docs = docs.select(text_col, *keep)
    listed = " ".join(common_words.values()).split()

    def batch_measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = np.frombuffer(" ".join(listed).encode(), dtype=np.uint8)
        ends = np.flatnonzero(np.append(raw, 0x20) == 0x20)
        known = hash_ranges(raw, np.concatenate([[0], ends[:-1] + 1]), ends, lower=True)
        # A word listed for several languages counts in each: its first place
        # is counted, then copied to the others.
        distinct, first, place = np.unique(known, return_index=True, return_inverse=True)
        for batch in batches:
            for group in text_groups(batch.column(text_col)):
                rows = len(group.offsets) - 1
                words = find_words(group)
                row_of_word = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(words.bounds))

                starts = run_starts(words.bounds, window)
                runs = ngram_hashes(words.hashes, window)[starts] if len(starts) else np.zeros(0, np.uint64)
                repeated, _ = _repeated(runs ^ mix(row_of_word[starts] + np.uint64(1)))
                edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(edges, starts[repeated], 1)
                np.add.at(edges, starts[repeated] + window, -1)
                covered = np.cumsum(edges[:-1]) > 0

                breaks = np.flatnonzero(group.data == 0x0A)
                line_starts = np.union1d(group.offsets[:-1], breaks + 1)
                line_starts = line_starts[line_starts < len(group.data)]
                row_of_line = np.searchsorted(group.offsets, line_starts, side="right") - 1
                line_ends = np.minimum(np.append(line_starts[1:], len(group.data)), group.offsets[row_of_line + 1])
                line_ends -= group.data[np.maximum(line_ends - 1, 0)] == 0x0A
                has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
                line_starts, line_ends, row_of_line = (x[has_word] for x in (line_starts, line_ends, row_of_line))
                lines = hash_ranges(group.data, line_starts, line_ends)
                _, again = _repeated(lines ^ mix(row_of_line.astype(np.uint64) + np.uint64(1)))

                kinds = _CHAR_CLASS[group.data]
                chars = np.stack([_sums(kinds == k, group.offsets) for k in range(_CLASSES)], axis=1)
                lowered = hash_ranges(group.data, words.starts, words.ends, lower=True)
                at = np.minimum(np.searchsorted(distinct, lowered), len(distinct) - 1)
                hit = distinct[at] == lowered
                common = np.bincount(row_of_word[hit].astype(np.int64) * len(distinct) + at[hit],
                                     minlength=rows * len(distinct)).reshape(rows, -1)[:, place]
                own = batch.slice(group.first, rows)
                yield pa.RecordBatch.from_arrays([
                    *(own.column(c) for c in keep),
                    pa.array(np.diff(words.bounds)),
                    pa.array(_sums(_IS_WORD[group.data] & (kinds != _CLASSES), group.offsets)),
                    pa.array(_sums(_IS_SYMBOL[group.data], group.offsets)),
                    pa.array(np.bincount(row_of_line[again], minlength=rows)),
                    pa.array(_sums(covered, words.bounds)),
                    list_array(chars.astype(np.int32).ravel(), np.arange(rows + 1) * _CLASSES),
                    list_array(common.astype(np.int32).ravel(), np.arange(rows + 1) * len(listed)),
                ], names=[*keep, *added.names])

    return docs.mapInArrow(batch_measures, StructType([*kept, *added]))


def base_failed(min_words: int = 10, max_repeat_percent: int = 20):
    """The hard limits: too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def _shares(counts: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """Rows of counts as shares; with ``total``, what it has beyond the counts
    becomes one more class."""
    if total is not None:
        counts = np.column_stack([counts, np.maximum(total - counts.sum(axis=1), 0)])
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def jensen_shannon(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``shares`` to ``reference``."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def language_references(measured: DataFrame, languages: list[str], min_words: int,
                        lang_col: str = "lang", min_documents: int = 20,
                        ) -> dict[str, tuple[np.ndarray, np.ndarray | None]]:
    """Mean character shares of each label's documents that meet the hard limits and
    have ``min_words`` words, and mean common-word shares for the ``languages`` whose
    words were counted. Labels with fewer than ``min_documents`` such documents are
    left out."""
    size = F.size("common_counts") / len(languages)
    usable = measured.where(~base_failed() & (F.col("n_words") >= min_words) & F.col(lang_col).isNotNull())
    own = F.when(F.col(lang_col).isin(languages), F.slice("common_counts", (F.array_position(F.array(*map(F.lit, languages)), F.col(lang_col)) - 1)
                  .cast("int") * size.cast("int") + 1, size.cast("int")))
    n_chars = F.aggregate("char_counts", F.lit(0), lambda a, x: a + x)
    shares = usable.select(
        lang_col, F.transform("char_counts", lambda x: x / n_chars).alias("chars"),
        F.transform(own, lambda x: x / F.col("n_words")).alias("words"))
    width = len(COMMON_WORDS["en"].split())
    found = shares.groupBy(lang_col).agg(
        *(F.avg(F.get("chars", F.lit(i))).alias(f"c{i}") for i in range(_CLASSES)),
        *(F.avg(F.get("words", F.lit(i))).alias(f"w{i}") for i in range(width)),
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).collect()
    out = {}
    for row in found:
        chars = np.array([row[f"c{i}"] for i in range(_CLASSES)])
        words = None
        if row[lang_col] in languages:
            words = np.array([row[f"w{i}"] for i in range(width)])
            words = np.append(words, max(0.0, 1 - words.sum()))
        out[row[lang_col]] = (chars, words)
    return out


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_char_distance: float = 0.2,
          max_word_distance: float = 0.3, min_chars: int = 200, min_words: int = 50,
          min_documents: int = 20) -> DataFrame:
    """:func:`measure`, with the distances to the nearest language and verdicts:
    ``base_failed`` for the hard limits, ``kept`` for both."""
    measured = materialize(measure(docs, text_col))
    languages = list(COMMON_WORDS)
    references = language_references(measured, languages, min_words, lang_col, min_documents)
    width = len(COMMON_WORDS["en"].split())
    added = StructType.fromDDL("char_distance double, word_distance double")
    kept = [f for f in measured.schema if f.name not in ("char_counts", "common_counts", *added.names)]
    keep = [f.name for f in kept]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            chars = batch.column("char_counts").flatten().to_numpy().reshape(n, -1)
            common = batch.column("common_counts").flatten().to_numpy().reshape(n, len(languages), width)
            n_words = batch.column("n_words").to_numpy()
            by_chars, by_words = np.ones(n), np.ones(n)
            for lang, (char_reference, word_reference) in references.items():
                by_chars = np.minimum(by_chars, jensen_shannon(_shares(chars), char_reference))
                if word_reference is not None:
                    shares = _shares(common[:, languages.index(lang)], n_words)
                    by_words = np.minimum(by_words, jensen_shannon(shares, word_reference))
            labels = batch.column(lang_col).to_pylist()
            known = np.array([label in references for label in labels], dtype=bool)
            listed = np.array([label in references and label in languages for label in labels], dtype=bool)
            by_chars[(chars.sum(axis=1) < min_chars) | ~known] = 0
            by_words[(n_words < min_words) | ~listed] = 0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(by_chars), pa.array(by_words)],
                names=[*keep, "char_distance", "word_distance"])

    return (measured.mapInArrow(distances, StructType([*kept, *added]))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("char_distance") <= max_char_distance)
                        & (F.col("word_distance") <= max_word_distance)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdicts of every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")
