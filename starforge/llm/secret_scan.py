"""Secrets in texts: known formats, and strings that look random.

Known formats are assignments to a name such as ``password``, access keys and long
hexadecimal strings. Secrets of no known format are told by their letters: two
Markov models give the odds of each character after the one before, one trained on
random strings and one on ordinary identifiers and words. A string is reported if
the random model explains it better by a set log-likelihood ratio.

The samples to train on are labelled without hand work. Ordinary ones are the texts
themselves, without the known secrets in them. Random ones are those secrets, and
for each text a string drawn from its digest in several alphabets. All texts count;
what comes back to the driver is a table of character pairs, whatever the corpus.

NULL and empty texts have no secrets. Repeated rows are scanned one by one. Very long
texts are scanned whole, each by one task. Without samples the models agree, and only
known formats are found. Only the two named columns are read, so further columns can
have any name. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import small_batches
from starforge.sources.tables import read_table

# Kinds of span, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
KNOWN_KINDS = KINDS[:3]

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                       re.ASCII | re.IGNORECASE)
_ASSIGNED_SIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNED_CHARS = 12
# The greedy runs that these find are whole, so the length can be part of the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SHORTEST = 16

# Characters that secrets are written in; all others are one class, number 0.
SECRET_CHARS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = len(SECRET_CHARS) + 1
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[list(SECRET_CHARS)] = np.arange(1, CLASSES)


class Runs(NamedTuple):
    """Runs of secret characters in several texts: the text's row, the place of
    the first character there, and the run itself."""
    row: np.ndarray
    start: np.ndarray
    value: list[str]


def long_runs(texts: list[str], shortest: int = _SHORTEST) -> Runs:
    """All runs of at least ``shortest`` secret characters."""
    data = np.frombuffer("\n".join(texts).encode(), dtype=np.uint8)
    inside = np.concatenate([[False], _CLASS[data] > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    starts, ends = starts[long], ends[long]
    # Places count characters: bytes that do not go on with the one before.
    place = np.cumsum((data & 0xC0) != 0x80)[starts] - 1 if len(starts) else starts
    first = np.cumsum([0] + [len(text) + 1 for text in texts])
    row = np.searchsorted(first, place, side="right") - 1
    return Runs(row, place - first[row], [data[s:e].tobytes().decode() for s, e in zip(starts, ends)])


def known_secrets(texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Per text, the (start, kind, end) of each secret of a known format; the kind
    is its number in ``KINDS``."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for row in np.flatnonzero(pc.match_substring_regex(pa.array(texts, pa.large_string()), _ASSIGNED_SIGN)):
        found[row] += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(texts[row])
                       if len(m[2]) >= _ASSIGNED_CHARS]
    for row, start, value in zip(*long_runs(texts)):
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found[row] += [(int(start) + m.start(), kind, int(start) + m.end()) for m in pattern.finditer(value)]
    return [sorted(own) for own in found]


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples to train on (sample, is_random), two for each text that is not
    empty; a sample is one or more strings with spaces between them."""
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = [text for text in batch.column(text_col).to_pylist() if text]
            ordinary, random = [], []
            for text, secrets in zip(texts, known_secrets(texts)):
                digest = hashlib.sha512(text.encode()).digest()
                drawn = [code(digest).decode() for code in (base64.b64encode, base64.urlsafe_b64encode,
                                                            base64.b32encode, base64.b16encode)]
                at, kept = 0, []
                for start, kind, end in secrets:
                    kept.append(text[at:start])
                    at = max(at, end)
                    if kind:
                        drawn.append(text[start:end])
                ordinary.append(" ".join([*kept, text[at:]]))
                random.append(" ".join(drawn))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ordinary + random, pa.string()), pa.array([False] * len(texts) + [True] * len(texts))],
                names=["sample", "is_random"])

    return docs.select(text_col).mapInArrow(samples, "sample string, is_random boolean")


def train(samples: DataFrame, sample_col: str = "sample", label_col: str = "is_random",
          unseen: float = 0.1) -> np.ndarray:
    """Log-likelihood ratio of each pair of character classes, random over ordinary.
    ``unseen`` is the share of either model that is spread over all characters
    alike, so that one rare pair does not decide."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, CLASSES * CLASSES), dtype=np.int64)
        for batch in small_batches(batches, sample_col):
            for label, of_label in enumerate((pc.invert(batch.column(label_col)), batch.column(label_col))):
                texts = batch.column(sample_col).filter(of_label).to_pylist()
                if texts:
                    data = _CLASS[np.frombuffer(f" {' '.join(texts)} ".encode(), dtype=np.uint8)]
                    counts[label] += np.bincount(data[:-1] * CLASSES + data[1:], minlength=CLASSES * CLASSES)
        label, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(counts[label, pair])],
                                         names=["label", "pair", "n"])

    usable = samples.select(sample_col, label_col).dropna()
    found = usable.mapInArrow(pairs, "label long, pair long, n long").groupBy("label", "pair").agg(
        F.sum("n").alias("n")).toArrow()  # at most 2 * CLASSES ** 2 rows
    counts = np.zeros((2, CLASSES * CLASSES))
    counts[found["label"].to_numpy(), found["pair"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(2, CLASSES, CLASSES)
    counts[:, 0, 0] = 0  # what lies between strings
    if not counts.any(axis=(1, 2)).all():
        return np.zeros((CLASSES, CLASSES))
    totals = counts.sum(axis=2, keepdims=True)
    shares = np.where(totals > 0, counts / np.maximum(totals, 1), 1 / CLASSES)
    odds = np.log((1 - unseen) * shares + unseen / CLASSES)
    return odds[1] - odds[0]


def log_ratio(value: str, model: np.ndarray) -> float:
    """How much better the random model explains a string of secret characters."""
    data = _CLASS[np.frombuffer(f" {value} ".encode(), dtype=np.uint8)]
    return float(model[data[:-1], data[1:]].sum())


def find_secrets(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 min_log_ratio: float = 10.0, min_chars: int = 20, min_distinct: int = 8) -> DataFrame:
    """Per row, the id and the ``secrets`` of its text: kind, start and end of each
    (characters from 0, end exclusive), by start, then kind. A string counts as
    random from ``min_chars`` characters on, ``min_distinct`` of them different, if
    it holds no known secret."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches, text_col):
            texts = [text or "" for text in batch.column(text_col).to_pylist()]
            found = known_secrets(texts)
            known = [list(own) for own in found]
            next_known = [0] * len(texts)
            for row, start, value in zip(*long_runs(texts, min_chars)):
                # Runs come in order, so those before this one need no second look.
                start, end, own = int(start), int(start) + len(value), known[row]
                while next_known[row] < len(own) and own[next_known[row]][2] <= start:
                    next_known[row] += 1
                if next_known[row] < len(own) and own[next_known[row]][0] < end:
                    continue
                if len(set(value)) >= min_distinct and log_ratio(value, model) >= min_log_ratio:
                    found[row].append((start, 3, end))
            spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(own)]
                     for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(spans, pa.list_(span))],
                                             names=[id_col, "secrets"])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"{id_col} {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of those of known formats.
    The models are trained on the same documents first."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, train(labelled_samples(docs)))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KNOWN_KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans(of_kinds(*KNOWN_KINDS)), 256).alias("base_sha256"),
                        written_spans(F.col("secrets")).alias("spans"))
