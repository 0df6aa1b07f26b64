"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE vocabulary (A) and a sentence-piece vocabulary (B) cut a text at
different places. Tokens that overlap, directly or through others, form a group:
the smallest stretch of text that both vocabularies cover with whole tokens. Groups
are the connected components of the overlap graph and are found by pointer jumping:
every token points to the token that overlaps it and reaches farthest right, and all
pointers are doubled until they rest on the last token of their component. Texts are
aligned many at a time, as arrays.

Where a token of A and one of B end together they are linked. How often a pair of
ids is linked in the whole corpus tells which token of A stands for which of B.
Both tokens of a link end with the same bytes, so one is a suffix of the other, and
there are at most as many different pairs as the vocabularies have bytes. That
bound, not the corpus, limits the table of counts that is broadcast.

Neither vocabulary has a token that goes on past a space, so no group does. A text
is therefore cut before its spaces, and a task encodes and aligns each distinct word
once, however often it occurs.

NULL and empty texts, and texts that either vocabulary does not give back byte for
byte, have no tokens. Repeated rows each count. Of a very long text a task holds the
words and links, a few bytes per character. An empty table gives an empty result.
Only the two named columns are read, so further columns can have any name.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import list_array, small_batches
from starforge.llm.tokens import SPLIT_PATTERN
from starforge.session import scratch_path
from starforge.sources.tables import read_table

# A space that follows another character: no token of either vocabulary spans it.
# Both encoders put a space before each word, so the cut leaves it out. A text's last
# space stays with its word, as there is nothing after it to encode.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
# A task forgets its words when it knows more than this.
_KNOWN_WORDS = 1 << 16
# Bytes of text that are aligned at a time.
_ALIGNED_BYTES = 1 << 17
# Words of one text that are hashed at a time.
_HASHED_WORDS = 1 << 16
# Rows whose links are counted or scored at a time.
_SCORED_ROWS = 256


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``tokenizer.json`` whose ids follow
    the order of its merges, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Bytes that print stand for themselves, the others for U+0100 onwards.
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(other)}
    special = {token["id"] for token in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}


def piece_bytes(processor) -> list[bytes]:
    """The bytes that each piece of a sentence-piece model stands for."""
    return [bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i)
            else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]


class Groups(NamedTuple):
    """Group number of every token of A and of B, in order, and the last token
    of each group on either side."""
    of_a: np.ndarray
    of_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Groups:
    """Group the tokens of two encodings of the same bytes, given where each
    token ends. Both encodings cover all bytes and have no empty tokens."""
    n_a, n_b = len(ends_a), len(ends_b)
    # The other side's token over a token's last byte reaches farthest right. Where
    # both end together, that of B is the component's terminal and points to itself.
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    terminal = ends_a[over_b] == ends_b
    pointer = np.concatenate([over_a + n_a, np.where(terminal, np.arange(n_a, n_a + n_b), over_b)])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            break
        pointer = farther
    number = np.cumsum(terminal) - 1
    label = number[pointer - n_a]
    last_b = np.flatnonzero(terminal)
    return Groups(label[:n_a], label[n_a:], over_b[last_b], last_b)


def _written(ids_a: np.ndarray, ids_b: np.ndarray, groups: Groups, decimals: np.ndarray) -> np.ndarray:
    """The groups in words, a piece per token: ``a1,a2|b1;a3|b2,b3;``."""
    n_groups = len(groups.last_a)
    before_b = np.concatenate([[0], groups.last_b + 1])[:n_groups]
    out = np.empty(len(ids_a) + len(ids_b), dtype=object)
    mark_a, mark_b = np.zeros(len(ids_a), np.int8), np.zeros(len(ids_b), np.int8)
    mark_a[groups.last_a], mark_b[groups.last_b] = 1, 2
    out[np.arange(len(ids_a)) + before_b[groups.of_a]] = decimals[mark_a, ids_a]
    out[np.arange(len(ids_b)) + groups.last_a[groups.of_b] + 1] = decimals[mark_b, ids_b]
    return out


class _Words:
    """Aligned words by number: their token and group counts, the groups in
    writing, and the ids of the links, those of word i from starts[i] on."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        self.byte_bpe = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece_bpe = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = {rank: token for token, rank in ranks.items()}
        self.bytes_b = dict(enumerate(piece_bytes(self.piece_bpe)))
        self.sizes_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.sizes_b = np.array([len(token) for token in self.bytes_b.values()])
        self.decimals = np.array([[b"%d%s" % (i, mark) for i in range(max(len(self.sizes_a), len(self.sizes_b)))]
                                  for mark in (b",", b"|", b";")], dtype=object)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.counts = np.zeros((4, 0), dtype=np.int64)  # tokens of A and B, groups, 1 if not given back
        self.written = np.zeros(0, dtype=object)
        self.links = np.zeros((2, 0), dtype=np.int32)

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, all at once."""
        both = zip(words, [self.byte_bpe.encode_ordinary(" " + word) for word in words],
                   self.piece_bpe.encode(words, num_threads=1))
        ids = [(a, b) if b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b])
               == b" " + word.encode() else None for word, a, b in both]
        a, b = (np.fromiter(chain.from_iterable(pair[side] for pair in ids if pair), np.int64) for side in (0, 1))
        groups = align(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))
        n_a, n_b = (np.array([len(pair[side]) if pair else 0 for pair in ids]) for side in (0, 1))
        n_groups = np.diff(np.searchsorted(groups.last_a, np.concatenate([[0], np.cumsum(n_a)])))
        pieces = _written(a, b, groups, self.decimals).tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        written = np.empty(len(words), dtype=object)
        written[:] = [b"".join(pieces[start:end]) for start, end in zip([0, *ends], ends)]

        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.counts = np.concatenate([self.counts, [n_a, n_b, n_groups, [pair is None for pair in ids]]], axis=1)
        self.written = np.concatenate([self.written, written])
        self.links = np.concatenate([self.links, np.stack([a[groups.last_a], b[groups.last_b]]).astype(np.int32)],
                                    axis=1)

    def links_of(self, numbers: np.ndarray) -> np.ndarray:
        """The links of several words, one word after the other."""
        n_links = self.counts[2]
        starts, counts = (np.cumsum(n_links) - n_links)[numbers], n_links[numbers]
        return self.links[:, np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


def align_texts(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_a``, ``n_b`` and ``n_groups``, a digest of the groups,
    and the ids of each link (``link_a``, ``link_b``). ``ranks`` is the byte-level
    vocabulary, ``pieces`` the bytes of a sentence-piece model file."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))
    id_type = docs.schema[id_col].dataType.simpleString()

    def digest(written: np.ndarray) -> str:
        if not len(written):
            return ""
        out = hashlib.sha256()
        for start in range(0, len(written), _HASHED_WORDS):
            part = b"".join(written[start:start + _HASHED_WORDS].tolist())
            out.update(part if start + _HASHED_WORDS < len(written) else part[:-1])
        return out.hexdigest()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(*shared.value)
        for batch in small_batches(batches, text_col, _ALIGNED_BYTES):
            words = [_CUT.split(text) if text else [] for text in batch.column(text_col).to_pylist()]
            if len(known.number) > _KNOWN_WORDS:
                known.forget()
            new = set(chain.from_iterable(words)) - known.number.keys()
            if new:
                known.learn(list(new))
            numbers = np.fromiter(map(known.number.__getitem__, chain.from_iterable(words)), np.int64)
            sizes = np.array([len(own) for own in words])
            row = np.repeat(np.arange(len(words)), sizes)
            # Texts with a word that is not given back lose all their tokens.
            lost = np.bincount(row, known.counts[3][numbers], len(words)) > 0
            numbers, row = numbers[~lost[row]], row[~lost[row]]
            counts = [np.bincount(row, known.counts[i][numbers], len(words)).astype(np.int64) for i in range(3)]
            bounds = np.searchsorted(row, np.arange(len(words) + 1))
            written = known.written[numbers]
            digests = [digest(written[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
            links = known.links_of(numbers)
            link_bounds = np.concatenate([[0], np.cumsum(counts[2])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), *[pa.array(c) for c in counts], pa.array(digests, pa.string()),
                 list_array(links[0], link_bounds), list_array(links[1], link_bounds)],
                names=[id_col, "n_a", "n_b", "n_groups", "groups_sha256", "link_a", "link_b"])

    return docs.select(id_col, text_col).mapInArrow(
        aligned, f"{id_col} {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, "
                 "link_a array<int>, link_b array<int>")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few hundred rows at a time, since each may hold many links."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SCORED_ROWS):
            yield batch.slice(start, _SCORED_ROWS)


def pair_codes(batch: pa.RecordBatch) -> np.ndarray:
    """The links of a batch as one number each, A's id above B's."""
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("link_a", "link_b"))
    return a << 32 | b


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links join each pair of ids in the whole corpus: (pair, n), with
    the pair as in ``pair_codes``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pairs, n = np.unique(pair_codes(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return aligned.select("link_a", "link_b").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``aligned`` without its links, but with ``n_links``, ``n_best`` (links whose
    pair no other pair of the same id of B outnumbers) and ``count_sum`` (their
    pairs' counts, added up)."""
    table = counts.toArrow()  # bounded by the vocabularies' bytes, see the module
    pairs, n = table["pair"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    ids_b = pairs & 0xFFFFFFFF
    most = np.zeros(int(ids_b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, ids_b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == most[ids_b]))
    id_type = aligned.schema[id_col].dataType.simpleString()
    kept = [id_col, "n_a", "n_b", "n_groups", "groups_sha256"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in _slices(batches):
            at = np.searchsorted(pairs, pair_codes(batch))
            bounds = np.concatenate([[0], np.cumsum(batch.column("n_groups").to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(np.diff(bounds)),
                 *[pa.array(s[bounds[1:]] - s[bounds[:-1]]) for s in sums]],
                names=[*kept, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(scored, f"{id_col} {id_type}, n_a long, n_b long, n_groups long, "
                                      "groups_sha256 string, n_links long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document under an English byte-level and a
    sentence-piece vocabulary, by default those in the folder ``TOKENIZER_DIR``
    names. Texts are encoded once; the links are written to the session's shared
    scratch folder, counted there and read again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_byte_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    path = scratch_path(spark, "aligned")
    align_texts(read_table(spark, tables_dir, "documents"), ranks, pieces).write.parquet(path)
    aligned = spark.read.parquet(path)
    return score_links(aligned, pair_counts(aligned))
