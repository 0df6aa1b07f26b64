"""Byte-level BPE encoding and decoding.

A pre-tokeniser (a split pattern) cuts a text into pre-tokens, and byte-pair
merges turn each into ids. Merges never cross a pre-token, so a text may be cut
at any pre-token boundary and its parts encoded apart. Finding boundaries inside
a very long text without reading it from the start works by overlap: the text is
cut into overlapping chunks, every chunk is pre-tokenised in parallel from
wherever it starts, and two neighbours are stitched at the first boundary both
find in their overlap. From there on they must agree, since a match depends only
on the text after its start. Boundaries after white space are not used: a
pattern may look ahead past white space, and a piece must read the same when it
ends there.

If two neighbours share no boundary, the rest of the text stays one piece, which
costs parallelism and changes no id. Texts of at most one chunk, nearly all of
them, are encoded where they are, without a shuffle.

NULL and empty texts have no ids. Rows may repeat. Further columns are kept.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.tables import free_name, list_array, small_batches
from starforge.sources.tables import read_table

# Split pattern of the rank files of the GPT-2 family.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (one base64 token
    and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           text_col: str = "text", tokens_col: str = "tokens", chunk_chars: int = 1 << 15,
           overlap_chars: int = 1 << 10) -> DataFrame:
    """``docs`` with the token ids of each text in ``tokens_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([f for f in docs.schema.fields if f.name != tokens_col]
                          + [T.StructField(tokens_col, T.ArrayType(T.IntegerType()))])
    docs = docs.select([f.name for f in schema.fields[:-1]])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=shared.value,
                                     special_tokens={})
        for batch in small_batches(batches, text_col):
            ids = [np.array(encoding.encode_ordinary(text) if text else [], dtype=np.int32)
                   for text in batch.column(text_col).to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(np.concatenate(ids), bounds)],
                                             names=[*batch.schema.names, tokens_col])

    is_long = F.coalesce(F.length(text_col), F.lit(0)) > chunk_chars
    short = docs.where(~is_long).mapInArrow(encode_batches, schema)

    # Long texts: each distinct one is encoded once, its pieces in parallel.
    key = free_name("_key", docs.columns)
    long = docs.where(is_long).withColumn(key, F.sha2(text_col, 256))
    texts = long.select(F.col(key).alias("_key"), F.col(text_col).alias("_text")).dropDuplicates(["_key"])
    pieces = _pieces(texts, pattern, chunk_chars, overlap_chars)
    piece_schema = "_key string, _no int, _text string, _ids array<int>"

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=shared.value,
                                     special_tokens={})
        for batch in small_batches(batches, "_text"):
            ids = [encoding.encode_ordinary(text) for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("_no"), pa.nulls(batch.num_rows, pa.string()),
                 pa.array(ids, pa.list_(pa.int32()))], names=["_key", "_no", "_text", "_ids"])

    whole = (pieces.mapInArrow(encode_pieces, piece_schema).groupBy("_key")
             .agg(F.array_sort(F.collect_list(F.struct("_no", "_ids"))).alias("_parts"))
             .select("_key", F.flatten(F.col("_parts._ids")).alias(tokens_col)))
    return short.unionByName(long.join(whole.withColumnRenamed("_key", key), key).drop(key))


def _pieces(texts: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Cut (_key, _text) rows at stitched pre-token boundaries: (_key, _no, _text)."""
    chunks = (texts.select("_key", "_text", F.length("_text").alias("_n"))
              .select("_key", "_text", "_n", F.posexplode(
                  F.expr(f"sequence(0, _n - 1, {chunk_chars})")).alias("_no", "_start"))
              .select("_key", "_no", "_start", "_n",
                      F.expr(f"substring(_text, _start + 1, {chunk_chars + overlap_chars})").alias("_chunk"))
              .repartition("_key", "_no"))

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(pattern)
        for batch in small_batches(batches, "_chunk"):
            rows = []
            for row in batch.to_pylist():
                chunk, start = row["_chunk"], row["_start"]
                found = [m.start() for m in split.finditer(chunk) if m.start()]
                found = [start + p for p in found if not chunk[p - 1].isspace()]
                rows.append({"_key": row["_key"], "_no": row["_no"],
                             "_head": [p for p in found if p < start + overlap_chars],
                             "_tail": [p for p in found if p >= start + chunk_chars]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("_key", pa.string()), ("_no", pa.int32()), ("_head", pa.list_(pa.int32())),
                ("_tail", pa.list_(pa.int32()))]))

    found = chunks.mapInArrow(boundaries, "_key string, _no int, _head array<int>, _tail array<int>")
    order = Window.partitionBy("_key").orderBy("_no")
    stitched = found.select("_key", "_no", F.array_min(F.array_intersect(
        F.lag("_tail").over(order), F.col("_head"))).alias("_cut"))
    # A chunk that was not stitched says nothing about what follows it.
    cuts = stitched.where("_no > 0").groupBy("_key").agg(
        F.min(F.when(F.col("_cut").isNull(), F.col("_no"))).alias("_broken"),
        F.array_sort(F.collect_list(F.struct("_no", "_cut"))).alias("_cuts")
    ).select("_key", F.expr("filter(_cuts, c -> _broken is null or c._no < _broken)._cut").alias("_cuts"))
    return (texts.join(cuts, "_key")
            .select("_key", "_text", F.concat(F.array(F.lit(0)), "_cuts",
                                              F.array(F.length("_text"))).alias("_at"))
            .select("_key", "_text", "_at", F.posexplode(F.expr("slice(_at, 1, size(_at) - 1)")).alias("_no", "_from"))
            .select("_key", "_no", F.expr("substring(_text, _from + 1, _at[_no + 1] - _from)").alias("_text"))
            .repartition("_key", "_no"))


def token_digests(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                  tokens_col: str = "tokens") -> DataFrame:
    """Per row: the number of ids, a digest of the ids and one of the bytes that
    decoding them gives. Decoding joins the tokens' raw bytes; they need not be
    valid UTF-8 before they are joined."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    id_type = encoded.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = np.empty(max(shared.value.values(), default=0) + 1, dtype=object)
        for token, rank in shared.value.items():
            token_bytes[rank] = token
        decimal = np.array([str(i) for i in range(len(token_bytes))], dtype=object)
        for batch in batches:
            column = batch.column(tokens_col)
            ids, bounds = column.values.to_numpy(), column.offsets.to_numpy()
            counts, id_digests, text_digests = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = ids[start:end]
                counts.append(len(own))
                id_digests.append(hashlib.sha256(",".join(decimal[own]).encode()).hexdigest())
                text_digests.append(hashlib.sha256(b"".join(token_bytes[own])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select(id_col, tokens_col).mapInArrow(
        digest, f"{id_col} {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document under a multilingual
    vocabulary, by default the one in the folder ``TOKENIZER_DIR`` names."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(encode(docs, ranks), ranks)
