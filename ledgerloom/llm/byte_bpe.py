"""Byte-level BPE encoding and decoding of whole documents.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.  A chunk's scan
may start inside a pre-token, but as soon as it shares a boundary with the scan of the chunk
before, both agree from there on.  The chunks are stitched at those boundaries and the pieces
between them are encoded independently; their ids, put in order, are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import arrow_slices, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Separator control characters, which regular-expression engines class differently.
UNSURE = set("\x1c\x1d\x1e\x1f\x85")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer for the content of a rank file: lines of a base64 token and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def read_ranks(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder`` (default: the one named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def _ids(tokenizer: tiktoken.Encoding, text: str) -> bytes:
    return np.array(tokenizer.encode_ordinary(text), dtype="<u4").tobytes()


def boundaries(text: str, more_follows: bool) -> list[int]:
    """Starts of pre-tokens at which the text can be cut without changing any pre-token.

    Only ends of pre-tokens whose last character is not white space qualify: a pre-token of
    white space depends on what follows it.  Where the text goes on beyond what is given,
    the last pre-token may be incomplete and is left out.
    """
    found = []
    for match in regex.finditer(SPLIT, text):
        end = match.end()
        if end == len(text):
            if not more_follows:
                found.append(end)
        elif not text[end - 1].isspace() and not any(
            c in UNSURE or unicodedata.category(c) == "Cn" for c in text[end - 1 : end + 1]
        ):
            found.append(end)
    return found


def _long_texts(docs: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """Encode texts of more than one chunk: ``doc_id`` and ``token_ids``."""
    # Rows that repeat both id and text are encoded once and repeated at the end.
    texts = docs.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("rows"))
    texts = texts.select("doc_id", "text", "rows", F.sha2("text", 256).alias("digest"))
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    chunks = texts.select(
        "doc_id", "digest", "rows", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("k")
    ).select(
        "doc_id", "digest", "rows", "last", "k",
        F.col("text").substr(F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("part"),
    )

    @F.pandas_udf("head array<int>, tail array<int>")
    def scan(parts: pd.Series, more: pd.Series) -> pd.DataFrame:
        cuts = [boundaries(text, follows) for text, follows in zip(parts, more)]
        return pd.DataFrame({
            "head": [[c for c in own if c < overlap] for own in cuts],
            "tail": [[c - chunk for c in own if 0 <= c - chunk < overlap] for own in cuts],
        })

    by_text = Window.partitionBy("doc_id", "digest").orderBy("k")
    scanned = chunks.repartition("doc_id", "digest", "k").withColumn("cuts", scan("part", F.col("k") < F.col("last")))
    stitched = scanned.select(
        "doc_id", "digest", "rows", "k", "last", "part",
        F.array_min(F.array_intersect(F.lag("cuts.tail").over(by_text), F.col("cuts.head"))).alias("begin"),
        F.array_min(F.array_intersect(F.col("cuts.tail"), F.lead("cuts.head").over(by_text))).alias("end"),
    )

    @F.pandas_udf("binary")
    def encode_piece(parts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        tokenizer = encoding(ranks)
        return pd.Series([_ids(tokenizer, part[int(a) : int(b)]) for part, a, b in zip(parts, begins, ends)])

    @F.pandas_udf("binary")
    def join_pieces(pieces: pd.Series) -> pd.Series:
        return pieces.map(b"".join)

    @F.pandas_udf("binary")
    def encode_whole(text: pd.Series) -> pd.Series:
        tokenizer = encoding(ranks)
        return text.map(lambda t: _ids(tokenizer, t))

    met = (F.col("k") == 0) | F.col("begin").isNotNull()
    pieces = stitched.select(
        "doc_id", "digest", "rows", "k", met.alias("met"),
        F.when(met & ((F.col("k") == F.col("last")) | F.col("end").isNotNull()), encode_piece(
            "part",
            F.coalesce("begin", F.lit(0)),
            F.when(F.col("k") == F.col("last"), F.length("part")).otherwise(F.coalesce(F.col("end") + chunk, F.lit(0))),
        )).alias("ids"),
    )
    joined = pieces.groupBy("doc_id", "digest", "rows").agg(
        F.min("met").alias("met"), F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("pieces")
    )
    # A text whose chunks share no boundary, such as one endless word, is encoded in one go.
    apart = joined.where(~F.col("met")).select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    whole = texts.join(
        apart, texts["doc_id"].eqNullSafe(apart["_id"]) & (texts["digest"] == apart["_digest"]), "left_semi"
    )
    return (
        joined.where("met").select("doc_id", "rows", join_pieces("pieces.ids").alias("token_ids"))
        .unionByName(whole.select("doc_id", "rows", encode_whole("text").alias("token_ids")))
        .select("doc_id", "token_ids", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row"))
        .drop("_row")
    )


def encode(docs: DataFrame, ranks: bytes, chunk: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``token_ids``, little-endian 32-bit integers.

    One row per row of ``docs``, which needs ``doc_id`` and ``text``; other columns are not
    read.  A NULL or empty text has no tokens.  Texts of up to ``chunk`` characters are one
    chunk; longer ones are cut into chunks that also cover ``overlap`` characters of the next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for part in arrow_slices(batches):
            ids = pa.array([_ids(tokenizer, t) for t in part["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "token_ids"])

    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, token_ids binary"
    short = texts.where(F.length("text") <= chunk).mapInArrow(encode_batches, schema)
    return short.unionByName(_long_texts(texts.where(F.length("text") > chunk), ranks, chunk, overlap))


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with ``decoded``: the raw bytes of its ``token_ids``, one token after another."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for part in arrow_slices(batches):
            ids = (np.frombuffer(b, dtype="<u4").tolist() for b in part["token_ids"].to_pylist())
            decoded = pa.array([tokenizer.decode_bytes(i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode_batches, f"{schema}, decoded binary")


def token_digests(docs: DataFrame, ranks: bytes, chunk: int = 65_536, overlap: int = 1_024, with_ids: bool = False) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes they decode to.

    ``with_ids`` adds the ids themselves as ``token_ids``.  The same as :func:`encode` followed by :func:`decode`, but a text of one chunk is encoded
    and decoded in one pass, by one Python worker.
    """

    def digest(doc_ids: pa.Array, encoded: Iterator[bytes], tokenizer: tiktoken.Encoding) -> pa.RecordBatch:
        sizes, of_ids, of_text, kept = [], [], [], []
        for ids in encoded:
            if with_ids:
                kept.append(ids)
            decoded = tokenizer.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())
            sizes.append(len(ids) // 4)
            of_ids.append(hashlib.sha256(ids).hexdigest())
            of_text.append(hashlib.sha256(decoded).hexdigest())
        found = [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        if with_ids:
            found.append(pa.array(kept, pa.binary()))
            names.append("token_ids")
        return pa.RecordBatch.from_arrays([doc_ids, *found], names=names)

    def digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for part in arrow_slices(batches):
            yield digest(part["doc_id"], (_ids(tokenizer, t) for t in part["text"].to_pylist()), tokenizer)

    def digest_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for part in arrow_slices(batches):
            yield digest(part["doc_id"], part["token_ids"].to_pylist(), tokenizer)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string{', token_ids binary' * with_ids}"
    long = _long_texts(texts.where(F.length("text") > chunk), ranks, chunk, overlap)
    return texts.where(F.length("text") <= chunk).mapInArrow(digest_texts, schema).unionByName(
        long.mapInArrow(digest_tokens, schema)
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return token_digests(read_table(spark, folder, "documents"), read_ranks())
