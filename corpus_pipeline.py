"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents with the same
columns; mixing adds where in the mix a text stands, and the last puts the texts' tokens in their place.  Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import materialize, new_work_dir
from ledgerloom.llm import byte_bpe, exact_dedup, language_id, mixing, ngram_join
from ledgerloom.llm.tables import read_table, use_small_batches


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language the model can tell; those without letters go."""
    use_small_batches(spark)
    identified = language_id.identify(docs, language_id.fit_on(docs))
    return identified.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, f"{new_work_dir(spark, 'digests')}/index")
    return exact_dedup.distinct_documents(docs, index).select(*docs.columns)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: word 5-grams, similarity 0.8 or more."""
    use_small_batches(spark, 250)
    return ngram_join.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight in the mix asks for."""
    return mixing.mixed_runs(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and stop if the tokens of any place in the mix do not decode to its text.

    ``token_ids`` takes the place of ``text``: little-endian 32-bit integers, ``n_tokens`` of them.
    """
    use_small_batches(spark)
    # Everything but the text travels with the tokens in the place of an id.
    others = F.struct(*[name for name in docs.columns if name != "text"])
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    placed = docs.select(F.struct(others.alias("doc"), text_sha256.alias("text_sha256")).alias("doc_id"), "text")
    encoded = byte_bpe.token_digests(placed, byte_bpe.read_ranks(), with_ids=True)
    lost = F.raise_error(F.concat(F.lit("tokens do not decode to the text of "), F.to_json("doc_id.doc"))).cast("binary")
    return encoded.select(
        "doc_id.doc.*", "n_tokens", "ids_sha256", "decoded_sha256",
        F.when(F.col("decoded_sha256") == F.col("doc_id.text_sha256"), F.col("token_ids")).otherwise(lost).alias("token_ids"),
    )


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", no_near_duplicates),
    ("mixing sources", mixed_sources),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work_dir}/{number}")
    return docs
