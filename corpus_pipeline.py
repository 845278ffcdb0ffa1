"""Filter, deduplicate (exact, near-duplicate and substring) and pack raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns. Null text is treated as empty, and empty input produces empty output.
From the second stage on, rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`
(see `ringlake.llm.corpus`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm.corpus import read_corpus_table
from ringlake.llm.exact_dedup import drop_exact_duplicates
from ringlake.llm.packing import chunk_documents, pack
from ringlake.llm.queries import BYTE_TOKENIZER, train_toxicity_model
from ringlake.llm.simhash import drop_near_duplicates
from ringlake.llm.substring_dedup import drop_repeated_passages
from ringlake.llm.tasks import store
from ringlake.llm.tokenizing import TokenizerFile


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in `sf_dir`."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (three-word shingles, linked at Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document. Drop documents with no words left."""
    deduped = drop_repeated_passages(docs, window=13)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids`, their checksum, and its position in a 2048-token sequence.

    `ringlake.llm.packing.assemble_sequences` combines the chunks into one row per sequence.
    """
    chunks = chunk_documents(
        docs, TokenizerFile.named(spark, BYTE_TOKENIZER), capacity=2048
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")), capacity=2048)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to Parquet and read back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
