"""Queries that run each operator on a full table in a data directory, replacing large outputs with checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import bpe, packing
from ringlake.llm.corpus import read_corpus_table
from ringlake.llm.exact_dedup import DigestIndex
from ringlake.llm.licenses import scan_licenses
from ringlake.llm.nearest import quantize, top_inner_products
from ringlake.llm.simhash import find_near_duplicate_groups
from ringlake.llm.substring_dedup import remove_repeated_words
from ringlake.llm.suffix_dedup import remove_repeated_bytes
from ringlake.llm.token_files import read_token_files, write_token_files
from ringlake.llm.tokenizing import TokenizerFile
from ringlake.llm.toxicity import ToxicityModel
from ringlake.workspace import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for every 100th `vec_id`, after quantizing to steps of 1/1024."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that appear in an earlier document and summarize the result per document."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group (Hamming distance at most 2)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    dedup_results = DigestIndex(spark).add(read_corpus_table(spark, data_dir))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk to a position in a 2048-token training sequence."""
    chunks = packing.chunk_documents(
        read_corpus_table(spark, data_dir), TokenizerFile.named(spark, BYTE_TOKENIZER)
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document and summarize the result per document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed"
        ),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_id_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and summarize each document."""
    target = target or create_scratch_dir(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        target,
        TokenizerFile.named(spark, BYTE_TOKENIZER),
    )
    stored_tokens = read_token_files(spark, target)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions or quotes."""
    scan_results = scan_licenses(read_corpus_table(spark, data_dir))
    return scan_results.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without the 20% holdout set."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document using a BPE vocabulary with end-of-word markers."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), TokenizerFile.named(spark, WORD_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out 20% for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_corpus_table(spark, data_dir), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
