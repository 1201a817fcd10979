"""The operators applied to a folder of tables, one function a query.

Each function reads whole tables and returns one row per document with counts
and digests of what its operator found, so results are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.readers import read_table
from . import (
    byte_bpe,
    collocations,
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    ngram_join,
    quality_rules,
    secret_scan,
    sharding,
    substring_dedup,
)

BASE_KINDS = ("assign", "access", "hex")
N_SHARDS = 16


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(of: Column) -> Column:
        return F.array_join(
            F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        _sha256(listed(base)).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.apply_quality_rules(docs).drop("text")
    method = ["n_failed_lines", "lost_share"]
    return judged.select(*(c for c in judged.columns if c not in method), *method)


def token_digests(
    spark: SparkSession, tables_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoding.

    ``ranks_path`` defaults to the 50,000-token rank file in TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks_path).drop("text"), ranks_path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a shuffle over 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, tables_dir, "benchmark")
    n_hit = F.aggregate(
        "hit_ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]
    )
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        _sha256(F.array_join("hit_items", ",")).alias("items_sha256"),
        (F.size("hit_ranges") > 0).alias("contaminated"),
    )


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document whose word 4-grams are 85 % those of another."""
    return ngram_join.group_by_ngrams(read_table(spark, tables_dir, "documents"))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer each document is to those labelled good than to the corpus."""
    labels = read_table(spark, tables_dir, "labels")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("is_good")).distinct()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # Labels grow with the documents, so they are not broadcast at any size.
    # Labels and scores join hashes of the texts, which travel in their place.
    hashes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    labelled = hashes.join(good.hint("merge"), "doc_id")
    scored = lm_scoring.with_scores(docs, lm_scoring.text_scores(docs, labelled, "is_good"))
    return scored.select("doc_id", "n_tokens", "loss_difference")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count of every document, and the numbers of lines that repeat earlier ones."""
    docs = read_table(spark, tables_dir, "documents")
    found = line_dedup.find_duplicate_lines(docs)
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the network never saw.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "lang", "text"
    )
    known = docs.where(~F.coalesce("held_out", F.lit(False)))
    net = language_id.train_network(language_id.sample_passages(known, "lang"))
    found = language_id.predict_languages(docs.drop("lang"), net)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language of the documents."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))
