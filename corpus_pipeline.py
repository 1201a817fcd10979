"""From raw documents to training tokens, in stages that hand on whole tables.

Every stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns the documents it keeps.  ``run`` writes each
result to the shared checkpoint folder and reads it back for the next stage, so
a lost executor never costs more than the stage it worked on.  The last stage
returns the documents with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality_rules
from reelkit.session import scratch_path
from reelkit.sources.readers import read_table


def _with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and failing lines of the others."""
    judged = quality_rules.apply_quality_rules(
        docs.select("*", F.struct("*").alias("_row")), clean_text="_clean"
    )
    kept = judged.where("kept").select("_row.*", "_clean")
    return _with_counts(kept.withColumn("text", F.col("_clean")).drop("_clean"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all near-duplicate lines; documents left without any text go."""
    rest = line_dedup.without_lines(docs, line_dedup.find_duplicate_lines(docs))
    return _with_counts(rest.where(r"text rlike '\\S'"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id, null last.

    Ids may repeat, so rows are numbered; they are written first to keep their numbers.
    """
    path = f"{scratch_path(spark, 'numbered')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = ngram_join.group_by_ngrams(rows, "_row", width=5, percent=80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(
        rows.select("_row", "doc_id"), "_row"
    )
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(place).alias("kept")).select("kept._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned = decontamination.find_benchmark_passages(
        docs.select("text", F.struct("*").alias("_row")), benchmark
    )
    return scanned.where(F.size("hit_ranges") == 0).select("_row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, as little-endian 32-bit integers, and their count."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(docs, ranks_path)
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
