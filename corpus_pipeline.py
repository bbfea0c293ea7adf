"""From raw documents to token ids for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs``; the last one returns the ids. ``run`` writes every stage's result to
shared storage and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.bpe import encode_bpe
from hedonic.llm.decontamination import benchmark_overlap, is_contaminated, text_digest
from hedonic.llm.near_duplicates import near_duplicates
from hedonic.llm.queries import score_by_trusted
from hedonic.llm.secret_scan import (findings_by_rule, fit_secret_forest, judge_candidates,
                                     redact_secrets, secret_candidates)
from hedonic.llm.sizes import join_counted
from hedonic.session import checkpoint_root, work_folder
from hedonic.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents unlike all trusted text in their language."""
    return score_by_trusted(spark, docs, data_dir).filter("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    alone = kept.groupBy("_id", "_digest").count().checkpoint()
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    left = docs.join(alone, F.col("doc_id").eqNullSafe(F.col("_id")) & (text == F.col("_digest")), "left_semi")
    repeated = alone.filter("count > 1").isEmpty() is False
    return left.dropDuplicates(["doc_id", "text"]) if repeated else left


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents of which a twentieth or more is benchmark text."""
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    bad = (found.filter(is_contaminated(F.col("n_hit"), F.col("n_words")))
           .select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct().checkpoint())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_digest(F.col("text")) == F.col("_digest"))
    return join_counted(docs, bad, same, "left_anti")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in them replaced by a mark."""
    checkpoint_root(spark)
    candidates = secret_candidates(docs).checkpoint()
    judged = judge_candidates(candidates, fit_secret_forest(findings_by_rule(candidates)))
    return redact_secrets(docs, judged.checkpoint())


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.select("doc_id", encode_bpe(F.col("text"), path).alias("ids"))


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
