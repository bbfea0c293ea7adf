"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.bpe import bpe_round_trip
from hedonic.llm.cover_tree import highest_products
from hedonic.llm.decontamination import benchmark_overlap, is_contaminated
from hedonic.llm.licenses import license_notices
from hedonic.llm.near_duplicates import near_duplicates
from hedonic.llm.quality import score_quality
from hedonic.llm.secret_scan import (findings_by_rule, fit_secret_forest, judge_candidates,
                                     secret_candidates)
from hedonic.llm.sizes import join_counted
from hedonic.llm.token_files import read_token_files, write_token_files
from hedonic.llm.toxicity import fit_toxicity, sample_labels, toxicity
from hedonic.llm.vector_duplicates import vector_duplicates
from hedonic.session import checkpoint_root, work_folder
from hedonic.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw a fifth of the labels.

    The fifth is chosen by a checksum of the document's id; ``held_out`` marks
    its documents, on which the model's quality can be measured.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, data_dir, "labels")
              .filter("doc_id is not null and toxic is not null").filter(~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    # The sample is bounded, so every task can have it.
    labelled = documents.join(F.broadcast(sample_labels(labels, "doc_id")), "doc_id")
    model = fit_toxicity(labelled)
    return (documents.select("doc_id", held_out.alias("held_out"),
                             toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near-duplicates: how many, their group, and whether it stays."""
    found = vector_duplicates(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def write_token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read where each one lies and its checksum."""
    folder = f"{work_folder(spark, 'token_corpus')}/segments"
    write_token_files(read_table(spark, data_dir, "documents"), folder,
                      tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder)


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe_round_trip(documents, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.concat_ws(",", F.sort_array(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def score_by_trusted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` scored against those whose label says that their quality is good."""
    good = (read_table(spark, data_dir, "labels").filter("quality = 1 and doc_id is not null")
            .select(F.col("doc_id").alias("_good")).distinct())
    marked = join_counted(docs, good, F.col("doc_id") == F.col("_good"), "left")
    return score_quality(marked, F.col("_good").isNotNull()).drop("_good")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the good ones, and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return score_by_trusted(spark, documents, data_dir).select("doc_id", "lang", "perplexity", "accepted")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "group", "kept")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings most like every hundredth one, by exact inner product."""
    found = highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and where the plain phrases for them stand."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    phrases = F.filter("notices", lambda n: n["phrase"])
    first = F.transform(phrases, lambda n: n["first"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(first).cast("long").alias("first_word"),
                        F.array_max(first).cast("long").alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"), "score")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string that could be a secret, how likely it is one, and a digest instead of the string."""
    checkpoint_root(spark)
    candidates = secret_candidates(read_table(spark, data_dir, "documents")).checkpoint()
    judged = judge_candidates(candidates, fit_secret_forest(findings_by_rule(candidates)))
    return judged.select(F.col("key").alias("doc_id"), "name", F.col("length").cast("int").alias("length"),
                         F.sha2("candidate", 256).alias("candidate_sha256"), "probability", "secret")
