"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads whole tables and returns its
full result.  Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm import (
    bpe_codec,
    fill_in_middle as middles,
    language_model,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    token_counts as counts,
    vector_search,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str = "word_bpe_49k.json") -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 2,048."""
    return counts.count_tokens(table(spark, data_dir, "documents"), tokenizer())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    spec = tokenizer()
    decoded = bpe_codec.decode(bpe_codec.encode(table(spark, data_dir, "documents"), spec), spec)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the rule-based verdict for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(quality_rules.count_features(docs).drop("text"))
    return judged.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "features.by_word.n_words",
        "features.word_chars",
        F.col("features.classes")[len(quality_rules.CLASSES) - 1].alias("n_symbols"),
        "features.n_dup_lines",
        "features.by_word.n_repeat_words",
        "verdict.base_failed",
        "verdict.kept",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), width=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with 5:2:1 source weights takes of each document."""
    mixed = mixing.mix(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select(F.col("doc_id").cast("long").alias("doc_id"), "mix.size", "mix.source_size", "mix.target", taken)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh of them isn't learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 7 == 2
    return language_model.score(docs, F.coalesce(held_out, F.lit(False)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    pages = table(spark, data_dir, "pages")
    folder = warc.archive_folder(pages)
    return warc.resolved(warc.read_records(warc.write_archives(pages, folder), folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return sharding.shard(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality; a fifth of the
    labels isn't learned from."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_classifier.fit(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return vector_search.search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut in three and rearranged for learning to fill in its
    middle, with digests of the output and of the text rebuilt from it."""
    made = middles.fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middles.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document without passages of 35 words that recur."""
    kept = substring_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
