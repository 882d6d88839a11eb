"""From raw documents to an encoded training mix.

Every stage takes (spark, docs, data_dir) and works on all rows that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm import bpe_codec, mixing, near_dedup, quality_classifier, quality_rules
from ontime.llm.queries import table, tokenizer
from ontime.workspace import new_folder


def keep_well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.judge(quality_rules.count_features(docs)).where("verdict.kept").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier thinks are bad."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_classifier.fit(docs, labels)
    return docs.withColumn("score_", score(F.col("text"))).where("score_ >= 0.3").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))
    return mixing.mix(docs).select(*docs.columns, copies.alias("copy_")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document in the mix."""
    ids = bpe_codec.encode(docs, tokenizer())
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again."""
    docs = table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
