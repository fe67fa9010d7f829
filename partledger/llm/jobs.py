"""Jobs that apply the corpus operators to whole tables of a data folder.

Every job takes the session and the folder and returns one row per input row (or per
conversation), with the operator's decision and digests that tell it apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.llm import (
    credentials,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    mixing,
    sharding,
    shingle_join,
    simhash_dedup,
    toxicity,
)
from partledger.sources.staging import materialize

#: Shards into which the corpus is cut.
N_SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document from 0, by the CRC-32 of its doc_id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def learn_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learn from the labelled documents outside fold 0 of 5, which is left for tests."""
    labels = _table(spark, data_dir, "labels").where(fold_of(F.col("doc_id"), 5) != 0)
    return toxicity.train_on(_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, and whether it was kept from the training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(documents, learn_toxicity(spark, data_dir))
    return scored.select("doc_id", F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def name_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is kept from the training."""
    documents = _table(spark, data_dir, "documents")
    network = language_id.train_on(documents.where(fold_of(F.col("doc_id"), 4) != 2))
    return language_id.name_languages(documents, network).select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards have near-equal bytes."""
    documents = _table(spark, data_dir, "documents")
    sized = materialize(documents.select(
        "doc_id", sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "shard-sizes")
    placed = sharding.shard_by_bytes(sized, F.col("size"), ["doc_id", "text_crc32"], N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_by_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """How often the mix takes each of ``documents``, without their texts; those labelled good come first more often.

    Texts are left behind before the labels are joined, so that only ids, sources and sizes move.
    """
    sizes = materialize(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    judged = materialize(sizes.join(labels, "doc_id", "left"), "mix-qualities")
    return mixing.mix_sources(judged, F.col("size"), ["doc_id"], mixing.label_weight(F.col("quality")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes; documents labelled good come first more often."""
    mixed = mix_by_quality(spark, _table(spark, data_dir, "documents"), data_dir)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text."""
    return exact_dedup.deduplicate(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and the group of near duplicates that it is in."""
    return simhash_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it occurs in which benchmark items."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.contamination(
        decontamination.find_passages(documents, _table(spark, data_dir, "benchmark")))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, where it holds secrets."""
    return credentials.span_digests(credentials.find_credentials(_table(spark, data_dir, "documents")))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many shingles it has and the group of similar ones that it is in."""
    return shingle_join.similar_groups(_table(spark, data_dir, "documents"))
