"""The corpus pipeline: from raw documents to evenly filled training shards.

Every stage takes the session, the documents that the stage before kept, and the folder
of the input tables. All but the last return documents with the same columns. Each
result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.llm import decontamination, jobs, sharding, simhash_dedup, toxicity
from partledger.sources.staging import materialize

#: Documents with this probability of toxicity or more are rejected.
MAX_TOXICITY = 0.5


def _with_columns_aside(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` while the columns that it doesn't know bear other names, so that none of its own clashes with them."""
    held = {c: c if c in ("doc_id", "text") else f"__held_{i}" for i, c in enumerate(docs.columns)}
    changed = change(docs.toDF(*held.values()))
    return changed.select(*[F.col(name).alias(c) for c, name in held.items()])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects.

    Documents without words, null texts included, are kept, and so are repeated rows; a text of any
    length is judged by its most toxic passage.
    """
    model = jobs.learn_toxicity(spark, sf_dir)
    return _with_columns_aside(docs, lambda held: toxicity.score_documents(held, model).where(F.col("toxicity") < MAX_TOXICITY))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates, one without doc_id only if no other is there.

    Rows get a number of their own besides, so repeated or missing doc_ids do no harm.
    """
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = simhash_dedup.near_duplicate_groups(numbered.select(rank.alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias("__row"))
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents; clean documents stay as they are.

    A null text stays null, and repeated rows stay repeated. A document of which nothing is left is dropped.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    cut = _with_columns_aside(docs, lambda held: decontamination.cut_passages(decontamination.find_passages(held, benchmark)))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target; a document taken several times gives as many rows.

    Documents with the same doc_id and source are taken equally often, so these two find the copies.
    """
    taken = (jobs.mix_by_quality(spark, docs, sf_dir).where("copies > 0")
             .select("doc_id", "source", F.col("copies").alias("__copies")).distinct().alias("t"))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    # Hashing the short rows spares sorting the documents.
    return (docs.alias("d").join(taken.hint("shuffle_hash"), same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select("d.*"))


def shard_evenly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard and a place in it; shards have near-equal bytes.

    Rows get a number of their own, so that the copies of a document go to different shards.
    """
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    return sharding.shard_by_bytes(numbered, sharding.text_bytes(F.col("text")), ["doc_id", "__row"], jobs.N_SHARDS).drop("__row")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard_evenly),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
