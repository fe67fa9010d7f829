"""The corpus pipeline on a table with copies, benchmark passages and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from partledger.llm import jobs


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    clashing = ["n_words", "items", "passages", "copies", "toxicity", "shard", "size"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", None, None, 0), (3, "again", "en", "src1", 5), (3, "again", "en", "src1", 5)],
                                docs.schema)
    docs = docs.unionByName(odd).withColumns({c: F.lit(c) for c in clashing})
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).persist()
        assert docs.columns == columns
        kept.append(docs.count())
        assert all(docs.where(~F.col(c).eqNullSafe(F.lit(c))).count() == 0 for c in clashing)
    assert kept[0] > kept[1] > kept[2] >= kept[3] > 0
    sharded = corpus_pipeline.shard_evenly(spark, docs, small_dir)
    assert sharded.count() == kept[4]
    assert sharded.select("shard", "slot").distinct().count() == kept[4]
    assert all(stage(spark, docs.limit(0), small_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_documents_labelled_good_are_mixed_in_more_often(spark, scratch_dir):
    text = F.lit("the same words in every text " * 10)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch_dir}/labels.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch_dir)
    told = jobs.mix_documents(spark, scratch_dir).where("taken > 0").withColumn("source", F.when(F.col("doc_id") < 2000, "a").otherwise("b"))
    for taken in (mixed, told):
        kept = {r["good"]: r["count"] for r in taken.where("source = 'b'").groupBy((F.col("doc_id") % 2).alias("good")).count().collect()}
        assert kept[1] > 1.2 * kept[0]


def test_the_smallest_doc_id_of_near_duplicates_stays(spark, documents):
    rows = [(None, "one text"), (9, "one text"), (4, "one text"), (4, "one text"), (7, "another one"), (None, "a third")]
    for docs in (documents(rows), documents(rows[::-1])):
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.repartition(3), "").collect()
        assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "a third"), (4, "one text"), (7, "another one")]
