import random

from pyspark.sql import functions as F

import corpus_pipeline
from creatorlens.llm.mixing import mix, plan_mix
from llm.texts import documents, sentence


def test_pieces_come_in_training_order(spark, scratch_dir):
    rng = random.Random(4)
    # Texts of very different length make part files of different size, which are read out of order.
    docs = documents(spark, [sentence(rng, 3 + 400 * (i % 7 == 0) * (i // 60)) for i in range(600)])
    mix(docs).write.parquet(scratch_dir + "/mixed")
    coded = corpus_pipeline.encode_pieces(spark, spark.read.parquet(scratch_dir + "/mixed"), scratch_dir)
    coded.write.parquet(scratch_dir + "/coded")
    rows = spark.read.parquet(scratch_dir + "/coded").select("training_position", "doc_id").collect()
    due = plan_mix(docs).select(F.explode("points").alias("due"), "doc_id").orderBy("due", "doc_id").collect()
    assert [tuple(r) for r in sorted(rows)] == [(i, r.doc_id) for i, r in enumerate(due)]
