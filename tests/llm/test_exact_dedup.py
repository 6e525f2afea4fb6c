import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from creatorlens.llm.exact_dedup import DigestIndex, deduplicate, distinct_documents, text_digest
from llm.texts import by_id, documents, odd_texts

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def digest(text):
    return hashlib.sha256((text or "").translate(UPPER_TO_LOWER).encode()).hexdigest()


def test_groups_equal_a_dictionary_of_digests(spark):
    docs = documents(spark, odd_texts(), digest=F.lit("clash"), keep_id=F.lit(0))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[digest(r.text)].append(r.doc_id)
    got = by_id(deduplicate(docs))
    assert len(got) == docs.count()
    for key, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (
                max(ids), len(ids), i == max(ids), key)


def test_a_dominant_text_and_an_empty_table(spark):
    docs = documents(spark, ["same"] * 3000 + [f"text {i}" for i in range(3000)])
    got = deduplicate(docs)
    assert got.filter("kept").count() == 3001
    assert got.filter("group_size = 3000 AND keep_id = 9007").count() == 3000
    assert deduplicate(docs.limit(0)).count() == 0


def test_a_later_batch_is_compared_with_the_stored_index(spark, scratch_dir):
    path = scratch_dir + "/index"
    first = documents(spark, ["one", "two", "TWO"])
    second = documents(spark, ["three", "two", "three"]).withColumn("doc_id", F.col("doc_id") + 1000)
    assert distinct_documents(first, path).columns == first.columns
    got = by_id(deduplicate(second, path))  # opens the folder anew
    assert {i: (r.keep_id, r.kept) for i, r in got.items()} == {
        1010: (1016, False), 1013: (16, False), 1016: (1016, True)}
    index = DigestIndex(spark, path).rows()
    assert index.count() == index.select("digest").distinct().count() == 3


def test_the_index_is_read_without_a_shuffle(spark, scratch_dir):
    index = DigestIndex(spark, scratch_dir + "/index", buckets=4)
    new = documents(spark, ["a", "b"]).select("doc_id", text_digest().alias("digest"))
    index.admit(new)
    plan = new.join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan


def test_a_reopened_index_knows_its_texts_with_any_number_of_partitions(spark, scratch_dir):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    docs = documents(spark, [f"text {i}" for i in range(40)])
    deduplicate(docs, scratch_dir + "/index").count()
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        later = docs.withColumn("doc_id", docs["doc_id"] + 1000)
        assert deduplicate(later, scratch_dir + "/index").filter("kept").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert spark.read.parquet(scratch_dir + "/index").count() == 40
