"""Stages of the corpus pipeline on documents without an id, or with one that others share."""

import corpus_pipeline


def _words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def test_near_copies_without_own_ids(spark):
    # Made-up texts: two groups of near copies, and a text that shares its id with a copy.
    rows = [(None, _words("a")), (None, _words("a") + " more"), (3, _words("b")), (4, _words("b") + " more"),
            (4, _words("c")), (2, _words("b") + " other"), (5, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len([r for r in left if r in rows[:2]]) == 1
    assert sorted((r for r in left if r not in rows[:2]), key=str) == sorted([rows[4], *rows[5:]], key=str)


def test_leaks_without_own_ids(spark, scratch):
    # A made-up benchmark item and texts that hold it.
    spark.createDataFrame([(1, _words("a"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leak = "before " + _words("a")
    rows = [(None, leak), (None, _words("b")), (7, leak), (7, _words("c")), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()]
    assert sorted(left, key=str) == sorted([rows[1], *rows[3:]], key=str)
