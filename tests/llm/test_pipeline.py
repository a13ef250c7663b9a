import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_columns(spark, folder, texts):
    clean = [" ".join(f"w{(i * k * k + k) % 9973}" for k in range(90)) for i in range(1, 40)]
    leak = " ".join(f"z{k}" for k in range(60))
    documents = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    documents += [(100, clean[0], "en", "s", 5), (101, clean[1] + " " + leak, "en", "s", 5), (102, "too short", "en", "s", 9), (103, None, None, None, None)]
    path = folder(documents=documents, labels=[(1, 1, 0)], benchmark=[(1, leak)])
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.collect()} == set(range(39))
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).columns == docs.columns


def test_odd_columns_blank_texts_and_leftovers(spark, folder, texts):
    # Made-up texts: two documents that consist of lines found elsewhere, and one long one.
    clean = [" ".join(f"w{(i * k * k + k) % 9973}" for k in range(90)) for i in range(1, 9)]
    shared = "\n".join(clean[:3])
    documents = [(1, shared), (2, shared), (3, shared), (4, clean[4]), (5, " ".join(f"v{k}" for k in range(60_000)))]
    path = folder(documents=[(i, t, "en", "s", len(t)) for i, t in documents], labels=[(7, 1, 0)], benchmark=[])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    names = ["kept", "score", "n_words", "n_lines", "values", "hits", "items", "_row", "stratum", "same"]
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(i))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns and left.select(*names).distinct().collect() == [tuple(range(len(names)))]
    left = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    listed = left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus
    before = len(listed(left))
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.collect()} == {3, 4, 5} and len(listed(left)) == before + 1
    assert corpus_pipeline.run(spark, folder(documents=[], labels=[], benchmark=[])).count() == 0


def test_rows_without_an_id_and_repeated_rows(spark, folder):
    # Made-up texts; the two under one id have nothing in common.
    clean = [" ".join(f"w{(i * k * k + k) % 9973}" for k in range(90)) for i in range(1, 9)]
    documents = [(None, clean[0]), (None, clean[1]), *[(None, clean[2])] * 4, *[(7, clean[3])] * 5, (8, clean[4]), (8, clean[5]), (9, clean[6]), (None, clean[6])]
    path = folder(documents=[(i, t, "en", "s", len(t)) for i, t in documents], labels=[(7, 1, 0)], benchmark=[(1, "none of these words")])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert sorted(stage(spark, docs, path).collect(), key=str) == sorted(docs.collect(), key=str)
    packed = corpus_pipeline.run(spark, path).where("piece = 0").collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 0, 7, 8, 8, 9]
