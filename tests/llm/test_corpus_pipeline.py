import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).withColumn("__score", F.lit("mine")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [])).count() == 0


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    good, bad = ([f"{c}{i}" for i in range(150)] for c in "gb")
    texts = [" ".join(rng.choices(bad if i % 3 == 0 else good, k=60)) for i in range(90)]
    docs = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(90)]
    docs += [(100, texts[1], "en", "s1", None), (101, texts[2] + " g1 g2", "en", None, None), (102, None, None, None, None)]
    folder, kept = _write(spark, tmp_path, docs, labels), {}
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    columns = rows.columns
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, folder)
        kept[name] = [r.doc_id for r in rows.collect()]
        assert name == "token ids" or rows.columns == [c for c in columns if c != "__score"]
    clean = {i for i in range(90) if i % 3}
    assert clean | {100, 101} <= set(kept["quality"]) and not set(kept["quality"]) & {i for i in range(90) if i % 3 == 0}
    assert 100 not in kept["exact copies"] and {1, 101} <= set(kept["exact copies"])
    assert 101 not in kept["near copies"] and clean <= set(kept["near copies"])
    assert set(kept["source mix"]) <= set(kept["near copies"]) and len(kept["source mix"]) > len(clean)
    assert sorted(kept["token ids"]) == sorted(kept["source mix"])
