import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tabprop.llm.common import stored
from tests.llm.rows import documents, prose


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, odd_dir), name)
        assert out.dtypes == docs.dtypes, name
        docs = out
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0.6 * counts[0] and counts[4] > counts[2]


def test_whole_run_and_empty_table(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    fill = packed.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert fill.max() <= 2048 and fill.mean() > 1700
    none = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, sf0001)
        assert none.count() == 0


def test_sequences_follow_the_order_of_the_documents(spark):
    rng = random.Random(6)
    ids = [*range(3000), *range(3000)]
    texts = [prose(rng, rng.randrange(20, 400)) for _ in range(3000)]
    docs = documents(spark, [(i, texts[i]) for i in ids]).repartition(5).withColumn("n", F.xxhash64("doc_id", F.spark_partition_id()))
    docs = stored(docs.orderBy("n").drop("n"), "ordered")
    files = docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()
    places = defaultdict(list)
    for place, row in enumerate(files):
        places[row.doc_id].append(place)
    packed = corpus_pipeline.best_fit_packing(spark, docs, "").select("doc_id", "piece", "sequence_id").collect()
    assert len({r.sequence_id for r in packed}) == max(r.sequence_id for r in packed) + 1
    found = defaultdict(list)
    for r in packed:
        if r.piece == 0:
            found[r.doc_id].append(r.sequence_id)
    pairs = [pair for i in found for pair in zip(sorted(places[i]), sorted(found[i]))]
    assert len(pairs) == 6000 and np.corrcoef(np.array(pairs).T)[0, 1] > 0.95
