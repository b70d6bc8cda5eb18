"""The corpus pipeline over small tables built here."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpus import documents, odd_rows, words


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    rng = random.Random(8)
    bad = ["badone", "badtwo", "badthree"]  # made up, in place of insults
    clean = [(i, "\n".join(" ".join(words(rng, 12)) for _ in range(6)), f"s{i % 4}") for i in range(120)]
    toxic = [(200 + i, " ".join(words(rng, 40) + bad)) for i in range(60)]
    item = " ".join(words(rng, 40))
    near = [(300, clean[0][1].replace("\n", " ").replace(" ", "  ")), (301, clean[1][1] + " end")]
    leaked = [(310, " ".join(words(rng, 30)) + " " + item)]
    documents(spark, clean + toxic + near + leaked + odd_rows()).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0) for i in range(0, 120, 2)] + [(200 + i, 1) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.dtypes == docs.dtypes, name
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left.append({r.doc_id for r in docs.collect()})
    ids = {r[0] for r in clean}
    assert all(ids <= x for x in left)
    assert not left[0] & {r[0] for r in toxic}
    assert 300 in left[1] and 300 not in left[2] and 310 in left[2] and 310 not in left[3]
    assert corpus_pipeline.run(spark, scratch).count() > 0
