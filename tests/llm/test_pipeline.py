import os

from conftest import prose

import corpus_pipeline
from ledgerflow.llm.storage import saved


def test_stages_keep_columns_and_clean_documents(spark, corpus, odd_rows):
    copy = prose(300, 400).replace("\n", " ")
    rows = odd_rows + [(100 + i, prose(100 + i, 300)) for i in range(40)] + [(200, copy), (201, "first words changed " + copy), (202, copy)]
    docs, seen = corpus(rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""), "test-stage")
        seen[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "packing" or docs.columns == columns
    clean = set(range(100, 140))
    assert clean <= set(seen["quality rules"]) and clean <= set(seen["line dedup"])
    left = seen["near duplicates"]
    assert clean <= set(left) and len(left) == len(set(left)) and len({200, 201, 202} & set(left)) == 1
    assert set(seen["packing"]) == set(seen["source mix"])


def test_table_with_nulls_and_repeated_rows(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "odd")).count() > 0


def test_empty_table(spark, corpus):
    docs = corpus([])
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""), "test-stage")
    assert docs.count() == 0
