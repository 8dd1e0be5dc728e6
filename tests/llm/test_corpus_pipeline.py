"""Stages of the corpus pipeline on a few made-up documents."""

import corpus_pipeline


def test_one_row_of_a_repeated_id_stays(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, text), (1, text), (2, text), (3, "something else that has nothing in common with the others at all"), (3, "something else that has nothing in common with the others at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]
