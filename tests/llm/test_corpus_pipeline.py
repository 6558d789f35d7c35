"""Stages of the corpus pipeline, on rows made up for the tests."""

import corpus_pipeline


def test_lines_repeated_in_a_large_source_go(spark):
    rows = [(i, "large", f"own {i}" + ("\nfooter" if i % 50 == 0 else "")) for i in range(2000)]
    rows += [(2000 + i, "small", f"own {i}\nfooter") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.lines(spark, docs, "").collect()}
    assert found == {i: text.removesuffix("\nfooter") if source == "large" else text for i, source, text in rows}
