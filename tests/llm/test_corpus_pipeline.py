"""The stages of the corpus pipeline."""

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, small_dir):
    # Made-up texts of 60 different words each.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (None, b), (None, c), (None, c), (None, c + " end"), (4, d), (5, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in kept.collect())
    assert found == [(0, c), (1, a), (3, b), (4, d), (5, "")]
