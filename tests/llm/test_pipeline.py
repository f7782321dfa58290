"""All stages of the corpus pipeline in turn, on small made-up tables."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_and_packs_without_gaps(spark, tmp_path):
    rng = random.Random(6)
    prose = [" ".join(f"word{rng.randrange(500)}" for _ in range(120)) for _ in range(12)]
    texts = [*prose, prose[0], prose[0].replace(" ", "  "), prose[1] + " end", None, None]
    rows = [(k, t, "en", "a", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, 1, 0) for k in range(12)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source, so the mix takes every document once and about half of them twice.
    assert {r.doc_id for r in pieces} >= set(range(12)) and {r.doc_id for r in pieces} <= {*range(12), 15}
    ends = 0
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.sequence_id * 4096 + r.offset == ends
        ends += r.length
