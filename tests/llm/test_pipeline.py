"""The pipeline on the small tables: what every stage keeps, and the tokens that come out."""

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_works_on_what_its_predecessor_kept(spark, data_root, monkeypatch):
    data_dir, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="pipeline-") + "/run"
    monkeypatch.setattr(corpus_pipeline, "new_run_dir", lambda *_: folder)
    tokens = corpus_pipeline.run(spark, data_dir)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    *names, last = [name for name, _ in corpus_pipeline.STAGES]
    kept = documents
    for name in names:
        stored = spark.read.parquet(f"{folder}/{name}")
        assert stored.columns == documents.columns and 0 < stored.count()
        # No row is changed or made up.
        assert stored.exceptAll(kept).count() == 0 or name == "source_mixing"
        assert stored.select(*documents.columns).distinct().subtract(kept).count() == 0
        kept = stored
    assert kept.groupBy("doc_id").count().agg(F.max("count")).first()[0] > 1
    found, given = ({r[0]: r[1] for r in t.groupBy("doc_id").count().collect()} for t in (tokens, kept))
    assert last == "token_files" and found == given
