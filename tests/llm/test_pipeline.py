import os

import corpus_pipeline
from tests.conftest import data_dir


def test_every_step_runs_on_odd_rows_and_its_decisions_last(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name.replace(" ", "-"))
        assert name == "pieces" or docs.columns == columns
        assert 0 < docs.count() <= rows
        rows = docs.count()
    assert corpus_pipeline.run(spark, folder).count() == rows
