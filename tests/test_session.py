"""Staging tables below the checkpoint folder and removing them after a run."""

import os

from keyedlog.session import scratch_scope, stage


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_scope_removes_only_what_it_staged(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    kept = stage(df, "kept")
    kept_path = _local(kept.inputFiles()[0].rsplit("/", 1)[0])
    with scratch_scope(spark):
        inner = stage(df, "inner")
        inner_path = _local(inner.inputFiles()[0].rsplit("/", 1)[0])
        assert sorted(r.n for r in inner.collect()) == list(range(10))
    assert not os.path.exists(inner_path)
    assert os.path.exists(kept_path)
    assert kept.count() == 10
