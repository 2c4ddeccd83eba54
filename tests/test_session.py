"""The shared work folder and per-run scratch folders."""

from __future__ import annotations

import os

from sheetsmith.session import Scratch, materialize, run_dir


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_scratch_removes_only_its_own_folders(spark):
    keep = run_dir(spark, "kept-output")
    spark.range(3).write.parquet(keep)
    scratch = Scratch(spark, "test")
    first = materialize(spark.range(5), scratch.path("one"))
    second = scratch.path("two")
    spark.range(2).write.parquet(second)
    assert first.count() == 5 and os.path.isdir(_local(second))
    scratch.clear()
    assert not os.path.exists(_local(second))
    assert spark.read.parquet(keep).count() == 3
    assert scratch.paths == []


def test_run_dirs_are_unique(spark):
    assert run_dir(spark, "x") != run_dir(spark, "x")
