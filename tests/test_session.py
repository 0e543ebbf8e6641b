"""Scratch folders: one for each application, deleted early or at its end."""

import os
import subprocess
import sys

import pytest

from mentionlab.session import drop_scratch, scratch_path


def test_only_own_scratch_folders_are_deleted(spark, tmp_path):
    path = scratch_path(spark, "numbers")
    spark.range(3).write.parquet(path)
    drop_scratch(spark, path)
    spark.range(2).write.parquet(path)
    assert spark.read.parquet(path).count() == 2
    for other in (str(tmp_path), os.path.dirname(path)):
        with pytest.raises(ValueError):
            drop_scratch(spark, other)
    assert tmp_path.exists()


def test_scratch_folders_go_with_the_application(tmp_path):
    (tmp_path / "kept").mkdir()
    code = ("from mentionlab.session import build_session, scratch_path\n"
            f"spark = build_session('local[1]', conf={{'spark.checkpoint.dir': {str(tmp_path)!r}}})\n"
            "path = scratch_path(spark, 'numbers')\n"
            "spark.range(3).write.parquet(path)\n"
            "print('rows', spark.read.parquet(path).count())\n"
            "spark.stop()\n")
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, check=True)
    assert "rows 3" in run.stdout
    assert (tmp_path / "kept").exists()
    assert not list(tmp_path.rglob("*.parquet"))
