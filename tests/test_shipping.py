"""Jobs run when Python workers have no installed copy of the package."""

import subprocess
import sys
import textwrap
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]


@pytest.mark.slow
def test_workers_need_no_installed_package(data_root, tmp_path):
    script = textwrap.dedent(f"""
        import os, sys
        sys.path.insert(0, {str(ROOT)!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").config("kiln.cache.root", {str(tmp_path)!r}).getOrCreate())
        from kiln.plans import images, head
        assert images.global_average_pool(spark, {str(data_root / 'sf0.01')!r}).count() > 0
        assert head.sgd_two_steps(spark, {str(data_root / 'sf0.01')!r}).count() > 0
        print("shipped")
    """)
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "shipped" in out.stdout, out.stderr[-3000:]
