"""The work folder: taken from the session's checkpoint setting, or chosen once for a local session without one."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from quadro import session as S

REPO = Path(__file__).resolve().parents[1]


def test_work_root_follows_the_session(spark):
    root = S.work_root(spark)
    configured = spark.conf.get(S.CHECKPOINT_CONF, None)
    if configured:
        assert root == configured.rstrip("/")
    assert S.work_root(spark) == root
    assert S.new_run_dir(spark, "x") != S.new_run_dir(spark, "x")


def test_local_session_without_checkpoint_setting_gets_one_folder(tmp_path):
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {str(REPO)!r})
        from pyspark.sql import SparkSession
        from quadro import session as S
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        assert spark.conf.get(S.CHECKPOINT_CONF, None) is None
        first, second = S.work_root(spark), S.work_root(spark)
        assert first == second and "quadro-work-" in first
        assert spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
        print("ok")
        """
    )
    env = {"SPARK_CONF_DIR": str(empty_conf), "PATH": "/usr/bin:/bin", "HOME": str(tmp_path)}
    for key in ("JAVA_HOME", "SPARK_HOME", "PYTHONPATH", "TEST_DATA_DIR"):
        if key in os.environ:
            env[key] = os.environ[key]
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and done.stdout.strip().endswith("ok"), done.stderr[-2000:]
