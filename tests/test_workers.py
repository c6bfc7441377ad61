"""Jobs with Python inside tasks must work when the package is only importable
in the driver process (executors start with their own working directory)."""

import os
import subprocess
import sys
import textwrap

from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_python_task_functions_run_without_the_package_on_workers(tmp_path):
    script = textwrap.dedent(f"""
        import sys, tempfile
        sys.path.insert(0, {REPO!r})
        from podium.session import build_session
        from podium import jobs
        spark = build_session("local[2]", **{{"spark.sql.shuffle.partitions": "2"}})
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-workers-"))
        print("variants", jobs.name_variant_groups(spark, {data_dir("sf0.001")!r}).count())
        print("heavy", jobs.heavy_medal_teams(spark, {data_dir("sf0.001")!r}).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "variants" in out.stdout and "heavy" in out.stdout
