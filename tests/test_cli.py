"""The command-line runner shows a job's result or writes it as Parquet."""

import os
import subprocess
import sys

from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_shows_and_writes_a_report(tmp_path):
    env = {**os.environ, "PYTHONPATH": REPO}
    shown = subprocess.run([sys.executable, "-m", "podium", "sex_distribution", data_dir("sf0.001")],
                           cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert shown.returncode == 0, shown.stderr[-2000:]
    assert "count_athletes" in shown.stdout
    out = tmp_path / "out"
    written = subprocess.run([sys.executable, "-m", "podium", "top_regions", data_dir("sf0.001"),
                              "--output", str(out)], cwd=tmp_path, env=env, capture_output=True,
                             text=True, timeout=600)
    assert written.returncode == 0, written.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())
