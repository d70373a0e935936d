"""Every module imports without a Spark session, so jobs can be listed and wired before one exists."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def test_library_imports_without_a_session():
    code = (
        "import importlib, pkgutil, logtally\n"
        "for m in pkgutil.walk_packages(logtally.__path__, 'logtally.'):\n"
        "    importlib.import_module(m.name)\n"
        "from pyspark import SparkContext\n"
        "assert SparkContext._active_spark_context is None\n"
    )
    subprocess.run([sys.executable, "-c", code], cwd=REPO, check=True, timeout=120)


def test_command_line_lists_every_job():
    out = subprocess.run([sys.executable, "-m", "logtally", "--list"], cwd=REPO, check=True, timeout=120, capture_output=True, text=True)
    names = set(out.stdout.split())
    assert {"all_reports", "serve_reports", "analyse_log_stream", "replay_reports_by_hour", "prepare_demo_log"} <= names
