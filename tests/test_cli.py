"""Command-line helpers."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forumlens.cli import main, read_properties

from conftest import data_root


def test_properties_file_is_parsed_without_comments(tmp_path):
    # Made-up connection settings for the test.
    path = tmp_path / "db.properties"
    path.write_text("# connection\nuser = reporter\npassword=s3cr=t\n\ndriver=org.postgresql.Driver\n")
    assert read_properties(str(path)) == {"user": "reporter", "password": "s3cr=t", "driver": "org.postgresql.Driver"}


def test_command_is_required():
    with pytest.raises(SystemExit):
        main([])


def test_profile_command_writes_the_profile(tmp_path):
    out = tmp_path / "profile"
    env = dict(os.environ, PYTHONPATH=str(Path(__file__).resolve().parents[1]))
    subprocess.run([sys.executable, "-m", "forumlens", "profile", "--input", str(data_root() / "sf0.001"),
                    "--output", str(out), "--no-cluster-defaults"], check=True, env=env, timeout=600,
                   capture_output=True)
    versions = [p for p in out.iterdir() if (p / "_SUCCESS").exists()]
    assert len(versions) == 1
    rows = pq.read_table(str(versions[0])).num_rows
    users = pq.read_table(str(data_root() / "sf0.001" / "users.parquet")).to_pandas().drop_duplicates()
    assert rows == len(users)
