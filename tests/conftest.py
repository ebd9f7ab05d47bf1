"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` export sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from churnlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "churnlens-tests", master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "6g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


def rows(df, *order):
    """Collected rows as dicts, sorted by the given columns (nulls first)."""
    out = [r.asDict() for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[c] is not None, r[c]) for c in order))
    return out
