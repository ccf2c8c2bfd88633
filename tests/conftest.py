"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
sets (and the small ``odd`` set with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ledgerline-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_set(data_root: str, name: str) -> str:
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"table set {name} not present")
    return folder
