"""Shared Spark session and source folders for the tests.

The folder holding the generated source tables (`sf0.001`, `sf0.01`, `sf0.1`)
comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from panelforge.session import builder


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelforge-tests-")
    session = builder(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "6g",
        },
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="panelforge-case-")
