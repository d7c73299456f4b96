"""Shared fixtures: one local Spark session and the table folders.

The folder holding the scale-factor tables comes from the environment
variable TEST_DATA_DIR (it has sf0.001, sf0.01, sf0.1 and a small folder of
odd rows named odd).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from spendlens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="spendlens-test-")
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="spendlens-scratch-")


def landing(spark, root: str, table: str, order: str, files: int = 4, where: str | None = None,
            fmt: str = "parquet") -> str:
    """Lay a table out as several files in time order, as a folder a stream job can watch."""
    from spendlens.session import job_folder
    from spendlens.sources.replay import publish_files
    from spendlens.sources.tables import read_table

    df = read_table(spark, root, table)
    if where:
        df = df.where(where)
    return publish_files(df, f"{job_folder(spark, 'test-landing')}/{table}", files=files, order=[order], fmt=fmt)
