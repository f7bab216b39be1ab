from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from airside.session import build_session
from airside.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The test data spans this zone's DST change on 9 March 2025; results must be unaffected.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def trial_warehouse(warehouse, monkeypatch) -> Warehouse:
    """Patch ``Warehouse.trial`` so that named queries write to a warehouse the test can inspect."""
    monkeypatch.setattr(Warehouse, "trial", lambda _: warehouse)
    return warehouse
