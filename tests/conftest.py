"""One local Spark session for all tests."""

from __future__ import annotations

import pytest

from cartwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=str(ckpt),
                            extra={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    yield session
    session.stop()
