from __future__ import annotations

import os
from pathlib import Path

import pytest
from tests.awkward_tables import write_edge_case_tables
from tests.sessions import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder, settings_dir=tiny_dir)
    return folder


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
