"""Fixtures for the corpus tests."""

import os

import pytest

from tests.helpers import check_write_plans


@pytest.fixture(autouse=True)
def written_plans():
    with check_write_plans() as plans:
        yield plans


@pytest.fixture
def data_folder(tmp_path):
    """Return a function that writes Parquet tables to a temp directory and returns its path."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
