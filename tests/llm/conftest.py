from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.tables import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def texts(tiny_dir) -> list[str | None]:
    """Return regular document texts followed by edge cases. The list index is the document ID."""
    return [
        *pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="session")
def texts_dir(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("texts"))
    create_documents_df(spark, texts).repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )
    return folder
