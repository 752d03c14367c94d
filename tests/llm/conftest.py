import pyarrow.parquet as pq
import pytest

from leadmill.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def sample_documents(tables) -> list[dict]:
    return pq.read_table(f"{tables}/documents.parquet").to_pylist()
