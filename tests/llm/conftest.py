import pyarrow.parquet as pq
import pytest

from feverline.session import checkpoint_to_shared_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return checkpoint_to_shared_folder(documents(spark, EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
