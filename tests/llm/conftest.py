import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_DOCS, SCHEMAS, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the sample corpus plus edge-case documents."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    tables["documents"] += [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCS
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[tuple]:
    """Return a (doc_id, text) pair for each document in ``corpus_dir``."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
