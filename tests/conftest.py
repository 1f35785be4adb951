import os
import tempfile

import pytest

from litmine.session import build_session

RAW = ("gene_records", "gene_links", "articles", "curated_associations", "gene_requests",
       "stop_terms", "entity_lexicon", "word_lexicon")


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1, odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "litmine-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ck,
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
