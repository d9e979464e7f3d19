import pytest

from screenline.llm.corpus import read_table


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return read_table(spark, corpus, "documents")


@pytest.fixture(scope="session")
def labels(spark, corpus):
    return read_table(spark, corpus, "labels")
