import pytest

from review_lakehouse.llm.byte_bpe import BytePairCodec


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.load()
