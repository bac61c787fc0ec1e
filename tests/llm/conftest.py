import pytest

from ballpark.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)
