import pytest

from windrow.llm import plans
from windrow.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def chat_vocabulary(spark) -> Vocabulary:
    return load_vocabulary(spark, plans.CHAT_TOKENIZER)
