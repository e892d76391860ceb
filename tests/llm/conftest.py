import pytest
import tokenizers

from tastegrid.llm import jobs
from tastegrid.llm.tokenizer import BroadcastTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark, jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
