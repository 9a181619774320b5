from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from staypipe.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return tokenizer_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    encoder = Tokenizer.from_file(tokenizer)
    return lambda text: [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
