"""Tests that word-by-word encoding produces the same token ids as tokenizing the full text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staypipe.llm import tokens
from staypipe.llm.tokens import CachingEncoder, tokenizer_file
from tests.llm.corpus import edge_case_texts, random_text

FRAGMENTS = [
    *"a Z é ß 漢 😀 7 . , ! # * ' 's 'll | the <|endoftext|> <|".split(),
    *"      \n\t\r\v\f\0\x1c\x85\xa0",
    # Additional Unicode whitespace, whitespace-like characters, and a combining accent.
    *map(
        chr,
        (
            0x1680,
            0x180E,
            0x2003,
            0x200B,
            0x2028,
            0x202F,
            0x205F,
            0x3000,
            0xFEFF,
            0x0301,
        ),
    ),
    *["  ", "\n\n", " ", " ", "\n"],
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    rng, path = random.Random(4), tokenizer_file(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(8000)
    ] + edge_case_texts()[1:]
    ids, offsets = CachingEncoder(path).encode(
        pa.array([text.encode() for text in texts], pa.large_binary()), end_id=0
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, actual_ids, expected_encoding in zip(
        texts, np.split(ids, offsets[1:-1]), expected, strict=True
    ):
        assert actual_ids.tolist() == [*expected_encoding.ids, 0], repr(text)


def test_encoding_is_correct_after_cache_eviction(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 10_000)
    encoder = CachingEncoder(tokenizer)
    for text in ["", *(random_text(150, i % 4) for i in range(12)), ""]:
        ids, _ = encoder.encode(pa.array([text.encode()], pa.large_binary()), end_id=0)
        assert ids.tolist() == plain_ids(text)
