"""Split a batch of texts into words and compute 64-bit n-gram hashes, stored as flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from staypipe.llm.batches import lengths_to_offsets, flatten_texts, split_buffer

WHITE_SPACE = b" \t\n\v\f\r"

# An odd multiplier: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """All words in a batch of texts, in order, with ASCII letters lowercased."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    """Where each word starts in the texts laid end to end, in bytes."""
    ends: np.ndarray
    bounds: np.ndarray
    """Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""
    text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.LargeBinaryArray, separators: bytes = WHITE_SPACE
    ) -> "Words":
        """Split texts into words: maximal runs of bytes containing none of the ASCII ``separators``."""
        data, text_offsets = flatten_texts(texts)
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        before = np.append(False, in_word)
        after = np.append(in_word, False)
        is_boundary = before != after
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        values = split_buffer(
            data.translate(bytes(range(256)).lower(), separators),
            lengths_to_offsets(ends - starts),
        )
        return cls(
            values,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            text_offsets[:-1],
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def ngram_hashes(self, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (n, hashes of the n-grams starting at each position) for n from 1 to ``max_n``.

        N-grams that start near the end of a text can cross into the next one; callers must filter those out.
        """
        rolling_hashes = self.hashes
        yield 1, rolling_hashes
        for n in range(2, max_n + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * HASH_MULTIPLIER + self.hashes[n - 1 :]
            )
            yield n, rolling_hashes

    def opening_hashes(self, max_words: int) -> np.ndarray:
        """Return the hash of each text's prefix of up to ``max_words`` words, or 0 for a text with no words."""
        prefix_hashes = np.zeros(len(self.counts), np.uint64)
        for position in range(max_words):
            has_word = self.counts > position
            prefix_hashes[has_word] = (
                prefix_hashes[has_word] * HASH_MULTIPLIER
                + self.hashes[self.bounds[:-1][has_word] + position]
            )
        return prefix_hashes
