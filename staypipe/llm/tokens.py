"""Tokenize whole texts using a tokenizer file from the ``tokenizers`` library.

Token id columns are binary, four little-endian bytes per id. Decode a value with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from staypipe.llm.batches import (
    MIB,
    lengths_to_offsets,
    flatten_texts,
    split_buffer,
    text_udf,
)

ID_TYPE = np.dtype("<u4")

# Size and chunk limits for each Python worker's cache of encoded pieces. An entry takes about 37 bytes.
_MEMORY_BYTES = 28 * MIB
_MEMORY_CHUNKS = 256
_PIECES_PER_CALL = 512

_OTHER, _SPACE, _NEWLINE, _LETTER, _STOP = range(5)

# The second-to-last UTF-8 byte of every multi-byte character that is, or once was, classified as whitespace.
_WITHIN_WHITE_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isspace():
        return _NEWLINE if character == b"\n" else _SPACE
    return (
        _LETTER
        if character.isalpha()
        else _STOP if character in b".,;:!?#$%&*" else _OTHER
    )


_KINDS = bytes(map(_classify_byte, range(256)))


def _safe_split_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets, 0 to ``len(data)``, where byte-level pre-tokenization splits in any context.

    It always splits before whitespace that follows non-whitespace, after a single newline, and between a letter
    and a punctuation mark.
    """
    values = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(data.translate(_KINDS), np.uint8)
    ends_non_whitespace = values > 0x20
    ends_non_whitespace[1:] &= (values[1:] < 0x80) | ~np.isin(
        values[:-1], _WITHIN_WHITE_SPACE, kind="sort"
    )
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = ends_non_whitespace[:-1] & (
        (after == _SPACE) | (after == _NEWLINE)
    ) | (before == _LETTER) & (after == _STOP)
    is_safe[1:-1] |= is_safe[:-2] & (before == _NEWLINE) & (after == _LETTER)
    return is_safe


def _is_splittable(text: str) -> bool:
    return bool(_safe_split_boundaries(f"a{text}".encode())[2:].any())


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at ``_safe_split_boundaries`` before encoding leaves its token ids unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or model.dropout)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(_is_splittable(token.content) for token in added_tokens)
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the number of text bytes each byte-level token represents, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _decoded(texts: pa.LargeBinaryArray) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids, caching them per distinct word where that is safe."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(self._tokenizer)
        self._sizes = _token_sizes(self._tokenizer)
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    @property
    def highest_id(self) -> int:
        return len(self._sizes) - 1

    def _ask(self, inputs: list, **options: bool) -> pa.LargeBinaryArray:
        # Disable tokenizer parallelism by default because Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = (
            self._tokenizer.encode_batch_fast(
                [item], add_special_tokens=False, **options
            )
            for item in inputs
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for (encoding,) in encodings],
            pa.large_binary(),
        )

    def _ids_of_pieces(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode pieces in batches, then use token byte lengths to split the resulting ids by piece."""
        words = _decoded(pieces)
        batches = [
            words[start : start + _PIECES_PER_CALL]
            for start in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids, _ = flatten_texts(self._ask(batches, is_pretokenized=True))
        _, word_offsets = flatten_texts(pa.array(words, pa.large_binary()))
        token_offsets = lengths_to_offsets(self._sizes[np.frombuffer(ids, ID_TYPE)])
        return split_buffer(
            ids, np.searchsorted(token_offsets, word_offsets) * ID_TYPE.itemsize
        )

    def _recall(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode distinct pieces via the cache. When full, evict the newest entries, as common words appear first."""
        match_indices = pc.index_in(
            self._known["piece"], value_set=pieces.cast(pa.binary())
        )
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_entries = pa.table(
            [pieces.take(misses), self._ids_of_pieces(pieces.take(misses))],
            schema=self._known.schema,
        )
        ids = pa.concat_arrays(
            self._known["ids"].filter(match_indices.is_valid()).chunks
            + new_entries["ids"].chunks
        )

        chunks = self._known.to_batches() + new_entries.to_batches()
        while (
            len(chunks) > _MEMORY_CHUNKS
            or sum(chunk.nbytes for chunk in chunks) > _MEMORY_BYTES
        ):
            del chunks[len(chunks) * 3 // 4 :]
        self._known = pa.Table.from_batches(chunks, new_entries.schema)
        return ids.take(np.argsort(np.append(hits, misses))).cast(pa.large_binary())

    def _ids(self, texts: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
        if not self._by_pieces:
            return flatten_texts(self._ask(_decoded(texts)))
        data, text_offsets = flatten_texts(texts)
        is_boundary = _safe_split_boundaries(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = split_buffer(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_texts(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def encode(
        self, texts: pa.LargeBinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting each text."""
        data, byte_offsets = self._ids(texts)
        offsets = byte_offsets // ID_TYPE.itemsize
        return np.insert(
            np.frombuffer(data, ID_TYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


def broadcast_encoder(spark: SparkSession, tokenizer: str) -> Broadcast[CachingEncoder]:
    """Broadcast an encoder. Each worker keeps it and its cache until it runs a task that does not use the encoder."""
    return spark.sparkContext.broadcast(CachingEncoder(tokenizer))


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer: str, end_id: int = 0
) -> Column:
    """Tokenize ``text`` without adding the tokenizer's special tokens and append ``end_id``. Null counts as empty."""
    encoder = broadcast_encoder(spark, tokenizer)

    def encode(texts: pa.LargeBinaryArray) -> pa.Array:
        ids, offsets = encoder.value.encode(texts, end_id)
        return split_buffer(ids, offsets * ID_TYPE.itemsize).cast(pa.binary())

    return text_udf(spark, encode, "binary")(text)
