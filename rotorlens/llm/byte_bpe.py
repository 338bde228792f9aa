"""Byte-level BPE using the `tokenizers` library: encode text to token ids and offsets, and decode ids to bytes."""

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from rotorlens.errors import MissingInputError
from rotorlens.llm.kernels import iter_chunks, sanitize_text, with_kernel_columns
from rotorlens.llm.ragged import (
    SPAN_LIST_TYPE,
    WHITE_SPACE,
    Spans,
    Texts,
    lengths_to_bounds,
    from_lists,
    to_list_array,
)

# Pre-tokenization regex published with the vocabulary. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Printable Latin-1 bytes map to themselves in the vocabulary.
_PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
# All other Unicode whitespace starts with one of these UTF-8 lead bytes.
_MAY_START_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

_CHUNK_SIZE = 1 << 20
_ENCODE_BATCH_SIZE = 1 << 15
_MEMO_BYTES = 16 << 20


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Printable bytes map to themselves, the rest to U+0100 onwards."""
    spare_code_points = count(256)
    return [
        chr(byte if byte in _PRINTABLE else next(spare_code_points))
        for byte in range(256)
    ]


def _recover_merge_pair(token: str, ranks: dict[str, int]) -> tuple[str, ...]:
    """Recover the only merge that can produce a token by merging its characters by rank until two parts remain."""
    parts = list(token)
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        index = pair_ranks.index(min_rank)
        parts[index] += parts.pop(index + 1)
    return tuple(parts)


def _pieces(texts: Texts) -> Texts:
    """Split before the last whitespace character preceding each word, where `SPLIT_PATTERN` always starts a match."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[: len(texts.data[1:])] = (
        _IS_SPACE[texts.data[:-1]] & ~_MAY_START_SPACE[texts.data[1:]]
    )
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return Texts(texts.data, np.flatnonzero(is_boundary))


class _PieceEncoder:
    """Encodes text pieces through a size-bounded cache, since the tokenizer takes microseconds per word."""

    def __init__(self, tokenizer: Tokenizer, token_lengths: np.ndarray):
        self._tokenizer = tokenizer
        self._token_lengths = token_lengths
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode the pieces in a single tokenizer call and return each piece's ids packed as bytes."""
        words = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = np.array(
            self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            ).ids,
            np.int32,
        )
        id_bounds = np.searchsorted(
            lengths_to_bounds(self._token_lengths[ids]), Texts.of(pieces).bounds
        )
        return Texts(ids.view(np.uint8), ids.itemsize * id_bounds).to_arrow()

    def encode(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the bounds of each piece within them."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._known_pieces = self._known_ids = pa.array([], pa.large_binary())
        encoded = pieces.to_arrow().dictionary_encode()
        matches = pc.index_in(self._known_pieces, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        uncached = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(uncached)
        )
        new_ids = (
            self._packed_ids(chunk["piece"])
            for chunk in iter_chunks(
                [pa.record_batch({"piece": uncached})], _ENCODE_BATCH_SIZE
            )
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        packed = Texts.of(
            self._known_ids.take(cache_indices[encoded.indices.to_numpy()])
        )
        return packed.data.view(np.int32), packed.bounds // 4


def _character_offsets(
    texts: Texts, token_lengths: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return each token's character span. A character split across tokens is included in all of their spans."""
    chars_before = lengths_to_bounds(texts.data >> 6 != 0b10)
    byte_bounds = lengths_to_bounds(token_lengths)
    spans = Spans(
        chars_before[byte_bounds[:-1] + 1] - 1, chars_before[byte_bounds[1:]], bounds
    )
    return spans.to_arrow(chars_before[texts.bounds])


def _decode_token_ids(
    tokens: pa.Array, ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Decode each row of ids to bytes. Out-of-range ids map to the last entry of `tokens`."""
    unknown_id = len(tokens) - 1
    decoded = Texts.of(
        tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return Texts(decoded.data, decoded.bounds[bounds]).to_arrow()


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer with no special tokens; their string forms are encoded as ordinary text."""

    tokenizer: Tokenizer

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Defaults to the 50k vocabulary in `TOKENIZER_DIR`.

        The vocabulary is read on the driver and serialized with the tasks, so executors do not need the file.
        """
        file = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_RANKS))
        if not file.is_file():
            raise MissingInputError(
                f"Cannot find the token ranks at {file}; pass their path or set TOKENIZER_DIR."
            )
        alphabet = byte_alphabet()
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
            for token, rank in lines
        }
        splits = (
            _recover_merge_pair(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [parts for parts in splits if len(parts) == 2]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])
        return cls(tokenizer)

    def _token_bytes(self) -> Texts:
        """Build the id-to-bytes table by inverting the alphabet. Unused ids and one extra final entry hold U+FFFD."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        return Texts.of(pa.array(token_bytes))

    def encode(
        self, docs: DataFrame, offsets: bool = True, round_trip: bool = False
    ) -> DataFrame:
        """Tokenize `text`, adding token `ids` and, unless disabled, their `offsets` in code points.

        With `round_trip`, the same pass also decodes the ids into `decoded_bytes`, as `decode` would. Null
        or empty text yields no tokens. Invalid UTF-8 is read as U+FFFD. Duplicate rows are preserved.
        Texts are not truncated, output columns overwrite same-named input columns, and empty input gives empty output.
        """
        token_bytes = self._token_bytes()
        tokens = token_bytes.to_arrow()
        token_lengths = token_bytes.lengths
        encoder = _PieceEncoder(self.tokenizer, token_lengths)

        def encode_texts(chunk: pa.RecordBatch) -> Iterator[pa.Array]:
            texts = Texts.of(chunk["text"])
            pieces = _pieces(texts)
            ids, piece_bounds = encoder.encode(pieces)
            bounds = piece_bounds[np.searchsorted(pieces.bounds, texts.bounds)]
            yield to_list_array(ids, bounds)
            if offsets:
                yield _character_offsets(texts, token_lengths[ids], bounds)
            if round_trip:
                yield _decode_token_ids(tokens, ids, bounds)

        schema = (
            "ids array<int>"
            + f", offsets {SPAN_LIST_TYPE}" * offsets
            + ", decoded_bytes binary" * round_trip
        )
        return with_kernel_columns(
            docs, encode_texts, schema, sanitize_text(), chunk_size=_CHUNK_SIZE
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each list of `ids`, adding the exact `decoded_bytes` and the corresponding `decoded_text`.

        Bytes are concatenated before UTF-8 decoding, so a character may span tokens. An incomplete
        character, e.g. at the edge of a slice of ids, becomes U+FFFD in the text, as does a null
        or unknown id. A null or empty list yields empty values.
        """
        tokens = self._token_bytes().to_arrow()

        def decode_ids(chunk: pa.RecordBatch) -> list[pa.Array]:
            flat_ids, bounds = from_lists(chunk["ids"])
            return [
                _decode_token_ids(tokens, flat_ids.fill_null(-1).to_numpy(), bounds)
            ]

        decoded = with_kernel_columns(
            encoded, decode_ids, "decoded_bytes binary", "ids"
        )
        return decoded.withColumn(
            "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
        )
