"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

The library merges characters, not bytes, so each of the 256 byte values is mapped to a printable
character and the rank file is translated to that alphabet. Decoding reverses the mapping. Token bytes
are concatenated before UTF-8 decoding, because a token may contain only part of a character.
"""

import base64
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from kerbpin.functions.common import ColumnOrName
from kerbpin.llm.batches import (
    from_byte_buffer,
    bounds_of,
    to_byte_buffer,
    broadcast_helper,
    apply_text_udf,
    slice_by_size,
)
from kerbpin.llm.vocabularies import use_one_thread

_SLICE_BYTES = 2 << 20
_SLICE_TOKENS = 1 << 19
_MAX_WHITESPACE_CODE_POINT = 0x3000


class ByteBpe:
    """BPE column functions for ``rank_file``, which has one base64-encoded token and its rank per line.

    Text is pre-tokenized with the standard byte-level pattern (contractions, letters, digits,
    other symbols, whitespace), without special tokens. Null text is treated as empty and yields no
    tokens. Rows are processed independently, so other columns and duplicates do not affect the result.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        self._codec = broadcast_helper(spark, Codec.from_ranks(read_ranks(rank_file)))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode ``text`` as a struct of token ``ids`` and their character offsets, ``starts`` and ``ends``.

        Offsets are in code points, and ends are exclusive. A character split across tokens is in each token's span.
        """
        codec = self._codec

        def encode_with_offsets(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, *codec.value.offsets(ids)], ["ids", "starts", "ends"]
            )

        return apply_text_udf(
            encode_with_offsets,
            "ids array<int>, starts array<int>, ends array<int>",
            text,
            _SLICE_BYTES,
        )

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """Decode ``ids`` to bytes. A null list decodes to empty bytes, and a null or unknown id to U+FFFD."""
        codec = self._codec

        def decode_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in slice_by_size(_list_lengths(id_lists), _SLICE_TOKENS):
                    yield codec.value.decode(id_lists[rows])

        return F.arrow_udf(decode_in_slices, "binary")(ids)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ``ids`` to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one pass, to verify a corpus while it is tokenized.

        Returns a struct of the token ``ids``, the ``decoded`` bytes, and ``n_split_tokens``: the
        number of tokens whose offsets show that they start inside a multi-byte character.
        """
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            fields = [
                ids,
                codec.value.decode(ids),
                _count_overlaps(*codec.value.offsets(ids)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["ids", "decoded", "n_split_tokens"]
            )

        return apply_text_udf(
            encode_and_decode,
            "ids array<int>, decoded binary, n_split_tokens long",
            text,
            _SLICE_BYTES,
        )


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping. A rank is both the token's id and its merge priority."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Codec:
    """Encodes and decodes Arrow arrays. The last entry of ``token_bytes`` is the placeholder for unknown ids."""

    tokenizer: Tokenizer
    token_bytes: pa.Array

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Codec":
        """Build a codec that merges any adjacent pair forming a vocabulary token, lowest rank first."""
        alphabet = byte_alphabet()
        vocabulary = {
            token.decode("latin-1").translate(alphabet): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls.of_tokenizer(tokenizer)

    @classmethod
    def of_tokenizer(cls, tokenizer: Tokenizer) -> "Codec":
        """Wrap a byte-level BPE tokenizer that uses the standard split pattern. Added tokens are not supported."""
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        id_to_bytes = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in vocabulary.items()
        }
        unknown = "\N{REPLACEMENT CHARACTER}".encode()
        return cls(
            tokenizer,
            pa.array(
                [
                    id_to_bytes.get(rank, unknown)
                    for rank in range(max(id_to_bytes) + 2)
                ],
                pa.large_binary(),
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Words are deduplicated so that each is tokenized only once."""
        use_one_thread()
        data, text_bounds = to_byte_buffer(texts)
        splits = _find_safe_splits(data, text_bounds)
        words = from_byte_buffer(data, splits).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_string()).to_pylist()
        chunks = [
            distinct_words[start : start + 1000]
            for start in range(0, len(distinct_words), 1000)
        ]
        encodings = self.tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        ).flatten()

        token_bounds = to_byte_buffer(self.token_bytes.take(ids))[1]
        ids_by_word = _to_list_array(
            ids, np.searchsorted(token_bounds, to_byte_buffer(words.dictionary)[1])
        )
        ordered_ids = ids_by_word.take(words.indices)
        return _to_list_array(
            ordered_ids.values,
            ordered_ids.offsets.to_numpy()[np.searchsorted(splits, text_bounds)],
        )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets, converted from byte to character positions."""
        data, bounds = to_byte_buffer(self.token_bytes)
        is_lead_byte = (data & 0xC0) != 0x80
        tokens = ids.flatten().to_numpy()
        lengths = _list_lengths(ids)
        lead_byte_counts = np.diff(bounds_of(is_lead_byte)[bounds])[tokens]
        starts_mid_char = ~is_lead_byte[bounds[:-1]][tokens]

        char_bounds = bounds_of(lead_byte_counts)
        list_bounds = bounds_of(lengths)
        ends = char_bounds[1:] - np.repeat(char_bounds[list_bounds[:-1]], lengths)
        starts = ends - lead_byte_counts - starts_mid_char
        return _to_list_array(starts.astype(np.int32), list_bounds), _to_list_array(
            ends.astype(np.int32), list_bounds
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self.token_bytes) - 1
        tokens = ids.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
        data, bounds = to_byte_buffer(
            self.token_bytes.take(np.minimum(tokens.view(np.uint64), unknown_id))
        )
        return from_byte_buffer(data, bounds[bounds_of(_list_lengths(ids))]).cast(
            pa.binary()
        )


def _find_safe_splits(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where two adjacent bytes guarantee a pre-tokenizer split.

    These are whitespace after a visible character, and punctuation after a letter or digit. The second
    rule keeps tokenizer inputs short for text without spaces, such as lists, tables and minified code.
    """
    space_last_bytes = [
        char.encode()[-1]
        for char in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        if char.isspace()
    ]
    visible = np.setdiff1d(np.arange(256), space_last_bytes)
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    split_table = np.zeros((256, 256), dtype=bool)
    split_table[np.ix_(visible, list(string.whitespace.encode()))] = True
    split_table[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True

    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[1:-1] = split_table[data[:-1], data[1:]]
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)


def _count_overlaps(starts: pa.ListArray, ends: pa.ListArray) -> pa.Array:
    """Count the tokens in each list whose span overlaps the previous token's."""
    bounds = starts.offsets.to_numpy()
    previous_ends = np.concatenate([[0], ends.values.to_numpy()])
    previous_ends[bounds] = 0
    return pa.array(
        np.diff(bounds_of(starts.values.to_numpy() < previous_ends[:-1])[bounds])
    )


def _to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
