"""Count the tokens in a long text by resynchronising overlapping chunks.

Encoding uses on the order of 100 times the memory of the text, so long texts are encoded in
overlapping chunks. Tokens near a chunk edge may be wrong, so adjacent chunks are spliced at a *stable
boundary* in their overlap, away from both edges. If there is none, the overlap is doubled. Stability
depends on the tokenizer, so each counter implementation defines and justifies its own criterion.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import pyarrow as pa


class Boundary(NamedTuple):
    """A character offset and the id of the next token, or None if that token starts a pre-token."""

    position: int
    next_id: int | None


class Chunk(Protocol):
    """An encoded slice of a text, holding the token ``ids`` for characters ``start`` to ``end``."""

    start: int
    end: int
    ids: list[int]

    def token_start(self, position: int) -> int:
        """Return the start of the token at ``position``. Repeated-character runs align only if split there."""

    def boundaries(self, token_indices: range) -> Iterator[tuple[Boundary, int]]:
        """Yield ``(boundary, index)`` for each token in ``token_indices`` that starts at a candidate splice point."""


@dataclass(frozen=True)
class SplicingCounter(ABC):
    """Counts tokens while holding at most two chunks. ``margin`` is how far a chunk edge can affect tokens."""

    chunk_chars: int
    overlap_chars: int
    margin: int

    def __post_init__(self):
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("The overlap must be positive and shorter than a chunk.")

    def count_all(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in ``texts``."""
        return pa.array(map(self.count, texts.to_pylist()), pa.int64())

    def count(self, text: str) -> int:
        """Return the number of tokens that encoding ``text`` in a single pass would produce."""
        if len(text) <= self.chunk_chars:
            return self._count_whole(text)

        left = self._encode(text, 0, self.chunk_chars)
        n_tokens = 0
        first_uncounted = 0
        overlap = self.overlap_chars
        while left.end < len(text):
            right = self._encode(
                text, left.token_start(left.end - overlap), left.end + self.chunk_chars
            )
            if splice := self._splice(left, first_uncounted, right):
                n_tokens += splice[0] - first_uncounted
                left = right
                first_uncounted = splice[1]
                overlap = self.overlap_chars
                continue
            extended = self._encode(text, left.start, left.end + overlap)
            if extended.ids[: first_uncounted + 1] != left.ids[: first_uncounted + 1]:
                # Extending the chunk changed the token at the last splice, so restart with larger chunks.
                return replace(self, chunk_chars=2 * self.chunk_chars).count(text)
            left, overlap = extended, 2 * overlap
        return n_tokens + len(left.ids) - first_uncounted

    @abstractmethod
    def _count_whole(self, text: str) -> int:
        """Count the tokens in a text that is short enough to encode without chunking."""

    @abstractmethod
    def _encode(self, text: str, start: int, end: int) -> Chunk:
        """Encode ``text[start:end]`` as a chunk."""

    def _splice(
        self, left: Chunk, first_uncounted: int, right: Chunk
    ) -> tuple[int, int] | None:
        """Return each chunk's token index at their last stable boundary, or None if there is none."""
        min_position = right.start + self.margin
        max_position = left.end - self.margin
        right_indices = {}
        for boundary, index in right.boundaries(range(1, len(right.ids))):
            if boundary.position > max_position:
                break
            right_indices[boundary] = index
        for boundary, index in left.boundaries(
            range(len(left.ids) - 1, first_uncounted, -1)
        ):
            if boundary.position < min_position:
                break
            if boundary in right_indices:
                return index, right_indices[boundary]
        return None
