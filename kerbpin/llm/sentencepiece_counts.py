"""Count SentencePiece tokens by splicing overlapping chunks.

SentencePiece BPE produces a token sequence if and only if it produces each adjacent pair from that
pair's own characters. A boundary is therefore stable where both chunks have the same token at the same offset.

Offsets are known only if a chunk's tokens decode back to its text. If the model normalises the text
or meets an unknown character, the overlap expands to the end of the text; the count stays exact, but
memory use grows. This applies to every text with a unigram model, whose segmentation is not local.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from kerbpin.llm.batches import bounds_of
from kerbpin.llm.splicing import Boundary, SplicingCounter

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A noncharacter that is in no vocabulary piece. Stops the model's dummy prefix space merging into a chunk.
_SENTINEL = "\U0010ffff"


@dataclass(frozen=True)
class _Chunk:
    """A ``Chunk`` whose ``bounds`` are its token offsets in the text, or None if it must not be spliced."""

    start: int
    end: int
    ids: list[int]
    bounds: np.ndarray | None

    def token_start(self, position: int) -> int:
        if self.bounds is None:
            return position
        return max(
            self.start,
            int(self.bounds[np.searchsorted(self.bounds, position, "right") - 1]),
        )

    def boundaries(self, token_indices: range) -> Iterator[tuple[Boundary, int]]:
        if self.bounds is None:
            return
        for index in token_indices:
            if self.bounds[index] < self.bounds[index + 1]:
                yield Boundary(int(self.bounds[index]), self.ids[index]), index


@dataclass(frozen=True)
class SentencePieceCounter(SplicingCounter):
    """SentencePiece token counter. ``widths`` maps each token id to the number of characters starting in it."""

    model: SentencePieceProcessor
    widths: np.ndarray
    can_splice: bool

    @classmethod
    def from_file(
        cls, path: str | Path, chunk_chars: int, overlap_chars: int
    ) -> "SentencePieceCounter":
        """Create a counter from the model at ``path``, using the longest piece length as the margin."""
        model = SentencePieceProcessor(model_file=str(path))
        widths = np.array(
            [_token_width(model, token_id) for token_id in range(len(model))]
        )
        return cls(
            chunk_chars,
            overlap_chars,
            int(widths.max()),
            model,
            widths,
            not _is_unigram(model),
        )

    def _count_whole(self, text: str) -> int:
        return len(self.model.encode(text))

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        prefix = _SENTINEL if start else ""
        chunk_text = text[start:end]
        ids = self.model.encode(prefix + chunk_text)
        expected_text = self.model.decode(
            self.model.encode(prefix)
        ) + chunk_text.replace(_SPACE_MARKER, " ")
        if not self.can_splice or self.model.decode(ids) != expected_text:
            return _Chunk(start, end, ids, None)
        # Align offsets to the end of the chunk so the dummy prefix space and sentinel fall before its start.
        bounds = bounds_of(self.widths[ids])
        return _Chunk(start, end, ids, bounds - bounds[-1] + start + len(chunk_text))


def _token_width(model: SentencePieceProcessor, token_id: int) -> int:
    piece = model.id_to_piece(token_id)
    if not model.is_byte(token_id):
        return len(piece)
    is_continuation_byte = (int(piece.strip("<>"), 16) & 0xC0) == 0x80
    return 0 if is_continuation_byte else 1


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best encoding support, as the library does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
