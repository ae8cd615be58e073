"""Exact token counts for texts of any length, using overlap resynchronisation.

Long texts are encoded in overlapping chunks, which ``splicing`` joins at stable boundaries. For the
tokenizers library there are two kinds of boundary:

* Both chunks start a pre-token there. A split pattern has no lookbehind and only a few characters of
  lookahead, so the left chunk's pre-tokens match those of the whole text until shortly before its end.
  From a shared pre-token on, the right chunk splits as the whole text does. No token spans two pre-tokens.
* Both chunks have the same token there, deep inside a pre-token. Both are then in the same run of a
  character class, and end it at the same position. BPE produces a token sequence if and only if it
  produces each adjacent pair from that pair's own bytes, and every pair in the spliced sequence comes
  from one of the chunks. So even an arbitrarily long word is counted in bounded memory. This kind
  requires BPE without a normalizer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer, models, pre_tokenizers

from kerbpin.llm.batches import broadcast_helper, apply_text_udf
from kerbpin.llm.byte_bpe import Codec
from kerbpin.llm.columns import text_or_empty
from kerbpin.llm.sentencepiece_counts import SentencePieceCounter
from kerbpin.llm.splicing import Boundary, SplicingCounter
from kerbpin.llm.vocabularies import use_one_thread

_PATTERN_LOOKAHEAD = 3
_SLICE_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    limit: int = 512,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row of ``docs``.

    ``tokenizer_file`` is a SentencePiece ``.model`` file, or a JSON file for the tokenizers library.
    No tokens are added, padded or truncated; a special token that appears literally in ``text`` gets
    the library's default handling. A null text is treated as empty and has no tokens. Rows are counted
    independently, without a shuffle, so null ids and duplicate rows are preserved.
    """
    counter_cls = (
        SentencePieceCounter
        if Path(tokenizer_file).suffix == ".model"
        else ChunkedCounter
    )
    counter = counter_cls.from_file(tokenizer_file, chunk_chars, overlap_chars)
    broadcast_counter = broadcast_helper(docs.sparkSession, counter)
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    n_tokens = apply_text_udf(
        lambda texts: broadcast_counter.value.count_all(texts),
        "long",
        "text",
        _SLICE_BYTES,
    )
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


@dataclass(frozen=True)
class _Chunk:
    """A ``Chunk`` that can be spliced between pre-tokens, and also within them if ``inside_words`` is set."""

    start: int
    end: int
    encoding: Encoding
    inside_words: bool

    @cached_property
    def ids(self) -> list[int]:
        return self.encoding.ids

    def token_start(self, position: int) -> int:
        token = self.encoding.char_to_token(position - self.start)
        return (
            position
            if token is None
            else self.start + self.encoding.token_to_chars(token)[0]
        )

    def boundaries(self, tokens: range) -> Iterator[tuple[Boundary, int]]:
        token_to_word = self.encoding.token_to_word
        token_to_chars = self.encoding.token_to_chars
        for token in tokens:
            start = token_to_chars(token)[0]
            is_deep_in_word = token >= _PATTERN_LOOKAHEAD and token_to_word(
                token
            ) == token_to_word(token - _PATTERN_LOOKAHEAD)
            if token_to_word(token) != token_to_word(token - 1):
                yield Boundary(self.start + start, None), token
            elif (
                self.inside_words
                and is_deep_in_word
                and start >= token_to_chars(token - 1)[1]
            ):
                yield Boundary(self.start + start, self.ids[token]), token


@dataclass(frozen=True)
class ChunkedCounter(SplicingCounter):
    """Token counter for the tokenizers library. Its margin is the longest special token plus the lookahead.

    A byte-level tokenizer has a ``codec``, which encodes words repeated across short texts only once.
    """

    tokenizer: Tokenizer
    splices_inside_words: bool
    codec: Codec | None

    @classmethod
    def from_file(
        cls, path: str | Path, chunk_chars: int, overlap_chars: int
    ) -> "ChunkedCounter":
        """Create a counter for the tokenizer stored at ``path``."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special_token_lengths = (
            len(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_plain_bpe = (
            isinstance(tokenizer.model, models.BPE) and tokenizer.normalizer is None
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        codec = (
            Codec.of_tokenizer(tokenizer) if is_plain_bpe and is_byte_level else None
        )
        margin = max(special_token_lengths, default=0) + _PATTERN_LOOKAHEAD
        return cls(chunk_chars, overlap_chars, margin, tokenizer, is_plain_bpe, codec)

    def count_all(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in ``texts``."""
        use_one_thread()
        if self.codec is None:
            return super().count_all(texts)
        needs_fallback = pc.greater(pc.utf8_length(texts), self.chunk_chars)
        for token in self.tokenizer.get_added_tokens_decoder().values():
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(texts, token.content)
            )
        counts = (
            self.codec.encode(pc.if_else(needs_fallback, "", texts))
            .value_lengths()
            .cast(pa.int64())
        )
        return pc.replace_with_mask(
            counts, needs_fallback, super().count_all(texts.filter(needs_fallback))
        )

    def _count_whole(self, text: str) -> int:
        return len(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return _Chunk(start, end, encoding, self.splices_inside_words)
