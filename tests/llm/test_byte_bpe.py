import random
from dataclasses import replace
from hashlib import sha256
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from kerbpin.llm.byte_bpe import ByteBpe, Codec, read_ranks
from kerbpin.llm.jobs import bpe_round_trip
from kerbpin.llm.vocabularies import vocabulary_path
from tests.support import assert_same_rows

# Pre-tokenization pattern that byte-level BPE applies before merging.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTERS = "aeh10.-=' \n\t\x00\x1c\x85\xa0à\u180e\u2003\u3000½😀漢"
FRAGMENTS = [*CHARACTERS, "  ", "'re", "'S", " the", "<|endoftext|>", "...."]


def reference_encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_texts() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(
            rng.choices(rng.sample(FRAGMENTS, rng.randint(1, 8)), k=rng.randint(0, 40))
        )
        for _ in range(3000)
    ]


@pytest.fixture(scope="module")
def bpe(spark) -> ByteBpe:
    return ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken"))


def test_round_trip_matches_tiktoken_and_restores_text(spark, corpus_dir, rows):
    encoding = reference_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text, _ in rows:
        ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        n_mid_char_tokens = sum(
            token[0] & 0xC0 == 0x80 for token in encoding.decode_tokens_bytes(ids)
        )
        expected.append((doc_id, len(ids), *digests, n_mid_char_tokens))
    assert_same_rows(bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_on_edge_cases(name):
    codec = Codec.from_ranks(read_ranks(vocabulary_path(name)))
    texts = random_texts()
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encoding(name).encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("separator", ["\n", "\t", '","'])
def test_text_without_spaces_is_passed_to_tokenizer_in_short_chunks(separator):
    codec = Codec.from_ranks(read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))
    text = separator.join(f"item{i}" for i in range(20_000))
    tokenizer_spy = Mock(wraps=codec.tokenizer)
    ids = replace(codec, tokenizer=tokenizer_spy).encode(pa.array([text]))
    assert ids.to_pylist() == [
        reference_encoding("byte_bpe_50k.tiktoken").encode_ordinary(text)
    ]
    assert (
        max(
            len(chunk)
            for sequence in tokenizer_spy.encode_batch_fast.call_args.args[0]
            for chunk in sequence
        )
        < 20
    )


def test_offsets_match_huggingface_tokenizer():
    codec = Codec.from_ranks(read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))
    texts = random_texts()[:500]
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    starts, ends = (
        offsets.to_pylist() for offsets in codec.offsets(codec.encode(pa.array(texts)))
    )
    for text, token_starts, token_ends in zip(texts, starts, ends, strict=True):
        assert (
            list(zip(token_starts, token_ends, strict=True))
            == tokenizer.encode(text).offsets
        )


def test_multi_token_character_decodes_only_with_all_tokens(spark, bpe):
    tokens = spark.sql("SELECT 'a😀' AS text").select(bpe.encode("text")).first()[0]
    assert (tokens.starts, tokens.ends) == ([0, 1, 1], [1, 2, 2])
    id_lists = pa.array(
        [tokens.ids, tokens.ids[:2], [], None, [tokens.ids[0], None, -1, 10**6]],
        pa.list_(pa.int32()),
    )
    decoded_df = spark.createDataFrame(pa.table({"ids": id_lists})).select(
        bpe.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "a😀",
        "a\ufffd",
        "",
        "",
        "a\ufffd\ufffd\ufffd",
    ]


def test_empty_corpus_returns_no_tokens(no_docs, bpe):
    assert no_docs.select(bpe.round_trip("text")).collect() == []
