import random
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbpin.llm.jobs import token_counts
from kerbpin.llm.sentencepiece_counts import SentencePieceCounter
from kerbpin.llm.token_counts import ChunkedCounter, count_tokens
from kerbpin.llm.vocabularies import vocabulary_path
from tests.support import assert_same_rows

FRAGMENTS = [
    *"ab1.' \n",
    "  ",
    "'re",
    "'ll",
    " the",
    "😀",
    "漢",
    "é",
    "<|endoftext|>",
    "x" * 90,
    " " * 70,
    "9" * 50,
]
ALPHABETS = [
    "a",
    "ab",
    "acgt",
    "etaoinshr",
    "0",
    "0123456789",
    "-",
    "=-_*.",
    "!'<|",
    " ",
    " \n",
    "漢字の",
    "😀€",
    "ÃÂ",
]


def test_counts_match_unchunked_tokenization(spark, corpus_dir, rows):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for _, text, _ in rows
    ]
    expected = [
        (row[0], len((row[1] or "").encode()), n, n > 512)
        for row, n in zip(rows, counts, strict=True)
    ]
    assert_same_rows(token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(64, 40), (20, 1)])
def test_counts_are_exact_for_any_chunk_boundary(name, chunk, overlap):
    counter = ChunkedCounter.from_file(vocabulary_path(name), chunk, overlap)
    rng = random.Random(0)
    for _ in range(80):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 120)))
        assert counter.count(text) == len(
            counter.tokenizer.encode(text, add_special_tokens=False)
        ), text


@pytest.mark.parametrize(("chunk", "overlap"), [(200, 90), (64, 40), (20, 1)])
def test_counts_are_exact_when_chunks_split_long_words(chunk, overlap):
    counter = ChunkedCounter.from_file(
        vocabulary_path("byte_bpe_50k.json"), chunk, overlap
    )
    rng = random.Random(1)
    for _ in range(150):
        runs = (
            "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 500)))
            for _ in range(3)
        )
        text = "".join(run + rng.choice(FRAGMENTS) for run in runs)
        assert counter.count(text) == len(
            counter.tokenizer.encode(text, add_special_tokens=False)
        ), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_counts_match_per_text_counts(name):
    counter = ChunkedCounter.from_file(vocabulary_path(name), 300, 90)
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(2000)]
    expected = [
        len(counter.tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert counter.count_all(pa.array(texts)).to_pylist() == expected


def test_very_long_word_is_encoded_in_chunks():
    counter = ChunkedCounter.from_file(vocabulary_path("byte_bpe_50k.json"), 2000, 128)
    for alphabet in ALPHABETS:
        text = "x " + "".join(random.Random(2).choices(alphabet, k=30_001))
        tokenizer_spy = Mock(wraps=counter.tokenizer)
        assert replace(counter, tokenizer=tokenizer_spy).count(text) == len(
            counter.tokenizer.encode(text)
        )
        assert (
            max(len(call.args[0]) for call in tokenizer_spy.encode.call_args_list)
            < 3000
        ), alphabet


def test_sentencepiece_counts_match_unchunked_tokenization(docs, rows):
    path = vocabulary_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=str(path))
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text, _ in rows]
    assert_same_rows(
        count_tokens(docs, path, chunk_chars=500).select("doc_id", "n_tokens"), expected
    )


@pytest.mark.parametrize("squeezes_spaces", [False, True])
@pytest.mark.parametrize(("chunk", "overlap"), [(200, 90), (64, 40), (20, 1)])
def test_sentencepiece_counts_are_exact_for_any_chunk_boundary(
    chunk, overlap, squeezes_spaces
):
    counter = SentencePieceCounter.from_file(
        vocabulary_path("piece_bpe_32k.model"), chunk, overlap
    )
    if squeezes_spaces:
        model = counter.model
        normalising_model = SimpleNamespace(
            encode=lambda text: model.encode(" ".join(text.split())),
            decode=model.decode,
        )
        counter = replace(counter, model=normalising_model)
    fragments = [*FRAGMENTS, "<s>", "\x00", "\u2581", "\ufffd", "\U00020000"]
    rng = random.Random(4)
    for _ in range(150):
        runs = (
            "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 300)))
            for _ in range(3)
        )
        text = "".join(
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) + run for run in runs
        )
        assert counter.count(text) == len(counter.model.encode(text)), text


def test_sentencepiece_encodes_very_long_word_in_chunks():
    counter = SentencePieceCounter.from_file(
        vocabulary_path("piece_bpe_32k.model"), 2000, 128
    )
    for alphabet in ALPHABETS:
        text = "x " + "".join(random.Random(2).choices(alphabet, k=30_001))
        model_spy = Mock(wraps=counter.model)
        assert replace(counter, model=model_spy).count(text) == len(
            counter.model.encode(text)
        )
        assert (
            max(len(call.args[0]) for call in model_spy.encode.call_args_list) < 3000
        ), alphabet


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs, vocabulary_path("byte_bpe_50k.json")).collect() == []
