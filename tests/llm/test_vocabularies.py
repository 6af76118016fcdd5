"""Tests that tiktoken and JSON tokenizer files with the same vocabulary give the same token ids."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm.vocabularies import get_vocabulary_loader

EDGE_CASE_TEXTS = {
    "empty": "",
    "special token": "a<|endoftext|>b",
    "huge blank inside": "a" + "\n" * 1_200_000 + " b",
    "long blanks": ("a" + " " * 70 + "\x1c" + "\n" * 101) * 500,
    "huge word": "ab" * 100_000,
}


@pytest.fixture(scope="module")
def vocabularies():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    filenames = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")
    return [
        get_vocabulary_loader(name)((tokenizer_dir / name).read_bytes())
        for name in filenames
    ]


def assert_same_ids(vocabularies, text):
    tiktoken_vocab, json_vocab = vocabularies
    assert tiktoken_vocab.size == json_vocab.size
    assert tiktoken_vocab.encode(text).tolist() == json_vocab.encode(text).tolist()


@pytest.mark.parametrize("kind", EDGE_CASE_TEXTS)
def test_token_ids_match_on_edge_case_texts(vocabularies, kind):
    assert_same_ids(vocabularies, EDGE_CASE_TEXTS[kind])


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.text("adelrstvZé9'.,- \t\r\n\x00\x1c\x85\xa0 語😀", max_size=40))
def test_token_ids_match_on_random_texts(vocabularies, text):
    assert_same_ids(vocabularies, text)


def test_rejects_unsupported_file_format():
    with pytest.raises(ValueError, match="pieces.model"):
        get_vocabulary_loader("pieces.model")
