"""Published tokenizer files behind one small interface, for use within tasks."""

import base64
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of the GPT-2 family split text; rank files do not record it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

_LONG_TEXT_THRESHOLD = 2**16
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{64,}")


@dataclass(frozen=True)
class Vocabulary:
    """``encode`` gives a text's token ids, all below ``size``. No text yields a special token."""

    size: int
    encode: Callable[[str], np.ndarray]


def _split_on_long_whitespace(text: str) -> list[str]:
    """Cut where the split pattern would, as it overflows on a very long blank inside a text."""
    cuts = [
        blank.end() - 1
        for blank in _LONG_WHITESPACE_PATTERN.finditer(text)
        if blank.end() < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *cuts, len(text)])]


def _load_tiktoken_vocabulary(content: bytes) -> Vocabulary:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    bpe = tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_piece(text: str) -> np.ndarray:
        return bpe.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    def encode(text: str) -> np.ndarray:
        if len(text) < _LONG_TEXT_THRESHOLD:
            return encode_piece(text)
        return np.concatenate(
            [encode_piece(piece) for piece in _split_on_long_whitespace(text)]
        )

    # The id after the last rank is by convention the end-of-text token.
    return Vocabulary(len(ranks) + 1, encode)


def _load_json_vocabulary(content: bytes) -> Vocabulary:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        [encoded] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.int32)

    return Vocabulary(tokenizer.get_vocab_size(), encode)


def get_vocabulary_loader(file_name: str) -> Callable[[bytes], Vocabulary]:
    """What turns the content of a ``.json`` tokenizer or ``.tiktoken`` rank file into a vocabulary.

    For the same vocabulary both give the same ids; the rank file is about three times as fast.
    """
    if file_name.endswith(".tiktoken"):
        return _load_tiktoken_vocabulary
    if file_name.endswith(".json"):
        return _load_json_vocabulary
    raise ValueError(
        f"{file_name} is neither a .json tokenizer nor a .tiktoken rank file"
    )
