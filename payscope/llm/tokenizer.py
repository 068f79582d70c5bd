"""Byte-pair encoding with a public vocabulary, for use inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
"""File of the default vocabulary, in the folder that TOKENIZER_DIR names."""

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How these vocabularies part a text before merging."""

SPACE = r" \t\n\x0b\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""White space as the split pattern sees it, for a character class."""

LONG_RUN = 1000
"""White-space runs from this length on are encoded apart: the pattern's matcher runs out of stack on them."""


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a vocabulary file. The session's process reads it; tasks get it with their function."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once in each Python process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def partial_characters(vocabulary: bytes) -> np.ndarray:
    """For each id, whether its bytes are not whole characters: the vocabulary fell back to bytes."""
    encoder = encoding(vocabulary)
    partial = np.zeros(encoder.n_vocab, bool)
    for token in range(encoder.n_vocab):
        try:
            encoder.decode_single_token_bytes(token).decode()
        except (UnicodeDecodeError, KeyError):
            partial[token] = True
    return partial


def _parts(text: str, long_run: int) -> Iterator[tuple[str, bool]]:
    """Parts of a text that encode independently, and whether each is one long white-space run.

    The last character of a run belongs to what follows it, as in the pattern.
    """
    at = 0
    for run in re.finditer(f"[{SPACE}]{{{long_run},}}", text):
        end = run.end() - (run.end() < len(text))
        yield text[at : run.start()], False
        yield text[run.start() : end], True
        at = end
    yield text[at:], False


def encode(encoder: tiktoken.Encoding, text: str, long_run: int = LONG_RUN) -> np.ndarray:
    """Ids of a whole text; control strings in it are ordinary text."""
    # A long run covers two neighbours among every (long_run / 2)th character.
    if not re.search(f"[{SPACE}]{{2}}", text[:: long_run // 2]):
        return encoder.encode_to_numpy(text, disallowed_special=())
    return np.concatenate([
        np.array(encoder._encode_single_piece(part), np.uint32) if is_run
        else encoder.encode_to_numpy(part, disallowed_special=())
        for part, is_run in _parts(text, long_run)
    ])
