"""Token ids of whole texts from a tokenizer file, with a memory of words.

A tokenizer that drops white space treats every stretch between spaces on its
own, so a text's ids are the ids of its stretches in a row.  Most stretches
recur; each worker keeps the ids of those it has met.  New ones of plain
letters and marks are merged by rank, which gives the tokenizer's own ids; all
others go through the tokenizer itself.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 100_000
# Letters with a one-letter lower case that Unicode composition leaves alone, then marks that no word or special token begins with.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=?@\[-`{}~]*)")
WORD_END = b"\xff"  # a byte that UTF-8 never uses


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        if self.by_word:
            self.tokenizer.model._resize_cache(0)  # the words are remembered here instead
            self.known = Words(self.tokenizer)
        # Special tokens count only in their own case.
        self.openings = {token.content[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.remembered = remembered

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as packed bytes."""
        if not self.by_word:
            return whole(self.tokenizer, text)
        if len(self.known) > self.remembered:
            self.known.clear()
        if text.isascii() and not any(opening in text for opening in self.openings):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        return b"".join(map(self.known.__getitem__, words))


def whole(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@functools.cache
def byte_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: Latin-1 where printable, else signs from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(map(byte_signs().__getitem__, token))


class Words(dict):
    """The ids of each word looked up so far; an unknown word is encoded on its first use."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        suffix = tokenizer.model.end_of_word_suffix
        ranks = {token_bytes(token.removesuffix(suffix)) + WORD_END * token.endswith(suffix): i
                 for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.merge = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain or not word:
            return self._keep(word, whole(self.tokenizer, word))
        letters, marks = plain.groups()
        if letters and marks:
            return self._keep(word, self[letters] + self[marks])
        lower = word.lower()
        if lower != word:
            return self._keep(word, self[lower])
        return self._keep(word, array("I", self.merge(word.encode() + WORD_END)).tobytes())

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= 64:
            self[word] = ids
        return ids
