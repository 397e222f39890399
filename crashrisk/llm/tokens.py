"""Token ids of texts by a public tokenizer's vocabulary file.

Most words of a corpus are repeats, so each Python process keeps the ids of the
words it has met. That is right only for a tokenizer that encodes each word
alone; whether it does so, ignores capitals and splits off punctuation is tried
out when it is loaded, and a tokenizer that joins words gets whole texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words kept per process; when full, the memory starts again.
MOST_WORDS = 1 << 20
_MARKS = b".,"
_LOADED: dict[str, Callable[[str], bytes]] = {}


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Ids of each word as little-endian 32-bit numbers, found on first use."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode
        self.small = encode("Token WORD") == encode("token word")
        self.marks = all(encode(f"word{m}") == encode("word") + encode(m) for m in (".", ",", ".,", ",."))

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS) if self.marks else word
        if core != word and core[-1:].isalnum():
            ids = self[core] + self[word[len(core) :]]
        elif self.small and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = self.encode(word.decode())
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids


def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, without special tokens, as little-endian 32-bit numbers."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _LOADED:
        tokenizer = Tokenizer.from_str(vocabulary)

        def whole(text: str) -> bytes:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

        alone = whole("two \n words") == whole("two") + whole("words") and whole(" two") == whole("two")
        words = _Words(whole)
        _LOADED[key] = (lambda text: b"".join(map(words.__getitem__, text.encode().split()))) if alone else whole
    return _LOADED[key]


def shared_encoder(spark: SparkSession, vocabulary: str) -> Callable[[], Callable[[str], bytes]]:
    """For use inside tasks: a function that gives the process's ``encoder``; the vocabulary travels once."""
    sent = spark.sparkContext.broadcast(vocabulary)
    return lambda: encoder(sent.value)
