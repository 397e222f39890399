"""Language identification by cross-parsing against labelled text.

A suffix automaton of each language's sample accepts every piece of text that
occurs in it. A word is cut, from the left, into the longest pieces that the
sample holds: a text in the sample's language needs few, long pieces. The
language whose pieces, weighted by the logarithm of its sample's length, are
fewest wins. Pieces end with their word, so each process parses a word once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the automata learn from, of each language and of all, and characters taken of each at a place anywhere in it.
SAMPLE_TEXTS, ALL_SAMPLE_TEXTS = 150, 1200
SAMPLE_CHARS = 2000
UNKNOWN = "und"
#: Words remembered per process; when full, the memory starts again.
MOST_WORDS = 1 << 20
_LETTERS = re.compile(r"[^\W\d_]+")
_SHIFT = 48


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Moves of the smallest automaton that accepts exactly the pieces of ``text``, from state 0."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        new, at = len(moves) - 1, last
        while at != -1 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at != -1:
            to = moves[at][char]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                copy = len(moves) - 1
                while at != -1 and moves[at].get(char) == to:
                    moves[at][char] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


def pieces(moves: list[dict[str, int]], word: str) -> int:
    """How many longest matches ``word`` falls into; a character that never occurs is one."""
    count, state = 0, 0
    for char in word:
        to = moves[state].get(char)
        if to is None or not state:
            count += 1
            to = moves[0].get(char, 0)
        state = to
    return count


class CrossParser:
    """Predicts the language of a text from samples by language."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        self.automata = [suffix_automaton(samples[lang]) for lang in self.languages]
        self.weights = np.array([math.log2(len(samples[lang]) + 2) for lang in self.languages])
        self.known: dict[str, int] = {}

    def _parse(self, word: str) -> int:
        """The word's pieces for each language, side by side in one number, so that a text's sum is one addition a word."""
        if len(self.known) >= MOST_WORDS:
            self.known.clear()
        spaced = f" {word} "
        self.known[word] = value = sum(pieces(moves, spaced) << _SHIFT * i for i, moves in enumerate(self.automata))
        return value

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how far the runner-up is behind it (0 to 1); ``UNKNOWN`` and 0 for texts without letters."""
        total, words = 0, _LETTERS.findall((text or "").lower())
        if not self.languages or not (any(map(str.isalpha, words)) or any(map(str.isalpha, "".join(words)))):  # one half is no letter
            return UNKNOWN, 0.0
        known = self.known
        for word in words:
            total += known.get(word) or self._parse(word)
        counts = np.array([total >> _SHIFT * i & (1 << _SHIFT) - 1 for i in range(len(self.languages))]) * self.weights
        best = int(np.argmin(counts))
        behind = np.delete(counts, best)
        return self.languages[best], float(1 - counts[best] / behind.min()) if len(behind) else 1.0


_LOADED: dict[frozenset, CrossParser] = {}


def _parser(samples: dict[str, str]) -> CrossParser:
    """The process's parser for these samples, built once."""
    key = frozenset(samples.items())
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = CrossParser(samples)
    return _LOADED[key]


def labelled_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Small text samples by language, the same ones each time.

    Each language has ``SAMPLE_TEXTS`` texts at most, fewer if there are so many
    languages that they would be more than ``ALL_SAMPLE_TEXTS`` together; so the
    automata's memory has a bound. Only the sample reaches the driver.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in usable.groupBy(lang_col).count().toLocalIterator()}
    if not sizes:
        return {}
    most = min(SAMPLE_TEXTS, max(1, ALL_SAMPLE_TEXTS // len(sizes)))
    rates = {lang: 2 * most / n + 10 / n for lang, n in sizes.items()}
    chance = F.shiftrightunsigned(F.xxhash64(id_col, F.lit("sample")), 11) / F.lit(float(2**53))
    rate = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))[F.col(lang_col)]
    start = 1 + F.pmod(F.xxhash64(id_col, F.lit("start")), F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    picked = usable.where(chance < rate).select(F.col(lang_col).alias("lang"), chance.alias("place"), F.substr(text_col, start, F.lit(SAMPLE_CHARS)).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(picked.toLocalIterator(), key=lambda r: (r["place"], r["text"])):
        texts.setdefault(row["lang"], []).append(" ".join(_LETTERS.findall(row["text"].lower())))
    return {lang: f" {' '.join(own[:most])} " for lang, own in texts.items()}


def predicted_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row; labels are learned only from rows where ``learn_from`` holds.

    Null texts and texts without a letter are ``und``, as is everything if no row has a label.
    """
    samples = docs.sparkSession.sparkContext.broadcast(labelled_samples(docs.where(learn_from), id_col, text_col, lang_col))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples.value)
        for batch in batches:
            found = [parser.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(rows, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
