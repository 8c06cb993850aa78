"""Cutting texts into repeating pieces, so that each distinct piece is tokenized once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np

# A cut before a single space that a word follows is a token boundary of the byte-level
# tokenizers here: their patterns let a word take one space before it and nothing earlier.
BEFORE_WORD = re.compile(r" (?=\S)")

RUN_CHARS = 16_000_000


def runs(texts: Iterable[str], chars: int = RUN_CHARS) -> Iterator[list[str]]:
    """Consecutive lists of texts with about ``chars`` characters, so working memory is bounded."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def take_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``values`` with these starts and lengths, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def encode_once(cut: list[list[str]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of lists of words, and the number of ids of each list; every distinct word is
    encoded once."""
    numbers: dict[str, int] = {}
    order = np.array([numbers.setdefault(w, len(numbers)) for words in cut for w in words], dtype=np.int64)
    ids, lengths = encode(list(numbers))
    starts, of_word = np.cumsum(lengths) - lengths, lengths[order]
    totals = np.concatenate([[0], np.cumsum(of_word)])[np.cumsum([0, *map(len, cut)])]
    return take_spans(ids, starts[order], of_word), np.diff(totals)


class Numbers(dict):
    """Numbers keys in the order of their first lookup."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class PieceCoder:
    """Encodes texts as the concatenated codes of their pieces.

    ``cut`` splits a text; ``solve`` gets new pieces and returns their ids in one array and the
    number of ids of each.  Solved pieces are remembered until there are ``max_pieces``;
    forgetting them costs time but never changes a result.
    """

    def __init__(self, cut: Callable[[str], list[str]], solve: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 max_pieces: int = 300_000, run_chars: int = RUN_CHARS):
        self.cut, self.solve, self.max_pieces, self.run_chars = cut, solve, max_pieces, run_chars
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per run of texts: the ids of all its texts in one array, and the number of each."""
        for run in runs(texts, self.run_chars):
            if len(self.numbers) > self.max_pieces:
                self._forget()
            known, number = len(self.numbers), self.numbers.__getitem__
            numbered = [np.fromiter(map(number, self.cut(text)), np.int32) for text in run]
            ids, lengths = self.solve(list(islice(self.numbers, known, None)))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            pieces = np.concatenate(numbered)
            of_piece = self.lengths[pieces]
            totals = np.concatenate([[0], np.cumsum(of_piece)])[np.cumsum([0, *map(len, numbered)])]
            starts = np.cumsum(self.lengths) - self.lengths
            yield take_spans(self.ids, starts[pieces], of_piece) if len(self.ids) else self.ids, np.diff(totals)


def spaced_pieces(text: str) -> list[str]:
    """Pieces that start at a space before a word.  The space itself is left out; the first
    piece, which has none, is marked by a leading space instead."""
    pieces = BEFORE_WORD.split(text)
    pieces[0] = f" {pieces[0]}"
    return pieces


def piece_text(piece: str) -> str:
    """The text that a piece of ``spaced_pieces`` stands for."""
    return piece[1:] if piece[0] == " " else f" {piece}"
