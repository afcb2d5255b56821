"""Measurements of texts and of their lines, for rules and classifiers of quality."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from soilscreen.llm.text_arrays import (
    Texts,
    find_words,
    range_hashes,
    repeats,
    row_sums,
    window_hashes,
    word_hashes,
)


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


SYMBOLS = _members("#*$%&|<>")
UPPER = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _members("abcdefghijklmnopqrstuvwxyz")
DIGITS = _members("0123456789")
STOPS = _members(".,;:?")
SENTENCE_ENDS = _members(".!?:;\"')")
REPEAT_WINDOW = 3


class Lines(NamedTuple):
    """Lines of some texts: numbers per line, and the first line of each row (with the total at the end)."""

    n_words: np.ndarray
    symbols: np.ndarray
    upper: np.ndarray
    letters: np.ndarray
    shouts: np.ndarray
    repeated: np.ndarray
    later_copy: np.ndarray
    sentence_end: np.ndarray
    addresses: np.ndarray
    first: np.ndarray


class Statistics(NamedTuple):
    """Numbers per row of some texts."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_distinct_words: np.ndarray
    n_upper: np.ndarray
    n_letters: np.ndarray
    n_digits: np.ndarray
    n_stops: np.ndarray
    n_shouts: np.ndarray
    n_lines: np.ndarray
    lines: Lines


def measure(texts: Texts) -> Statistics:
    """Count words, characters, symbols and repeats in every row and line.

    Words lie between ASCII white space.  A word counts as repeated when it is
    part of a three-word window that occurs at least twice in its text.  A line
    counts as a later copy when it holds a word and equals an earlier line.
    """
    words = find_words(texts)
    rows = words.row_of_word()
    hashes = word_hashes(texts, words)
    start, windows = window_hashes(hashes, words, REPEAT_WINDOW)
    shared = start[repeats(rows[start], windows)[1]]
    repeated = np.zeros(len(rows), bool)
    for step in range(REPEAT_WINDOW):
        repeated[shared + step] = True

    newline = texts.data == 0x0A
    breaks = np.flatnonzero(newline)
    line_start = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)))
    line_end = np.sort(np.concatenate((breaks, texts.offsets[1:])))
    line_count = row_sums(newline, texts.offsets) + 1
    line_rows = np.repeat(np.arange(len(line_count)), line_count)
    first_word, last_word = np.searchsorted(words.start, line_start), np.searchsorted(words.start, line_end)
    later_copy = repeats(line_rows, range_hashes(texts.data, line_start, line_end))[0] & (last_word > first_word)

    def in_lines(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return totals[high] - totals[low]

    symbol, upper, letter = SYMBOLS[texts.data], UPPER[texts.data], LETTERS[texts.data]
    shout = texts.data == ord("!")
    # Dots between letters stand in addresses of sites and files.
    inner_dot = np.zeros(len(texts.data), bool)
    inner_dot[1:-1] = (texts.data[1:-1] == ord(".")) & letter[:-2] & letter[2:]
    inner_dot[texts.offsets[1:][texts.offsets[1:] > 0] - 1] = False
    last_byte = words.end[np.maximum(last_word, 1) - 1] - 1 if len(words.end) else np.zeros(0, np.int64)
    lines = Lines(
        n_words=last_word - first_word,
        symbols=in_lines(symbol, line_start, line_end),
        upper=in_lines(upper, line_start, line_end),
        letters=in_lines(letter, line_start, line_end),
        shouts=in_lines(shout, line_start, line_end),
        repeated=in_lines(repeated, first_word, last_word),
        later_copy=later_copy,
        sentence_end=(last_word > first_word) & (SENTENCE_ENDS[texts.data[last_byte]] if len(last_byte) else False),
        addresses=in_lines(inner_dot, line_start, line_end),
        first=np.concatenate(([0], np.cumsum(line_count))),
    )
    characters = in_lines((texts.data & 0xC0) != 0x80, words.start, words.end)
    n_words = np.diff(words.first)
    return Statistics(
        n_words=n_words,
        word_chars=row_sums(characters, words.first),
        n_symbols=row_sums(symbol, texts.offsets),
        n_dup_lines=row_sums(later_copy, lines.first),
        n_repeat_words=row_sums(repeated, words.first),
        n_distinct_words=n_words - row_sums(repeats(rows, hashes)[0], words.first),
        n_upper=row_sums(upper, texts.offsets),
        n_letters=row_sums(letter, texts.offsets),
        n_digits=row_sums(DIGITS[texts.data], texts.offsets),
        n_stops=row_sums(STOPS[texts.data], texts.offsets),
        n_shouts=row_sums(shout, texts.offsets),
        n_lines=line_count,
        lines=lines,
    )
