"""Column-wise construction of the suffix order and common prefixes of a collection of short passages.

Passages stand side by side, aligned at one column.  Each round goes one column
to the left and puts that symbol of every passage before its suffix: a stable
sort by the new symbol turns the last order into the next one (the symbols in
that order are the collection's Burrows-Wheeler column), and the common prefix
of two neighbours is one more than the least common prefix between their last
places.  Only the last order and prefixes are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ABSENT = 0xFF  # where a passage has no symbol; no UTF-8 text has this byte


def suffix_columns(table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """From the last column to the first: column, order of the suffixes that start there, common prefixes.

    ``table`` has a row for each column and one byte for each passage.
    ``common[i]`` is the common prefix of the suffixes at places ``i - 1`` and ``i``.
    """
    columns, n = table.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int16)
    for column in range(columns - 1, -1, -1):
        symbols = table[column][order]
        place = np.argsort(symbols, kind="stable")
        order, symbols = order[place], symbols[place]
        # Between neighbours of one symbol, places of the last order run from one to the next without gaps.
        least = np.minimum.reduceat(common, place + 1)[:-1]
        common = np.zeros(n + 1, np.int16)
        common[1:n] = np.where(symbols[1:] == symbols[:-1], least + 1, 0)
        yield column, order, common


def repeated_starts(table: np.ndarray, length: int) -> np.ndarray:
    """Where in ``table`` a string of ``length`` symbols starts that another passage has in the same columns."""
    found = np.zeros((max(0, table.shape[0] - length + 1), table.shape[1]), bool)
    for column, order, common in suffix_columns(table):
        if column < len(found):
            same = common >= length
            found[column, order] = same[:-1] | same[1:]
    return found
