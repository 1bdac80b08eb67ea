"""Find strings that start at several places of a text by sorting its suffixes.

Suffixes are sorted by induction. Only those that start at a local low point
of the text are compared with each other. All others follow from them: if a
suffix's place is known, so is the place of the suffix one byte longer, among
those with the same first byte. Sorted suffixes are passed on in queues, one for
each first byte, that keep their order and move to disk when they grow.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Positions held in memory by the queues of one sort; more go to a temporary file.
IN_MEMORY = 32_000_000


class ByteQueues:
    """A first-in, first-out queue of positions for each byte."""

    def __init__(self, limit: int = IN_MEMORY) -> None:
        self._parts: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(256)]
        self._free = limit
        self._file = None

    def put(self, first_bytes: np.ndarray, positions: np.ndarray) -> None:
        """Append each position to the queue of its byte, in the given order."""
        order = np.argsort(first_bytes, kind="stable")
        ends = np.cumsum(np.bincount(first_bytes, minlength=256))
        ordered = positions[order]
        for byte in np.flatnonzero(np.diff(ends, prepend=0)):
            self._parts[byte].append(self._held(ordered[ends[byte - 1] if byte else 0 : ends[byte]]))

    def _held(self, part: np.ndarray) -> np.ndarray | tuple[int, int]:
        if len(part) <= self._free:
            self._free -= len(part)
            return part
        self._file = self._file or tempfile.TemporaryFile()
        at = self._file.seek(0, 2)
        part.tofile(self._file)
        return at, len(part)

    def take(self, byte: int) -> np.ndarray:
        """Remove and return the queue of a byte."""
        parts, self._parts[byte] = self._parts[byte], []
        out = []
        for part in parts:
            if isinstance(part, tuple):
                self._file.seek(part[0])
                part = np.fromfile(self._file, np.int64, part[1])
            else:
                self._free += len(part)
            out.append(part)
        return np.concatenate(out) if out else np.empty(0, np.int64)


def _words(text: np.ndarray, positions: np.ndarray, offset: int) -> np.ndarray:
    """Eight bytes from each position plus the offset, as numbers that compare like the bytes."""
    return np.lib.stride_tricks.sliding_window_view(text, 8)[positions + offset].copy().view(">u8").ravel().astype(np.uint64)


def _sort_to_depth(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes' first ``depth`` bytes, eight bytes at a time."""
    order = positions.copy()
    groups = np.zeros(len(order), np.int64)
    open_ = np.arange(len(order))  # places in the order that are still undecided
    for offset in range(0, depth, 8):
        if not len(open_):
            break
        words = _words(text, order[open_], offset)
        sorting = np.lexsort((words, groups[open_]))
        words, ids = words[sorting], groups[open_][sorting]
        order[open_] = order[open_][sorting]
        new = np.r_[True, (words[1:] != words[:-1]) | (ids[1:] != ids[:-1])]
        groups[open_] = np.cumsum(new)
        alone = new & np.r_[new[1:], True]
        open_ = open_[~alone]
    return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text in the order of their suffixes, of which the first ``depth`` bytes count.

    ``text`` holds bytes and ends with ``depth`` + 8 zeros; suffixes that start with 0 are left out.
    """
    rises = np.sign(np.diff(text.astype(np.int16), append=np.int16(1)))
    last = np.where(rises != 0, np.arange(len(text)), len(text))
    low = rises[np.minimum.accumulate(last[::-1])[::-1]] > 0  # whether the suffix is smaller than the one after it
    starts = np.flatnonzero(low[1:] & ~low[:-1]) + 1

    falling = [np.empty(0, np.int64)] * 256
    seeds, queues = ByteQueues(), ByteQueues()
    sorted_starts = _sort_to_depth(text, starts, depth)
    seeds.put(text[sorted_starts], sorted_starts)
    for byte in range(256):
        found, new = [], queues.take(byte)
        while len(new):  # a run of equal bytes puts suffixes into the queue that is being read
            found.append(new)
            _pass_on(text, low, new, False, queues)
            new = queues.take(byte)
        falling[byte] = np.concatenate(found) if found else new
        _pass_on(text, low, seeds.take(byte), False, queues)

    out: list[np.ndarray] = []
    queues = ByteQueues()
    for byte in range(255, 0, -1):
        new = queues.take(byte)
        while len(new):
            out.append(new)
            _pass_on(text, low, new, True, queues)
            new = queues.take(byte)
        down = falling[byte][::-1]
        out.append(down)
        _pass_on(text, low, down, True, queues)
    return np.concatenate(out)[::-1]


def _pass_on(text: np.ndarray, low: np.ndarray, positions: np.ndarray, rising: bool, queues: ByteQueues) -> None:
    """Queue the suffixes one byte longer than the given ones that are of the wanted kind."""
    before = positions[positions > 0] - 1
    before = before[low[before] == rising]
    before = before[text[before] > 0]
    queues.put(text[before], before)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start elsewhere; strings with a 0 in them don't count."""
    size = len(text)
    text = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    marked = np.zeros(len(text), bool)
    order = suffix_order(text, length)
    ends = np.where(text == 0, np.arange(len(text)), len(text))
    order = order[np.minimum.accumulate(ends[::-1])[::-1][order] - order >= length]
    a, b = order[:-1], order[1:]
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = _words(text, a, offset) == _words(text, b, offset)
        a, b = a[same], b[same]
    marked[a] = marked[b] = True
    return marked[:size]
