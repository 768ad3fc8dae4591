"""Simple-8b coding of unsigned 64-bit values in blocks, with numpy.

A word has a selector in its top 4 bits and 60 bits of payload.  Selector s packs COUNTS[s]
values of WIDTHS[s] bits, lowest first.  A value of 60 bits or more is an escape: its word
has selector 15 and holds an index into the list of such values.  Blocks of BLOCK values
start at stored word offsets, so a reader can start at any block.
"""

from __future__ import annotations

import numpy as np

# Values per word, and bits per value, for the selectors 0 to 13; 15 marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
BLOCK = 1024


def choose_selectors(values: np.ndarray) -> np.ndarray:
    """For every position the selector that packs most of the values from there on."""
    bits = np.zeros(len(values) + 60, np.uint8)
    bits[:len(values)] = np.frexp(values.astype(np.float64))[1]
    if values.itemsize > 4:
        bits[np.flatnonzero(values >= np.uint64(1 << 60))] = 64
    # What does not fit one selector fits none that packs more.
    best = np.zeros(len(values), np.uint8)
    widest, reach = bits, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        while reach < COUNTS[s]:
            step = min(reach, int(COUNTS[s]) - reach)
            widest = np.maximum(widest[:-step], widest[step:])
            reach += step
        best += widest[:len(values)] > int(WIDTHS[s])
    best[best == len(COUNTS)] = ESCAPE
    return best


def encode(values: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code consecutive lists of the given lengths.  Per list: its words, the word offset of
    each of its blocks, and its escaped values."""
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    sizes = np.minimum(np.repeat(lengths, blocks) - within * BLOCK, BLOCK)
    # Every block in a row of its own, filled up with zeros, which take no extra word.
    grid = np.zeros((len(sizes), BLOCK + 60), values.dtype)
    grid[np.arange(BLOCK + 60) < sizes[:, None]] = values
    flat = grid.reshape(-1)
    selectors = choose_selectors(flat)
    counts = np.append(COUNTS, [0, 1])
    position, live, steps = np.zeros(len(sizes), np.int64), np.arange(len(sizes)), []
    while len(live):
        here = live * grid.shape[1] + position[live]
        steps.append(here)
        position[live] += counts[selectors[here]]
        live = live[position[live] < sizes[live]]
    heads = np.sort(np.concatenate(steps)) if steps else np.empty(0, np.int64)
    per_block = np.bincount(heads // grid.shape[1], minlength=len(sizes))
    chosen = selectors[heads]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen != ESCAPE]):
        rows = np.flatnonzero(chosen == s)
        at, payload = heads[rows], np.zeros(len(rows), np.uint64)
        for j in range(COUNTS[s]):
            payload |= flat[at + j].astype(np.uint64) << np.uint64(WIDTHS[s] * j)
        words[rows] |= payload
    word_ends = np.concatenate(([0], np.cumsum(per_block)))
    out = []
    for a, n in zip(first.tolist(), blocks.tolist(), strict=True):
        lo, hi = word_ends[a], word_ends[a + n]
        escaped = np.flatnonzero(chosen[lo:hi] == ESCAPE) + lo
        words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
        out.append((words[lo:hi], (word_ends[a:a + n] - lo).astype(np.uint32), flat[heads[escaped]].astype(np.uint64)))
    return out


def decode(coded: list[tuple[np.ndarray, np.ndarray, np.ndarray]], lengths: np.ndarray) -> np.ndarray:
    """The values of many coded lists of the given lengths, one list after the other."""
    if not len(lengths) or not lengths.sum():
        return np.empty(0, np.uint64)
    words, offsets, escapes = (np.concatenate(x) for x in zip(*coded, strict=True))
    word_counts, blocks, escaped = (np.array([len(x[i]) for x in coded]) for i in range(3))
    heads = offsets.astype(np.int64) + np.repeat(np.cumsum(word_counts) - word_counts, blocks)
    per_block = np.diff(np.append(heads, len(words)))
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = np.append(COUNTS, [0, 1])[selectors]
    starts = np.cumsum(counts) - counts
    # Every block in a row of its own, with room for the unused values of its last word.
    width = BLOCK + 60
    starts += np.repeat(np.arange(len(heads)) * width - starts[heads], per_block)
    grid = np.zeros(len(heads) * width, np.uint64)
    for s in np.flatnonzero(np.bincount(selectors, minlength=16)):
        rows = np.flatnonzero(selectors == s)
        at, payload = starts[rows], words[rows] & np.uint64((1 << 60) - 1)
        if s == ESCAPE:
            owner = np.searchsorted(np.cumsum(word_counts), rows, side="right")
            grid[at] = escapes[payload.astype(np.int64) + (np.cumsum(escaped) - escaped)[owner]]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for _ in range(COUNTS[s]):
            grid[at] = payload & mask
            payload >>= np.uint64(WIDTHS[s])
            at += 1
    within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    sizes = np.minimum(np.repeat(lengths, blocks) - within * BLOCK, BLOCK)
    return grid.reshape(-1, width)[np.arange(width) < sizes[:, None]]
