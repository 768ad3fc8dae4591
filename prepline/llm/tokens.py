"""Fast exact encoding of many texts with a ``tokenizers`` file.

A tokenizer treats the stretches between white space independently, and letters apart from
a punctuation mark that follows them, so each distinct stretch is encoded once and its ids
are reused.  The result equals encoding whole texts.
"""

from __future__ import annotations

import re
import sys
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

# Kinds of UTF-8 bytes.
SPACE, MARK, WORD = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[list(b"\t\n\x0b\x0c\r ")] = SPACE
KINDS[list(b".,;:!?")] = MARK
KINDS[[i for i in range(128) if chr(i).isalnum()]] = WORD
# White space outside ASCII, by its last two or three bytes.
WIDE_SPACES = np.array([int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200b)))])
# Letters that every tokenizer knows as such: ASCII and U+00C0 to U+017F without two signs.
LETTERS = "".join(c for c in map(chr, (*range(128), *range(0xC0, 0x180))) if c.isalpha())
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
# Distinct stretches remembered by one Python worker (about 200 bytes each).
REMEMBERED = 1 << 20
# Stretches joined for one call of the tokenizer.
PER_CALL = 1 << 14


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of the lists, and where each list starts and how long it is."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, lengths.sum()), np.cumsum(lengths) - lengths, lengths


class Encoder:
    """Encodes lists of texts; no special tokens are added."""

    def __init__(self, path: str):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        special = {t.content: i for i, t in added.items() if t.special}
        self.specials = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.separator = next(iter(special.items()), None)
        self.spaced = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.marks = not any(re.search(r"\w[.,;:!?]", x) for x in special)
        # A byte-level tokenizer hands a plain word to its model as one piece, spelt in its own
        # alphabet.  Such words can skip the search for pieces, which takes most of the time.
        pieces = self.tokenizer.pre_tokenizer
        self.spelling = None
        if (isinstance(pieces, tokenizers.pre_tokenizers.ByteLevel) and not pieces.add_prefix_space
                and self.tokenizer.normalizer is None and not any(PLAIN_WORD.fullmatch(t.content) for t in added.values())):
            self.spelling = {ord(c): pieces.pre_tokenize_str(c)[0][0] for c in " " + LETTERS}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def stretches(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
        """All stretches of the texts, and the number of each text's.  They are cut in the
        UTF-8 bytes: before white space and, after letters or digits, before a mark."""
        column = pa.array(texts, pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        if not offsets[-1]:
            return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
        raw = np.frombuffer(data, np.uint8)[:offsets[-1]]
        kinds = KINDS[raw]
        space = kinds == SPACE
        first = np.zeros(len(raw), bool)
        first[1:] = space[1:] & ~space[:-1]
        # A space that follows wide white space continues it.
        wide = np.flatnonzero(first[1:] & (raw[:-1] >= 128)) + 1
        pair = raw[wide - 2].astype(np.int64) << 8 | raw[wide - 1]
        first[wide[np.isin(pair, WIDE_SPACES) | np.isin(raw[wide - 3].astype(np.int64) << 16 | pair, WIDE_SPACES)]] = False
        if self.marks:
            mark = np.flatnonzero(kinds[1:] == MARK) + 1
            # The letters from U+00C0 to U+017F; two others there are signs.
            latin = (raw[mark - 2] >= 0xC3) & (raw[mark - 2] <= 0xC5) & (raw[mark - 1] >= 128)
            sign = (raw[mark - 2] == 0xC3) & ((raw[mark - 1] == 0x97) | (raw[mark - 1] == 0xB7))
            first[mark[(kinds[mark - 1] == WORD) | latin & ~sign]] = True
        if not self.spaced:
            first[1:] |= space[:-1] & ~space[1:]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        cut = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), data)
        return cut, np.diff(np.searchsorted(starts, offsets))

    def encode_each(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array that holds the ids of every stretch, and where they start and how many they are."""
        if self.separator is None or self.specials.search("".join(stretches)):
            return flat([e.ids for e in self.tokenizer.encode_batch(stretches, add_special_tokens=False)])
        # Joining by a special token keeps neighbours apart and costs one call.
        text, number = self.separator
        ids = np.array(self.tokenizer.encode_batch_fast([text.join(stretches)], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.concatenate(([-1], np.flatnonzero(ids == number), [len(ids)]))
        return ids, cuts[:-1] + 1, np.diff(cuts) - 1

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for plain words, from the tokenizer's model itself."""
        split = self.tokenizer.model.tokenize
        return flat([[t.id for t in split(x)] for x in "\n".join(words).translate(self.spelling).split("\n")])

    def learn(self, new: list[str]) -> None:
        words, others = [], new
        if self.spelling:
            others = []
            for x in new:
                (words if PLAIN_WORD.fullmatch(x) else others).append(x)
        found, end = [(self.ids, self.starts, self.lengths)], len(self.ids)
        for stretches, run in ((words, self.encode_words), (others, self.encode_each)):
            for i in range(0, len(stretches), PER_CALL):
                ids, starts, lengths = run(stretches[i:i + PER_CALL])
                found.append((ids, starts + end, lengths))
                end += len(ids)
        self.ids, self.starts, self.lengths = map(np.concatenate, zip(*found, strict=True))
        self.numbers.update(zip(words + others, range(len(self.numbers), len(self.starts)), strict=True))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text (NULL: 0)."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        found, counts = self.stretches(texts)
        found = found.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        self.learn(distinct[new].tolist())
        numbers[new] = np.fromiter(map(self.numbers.get, distinct[new]), np.int64, len(new))
        numbers = numbers[found.indices.to_numpy()]
        lengths = self.lengths[numbers]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], lengths)]
        return ids, np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])


def encoder(path: str) -> Encoder:
    """The encoder of this Python process for ``path``.  It hangs on ``sys``, because task
    functions arrive by value and their own module variables start anew with every task."""
    held = vars(sys).setdefault("_prepline_encoders", {})
    if path not in held:
        held[path] = Encoder(path)
    return held[path]


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``end_id`` appended to every text's ids."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
