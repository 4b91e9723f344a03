"""Byte-pair encoding of many texts at once from a public tokenizer file.

Follows the ``tokenizers`` JSON format for the two layouts in common use: byte-level
pieces that keep the space before a word, and lower-cased words with an end-of-word
mark. Texts are cut into pieces and the pieces merged with array operations, so a
batch costs a few numpy passes and each distinct piece is merged once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np

from churnforge.llm.textbuffers import _BASE, _BYTE_CODE, _span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
NEVER = np.int32(2**31 - 1)
KNOWN_PIECES = 1 << 20
ARENA_IDS = 1 << 23


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[spaces] = SPACE
    return table


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for counts[0] numbers, then the same for the next."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class BytePairEncoder:
    """A tokenizer file's vocabulary and merges.

    ``encode`` gives the ids that the library's ``encode(text, add_special_tokens=False)``
    gives; ``decode`` the text of its ``decode(ids, skip_special_tokens=False)``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.keeps_spaces = not suffix
        self.normalizes = spec["normalizer"] is not None
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letters = _byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = np.array([vocab[a + b[:]] for a, b in pairs], np.int32)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        # A token that two merges can make may allow an earlier merge afterwards; then only
        # one pair a word may be merged at a time.
        self.in_bulk = len(set(made.tolist())) == len(made)
        self._known = np.zeros(KNOWN_PIECES, np.uint64)
        self._first, self._size = np.zeros(KNOWN_PIECES, np.int64), np.zeros(KNOWN_PIECES, np.int64)
        self._arena, self._used = np.empty(1 << 16, np.int32), 0
        values = {c: b for b, c in enumerate(letters)}
        self.token_bytes = {i: bytes(values[c] for c in t.removesuffix(suffix)) if all(c in values for c in t) else t.encode()
                            for t, i in vocab.items()} if self.keeps_spaces else {}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        # Each character is lowered on its own; Python's lower() treats a final sigma apart.
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' UTF-8 bytes, the byte spans of the pieces that are merged by
        themselves, and the number of pieces in each text."""
        if self.normalizes:
            texts = [self._normal(t) for t in texts]
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if not joined:
            none = np.zeros(0, np.int64)
            return data, none, none, np.zeros(len(texts), np.int64)
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = _classes()[code]
        fresh = np.zeros(len(code) + 1, bool)  # a text begins here
        fresh[0] = True
        fresh[ends] = True
        begin = fresh[:-1].copy()
        begin[1:] |= kind[1:] != kind[:-1]
        if self.keeps_spaces:
            # The last white space before other text starts a piece; a plain space joins what follows.
            after = np.flatnonzero(begin[1:] & (kind[:-1] == SPACE) & ~fresh[1:-1]) + 1
            begin[after - 1] = True
            begin[after[code[after - 1] == 0x20]] = False
        else:
            begin |= kind == NUMBER
        self._contractions(code, fresh, begin)
        starts = np.flatnonzero(begin)
        stops = np.append(starts[1:], len(code))
        counts = np.diff(np.searchsorted(starts, np.concatenate(([0], ends))))
        if not self.keeps_spaces:
            kept = kind[starts] != SPACE
            owner = np.repeat(np.arange(len(texts)), counts)[kept]
            starts, stops, counts = starts[kept], stops[kept], np.bincount(owner, minlength=len(texts))
        if len(data) != len(code):
            offset = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            starts, stops = offset[starts], offset[stops]
        return data, starts, stops, counts

    @staticmethod
    def _contractions(code: np.ndarray, fresh: np.ndarray, begin: np.ndarray) -> None:
        """'s, 't, 're, 've, 'm, 'll and 'd are pieces where an apostrophe begins one."""
        marks = np.flatnonzero((code == 0x27) & begin)
        marks = marks[(marks + 1 < len(code))]
        marks = marks[~fresh[marks + 1]]
        one = code[marks + 1]
        two = np.where((marks + 2 < len(code)) & ~fresh[np.minimum(marks + 2, len(code) - 1)],
                       code[np.minimum(marks + 2, len(code) - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
        for at, size in ((marks[short], 2), (marks[long & ~short], 3)):
            begin[at + 1] = False
            begin[at[at + size < len(code)] + size] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the byte spans, each merged by itself, and the number of ids of each."""
        sizes = end - start
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        word = np.repeat(np.arange(len(start), dtype=np.int32), sizes)
        raw = data[ragged(start, sizes)]
        symbol, tail = self.first[raw], np.cumsum(sizes) - 1
        symbol[tail] = self.last[raw[tail]]
        rank = np.full(len(symbol), NEVER, np.int32)
        rank[:-1] = self._rank(symbol[:-1], symbol[1:])
        rank[tail] = NEVER
        done = []
        while len(word):
            heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(heads, len(word)))
            lowest = np.minimum.reduceat(rank, heads)
            if (over := lowest == NEVER).any():
                ended = np.repeat(over, lengths)
                done.append((word[ended], symbol[ended]))
                word, symbol, rank = word[~ended], symbol[~ended], rank[~ended]
                lengths, lowest = lengths[~over], lowest[~over]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            joined = np.concatenate(([False], np.diff(at) == 1))
            if joined.any():  # the same symbol three times or more: pair them from the left
                turn = np.arange(len(at))
                at = at[(turn - np.maximum.accumulate(np.where(joined, 0, turn))) % 2 == 0]
            if not self.in_bulk:
                at = at[np.concatenate(([True], word[at][1:] != word[at][:-1]))]
            symbol[at] = self.made[rank[at]]
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            word, symbol, rank = word[keep], symbol[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(word) - 1)
                same = (word[left] == word[right]) & (right > left)
                rank[left] = np.where(same, self._rank(symbol[left], symbol[right]), NEVER)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbol[order], np.bincount(word, minlength=len(start))

    def encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As merge, but pieces met before are looked up: a table of fixed size keeps the
        latest piece of each slot, and their ids lie in an arena that is emptied when full."""
        if self._used > ARENA_IDS:
            self._known[:], self._used = 0, 0
        hashes = _span_hashes(_BYTE_CODE[data], start, end, _BASE)
        slot = (hashes & np.uint64(KNOWN_PIECES - 1)).astype(np.int64)
        first, sizes = self._first[slot], self._size[slot]
        new = np.flatnonzero(self._known[slot] != hashes)
        if len(new):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            ids, size = self.merge(data, start[one], end[one])
            at = self._used + np.cumsum(size) - size
            first[new], sizes[new] = at[which], size[which]
            while self._used + len(ids) > len(self._arena):
                self._arena = np.concatenate((self._arena, np.empty_like(self._arena)))
            self._arena[self._used: self._used + len(ids)] = ids
            self._used += len(ids)
            _, last = np.unique(slot[one], return_index=True)
            kept = slot[one][last]
            self._known[kept], self._first[kept], self._size[kept] = hashes[one][last], at[last], size[last]
        return self._arena[ragged(first, sizes)], sizes

    def encode(self, texts: list[str], encode_pieces=None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        parts, owner, special = texts, None, None
        if self._special and any(self._special.search(t) for t in texts if "<|" in t or not self._marked):
            split = [self._special.split(t) for t in texts]
            owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
            parts = [p for s in split for p in s]
            special = np.array([self.special[p] if k % 2 else -1 for s in split for k, p in enumerate(s)], np.int64)
            parts = ["" if i >= 0 else p for i, p in zip(special, parts)]
        data, start, end, pieces = self.pieces(parts)
        ids, sizes = (encode_pieces or self.encode_pieces)(data, start, end)
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(pieces)))]
        counts = np.diff(ends)
        if special is not None:
            at = np.flatnonzero(special >= 0)
            ids = np.insert(ids, ends[at], special[at])
            counts = np.bincount(owner, counts + (special >= 0), len(texts)).astype(np.int64)
        return ids.astype(np.int32, copy=False), counts

    @property
    def _marked(self) -> bool:
        return all(s.startswith("<|") for s in self.special)

    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens of a byte-level vocabulary end to end, by id, and their sizes."""
        tokens = [self.token_bytes.get(i, b"") for i in range(max(self.token_bytes) + 1)]
        return np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text that ids of a byte-level vocabulary stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    """The encoder of a file, read once in each process."""
    return BytePairEncoder(path)
