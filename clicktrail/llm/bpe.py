"""Byte-level BPE encoding and decoding of a text column.

A word starts as its bytes. A segment tree over the ranks of all adjacent
pairs gives the next merge at its root: the lowest rank, leftmost on ties. A
merge changes three leaves, each repaired along one path to the root, so even
a word of a million characters takes n log n steps. When the root holds no
rank, the word is done.

Tokenizer files are read once on the driver; tasks get their content.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level BPE cuts text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Bytes of the longest words whose trees are kept side by side in one array.
SHORT = 32
_SHIFT = 20


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the rest from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """The vocabulary, merges and special tokens of a byte-level BPE file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.pieces |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.of_byte = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocab[left] << _SHIFT | vocab[right], len(self.merged))
            self.merged.append(vocab[left + right])
        order = sorted(self.ranks)
        self.pairs = np.array([*order, 1 << 62], np.int64)
        self.pair_ranks = np.array([*(self.ranks[p] for p in order), len(self.merged)], np.int64)
        self.words = regex.compile(WORDS)
        names = sorted(special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        ids = [self.of_byte[b] for b in word]
        n, ranks = len(ids), self.ranks
        if n < 2:
            return ids
        # A leaf holds rank * n + position, so the least one is the leftmost of the lowest rank.
        none = len(self.merged) * n
        size = 1 << (n - 2).bit_length()
        tree = [none] * (2 * size)
        for i in range(n - 1):
            rank = ranks.get(ids[i] << _SHIFT | ids[i + 1])
            if rank is not None:
                tree[size + i] = rank * n + i
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def update(i: int) -> None:
            j = after[i]
            rank = ranks.get(ids[i] << _SHIFT | ids[j]) if j < n else None
            put(i, none if rank is None else rank * n + i)

        def put(i: int, value: int) -> None:
            i += size
            tree[i] = value
            while i > 1:
                i >>= 1
                least = min(tree[2 * i], tree[2 * i + 1])
                if tree[i] == least:
                    break
                tree[i] = least

        while tree[1] < none:
            rank, i = divmod(tree[1], n)
            gone = after[i]
            ids[i], ids[gone] = self.merged[rank], -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            if gone < n - 1:
                put(gone, none)
            if i < n - 1:
                update(i)
            if before[i] >= 0:
                update(before[i])
        return [x for x in ids if x >= 0]

    def merge_short(self, words: list[bytes], size: int) -> list[bytes]:
        """The ids of many words of at most ``size`` bytes, a power of two.

        The same as ``merge``, with one row of the arrays for each word: every
        round takes the merge at the root of each tree that still has one.
        """
        rows, lengths = np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join([w.ljust(size, b"\0") for w in words]), np.uint8).reshape(-1, size)
        ids = np.full((len(words), size + 1), -1, np.int64)
        ids[:, :size] = np.where(np.arange(size) < lengths[:, None], np.array(self.of_byte)[letters], -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (len(words), 1))
        before = np.tile(np.arange(-1, size), (len(words), 1))
        none = len(self.merged) * size

        def leaves(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            pairs = np.where(right < 0, -1, left << _SHIFT | right)
            place = np.searchsorted(self.pairs, pairs)
            return np.where(self.pairs[place] == pairs, self.pair_ranks[place] * size + at, none)

        tree = np.full((len(words), 2 * size), none, np.int64)
        tree[:, size:] = leaves(ids[:, :size], ids[:, 1:], np.arange(size))
        level = size // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < none]):
            rank, i = np.divmod(tree[rows, 1], size)
            gone = after[rows, i]
            follower, leader = after[rows, gone], before[rows, i]
            ids[rows, i], ids[rows, gone] = np.array(self.merged)[rank], -1
            after[rows, i], before[rows, follower] = follower, i
            leader = np.where(leader < 0, i, leader)
            tree[rows, size + gone] = none
            tree[rows, size + leader] = leaves(ids[rows, leader], ids[rows, i], leader)
            tree[rows, size + i] = leaves(ids[rows, i], ids[rows, follower], i)
            for leaf in (gone, leader, i):
                node = (size + leaf) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
        there = ids >= 0
        ends = np.cumsum(there.sum(axis=1)) * 4
        whole = ids[there].astype("<u4").tobytes()
        return [whole[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        sizes: dict[int, list[str]] = {}
        for word in words:
            n = len(word.encode("utf-8", "replace"))
            if n > SHORT:
                self.known[word] = np.array(self.merge(word.encode("utf-8", "replace")), "<u4").tobytes()
            else:
                sizes.setdefault(max(2, 1 << (n - 1).bit_length()), []).append(word)
        for size, alike in sizes.items():
            for at in range(0, len(alike), 20_000):
                part = alike[at : at + 20_000]
                self.known.update(zip(part, self.merge_short([w.encode("utf-8", "replace") for w in part], size)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        special = {name: i.to_bytes(4, "little") for name, i in self.special.items()}
        cut, new = [], set()
        for text in texts:
            parts = self.split.split(text) if self.split else [text]
            cut.append([(p, None) if p in special else (None, self.words.findall(p)) for p in parts])
            for _, words in cut[-1]:
                new.update(words or ())
        self._learn({w for w in new if w not in self.known})
        known = self.known.__getitem__
        return [b"".join([special[name] if name else b"".join(map(known, words)) for name, words in parts]) for parts in cut]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; ids outside the vocabulary have none."""
        pieces = self.pieces
        return b"".join([pieces.get(i, b"") for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    return Tokenizer(content)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _replace(docs: DataFrame, source: str, target: str, kind: str, convert) -> DataFrame:
    """``docs`` with column ``target``, whose values ``convert`` makes of those of ``source``."""
    kept = [c for c in docs.columns if c != target]

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                values = convert(part.column(source).to_pylist())
                columns = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, values], [*kept, target])

    schema = docs.select(*kept).schema.add(target, kind)
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` to each document: its ids as little-endian unsigned 32-bit integers.

    Texts are encoded whole. Special tokens written out in a text get their
    own id. NULL text counts as empty and has no ids. All rows and columns
    stay; a column ``token_ids`` is replaced.
    """
    content = _read(tokenizer_file)

    def convert(texts):
        known = _tokenizer(content)
        return pa.array(known.encode_all([t or "" for t in texts]), pa.binary())

    return _replace(docs, "text", "token_ids", "binary", convert)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded`` to each row: the text of its ``token_ids``; NULL ids give an empty text."""
    content = _read(tokenizer_file)

    def convert(ids):
        known = _tokenizer(content)
        return pa.array([known.decode(x or b"") for x in ids], pa.string())

    return _replace(tokens, "token_ids", "decoded", "string", convert)
