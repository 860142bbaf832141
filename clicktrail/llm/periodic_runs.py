"""Stretches of text that repeat with a period, found in the text's grammar.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one,
again and again, so a text turns into a tree in which every repeated part
stands for itself once. A run, a stretch that repeats with some period, has a
least node that holds it whole, and crosses the border between that node's two
halves. So it is enough to look for runs across the border of each distinct
node, to copy what is found to all places where the node occurs, and to unite
the overlapping pieces of one period.

Texts are handled in groups, all pairs of a group at once. Only stretches in
which words recur in the same order, half as many as the shortest run has,
enter the grammar; all of a run's words lie in such a stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktrail.llm.hashing import mix, window_hashes

SHORTEST = 12
#: Bytes of text that are handled together; a longer text is handled alone.
GROUP_BYTES = 4_000_000
#: Pairs of a node and a period that are looked at together.
AT_ONCE = 4_000_000


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size, in one array."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _recurring(words: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words inside windows of ``length`` words that recur in the same stretch, and their stretch."""
    at, stretch = np.arange(len(words)), text
    for _ in range(3):
        windows = window_hashes(mix(words[at].astype(np.uint64) + np.uint64(1)), length)
        whole = stretch[: len(windows)] == stretch[length - 1 :] if len(windows) else np.empty(0, bool)
        keys = (windows ^ mix(stretch[: len(windows)].astype(np.uint64) + np.uint64(1)))[whole]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        edges = np.zeros(len(at) + 1, np.int64)
        starts = np.flatnonzero(whole)[counts[which] > 1]
        edges[starts] += 1
        edges[starts + length] -= 1
        kept = np.cumsum(edges[:-1]) > 0
        # Stretches end where words are left out between them, or another one began before.
        begins = np.diff(stretch, prepend=-1) != 0
        begins[1:] |= ~kept[:-1]
        stretch, at = np.cumsum(begins)[kept], at[kept]
        if kept.all():
            break
    return at, stretch


def _nodes(words: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """All nodes of the stretches' grammar as rows of (symbol, start, middle, end), one for each place in the text."""
    symbol, start, end = words.astype(np.uint64), np.arange(len(words)), np.arange(1, len(words) + 1)
    fresh, found = int(words.max(initial=0)) + 1, [np.empty((0, 4), np.int64)]
    while True:
        within = stretch[start[1:]] == stretch[start[:-1]]
        if not within.any():
            return np.concatenate(found)
        pairs, which, counts = np.unique(
            (symbol[:-1] << np.uint64(32) | symbol[1:])[within], return_inverse=True, return_counts=True
        )
        # Frequent pairs go first, by powers of two; single ones once their stretch has no others.
        rank = np.empty(len(pairs), np.int64)
        rank[np.lexsort((mix(pairs), np.log2(counts).astype(int)))] = np.arange(1, len(pairs) + 1)
        often, order = np.zeros(len(within), bool), np.zeros(len(within), np.int64)
        often[within], order[within] = counts[which] > 1, rank[which]
        busy = np.zeros(int(stretch[-1]) + 1, bool)
        busy[stretch[start[:-1][often]]] = True
        order[~often & busy[stretch[start[:-1]]]] = 0
        # Of overlapping pairs the first in rank is replaced; in a row of equal ones, every second.
        first = np.flatnonzero(np.diff(order, prepend=-1) != 0)
        size = np.diff(first, append=len(order))
        level = order[first]
        best = (level > np.append(0, level[:-1])) & (level > np.append(level[1:], 0))
        chosen = _ranges(first[best], size[best])
        chosen = chosen[(chosen - np.repeat(first[best], size[best])) % 2 == 0]
        _, new = np.unique(order[chosen], return_inverse=True)
        symbol[chosen] = (new + fresh).astype(np.uint64)
        fresh += int(new.max()) + 1
        found.append(np.column_stack([symbol[chosen].astype(np.int64), start[chosen], start[chosen + 1], end[chosen + 1]]))
        end[chosen] = end[chosen + 1]
        left = np.ones(len(symbol), bool)
        left[chosen + 1] = False
        symbol, start, end = symbol[left], start[left], end[left]


class _Blocks:
    """Names for all blocks of 1, 2, 4, ... words: equal blocks have equal names."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words.astype(np.int64)]
        while 2 ** len(self.names) <= longest:
            half, last = 2 ** (len(self.names) - 1), self.names[-1]
            _, name = np.unique(last[:-half] << 32 | last[half:], return_inverse=True)
            self.names.append(name.astype(np.int64))

    def equal(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` (the greater) on are equal; with ``back``, how many before them."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, size = self.names[k], 2**k
            x, y = (a - n - size, b - n - size) if back else (a + n, b + n)
            fits = n + size <= limit
            same = np.zeros(len(a), bool)
            same[fits] = names[x[fits]] == names[y[fits]]
            n += size * same
        return n


def _across_borders(words: np.ndarray, nodes: np.ndarray, shortest: int) -> np.ndarray:
    """Runs across the border of each node, as rows of (node's number, start in it, end, period)."""
    found = [np.empty((0, 4), np.int64)]
    if not len(nodes):
        return found[0]
    blocks = _Blocks(words, int((nodes[:, 3] - nodes[:, 1]).max()))
    groups = np.cumsum(nodes[:, 3] - nodes[:, 1]) // AT_ONCE
    for number in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(groups)) + 1):
        _, start, middle, end = nodes[number].T
        # One period to the right of the border's left word, or to the left of its right word, stands the same word.
        for side, space in ((0, end - middle), (1, middle - start)):
            most = np.minimum(space, (end - start) // 2)
            node, period = np.repeat(np.arange(len(number)), most), _ranges(np.ones_like(most), most)
            b = middle[node]
            same = words[b - 1] == words[b - 1 + period] if side == 0 else words[b] == words[b - period]
            node, period = node[same], period[same]
            a = middle[node] - side * period
            first = a - blocks.equal(a, a + period, a - start[node], back=True)
            last = a + period + blocks.equal(a, a + period, end[node] - a - period)
            good = last - first >= np.maximum(shortest, 2 * period)
            found.append(np.column_stack([number[node], first - start[node], last - start[node], period])[good])
    return np.concatenate(found)


def word_runs(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in the word numbers of some texts, as rows of (start, period, length) in that order.

    ``text`` numbers each word's text, in ascending order. A run has at least
    ``shortest`` words and twice its least period, and can't be extended.
    """
    places, stretch = _recurring(words, text, (shortest + 1) // 2)
    if not len(places):
        return np.empty((0, 3), np.int64)
    words = words[places]
    nodes = _nodes(words, stretch)
    nodes = nodes[nodes[:, 3] - nodes[:, 1] >= shortest]
    nodes = nodes[np.argsort(nodes[:, 0], kind="stable")]
    _, one, times = np.unique(nodes[:, 0], return_index=True, return_counts=True)
    node, first, last, period = _across_borders(words, nodes[one], shortest).T
    # Copied to every place of the node.
    copies = times[node]
    start = nodes[_ranges(one[node], copies), 1]
    first, last, period = np.repeat(first, copies) + start, np.repeat(last, copies) + start, np.repeat(period, copies)
    # Pieces of one period that share at least that many words are one run.
    order = np.lexsort((first, period))
    first, last, period = first[order], last[order], period[order]
    shift = period * (len(words) + 1)
    reach = np.maximum.accumulate(last + shift)
    begins = np.ones(len(first), bool)
    begins[1:] = first[1:] + shift[1:] + period[1:] > reach[:-1]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty((0, 3), np.int64)
    first, period = first[at], period[at]
    last = reach[np.append(at[1:], len(begins)) - 1] - period * (len(words) + 1)
    # A run repeats with multiples of its period too; the least one counts.
    order = np.lexsort((period, last, first))
    first, last, period = first[order], last[order], period[order]
    least = np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))
    runs = np.column_stack([places[first], period, last - first])[least]
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _collapse(batch: pa.RecordBatch, shortest: int) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(batch.column("text").cast(pa.string()), "")))
    counts = np.diff(np.asarray(split.offsets))
    words = split.flatten()
    blank = np.repeat(counts == 1, counts) & np.asarray(pc.equal(words, ""))
    text = np.repeat(np.arange(len(batch)), counts)[~blank]
    words = words.filter(pa.array(~blank))
    starts = np.searchsorted(text, np.arange(len(batch) + 1))
    numbers = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    start, period, length = word_runs(numbers, text, shortest).T
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    kept_ends = np.append(0, np.cumsum(kept))[starts]
    of = text[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - starts[of]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(batch) + 1)), pa.int32()), runs)
    left = pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept)))
    return pa.record_batch(
        [batch.column("doc_id"), pa.array(np.diff(starts), pa.int64()), lists, pc.binary_join(left, " ")],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def collapse_periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find what each text repeats with a period, and keep only the first round of it.

    Returns doc_id, n_words, ``runs``, an array of (start, length, period) in
    words by start, then period, and ``collapsed``, the words left, joined by
    one space. A run is a stretch of at least ``shortest`` words and two of
    its least periods that no neighbouring word extends; the words after its
    first period go. Words are split at white space and compared unchanged.
    NULL and empty texts have no words. Rows are handled one by one, so
    repeated ones don't matter; other columns are ignored.
    """

    def collapse(batches):
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)).astype(np.int64)
            groups = np.cumsum(sizes) // GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    yield _collapse(batch.slice(begin, end - begin), shortest)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(
        collapse, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
