"""Passages that occur more than once in a corpus, found by doubling window lengths.

A window of 20 words can only repeat if both of its halves do. So short
windows are looked up across the corpus first; those repeated are extended to
twice the length and looked up again, up to the wanted length or until none
is left. Each level only sends the windows that survived the one before.

Documents are dealt into chunks by ranges of their id. A chunk sends the
sorted distinct hashes of its windows, cut into ranges of hash values, and
gets one bit back for each: no positions travel, and a passage that a chunk
repeats thousands of times is sent once. The number of chunks, and of ranges,
follows from the corpus's size, so a task's memory does not grow with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.hashing import window_hashes, word_hashes

SHORTEST = 10
#: Bytes of text in an average chunk; a task needs about ten times as much memory.
CHUNK_BYTES = 32_000_000
_BITS = "chunk int, part int, length int, bits binary"


class _Chunk:
    """The words of a chunk's documents, in order of id, then text."""

    def __init__(self, table: pa.Table):
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table.column("doc_id")
        self.words = [(t or "").encode("utf-8", "replace").split() for t in table.column("text").to_pylist()]
        self.ends = np.cumsum([len(w) for w in self.words], dtype=np.int64)
        self.hashed = word_hashes([w for ws in self.words for w in ws])

    def windows(self, length: int) -> np.ndarray:
        """Where windows of this length start; none runs over the end of a document."""
        there = np.ones(len(self.hashed), bool)
        for end in self.ends[self.ends > 0]:
            there[max(0, end - length + 1) : end] = False
        return np.flatnonzero(there)

    def distinct(self, length: int, starts: np.ndarray):
        """The sorted distinct hashes of the windows at ``starts``, each window's place among them, first starts."""
        hashes = window_hashes(self.hashed, length)[starts] if len(starts) else np.empty(0, np.uint64)
        return np.unique(hashes, return_inverse=True, return_index=True)


def _cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hash values begins in the sorted ``hashes``."""
    step = 2**64 // parts + 1
    return np.searchsorted(hashes, np.array([i * step for i in range(parts)] + [2**64 - 1], np.uint64))


def _sent(chunk_id: int, hashes: np.ndarray, parts: int, last: bool) -> pa.Table:
    cuts = _cuts(hashes, parts)
    cuts[-1] = len(hashes)
    step = np.uint64(2**64 // parts + 1)
    full = [i for i in range(parts) if cuts[i] < cuts[i + 1]]

    def packed(i: int) -> bytes:
        rest = hashes[cuts[i] : cuts[i + 1]] - step * np.uint64(i)
        # Shorter levels only choose candidates: 32 bits within the range are enough.
        return rest.tobytes() if last else (rest // (step // np.uint64(2**32) + np.uint64(1))).astype(np.uint32).tobytes()

    return pa.table({
        "part": pa.array(full, pa.int32()), "chunk": pa.array([chunk_id] * len(full), pa.int32()),
        "hashes": pa.array([packed(i) for i in full], pa.binary()),
    })


def _answer(length: int, last: bool):
    """For each chunk's hashes in one range: which ones other chunks have too, or, at last, earlier chunks."""

    def answer(table: pa.Table) -> pa.Table:
        chunks = np.array(table.column("chunk"))
        kind = np.uint64 if last else np.uint32
        lists = [np.frombuffer(x, kind) for x in table.column("hashes").to_pylist()]
        owner = np.repeat(chunks, [len(x) for x in lists])
        values, place, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        if last:
            first = np.full(len(values), np.iinfo(np.int32).max, np.int64)
            np.minimum.at(first, place, owner)
            flags = first[place] < owner
        else:
            flags = counts[place] > 1
        ends = np.cumsum([len(x) for x in lists])[:-1]
        return pa.table({
            "chunk": table.column("chunk").cast(pa.int32()), "part": table.column("part").cast(pa.int32()),
            "length": pa.array([length] * len(lists), pa.int32()),
            "bits": pa.array([np.packbits(x).tobytes() for x in np.split(flags, ends)], pa.binary()),
        })

    return answer


def _received(answers: pa.Table, length: int, hashes: np.ndarray, parts: int) -> np.ndarray:
    """The answers' bits for all of ``hashes``."""
    cuts = _cuts(hashes, parts)
    cuts[-1] = len(hashes)
    flags = np.zeros(len(hashes), bool)
    for row in answers.to_pylist():
        if row["length"] == length:
            i = row["part"]
            n = cuts[i + 1] - cuts[i]
            flags[cuts[i] : cuts[i + 1]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=n)
    return flags


def _survivors(chunk: _Chunk, answers: pa.Table | None, lengths: list[int], parts: int) -> np.ndarray:
    """Starts of the windows of ``lengths[-1]`` words that can still repeat, given the answers for shorter ones."""
    starts = chunk.windows(lengths[0])
    for shorter, length in zip(lengths, lengths[1:]):
        hashes, first, place = chunk.distinct(shorter, starts)
        often = np.bincount(place, minlength=len(hashes)) > 1
        repeated = np.zeros(len(chunk.hashed) + length, bool)
        repeated[starts[(often | _received(answers, shorter, hashes, parts))[place]]] = True
        starts = chunk.windows(length)
        starts = starts[repeated[starts] & repeated[starts + length - shorter]]
    return starts


def _alone(send):
    """``send`` for the first level, which has no answers yet."""

    def first(key, table):
        return send(key, table, None)

    return first


def _cover(chunk: _Chunk, starts: np.ndarray, length: int) -> np.ndarray:
    """The words that the windows at ``starts`` cover."""
    edges = np.zeros(len(chunk.hashed) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut every passage of ``window`` or more words that occurs earlier in the corpus.

    A word goes if a window of ``window`` consecutive words covers it whose
    sequence also starts earlier: in a document with a smaller id, or further
    up in the same one. All windows are judged on the input. Words are split
    at white space and compared unchanged. Returns doc_id, n_words, n_removed
    and kept_text, the remaining words joined by one space. NULL and empty
    texts have no words. Where rows share an id, the lesser text counts as
    earlier; ids that are NULL count as smaller than all others. Other
    columns are ignored.
    """
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // CHUNK_BYTES + 1)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("at"), "doc_id", "text")
    inner = sorted(set(texts.where("doc_id is not null").approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts)))
    ranges = Bucketizer(splits=[float("-inf"), *(inner or [0.0]), float("inf")], inputCol="at", outputCol="range")
    chunks = ranges.transform(texts).select(
        F.col("range").cast("int").alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )

    def sender(upto: list[int], last: bool):
        def send(key, table, known):
            chunk = _Chunk(table)
            hashes, _, _ = chunk.distinct(upto[-1], _survivors(chunk, known, upto, parts))
            return _sent(key[0].as_py(), hashes, parts, last)

        return send

    by_chunk, answers = chunks.groupBy("chunk"), None
    for level, length in enumerate(lengths, 1):
        send, last = sender(lengths[:level], level == len(lengths)), level == len(lengths)
        schema = "part int, chunk int, hashes binary"
        if answers is None:
            sent = by_chunk.applyInArrow(_alone(send), schema)
        else:
            sent = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(send, schema)
        found = sent.groupBy("part").applyInArrow(_answer(length, last), _BITS)
        answers = found if answers is None else answers.union(found)

    def cut(key, table, known):
        chunk = _Chunk(table)
        starts = _survivors(chunk, known, lengths, parts)
        hashes, first, place = chunk.distinct(window, starts)
        later = _received(known, window, hashes, parts)[place]
        later |= np.arange(len(starts)) != first[place]
        gone = _cover(chunk, starts[later], window)
        rows, begin = [], 0
        for words, end in zip(chunk.words, chunk.ends.tolist()):
            drop = gone[begin:end]
            removed = int(drop.sum())
            kept = [w for w, d in zip(words, drop.tolist()) if not d] if removed else words
            rows.append((len(words), removed, b" ".join(kept).decode("utf-8", "replace")))
            begin = end
        return pa.table({
            "doc_id": chunk.ids, "n_words": pa.array([r[0] for r in rows], pa.int64()),
            "n_removed": pa.array([r[1] for r in rows], pa.int64()), "kept_text": pa.array([r[2] for r in rows], pa.string()),
        })

    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
