"""Hard negatives for contrastive training: wrong answers that score close to right ones.

Every vector is stored with its angles to a few reference directions. By the
triangle inequality, these bound the angle between any two vectors, and with
their norms the score. Rows of similar angles form tiles; a tile is scored
against an anchor only if its bounds reach into the scores that the anchor
asks for. Scores are integers, and the bounds are rounded outwards, so
filtering never changes a result.

Anchors are compared with all rows in blocks of bounded size, each holding
some of the anchors and some of the rows. A block only returns its best
entries for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import ensure_checkpoint_folder

REFERENCES = 16
#: Rows from which the reference directions are chosen, the first by a hash of their id.
SAMPLE = 1000
ROWS, ANCHORS, TILE = 4096, 1024, 64
#: Stands for scores that weren't computed or don't count.
LEAST = np.iinfo(np.int64).min
#: Angles are exact to about 1e-8.
SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.empty(0), *[np.asarray(c.flatten(), np.float64) for c in chunks]]).reshape(-1, width)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors far apart from each other, chosen among ``vectors``."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = (vectors / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    if not len(units):
        return np.zeros((1, vectors.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


class _Side:
    """Anchors or rows of a block, in order of id."""

    def __init__(self, table: pa.Table, width: int, references: int):
        table = table.sort_by("vec_id")
        self.ids, self.labels = np.asarray(table["vec_id"]), np.asarray(table["label"])
        self.vectors, self.angles = _matrix(table["units"], width), _matrix(table["angles"], references)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.table = table

    def tiles(self) -> list[np.ndarray]:
        """Rows of one label, next to the same reference direction and at similar angles to it."""
        order = np.lexsort((self.angles.min(axis=1), self.angles.argmin(axis=1), self.labels))
        return np.split(order, range(TILE, len(order), TILE)) if len(order) else []


def _bounds(anchors: _Side, rows: _Side, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the least and the greatest score that rows of the tile can have."""
    least, most = rows.angles[tile].min(axis=0), rows.angles[tile].max(axis=0)
    near = np.maximum(anchors.angles - most, least - anchors.angles).max(axis=1) - SLACK
    far = np.minimum(anchors.angles + most, 2 * np.pi - anchors.angles - least).min(axis=1) + SLACK
    high, low = np.cos(np.clip(near, 0, np.pi)), np.cos(np.clip(far, 0, np.pi))
    short, long = rows.norms[tile].min(), rows.norms[tile].max()
    spare = 1 + 1e-9 * anchors.norms * long
    return (
        np.floor(anchors.norms * low * np.where(low > 0, short, long) - spare),
        np.ceil(anchors.norms * high * np.where(high > 0, long, short) + spare),
    )


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best_positives(anchors: _Side, rows: _Side, count: int) -> pa.Table:
    """Each anchor's best ``count`` other rows of its label."""
    scores = np.full((len(anchors.ids), len(rows.ids)), LEAST)
    best = np.full((len(anchors.ids), count), LEAST)
    for tile in rows.tiles():
        _, high = _bounds(anchors, rows, tile)
        wanted = np.flatnonzero((high >= best.min(axis=1)) & np.isin(anchors.labels, rows.labels[tile]))
        found = _products(anchors.vectors[wanted], rows.vectors[tile])
        counts = (anchors.labels[wanted, None] == rows.labels[tile]) & (anchors.ids[wanted, None] != rows.ids[tile])
        found[~counts] = LEAST
        scores[np.ix_(wanted, tile)] = found
        best[wanted] = -np.partition(-np.maximum(np.hstack([best[wanted], found]), LEAST + 1), count - 1, axis=1)[:, :count]
    order = np.argsort(-np.maximum(scores, LEAST + 1), axis=1, kind="stable")[:, :count]
    values = np.take_along_axis(scores, order, axis=1)
    who, place = np.nonzero(values > LEAST)
    return pa.table({
        "anchor_id": anchors.ids[who], "positive_id": rows.ids[order[who, place]], "positive_score": values[who, place]
    })


def _best_negatives(anchors: _Side, rows: _Side, count: int, low: int, high: int) -> pa.Table:
    """For each anchor and positive, the best ``count`` rows of other labels within the share of the positive's score."""
    positives = [p or [] for p in anchors.table["positives"].to_pylist()]
    who = np.repeat(np.arange(len(positives)), [len(p) for p in positives])
    score = np.array([x["positive_score"] for p in positives for x in p], np.int64)
    place = np.array([i for p in positives for i in range(len(p))], np.int64)
    least, most = -(-low * score // 100), high * score // 100
    scores = np.full((len(anchors.ids), len(rows.ids)), LEAST)
    for tile in rows.tiles():
        lowest, highest = _bounds(anchors, rows, tile)
        overlap = (least <= most) & (least <= highest[who]) & (most >= lowest[who])
        wanted = np.unique(who[overlap])
        found = _products(anchors.vectors[wanted], rows.vectors[tile])
        found[anchors.labels[wanted, None] == rows.labels[tile]] = LEAST
        scores[np.ix_(wanted, tile)] = found
    falling = -np.maximum(scores, LEAST + 1)
    order = np.argsort(falling, axis=1, kind="stable")
    falling = np.take_along_axis(falling, order, axis=1)
    taken = []
    for n, a in enumerate(who):
        first = np.searchsorted(falling[a], -most[n])
        last = min(first + count, np.searchsorted(falling[a], -least[n], side="right"))
        taken += [(n, at) for at in range(first, last)]
    n, at = np.array(taken, np.int64).reshape(-1, 2).T
    return pa.table({
        "anchor_id": anchors.ids[who[n]], "place": place[n],
        "positive_id": np.array([x["positive_id"] for p in positives for x in p], np.int64)[n],
        "positive_score": score[n], "negative_id": rows.ids[order[who[n], at]], "negative_score": -falling[who[n], at],
    })


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a range of scores.

    ``rows`` has vec_id, embedding and label; other columns are ignored. A
    component x counts as floor(``scale`` * x), and the score of two rows is
    their inner product, which must fit 64 bits. An anchor's positives are its
    best ``positives`` other rows of the same label; its negatives score from
    ``low`` to ``high`` percent of the positive. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score, at most ``negatives``
    for each pair; the smaller id wins ties.

    Rows without an id or a label, and those whose vector is NULL or has
    components that aren't finite numbers, take no part. Shorter vectors count
    as padded with zeros. A row that repeats an id counts like any other; of
    several anchors with one id, the least by label and vector stands for all.
    """
    ensure_checkpoint_folder(rows.sparkSession)
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    units = usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("units"),
    )
    size = units.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("units")).alias("width")).first()
    width = max(1, size["width"] or 1)
    units = units.withColumn("units", F.concat("units", F.array_repeat(F.lit(0).cast("long"), width - F.size("units"))))
    sample = units.orderBy(F.xxhash64("vec_id"), "units").limit(SAMPLE).select("units").collect()
    references = _directions(np.array([r["units"] for r in sample], np.float64).reshape(-1, width))

    def measure(batches):
        for batch in batches:
            vectors = _matrix(batch.column("units"), width)
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            angles = np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1), -1, 1))
            offsets = pa.array(np.arange(len(batch) + 1) * len(references), pa.int32())
            yield batch.append_column("angles", pa.ListArray.from_arrays(offsets, pa.array(angles.ravel())))

    stored = units.mapInArrow(measure, "vec_id long, label long, is_anchor boolean, units array<long>, angles array<double>").checkpoint()
    parts, blocks = size["n"] // ROWS + 1, size["anchors"] // ANCHORS + 1
    # Under names of their own, Spark can tell these columns from those of the anchors.
    dealt = stored.select(
        *[F.col(c).alias(c) for c in ("vec_id", "label", "units", "angles")], F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    ).groupBy("part", "block")
    anchors = stored.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "units", "angles")).alias("row")).select(
        "vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    )

    def compare(asking: DataFrame, best, schema: str) -> DataFrame:
        copies = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

        def block(left: pa.Table, right: pa.Table) -> pa.Table:
            return best(_Side(left, width, len(references)), _Side(right, width, len(references)))

        return copies.groupBy("part", "block").cogroup(dealt).applyInArrow(block, schema)

    found = compare(anchors, lambda a, r: _best_positives(a, r, positives), "anchor_id long, positive_id long, positive_score long")
    place = F.expr("row_number() over (partition by anchor_id order by positive_score desc, positive_id)")
    chosen = found.withColumn("place", place).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")
    )
    asking = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = compare(
        asking, lambda a, r: _best_negatives(a, r, negatives, low, high),
        "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.expr("row_number() over (partition by anchor_id, place order by negative_score desc, negative_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
