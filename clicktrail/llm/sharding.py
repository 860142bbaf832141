"""Balanced shards by recursive splits of the metadata space.

A k-d tree splits the documents along the metadata dimension in which they
spread widest, at the weighted median: the value that leaves each side its
share of the bytes. The halves are split again until every leaf holds one
shard's bytes. So shards are near equal in size while documents of like
source, language and length stay together.

Medians come from grouped sums over all documents, for all nodes of a level
at once: a histogram of the chosen dimension finds the bin with the median,
and a second one, over a hash, splits that bin, however many documents share
one value. The driver only sees histograms, never documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import ensure_checkpoint_folder

BINS = 1024
TIES = 4096
#: Documents that are numbered together within a shard.
SLOT_GROUP = 50_000


def _cut(sums: dict[int, int], target: float) -> tuple[int, float]:
    """The bin in which the running sum reaches ``target``, and what is still missing before that bin."""
    before = 0
    for at in sorted(sums):
        if before + sums[at] >= target:
            return at, target - before
        before += sums[at]
    return max(sums, default=0) + 1, 0.0


def _sums(rows: DataFrame, by: str) -> dict[int, dict[int, int]]:
    found: dict[int, dict[int, int]] = {}
    for r in rows.groupBy("node", by).agg(F.sum("size").alias("bytes")).collect():
        found.setdefault(r["node"], {})[r[by]] = r["bytes"]
    return found


def _split(rows: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """Move each row from node 0, the root, to the leaf that it belongs to; leaves are numbered as shards.

    A node bears the number of its first shard. ``rows`` has node, size, a
    ``tie`` below ``TIES`` and ``at``, its place in each dimension. Each
    level takes a few grouped sums over the rows; the cuts of at most
    ``shards`` nodes are joined back as a small table.
    """
    spark = rows.sparkSession
    widths = F.array(*[F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(dimensions)])
    lows = F.array(*[F.min(F.get("at", F.lit(i))) for i in range(dimensions)])
    nodes = {0: shards}
    while max(nodes.values()) > 1:
        stats = rows.groupBy("node").agg(F.sum("size").alias("bytes"), widths.alias("widths"), lows.alias("lows")).collect()
        cuts = {}
        for r in stats:
            if nodes[r["node"]] > 1:
                widest = max(range(dimensions), key=lambda i: r["widths"][i])
                cuts[r["node"]] = (widest, r["lows"][widest], r["widths"][widest] or 1.0)
        if cuts:
            table = spark.createDataFrame([(n, *c) for n, c in cuts.items()], "node int, dimension int, low double, width double")
            share = (F.get("at", F.col("dimension")) - F.col("low")) / F.col("width")
            binned = rows.join(F.broadcast(table), "node", "left").withColumn(
                "bin", F.least(F.lit(BINS - 1), F.floor(share * BINS)).cast("int")
            ).drop("dimension", "low", "width")
            target = {r["node"]: r["bytes"] * (nodes[r["node"]] // 2) / nodes[r["node"]] for r in stats}
            found = {n: _cut(sums, target[n]) for n, sums in _sums(binned.where("bin is not null"), "bin").items()}
            table = spark.createDataFrame(
                [(n, at, nodes[n] // 2) for n, (at, _) in found.items()], "node int, cut int, half int"
            )
            binned = binned.join(F.broadcast(table), "node", "left")
            ties = _sums(binned.where("bin = cut"), "tie")
            last = []
            for n, (_, missing) in found.items():
                tie, rest = _cut(ties.get(n, {}), missing)
                # The cut behind the bin may be nearer than the one before it.
                last.append((n, tie + int(rest > ties.get(n, {}).get(tie, 0) / 2)))
            before = "bin is null or bin < cut or (bin = cut and tie < last)"
            rows = (
                binned.join(F.broadcast(spark.createDataFrame(last, "node int, last int")), "node", "left")
                .withColumn("node", F.expr(f"if({before}, node, node + half)"))
                .drop("bin", "cut", "half", "last")
                .checkpoint()
            )
        nodes = {
            first: n
            for node, n_shards in nodes.items()
            for first, n in ((node, max(1, n_shards // 2)), (node + n_shards // 2, n_shards - n_shards // 2))
        }
    return rows


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; NULL text has none.
    The tree's dimensions are the id, the text's length, the source and the
    language, those that ``docs`` has; NULLs sort first. Slots count each
    shard's documents from 0 without gaps. Every row gets its own place,
    repeated rows included; with fewer documents than shards, some shards
    stay empty.
    """
    ensure_checkpoint_folder(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    places = [F.col("doc_id").cast("double"), F.log1p(F.octet_length(text).cast("double"))]
    places += [F.crc32(F.col(c).cast("string").cast("binary")).cast("double") for c in ("source", "lang") if c in docs.columns]
    rows = docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*[F.coalesce(p, F.lit(-1.0)) for p in places]).alias("at"),
        F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("mixed"),  # tells repeated rows apart
    ).checkpoint()
    each = range(len(places))
    spans = rows.agg(
        F.count("*").alias("n"), F.array(*[F.min(F.get("at", F.lit(i))) for i in each]).alias("low"),
        F.array(*[F.max(F.get("at", F.lit(i))) for i in each]).alias("high"),
    ).first()
    if spans["n"]:
        # Widths compare as shares of each dimension's whole range.
        scaled = [(F.get("at", F.lit(i)) - spans["low"][i]) / ((spans["high"][i] - spans["low"][i]) or 1.0) for i in each]
        rows = rows.withColumn("at", F.array(*scaled))
    rows = rows.withColumns({"node": F.lit(0), "tie": F.pmod("mixed", F.lit(TIES)).cast("int")})
    groups = spans["n"] // (shards * SLOT_GROUP) + 1
    placed = _split(rows, len(places), shards).select(
        "doc_id", "size", "text_crc32", F.col("node").alias("shard"), F.pmod(F.shiftright("mixed", 20), F.lit(groups)).alias("group")
    )
    counts = placed.groupBy("shard", "group").agg(F.count("*").alias("n"))
    earlier = F.expr("sum(n) over (partition by shard order by group rows between unbounded preceding and 1 preceding)")
    offsets = counts.select("shard", "group", F.coalesce(earlier, F.lit(0)).alias("offset"))
    number = F.expr("row_number() over (partition by shard, group order by doc_id, text_crc32)")
    return placed.withColumn("number", number).join(offsets, ["shard", "group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")
    )
