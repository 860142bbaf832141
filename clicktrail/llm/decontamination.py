"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every run of ``GRAMS`` consecutive word k-grams, a text keeps the one with
the least hash. Two texts that share ``WINDOW`` words in a row share all the
k-grams inside, hence also the kept one: the join on fingerprints finds every
such passage, though each side sends only a fraction of its k-grams. Around
each hit, the windows that contain it are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import ascii_lower, ensure_checkpoint_folder, let, text_key

WINDOW = 10
K = 5
#: Letters, digits and everything beyond ASCII make up words.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Fingerprints, or documents with hits, that are sent to every executor; beyond it both sides are shuffled.
BROADCAST_ROWS = 200_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _grams(length: int) -> tuple[int, int]:
    """(k, number of k-grams to choose one from) for windows of ``length`` words."""
    k = K if length == WINDOW else length
    return k, length - k + 1


def _fingerprints(hashed: Column, length: int) -> Column:
    """The chosen k-grams of hashed words as an array of (length, hash, at)."""
    k, choice = _grams(length)
    grams = F.transform(
        F.sequence(F.lit(0), F.size(hashed) - k),
        lambda i: F.xxhash64(F.lit(length), *[F.get(hashed, i + j) for j in range(k)]),
    )

    def choose(grams: Column) -> Column:
        if choice == 1:
            return F.transform(grams, lambda h, i: F.struct(F.lit(length).alias("length"), h.alias("hash"), i.alias("at")))
        least = F.transform(
            F.sequence(F.lit(0), F.size(grams) - choice), lambda i: F.least(*[F.get(grams, i + j) for j in range(choice)])
        )

        def kept(least: Column) -> Column:
            # A k-gram is kept if it is the least of any run that contains it.
            return F.filter(
                F.transform(grams, lambda h, i: F.struct(F.lit(length).alias("length"), h.alias("hash"), i.alias("at"))),
                lambda g: F.exists(
                    F.array(*[F.lit(j) for j in range(choice)]),
                    lambda j: F.coalesce(F.get(least, g["at"] - j) == g["hash"], F.lit(False)),
                ),
            )

        return let(least, kept)

    chosen = let(grams, choose)
    none = F.array().cast("array<struct<length:int,hash:bigint,at:int>>")
    return F.when(F.size(hashed) >= length, chosen).otherwise(none)


def _with_fingerprints(texts: DataFrame, lengths: list[int]) -> DataFrame:
    hashed = texts.withColumn("hashed", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("prints", F.concat(*[_fingerprints(F.col("hashed"), n) for n in lengths])).drop("hashed")


def _windows() -> Column:
    """The windows of ``words`` that contain one of the k-grams ``hits``, as (length, start, gram)."""

    def starts(hit: Column) -> Column:
        length, at = hit["length"], hit["at"]
        reach = F.when(length == WINDOW, WINDOW - K).otherwise(0)
        first, last = F.greatest(F.lit(0), at - reach), F.least(at, F.size("words") - length)
        return F.transform(F.sequence(first, last), lambda s: s.cast("long") * (WINDOW + 1) + length)

    def with_words(w: Column) -> Column:
        length, start = (w % (WINDOW + 1)).cast("int"), F.floor(w / (WINDOW + 1)).cast("int")
        gram = F.array_join(F.slice("words", start + 1, length), " ")
        return F.struct(length.alias("length"), start.alias("start"), gram.alias("gram"))

    # As plain numbers: Spark finds distinct numbers by hashing, but distinct structs by comparing all of them.
    return F.transform(F.array_distinct(F.flatten(F.transform("hits", starts))), with_words)


def _small(table: DataFrame, limit: int) -> DataFrame:
    """``table``, sent to every executor if it has at most ``limit`` rows; else Spark joins it by shuffling."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items concerned.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A window is ``WINDOW`` consecutive
    words of an item, or all words of a shorter one. Returns doc_id, n_words,
    n_hit, items (sorted strings), contaminated and text_key. NULL and empty texts have
    no words and match nothing. Rows that repeat a document are each
    returned; an item given twice counts once. Rows are told apart by id and
    ``text_key``, a hash of the text, so an id may stand for several texts.
    """
    ensure_checkpoint_folder(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    parts = items.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words")).where(
        F.size("words") > 0
    )
    parts = parts.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(r["length"] for r in parts.select("length").distinct().collect())
    base = docs.select(
        "doc_id", text_key(F.col("text")).alias("key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"),
    )
    if not lengths:
        return base.select(
            "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"),
            F.col("key").alias("text_key"),
        )
    grams = parts.select(
        "item_id",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.size("words") - F.col("length")),
            lambda i: F.array_join(F.slice("words", i + 1, F.col("length")), " "),
        )).alias("gram"),
    ).groupBy("gram").agg(F.collect_set("item_id").alias("item_ids"))
    marks = (
        _with_fingerprints(parts, lengths)
        .select(F.explode_outer("prints").alias("p"), F.col("length").alias("own"))
        .where("p.length = own")
        .select("p.length", "p.hash")
        .distinct()
    )
    texts = docs.select("doc_id", text_key(F.col("text")).alias("key"), _words(F.col("text")).alias("words"))
    # With a plain explode, Spark would also test the fingerprints for emptiness below all projections.
    prints = _with_fingerprints(texts, lengths).select("doc_id", "key", F.explode_outer("prints").alias("p"))
    hits = (
        prints.select("doc_id", "key", "p.*")
        .join(_small(marks, BROADCAST_ROWS), ["length", "hash"])
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("key").alias("hit_key"))
        .agg(F.collect_set(F.struct("length", "at")).alias("hits"))
        .checkpoint()
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("key") == F.col("hit_key"))
    found = (
        texts.join(_small(hits, BROADCAST_ROWS), same)
        .select("doc_id", "key", F.explode_outer(_windows()).alias("w"))
        .select("doc_id", "key", "w.*")
        .join(grams, "gram")
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.struct("start", "length")).alias("windows"), F.collect_set("item_ids").alias("items"))
    )
    covered = F.flatten(F.transform("windows", lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    found = found.select(
        F.col("doc_id").alias("hit_id"), F.col("key").alias("hit_key"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    return base.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"), F.col("key").alias("text_key"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark window, with all their columns.

    Each text is judged by itself: others under the same id, or without one, stay.
    """
    found = find_benchmark_passages(docs, items).where("contaminated")
    found = found.select(F.col("doc_id").alias("__hit"), F.col("text_key").alias("__key")).distinct()
    same = docs["doc_id"].eqNullSafe(found["__hit"]) & (text_key(docs["text"]) == found["__key"])
    return docs.join(found, same, "left_anti")
