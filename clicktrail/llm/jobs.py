"""Ready-made corpus jobs: most read a folder of Parquet tables and return one row per document or page.

The last ones take a table instead: they report on its periodic runs, its
hard negatives or its formatted conversations.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import personal_data as pii
from clicktrail.llm.bpe import decode, encode
from clicktrail.llm.chat_windows import format_windows, read_windows
from clicktrail.llm.decontamination import find_benchmark_passages
from clicktrail.llm.hard_negatives import mine_hard_negatives
from clicktrail.llm.importance import importance_weights, resample
from clicktrail.llm.near_duplicates import near_duplicate_groups
from clicktrail.llm.periodic_runs import collapse_periodic_runs
from clicktrail.llm.quality_rules import apply_quality_rules
from clicktrail.llm.repeated_passages import remove_repeated_passages
from clicktrail.llm.sharding import assign_shards
from clicktrail.llm.toxicity import fit_toxic_field, tag_toxic_spans
from clicktrail.llm.url_filter import judge_urls

ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_candidate_model(docs))

    def count(rank: int) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)],
        _sha256(pii.spans_as_text(F.col("strict_spans"))).alias("base_sha256"),
        pii.spans_as_text(F.col("spans")).alias("spans"),
    )


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of half of the documents, by how much they read like those labelled as good."""
    good = _table(spark, folder, "labels").where("quality = 1")
    weighted = importance_weights(_table(spark, folder, "documents").select("doc_id", "text"), good)
    return resample(weighted.drop("text"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside passages of benchmark items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are cut."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned without the fifth that is held out to test them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    field = fit_toxic_field(docs, _table(spark, folder, "labels").where(~held_out))
    return tag_toxic_spans(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_spans").cast("long").alias("n_toxic_spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokens = encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file()).drop("text")
    return decode(tokens, tokenizer_file()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the url rules on each page."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS).select("page_id", "host", "path", "rule", "verdict")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place for each document in one of 40 shards of near equal bytes."""
    return assign_shards(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of each document and whether it passes all rules."""
    judged = apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all runs and of what is left without them."""
    found = collapse_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shortness"), r["start"], r["period"]
    )))
    found = found.withColumn("longest", longest).select("*", "longest.start", "longest.length", "longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation and of what is to be learned from it, as read back from its windows.

    A digest needs its conversation's windows one after the other, so they
    stream past in order, and only the current one is in memory.
    """
    read = read_windows(format_windows(conversations)).select(
        "conv_id", "window", F.size("turns").alias("n_turns"), F.length("text").alias("n_chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join("targets", "").alias("targets"),
    )
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def digests(batches):
        sums = None

        def finished() -> pa.RecordBatch:
            ids, *values = [[x] for x in sums]
            values[1], values[3] = [values[1][0].hexdigest()], [values[3][0].hexdigest()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.record_batch([pa.array(ids, id_type), *map(pa.array, values)], names)

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if sums is None or sums[0] != row["conv_id"]:
                    if sums is not None:
                        yield finished()
                    sums = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                sums[1] += row["n_turns"]
                sums[2].update(row["turns"].encode())
                sums[3] += len(row["targets"])
                sums[4].update(row["targets"].encode())
                sums[5] += row["n_chars"]
        if sums is not None:
            yield finished()

    return read.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
