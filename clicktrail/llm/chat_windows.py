"""Conversations as training texts of a limited length, with a mask for the loss.

Each conversation is cut between turns into windows. The cuts follow from a
running count of tokens: a new window begins wherever the count passes the
next multiple of a fixed step. So every turn finds its window by itself, and
a conversation of any length is spread over all tasks.

A window opens with the conversation's system turn and a little of what was
said just before, then brings its own turns. Only what assistants say in a
window's own turns counts for the loss: repeated targets are masked.

A turn reads ``### role: text</turn>`` and a line feed. Where a text contains
such a mark, a backslash is put inside it; reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import ensure_checkpoint_folder

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>\n"
#: The part of a mark inside a text that its backslash follows; there may be backslashes already.
TEXT_MARKS = r"###(?=\\{n} )|<(?=\\{n}/turn>)"
ROLE_MARKS = TEXT_MARKS + r"|:(?=\\{n} )"
#: Tokens that the marks of a turn cost.
MARKS = 6
WORDS = r"\w+|[^\w\s]"


def _escape(text: Column, marks: str) -> Column:
    return F.regexp_replace(text, f"({marks.replace('{n}', '*')})", r"$1\\")


def _unescape(text: Column, marks: str) -> Column:
    return F.regexp_replace(text, f"({marks.replace('{n}', '+')})" + r"\\", "$1")


def _with_running_tokens(turns: DataFrame) -> DataFrame:
    """Add to each turn the tokens ``before`` it in its conversation, in ``total``, and in the opening ``system`` turn.

    Turns are dealt out in order of conversation and ``at``, so a long
    conversation covers several parts. Each part counts for itself; what other
    parts hold of the same conversation comes from a table of those cut at a
    part's edge, at most two for each part.
    """
    parts = turns.repartitionByRange("conv_id", "at").withColumn("part", F.spark_partition_id()).checkpoint()
    if_system = F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)
    in_part = "over (partition by part, conv_id order by at rows unbounded preceding)"
    here = parts.withColumns({
        "upto": F.expr(f"sum(tokens) {in_part}"),
        "total": F.expr("sum(tokens) over (partition by part, conv_id)"),
        "system": F.expr(f"first(if(role = 'system', tokens, 0)) {in_part}"),
    })
    sums = parts.groupBy("conv_id", "part").agg(F.sum("tokens").alias("n"), F.min_by(if_system, "at").alias("opening"))
    cut = sums.select(
        F.col("conv_id").alias("cut_id"), F.col("part").alias("cut_part"),
        F.expr("sum(n) over (partition by conv_id order by part rows unbounded preceding) - n").alias("earlier"),
        F.expr("sum(n) over (partition by conv_id)").alias("whole"),
        F.expr("first(opening) over (partition by conv_id order by part)").alias("opening"),
        F.expr("count(*) over (partition by conv_id)").alias("parts"),
    ).where("parts > 1")
    same = F.col("conv_id").eqNullSafe(F.col("cut_id")) & (F.col("part") == F.col("cut_part"))
    return here.join(F.broadcast(cut), same, "left").select(
        *turns.columns, (F.coalesce("earlier", F.lit(0)) + F.col("upto") - F.col("tokens")).alias("before"),
        F.coalesce("whole", "total").alias("total"), F.coalesce("opening", "system").alias("system"),
    )


def format_windows(
    conversations: DataFrame, budget: int = 1024, history: int = 128, tokens: Column | None = None
) -> DataFrame:
    """One row per window: conv_id, window, n_tokens, n_repeated, text and loss.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns go by number, then by role, then in an order fixed by their
    text; repeated rows are turns of their own. NULL numbers come first, NULL
    roles and texts count as empty, and rows without an id are one
    conversation. ``tokens`` gives a text's length; by default its words and
    punctuation marks are counted.

    ``loss`` holds (start, end) of what assistants say in the window's own
    turns, in code points, end exclusive. The first ``n_repeated`` turns
    repeat earlier ones: the system turn, if the conversation opens with one,
    and turns of the last ``history`` tokens. A window has at most ``budget``
    tokens, unless a single turn or the system turn takes over half of them.
    ``window`` grows along the conversation, with gaps.
    """
    if not 0 <= history <= budget // 8:
        raise ValueError("history must be at most an eighth of the budget")
    ensure_checkpoint_folder(conversations.sparkSession)
    counted = F.regexp_count("text", F.lit(WORDS)) if tokens is None else tokens
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select(
        "conv_id", F.struct("turn", "role", F.xxhash64("text"), F.monotonically_increasing_id()).alias("at"),
        "role", "text", (F.coalesce(counted, F.lit(0)) + MARKS).cast("long").alias("tokens"),
    )
    # A window's own turns start within one step. The last may run on into the
    # quarter that is left; one that doesn't fit there gets a window to itself.
    rows = _with_running_tokens(turns).withColumn("room", F.greatest(F.lit(budget // 2), budget - history - F.col("system")))
    rows = rows.withColumn("step", F.expr("room - room div 4"))
    rows = rows.withColumns({
        "cell": F.expr("before div step"), "offset": F.expr("before % step"),
        "alone": F.expr("before % step + tokens > room"),
        "opens": F.expr("before = 0 and role = 'system'"),
    })
    own = F.expr("cell * 2 + if(alone and offset > 0, 1, 0)")
    later = (
        F.when(F.col("opens"), F.sequence(F.lit(1).cast("long"), F.expr("total div step * 2 + 1")))
        .when(~F.col("alone") & (F.col("step") - F.col("offset") <= history), F.array(F.col("cell") * 2 + 2))
        .otherwise(F.array().cast("array<bigint>"))
    )
    head = F.concat(F.lit(OPEN), _escape(F.col("role"), ROLE_MARKS), F.lit(SAYS))
    placed = rows.select(
        "conv_id", "before", "tokens", F.length(head).alias("head"),
        F.concat(head, _escape(F.col("text"), TEXT_MARKS), F.lit(CLOSE)).alias("said"),
        (F.col("role") == "assistant").alias("target"),
        F.posexplode(F.concat(F.array(own), later)).alias("repeated", "window"),
    )
    windows = placed.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("before", "repeated", "head", "target", "said"))).alias("turns"),
        F.sum("tokens").alias("n_tokens"), F.count_if(F.col("repeated") > 0).cast("int").alias("n_repeated"),
    ).where(F.size("turns") > F.col("n_repeated"))

    def step(acc: Column, t: Column) -> Column:
        end = acc["end"] + F.length(t["said"])
        span = F.struct((acc["end"] + t["head"]).alias("start"), (end - len(CLOSE)).alias("end"))
        learned = t["target"] & (t["repeated"] == 0)
        return F.struct(end.alias("end"), F.when(learned, F.array_append(acc["loss"], span)).otherwise(acc["loss"]).alias("loss"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.select(
        "conv_id", "window", "n_tokens", "n_repeated", F.array_join("turns.said", "").alias("text"),
        F.aggregate("turns", start, step, lambda acc: acc["loss"]).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: add ``turns``, the window's own (role, text), and ``targets``, the texts to learn."""
    said = F.split("text", CLOSE)
    own = F.slice(said, F.col("n_repeated") + 1, F.size(said) - 1 - F.col("n_repeated"))

    def turn(t: Column) -> Column:
        role = F.substring_index(t, SAYS, 1)
        text = F.substring(t, F.length(role) + len(SAYS) + 1, F.length(t))
        role = F.substring(role, F.lit(len(OPEN) + 1), F.length(role))
        return F.struct(_unescape(role, ROLE_MARKS).alias("role"), _unescape(text, TEXT_MARKS).alias("text"))

    def target(span: Column) -> Column:
        return _unescape(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"]), TEXT_MARKS)

    return windows.withColumns({"turns": F.transform(own, turn), "targets": F.transform("loss", target)})
