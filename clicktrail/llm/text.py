"""Column expressions on text that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.

    Pure ASCII text takes the built-in ``lower``, which is much faster than
    ``translate`` and means the same there.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` mentions it.

    Inside a lambda function, an expression that does not come from a column
    would be evaluated again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Elements that :func:`fold` gathers before it sets them aside.
FOLD_BLOCK = 256


def fold(items: Column, state: Column, step, kind: str) -> Column:
    """Go through an array with a running ``state``, and gather what each item gives.

    ``step(state, item)`` returns the next state and an array of new elements
    of type ``kind``. Spark copies the gathered elements at every step, so they
    are set aside in blocks: the work grows little faster than the array, not
    with its square.
    """
    none = F.array().cast(f"array<{kind}>")

    def block(outer: Column, part: Column) -> Column:
        def inner(acc: Column, item: Column) -> Column:
            following, found = step(acc["state"], item)
            return F.struct(following.alias("state"), F.concat(acc["found"], found).alias("found"))

        return F.aggregate(
            part, F.struct(outer["state"].alias("state"), none.alias("found")), inner,
            lambda acc: F.struct(acc["state"].alias("state"), F.array_append(outer["blocks"], acc["found"]).alias("blocks")),
        )

    def whole(items: Column) -> Column:
        parts = F.transform(
            F.sequence(F.lit(1), F.size(items), F.lit(FOLD_BLOCK)), lambda i: F.slice(items, i, F.lit(FOLD_BLOCK))
        )
        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
        return F.when(F.size(items) > 0, F.aggregate(parts, start, block, lambda acc: F.flatten(acc["blocks"]))).otherwise(none)

    return let(items, whole)


def spaced_words(text: Column) -> Column:
    """The words between white space, as an array; none for NULL or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells apart the texts of rows sharing one document id; NULL has its own."""
    return F.xxhash64(text, F.isnull(text))


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Fail early, with a clear message, if ``checkpoint()`` has no shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(folder)
