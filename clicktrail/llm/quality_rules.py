"""Text quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range it must lie in. All
measures are built-in column expressions, so the whole table becomes a single
projection over the documents, with no shuffle and no Python workers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import SPACE, ascii_lower, let, spaced_words

WINDOW = 8

#: Frequent function words by language; prose has many of them.
STOP_WORDS = {
    "en": "the of and to in is that it for with as are was on be by this",
    "de": "der die und das den von zu mit ist nicht ein eine auf im",
    "fr": "le la les de des et en un une que dans pour par sur",
    "es": "el los las del y con por para una se lo al",
    "it": "il di che è e la un per non sono con si del della",
    "pt": "o a os as de do da em que não um uma com para",
    "nl": "de het een van en in is dat op te zijn met voor niet",
    "pl": "i w na z się nie do to że jest o jak za po",
}


class Rule(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``; None leaves that end open, and a NULL measure passes."""

    measure: str
    least: float | None
    most: float | None


#: Rules every text must pass.
BASE_RULES = (
    Rule("n_words", 20, None),
    Rule("repeated_word_ratio", None, 0.30),
)

#: Further rules, judged on texts that pass the base rules.
RULES = (
    Rule("mean_word_length", 2, 12),
    Rule("symbol_word_ratio", None, 0.10),
    Rule("stop_word_ratio", 0.05, None),
    Rule("duplicate_line_ratio", None, 0.30),
    Rule("bullet_line_ratio", None, 0.90),
    Rule("ellipsis_line_ratio", None, 0.30),
    Rule("upper_word_ratio", None, 0.30),
)


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in ``words``."""

    def windows(hashed: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashed) - WINDOW), lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)])
        )

    def repeated(ranked: Column) -> Column:
        # Equal windows are neighbours once sorted by (hash, start).
        def same(s: Column, i: Column) -> Column:
            return F.coalesce(F.get(ranked, i)["h"] == s["h"], F.lit(False))

        twice = F.filter(ranked, lambda s, i: same(s, i - 1) | same(s, i + 1))
        return F.sort_array(F.transform(twice, lambda s: s["i"]))

    def width(starts: Column) -> Column:
        own = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    def covered(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(let(ranked, repeated), width))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(hashed, windows), covered))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that the rules name.

    NULL text counts as empty and has zeros everywhere. Columns of the input
    that bear a measure's name are replaced; all others stay.

    ``stop_word_ratio`` is NULL, as it says nothing, for languages that have no
    list: where ``lang``, if ``docs`` has it, names another one, and for texts
    half of whose words lack Latin letters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.size("__lines"), F.lit(1))
    stop = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    latin = F.size(F.filter("__words", lambda w: w.rlike("[A-Za-z]"))) * 2 > F.size("__words")
    if "lang" in docs.columns:
        latin = latin & (F.isnull("lang") | F.lower(F.left(F.col("lang").cast("string"), F.lit(2))).isin(*STOP_WORDS))
    return (
        docs.withColumns({
            "__words": spaced_words(F.col("text")),
            "__lines": F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        })
        .withColumns({
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("__words")).cast("long"),
        })
        .withColumns({
            "repeated_word_ratio": F.col("n_repeat_words") / n,
            "mean_word_length": F.col("word_chars") / n,
            "symbol_word_ratio": F.col("n_symbols") / n,
            "stop_word_ratio": F.when(
                latin | (F.col("n_words") == 0), F.size(F.filter("__words", lambda w: ascii_lower(w).isin(*stop))) / n
            ),
            "duplicate_line_ratio": F.col("n_dup_lines") / lines,
            "bullet_line_ratio": F.size(F.filter("__lines", lambda x: x.rlike("^\\s*[-*•]"))) / lines,
            "ellipsis_line_ratio": F.size(F.filter("__lines", lambda x: x.rlike("(\\.\\.\\.|…)\\s*$"))) / lines,
            "upper_word_ratio": F.regexp_count(text, F.lit(r"(?<![A-Za-z])[A-Z]{2,}(?![A-Za-z])")) / n,
        })
        .drop("__words", "__lines")
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole table of rules."""
    ok = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            ok = ok & F.coalesce(F.col(rule.measure) >= rule.least, F.lit(True))
        if rule.most is not None:
            ok = ok & F.coalesce(F.col(rule.measure) <= rule.most, F.lit(True))
    return ok


def apply_quality_rules(docs: DataFrame, base=BASE_RULES, rules=RULES) -> DataFrame:
    """Measure each document and add ``base_failed`` and ``kept``.

    Documents are judged one by one, so repeated rows are judged alike. Empty
    and NULL texts fail the base rules.
    """
    measured = measure_quality(docs).withColumn("base_failed", ~passes(base))
    return measured.withColumn("kept", ~F.col("base_failed") & passes(rules))
