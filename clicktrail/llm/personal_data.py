"""Personal data in text: strict patterns plus boosted trees over loose candidates.

Four strict patterns find e-mail addresses, IP addresses, payment cards and
phone numbers that pass their own check (octet range, Luhn sum, digit count).
Looser generators propose further, overlapping spans: anything around an
``@`` and any long run of digits and separators, once per kind of number.
Boosted trees judge a candidate by its format and the words around it. They
learn from the candidates that the strict patterns confirm, with the
confirming mark itself (the plus sign, the Luhn sum) kept out of the
features, so they also recognise a phone number written without its country
mark. A candidate is added where its score passes its kind's threshold, the
lowest one that was precise enough on candidates held out from training.

The trained trees are compiled into one SQL expression. Scanning is a single
projection over the text, without joins, shuffles or Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import FOLD_BLOCK, fold, let

KINDS = ("email", "ip", "card", "phone")

# The look-behinds and possessive repeats change no match; they keep very long
# runs of letters or digits from being scanned again from each of their characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTETS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"

LOOSE_EMAIL = r"(?<![^\s@])[^\s@]++@[^\s@]++"
LOOSE_NUMBER = r"[0-9](?:[ ().-]{0,3}+[0-9])++"
CONTEXT = 24
#: Words that introduce each kind of number.
CUES = {
    "ip": r"(?i)\b(ip|host|server|addr|address|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile|cell|telefon|tél|teléfono)\b",
}
FEATURES = ("kind", "length", "digits", "spaces", "dashes", "dots", "brackets", "longest", "cue", "letters_touch")
CANDIDATE = "struct<name:string,start:int,end:int," + ",".join(f"{f}:double" for f in FEATURES) + ">"


SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``SPAN``, in code points.

    ``before`` holds the ``CONTEXT`` characters before a match, ``after`` the
    one behind it. All come from the pieces between matches: looking them up in
    the text would start at its first character each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def paired(gaps: Column) -> Column:
        return F.arrays_zip(
            F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), found.alias("value"), F.slice(gaps, 2, F.size(gaps) - 1).alias("behind")
        )

    def step(state: Column, piece: Column) -> tuple[Column, Column]:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        before = F.right(F.concat(state["tail"], piece["gap"]), F.lit(CONTEXT))
        span = F.struct(
            start.alias("start"), end.alias("end"), piece["value"].alias("value"), before.alias("before"),
            F.left(piece["behind"], F.lit(1)).alias("after"),
        )
        tail = F.right(F.concat(before, piece["value"]), F.lit(CONTEXT))
        return F.struct(end.alias("at"), tail.alias("tail")), F.array(span)

    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"))
    return fold(let(F.split(text, pattern, -1), paired), state, step, SPAN)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")

    def weigh(d: Column, i: Column) -> Column:
        n = d.cast("int") * (1 + i % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    terms = F.transform(F.filter(digits, lambda d: d != ""), weigh)
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def _strict(text: Column) -> dict[str, Column]:
    """For each kind, its confirmed spans."""
    has_digit, none = text.rlike("[0-9]"), F.array().cast(f"array<{SPAN}>")

    def when(there: Column, pattern: str, keep=None) -> Column:
        spans = _matches(text, pattern)
        return F.when(there, F.filter(spans, keep) if keep else spans).otherwise(none)

    def n(s: Column) -> Column:
        return F.length(_digits(s["value"]))

    return {
        "email": when(F.contains(text, F.lit("@")), EMAIL),
        "ip": when(has_digit, IP, lambda s: s["value"].rlike(OCTETS)),
        "card": when(has_digit, CARD, lambda s: F.when(n(s).between(12, 19), _luhn(s["value"])).otherwise(False)),
        "phone": when(F.contains(text, F.lit("+")), PHONE, lambda s: n(s).between(9, 15)),
    }


def _with_touches(candidates: Column, others: Column) -> Column:
    """The candidates as structs (touches, c): whether each shares characters with a span of ``others``.

    Both are walked through once in order of start, remembering how far the
    others reach, and once backwards, remembering where the next one starts.
    """
    kind = f"struct<start:int,own:boolean,end:int,touches:boolean,c:{CANDIDATE}>"
    none = F.lit(None).cast(CANDIDATE)

    def marked(x: Column, own: bool, c: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.lit(own).alias("own"), x["end"].alias("end"), F.lit(False).alias("touches"), c.alias("c"))

    def touch(x: Column, now: Column) -> Column:
        return F.array(x.withField("touches", x["touches"] | (x["own"] & now)))

    both = F.sort_array(F.concat(
        F.transform(others, lambda x: marked(x, False, none)), F.transform(candidates, lambda x: marked(x, True, x))
    ))
    forwards = fold(both, F.lit(0), lambda reach, x: (
        F.when(x["own"], reach).otherwise(F.greatest(reach, x["end"])), touch(x, reach > x["start"])
    ), kind)
    backwards = fold(F.reverse(forwards), F.lit(2**31 - 1), lambda upcoming, x: (
        F.when(x["own"], upcoming).otherwise(x["start"]), touch(x, upcoming < x["end"])
    ), kind)
    return F.when(F.size(others) > 0, F.transform(
        F.filter(backwards, lambda x: x["own"]), lambda x: F.struct(x["touches"].alias("touches"), x["c"].alias("c"))
    )).otherwise(F.transform(candidates, lambda c: F.struct(F.lit(False).alias("touches"), c.alias("c"))))


def _candidates(text: Column) -> Column:
    """Loose spans with their features; a number is proposed once for each kind of number."""
    def features(s: Column) -> Column:
        v = s["value"]

        def times(*characters: str) -> Column:
            left = v
            for c in characters:
                left = F.replace(left, F.lit(c), F.lit(""))
            return F.length(v) - F.length(left)

        values = {
            "length": F.length(v),
            "digits": F.length(_digits(v)),
            "spaces": times(" "),
            "dashes": times("-"),
            "dots": times("."),
            "brackets": times("(", ")"),
            "longest": F.array_max(F.transform(F.split(v, "[^0-9]+"), lambda r: F.length(r))),
            "letters_touch": (s["before"].rlike("[A-Za-z]$") | s["after"].rlike("[A-Za-z]")).cast("int"),
        }
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["before"].alias("before"),
            *[c.cast("double").alias(f) for f, c in values.items()],
        )

    def described(measured: Column, kind: str) -> Column:
        def candidate(c: Column) -> Column:
            own = {"kind": F.lit(float(KINDS.index(kind))), "cue": F.lit(0.0)}
            if kind in CUES:
                own["cue"] = c["before"].rlike(CUES[kind]).cast("double")
            return F.struct(
                F.lit(kind).alias("name"), c["start"].alias("start"), c["end"].alias("end"),
                *[(own[f] if f in own else c[f]).alias(f) for f in FEATURES],
            )

        return F.transform(measured, candidate)

    none = F.array().cast(f"array<{SPAN}>")
    mails = F.when(F.contains(text, F.lit("@")), _matches(text, LOOSE_EMAIL)).otherwise(none)
    numbers = F.when(
        text.rlike("[0-9][^A-Za-z]{5,}[0-9]"),
        F.filter(_matches(text, LOOSE_NUMBER), lambda s: F.length(_digits(s["value"])).between(7, 19)),
    ).otherwise(none)
    # Measured once, as the kinds of number only differ in the words that introduce them.
    return F.concat(
        described(F.transform(mails, features), "email"),
        let(F.transform(numbers, features), lambda measured: F.concat(*[described(measured, k) for k in KINDS[1:]])),
    )


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and a threshold for each kind."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def score(self, candidate: Column) -> Column:
        """The probability that ``candidate``, a struct holding the features, is personal data."""
        def branch(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, limit, left, right = node
            return F.when(candidate[FEATURES[feature]] <= limit, branch(left)).otherwise(branch(right))

        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            margin = margin + branch(tree) * weight
        return 1 / (1 + F.exp(-2 * margin))


def _as_tuples(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()), _as_tuples(node.leftChild()), _as_tuples(node.rightChild()))


def fit_candidate_model(docs: DataFrame, trees: int = 12, depth: int = 4, precision: float = 0.95) -> CandidateModel | None:
    """Learn to tell personal data from other candidates.

    Trains on the candidates of all documents. Those with the same features
    are counted and become one weighted row, so what is learned from is as
    small as the variety of formats. A fifth of the candidates is held out,
    and each kind's threshold is the lowest score at which ``precision`` of
    the held-out candidates at or above it are confirmed. Returns None where
    confirmed or unconfirmed candidates are lacking; then only the strict
    patterns apply.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    strict = _strict(F.col("text"))
    found = texts.select(
        F.xxhash64("text").alias("part"), _candidates(F.col("text")).alias("candidates"),
        *[spans.alias(f"strict_{kind}") for kind, spans in strict.items()],
    )

    # A candidate is confirmed by a strict span of its own kind.
    def labelled(kind: str) -> Column:
        return _with_touches(F.filter("candidates", lambda c: c["name"] == kind), F.col(f"strict_{kind}"))

    rows = found.select("part", F.explode_outer(F.concat(*map(labelled, KINDS))).alias("x")).where("x is not null").select(
        "part", F.col("x.touches").cast("double").alias("label"), "x.c.*"
    )
    held_out = (F.pmod(F.xxhash64("part", "start"), F.lit(5)) == 0).alias("held_out")
    rows = rows.groupBy(held_out, "name", "label", *FEATURES).agg(F.count("*").cast("double").alias("n")).persist()
    train = rows.where(~F.col("held_out"))
    if train.select("label").distinct().count() < 2:
        rows.unpersist()
        return None
    fitted = GBTClassifier(
        labelCol="label", weightCol="n", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, checkpointInterval=-1
    ).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train).select("features", "label", "n"))
    model = CandidateModel(
        tuple(_as_tuples(t._java_obj.rootNode()) for t in fitted.trees), tuple(fitted.treeWeights), {}
    )
    scored = rows.where("held_out").select(
        "name", "label", "n", F.floor(model.score(F.struct(*FEATURES)) * 100).alias("percent")
    )
    counts = scored.groupBy("name", "percent").agg(
        F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")
    ).collect()
    rows.unpersist()
    for kind in KINDS:
        total = right = 0
        for row in sorted((r for r in counts if r["name"] == kind), key=lambda r: -r["percent"]):
            total, right = total + row["n"], right + row["right"]
            if right >= precision * total:
                model.thresholds[kind] = row["percent"] / 100
    return model


def find_personal_data(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """Add ``strict_spans`` and ``spans``, arrays of (start, rank, end), to each document.

    ``rank`` is the position in ``KINDS``; offsets count code points, ends are
    exclusive, and both arrays are in order of start, then kind. ``spans``
    holds the strict spans and the candidates that the model selects; it may
    overlap where two kinds share digits. NULL and empty texts have no spans.
    Rows are judged one by one, so repeated rows and ids do not matter, and
    other columns stay as they are, except that these two names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = {f"__{kind}": spans for kind, spans in _strict(text).items()}
    if model and model.thresholds:
        strict["__candidates"] = _candidates(text)
    found = docs.withColumns(strict)

    def span(s: Column, rank) -> Column:
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"))

    def of_kind(rank: int) -> Column:
        return F.transform(f"__{KINDS[rank]}", lambda s: span(s, F.lit(rank)))

    found = found.withColumn("strict_spans", F.sort_array(F.concat(*map(of_kind, range(len(KINDS))))))
    if model and model.thresholds:
        def chosen(c: Column) -> Column:
            limit = F.lit(2.0)
            for kind, least in model.thresholds.items():
                limit = F.when(c["name"] == kind, F.lit(least)).otherwise(limit)
            return model.score(c) >= limit

        free = F.filter(_with_touches(F.filter("__candidates", chosen), F.col("strict_spans")), lambda x: ~x["touches"])
        more = F.transform(free, lambda x: span(x["c"], x["c"]["kind"].cast("int")))
        spans = F.sort_array(F.concat("strict_spans", more))
    else:
        spans = F.col("strict_spans")
    return found.withColumn("spans", spans).drop(*strict)


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """Replace each piece of personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one mark, named for the first. NULL stays NULL.
    All columns and rows are kept.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col("text")

    # The text is cut into stretches first, as finding a place in it takes longer the further back it is.
    def cut(at: Column, s: Column) -> tuple[Column, Column]:
        apart = s["start"] >= at
        piece = F.struct(at.alias("start"), s["start"].alias("end"), F.get(names, s["rank"]).alias("mark"))
        none = F.array().cast("array<struct<start:int,end:int,mark:string>>")
        return F.greatest(at, s["end"]), F.when(apart, F.array(piece)).otherwise(none)

    def written(pieces: Column) -> Column:
        def stretch(i: Column) -> Column:
            part = F.slice(pieces, i, F.lit(FOLD_BLOCK))
            first, last = part[0]["start"], F.element_at(part, -1)["end"]
            return let(F.struct(part.alias("part"), first.alias("first"), F.substring(text, first + 1, last - first).alias("here")), lambda x: F.array_join(
                F.transform(x["part"], lambda p: F.concat(
                    F.substring(x["here"], p["start"] - x["first"] + 1, p["end"] - p["start"]), p["mark"]
                )), "",
            ))

        return F.array_join(F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(FOLD_BLOCK)), stretch), "")

    end = F.array_max(F.transform("__spans", lambda s: s["end"]))
    pieces = fold(F.col("__spans"), F.lit(0), cut, "struct<start:int,end:int,mark:string>")
    whole = F.concat(let(pieces, written), F.substring(text, end + 1, F.length(text)))
    found = find_personal_data(docs.select("text", F.struct("*").alias("__row")), model)
    found = found.select("__row", "text", F.col("spans").alias("__spans"))
    clean = F.when(F.size("__spans") > 0, whole).otherwise(text)
    return found.select(*[(clean if c == "text" else F.col("__row")[c]).alias(c) for c in docs.columns])
