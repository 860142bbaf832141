"""Toxic spans in text, tagged by a linear-chain conditional random field.

Labels are given for documents, so token labels come first: words and word
beginnings that occur far more often in toxic documents than in others mark
the toxic tokens of toxic documents. On those the field learns how strongly
each such feature speaks for a toxic token, and how toxic tokens follow each
other. The forward-backward pass over a whole text gives each token's
marginal probability. Their sum, the expected number of toxic tokens, gives
the document's score through a curve fitted to the document labels, as one
doubtful word is common in harmless texts. The offending tokens are returned
with their offsets.

Words without a feature all have the same potentials. A run of them is a
power of one 2 x 2 matrix, so the pass costs one step for each word that has
a feature, and the result is the same as over every word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"\p{L}+"
#: Characters of a word's beginning that are a feature of their own.
STEM = 5
#: Most words in a stretch of text that the field learns from.
SEGMENT = 24


@dataclass(frozen=True)
class ToxicField:
    """Feature weights, and the scores of entering (and staying in) the toxic state."""

    weights: dict[str, float]
    bias: float
    enter: float
    stay: float
    leave: float
    #: Log odds of a document with no toxic token, and what each expected one adds.
    none: float = -4.0
    each: float = 4.0

    def score(self, expected: float) -> float:
        """The probability that a document with so many toxic tokens is toxic."""
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.none + self.each * expected))))

    def weight(self, word: str) -> float:
        return self.weights.get(word, 0.0) + self.weights.get(word[:STEM] + "*", 0.0)

    def marginals(self, steps: list[tuple[int, float]], rest: int) -> list[float]:
        """Toxic probabilities of words with a feature.

        ``steps`` has, for each of them, the number of plain words since the
        last one and its weight; ``rest`` plain words follow.
        """
        a, b = 1.0, math.exp(self.enter + self.bias)
        c, d = math.exp(self.leave), math.exp(self.stay + self.bias)
        middle, half = (a + d) / 2, math.sqrt(((a - d) / 2) ** 2 + b * c)
        top, low = middle + half, middle - half
        # A power of the matrix is the sum of its two projections, each times a power of its eigenvalue.
        top_a, top_b, top_c, top_d = (x / (2 * half) for x in (a - low, b, c, d - low))
        ratio = low / top

        def run(n: int) -> tuple[float, float, float, float]:
            """The matrix of n plain words, scaled."""
            rest = ratio**n
            return (
                top_a + rest * (1 - top_a), top_b - rest * top_b, top_c - rest * top_c, top_d + rest * (1 - top_d)
            )

        x, y, forward = 1.0, 0.0, []
        for n, weight in steps:
            gap, boost = run(n), math.exp(min(weight, 50.0))
            x, y = x * gap[0] + y * gap[2], x * gap[1] + y * gap[3]
            x, y = x * a + y * c, (x * b + y * d) * boost
            x, y = x / (x + y), y / (x + y)
            forward.append((gap, boost, x, y))
        gap = run(rest)
        u, v, found = gap[0] + gap[1], gap[2] + gap[3], []
        for gap, boost, x, y in reversed(forward):
            found.append(y * v / (x * u + y * v))
            u, v = a * u + b * boost * v, c * u + d * boost * v
            u, v = gap[0] * u + gap[1] * v, gap[2] * u + gap[3] * v
            u, v = u / (u + v), v / (u + v)
        return found[::-1]


def _lexicon(tokens: DataFrame, size: int) -> dict[str, float]:
    """The features that speak for toxic documents, with their smoothed log odds."""
    counts = tokens.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = (counts[0] or 0) + 1, counts[1] - (counts[0] or 0) + 1
    words = tokens.select("toxic", F.explode("words").alias("word"))
    stems = words.where(F.length("word") > STEM).select(
        "toxic", F.concat(F.substring("word", 1, STEM), F.lit("*")).alias("word"), F.col("word").alias("whole")
    )
    # A beginning counts if several words share it.
    stems = stems.groupBy("word").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n"), F.count_distinct("whole").alias("forms")
    ).where("forms > 1")
    found = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).union(stems.drop("forms"))
    clean_with = F.col("n") - F.col("t")
    odds = F.log((F.col("t") + 0.1) / toxic) - F.log((clean_with + 0.1) / clean)
    # Log-likelihood ratio against chance: rare words that happen to be in a few toxic documents stay out.
    share = toxic / (toxic + clean)
    surprise = 2 * sum(
        F.when(x > 0, x * F.log(x / (F.col("n") * p))).otherwise(0.0) for x, p in ((F.col("t"), share), (clean_with, 1 - share))
    )
    top = found.where(surprise > 25).select("word", odds.alias("odds")).where("odds > 2.5").orderBy(F.desc("odds"), "word")
    return {r["word"]: r["odds"] for r in top.limit(size).collect()}


def _segments(lexicon: dict[str, float], limit: float):
    """Cut texts into segments of up to ``SEGMENT`` words, keep those with features, and label their tokens."""

    def run(batches):
        for batch in batches:
            ids, labels = [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = regex.findall(WORD, (text or "").lower())
                marked = [max(lexicon.get(w, 0.0), lexicon.get(w[:STEM] + "*", 0.0)) for w in words]
                for at in range(0, len(words), SEGMENT):
                    odds = marked[at : at + SEGMENT]
                    if max(odds) > 0:
                        ids.append(words[at : at + SEGMENT])
                        labels.append([int(bool(toxic) and x >= limit) for x in odds])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.int32()))], ["words", "labels"]
            )

    return run


def _train(words: list[list[str]], marks: list[list[int]], lexicon: dict[str, float], rounds: int = 150) -> ToxicField:
    """Maximise the likelihood of the token labels by gradient steps over all segments at once.

    Shorter segments are padded; ``there`` tells their words from the padding, which adds nothing.
    """
    names = {f: i for i, f in enumerate(lexicon)}
    none = len(names)
    sizes = np.array([len(ws) for ws in words])
    n, length = len(words), int(sizes.max())
    there = np.arange(length) < sizes[:, None]
    whole, stem, labels = np.full((n, length), none), np.full((n, length), none), np.zeros((n, length), int)
    whole[there] = [names.get(w, none) for ws in words for w in ws]
    stem[there] = [names.get(w[:STEM] + "*", none) for ws in words for w in ws]
    labels[there] = [x for xs in marks for x in xs]
    # Parameters: feature weights, then bias, enter, leave, stay.
    values = np.zeros(none + 5)
    values[:none] = 1.0
    values[none + 1 :] = -3.0, -1.0, 0.0, 0.0
    before = np.concatenate([np.zeros((n, 1), int), labels[:, :-1]], axis=1)
    m1, m2 = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        values[none] = 0.0
        own = values[whole] + values[stem] + values[none + 1]
        enter, leave, stay = values[none + 2 :]
        move = np.array([[0.0, enter], [leave, stay]])
        forward, back = np.zeros((length, n, 2)), np.zeros((length, n, 2))
        pair = np.zeros((2, 2))
        emit = np.stack([np.zeros_like(own), own], axis=2).transpose(1, 0, 2)
        state = move[0] + emit[0]
        forward[0] = state
        for t in range(1, length):
            ahead = np.logaddexp(state[:, :1] + move[0], state[:, 1:] + move[1]) + emit[t]
            state = np.where(there[:, t, None], ahead, state)
            forward[t] = state
        total = np.logaddexp(state[:, 0], state[:, 1])
        for t in range(length - 2, -1, -1):
            ahead = emit[t + 1] + back[t + 1]
            more = there[:, t + 1]
            back[t][more] = np.stack([np.logaddexp(*(move[i] + ahead[more]).T) for i in (0, 1)], axis=1)
            pair += np.exp(forward[t][more, :, None] + move + ahead[more, None, :] - total[more, None, None]).sum(axis=0)
        toxic = np.exp(forward[:, :, 1] + back[:, :, 1] - total).T * there
        pair[0, 1] += toxic[:, 0].sum()
        missing = labels - toxic
        slope = np.bincount(whole.ravel(), missing.ravel(), none + 5) + np.bincount(stem.ravel(), missing.ravel(), none + 5)
        slope[none + 1] = missing.sum()
        slope[none + 2 :] = [
            ((before == a) & (labels == b) & there).sum() - pair[a, b] for a, b in ((0, 1), (1, 0), (1, 1))
        ]
        slope -= 0.05 * values
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.99 * m2 + 0.01 * slope**2
        values += 0.2 * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-8)
    bias, enter, leave, stay = (float(x) for x in values[none + 1 :])
    # Features that hardly change a potential would only make the pass over a text longer.
    return ToxicField({f: float(values[i]) for f, i in names.items() if values[i] > 1}, bias, enter, stay, leave)


def fit_toxic_field(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, lexicon_size: int = 20_000, segments: int = 20_000
) -> ToxicField | None:
    """Learn from documents whose ``labels`` say whether they are ``toxic`` (0 or 1).

    Uses at most ``sample_docs`` labelled documents, chosen by a hash of the
    id; at most ``lexicon_size`` features, ``segments`` stretches of words
    and one number for each document of the sample reach the driver. Returns
    None where no feature tells toxic documents apart.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)))
    lexicon = _lexicon(sample.select("toxic", words.alias("words")), lexicon_size)
    rows = (
        sample.mapInArrow(_segments(lexicon, 3.0), "words array<string>, labels array<int>")
        .orderBy(F.xxhash64("words")).limit(segments).collect()
        if lexicon
        else []
    )
    if not rows:
        sample.unpersist()
        return None
    field = _train([r["words"] for r in rows], [r["labels"] for r in rows], lexicon)
    tagged = tag_toxic_spans(sample, field).select("toxic", "expected").collect()
    sample.unpersist()
    none, each = _fit_curve(np.array([r["expected"] for r in tagged]), np.array([r["toxic"] for r in tagged]))
    return replace(field, none=none, each=each)


def _fit_curve(expected: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the expected number of toxic tokens, by Newton steps."""
    inputs, values = np.stack([np.ones_like(expected), np.minimum(expected, 5)], axis=1), np.array([-3.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ values))
        slope = inputs.T @ (toxic - p) - 0.01 * values
        values = values + np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + 0.01 * np.eye(2), slope)
    return float(values[0]), float(values[1])


def tag_toxic_spans(docs: DataFrame, field: ToxicField | None) -> DataFrame:
    """Add ``score`` (0 to 1), ``expected`` and ``toxic_spans`` to each document.

    ``expected`` is the expected number of toxic tokens. ``toxic_spans`` lists the tokens that are toxic with a probability of at
    least one half, as (start, end, probability), offsets in code points.
    Whole texts are read. NULL and empty texts have no spans and the score of
    a text without toxic tokens; where ``field`` is None, all scores are 0. All rows and columns stay; columns of
    these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "expected", "toxic_spans")]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def judge(text: str, known: dict[str, float]) -> tuple[float, list[dict]]:
        lower = text.lower()
        words = regex.findall(WORD, lower)
        if len(known) > 500_000:
            known.clear()
        for w in set(words):
            if w not in known:
                known[w] = field.weight(w)
        weights = np.fromiter(map(known.__getitem__, words), float, len(words))
        active = np.flatnonzero(weights)
        if not len(active):
            return 0.0, []
        gaps = np.diff(active, prepend=-1) - 1
        found = field.marginals(list(zip(gaps.tolist(), weights[active].tolist())), len(words) - 1 - int(active[-1]))
        expected = sum(found)
        likely = {i: p for i, p in zip(active.tolist(), found) if p >= 0.5}
        if not likely:
            return expected, []
        # Lower-casing can lengthen a text; then offsets are those of the words as written.
        places = regex.finditer(WORD, lower if len(lower) == len(text) else text)
        return expected, [
            {"start": m.start(), "end": m.end(), "probability": likely[i]} for i, m in enumerate(places) if i in likely
        ]

    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            found = [judge(t, known) if t and field else (0.0, []) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in kept],
                    pa.array([field.score(x) if field else 0.0 for x, _ in found], pa.float64()),
                    pa.array([x for x, _ in found], pa.float64()), pa.array([x for _, x in found], span),
                ],
                [*kept, "score", "expected", "toxic_spans"],
            )

    spans = T.StructType().add("start", "integer").add("end", "integer").add("probability", "double")
    schema = docs.select(*kept).schema.add("score", "double").add("expected", "double").add("toxic_spans", T.ArrayType(spans))
    return docs.mapInArrow(run, schema)
