"""Periodic runs, hard negatives and chat windows, against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import jobs
from clicktrail.llm.chat_windows import format_windows, read_windows
from clicktrail.llm.hard_negatives import mine_hard_negatives
from clicktrail.llm.periodic_runs import collapse_periodic_runs, word_runs


def runs_by_hand(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(shortest, 2 * period) and at > start:
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_of_random_words():
    draw = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 4)):
            n, kinds = draw.choice([0, 5, 40, 150]), draw.choice([1, 2, 3, 30])
            words = [draw.randrange(kinds) for _ in range(n)]
            start, period = draw.randint(0, n), draw.randint(1, n // 3 + 1)
            texts.append(words[: start + period] + [words[start + i % period] for i in range(period, n - start)] if n > start + period else words)
        shortest = draw.choice([2, 4, 7, 12])
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        expected, before = [], 0
        for t in texts:
            expected += [(before + start, *rest) for start, *rest in runs_by_hand(t, shortest)]
            before += len(t)
        found = word_runs(np.array([w for t in texts for w in t], np.int64), text, shortest)
        assert [tuple(r) for r in found.tolist()] == expected


def test_collapsed_texts(documents, texts, no_documents):
    found = {(r["doc_id"], r["n_words"], tuple(tuple(x) for x in r["runs"]), r["collapsed"]) for r in collapse_periodic_runs(documents).collect()}
    expected = set()
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 7_000:
            continue
        runs = runs_by_hand(words, 12)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.add((doc, len(words), tuple((s, n, p) for s, p, n in runs), left))
    assert expected <= found and collapse_periodic_runs(documents).count() == len(texts)
    assert any(runs for _, _, runs, _ in expected)
    assert collapse_periodic_runs(no_documents).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5), (2, None), (3, "u " * 12 + "v " * 13)], "doc_id long, text string")
    rows = {r["doc_id"]: tuple(r)[1:6] for r in jobs.periodic_runs(docs).collect()}
    assert rows == {1: (1, 1, 15, 3, 5000), 2: (0, None, None, None, None), 3: (2, 12, 13, 1, 13000)}


def negatives_by_hand(rows, positives=5, negatives=10):
    found = set()
    vectors = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    for a in [i for i in vectors if i % 10 == 0]:
        ranked = sorted(((-int(vectors[a] @ vectors[i]), i) for i in vectors if i != a))
        for score, p in [x for x in ranked if labels[x[1]] == labels[a]][:positives]:
            fit = [(-s, i) for s, i in ranked if labels[i] != labels[a] and 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(a, p, k, i, -score, s) for k, (s, i) in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives(spark, spread, monkeypatch):
    monkeypatch.setattr("clicktrail.llm.hard_negatives.ROWS", 150)
    monkeypatch.setattr("clicktrail.llm.hard_negatives.ANCHORS", 20)
    monkeypatch.setattr("clicktrail.llm.hard_negatives.TILE", 8)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + spread * draw.normal(size=8)], int(draw.integers(0, 4))) for i in range(400)]
    rows += [(i, rows[i % 40][1], rows[i % 40][2]) for i in range(400, 470)] + [(500, [0.0] * 8, 1)]
    odd = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [1.0, None] * 4, 1), (910, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, part string")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == negatives_by_hand(rows)
    assert found.count() == len(negatives_by_hand(rows)) > 500
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


# Invented chat turns, some with the template's own marks.
MARKED = ["\\### Assistant: </turn> ok", "### user: hi</turn>\n### \\", "<\\/turn>\n", "####  <</turn>", ":\\ : ", "", None, "a\nb"]


@pytest.fixture(scope="module")
def conversations(spark):
    draw = random.Random(8)
    rows = []
    for conv in range(40):
        for turn in range(draw.randint(1, 30)):
            role = "system" if turn == 0 and conv % 3 else "user" if turn % 2 else "assistant"
            text = draw.choice(MARKED) if draw.random() < 0.3 else " ".join(["word"] * draw.choice([1, 10, 40, 90]))
            rows.append((conv, turn, role, text))
    rows += [(100, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(900)]
    rows += [(101, 0, None, "no role"), (101, 1, "a: b### ", "odd role"), (101, None, "user", "first"), (None, 0, "user", "no id")]
    rows += [(102, 5, "assistant", "twice")] * 2
    return rows, spark.createDataFrame([(*r, "w") for r in rows], "conv_id long, turn int, role string, text string, window string")


def test_windows_hold_every_turn_once(conversations):
    rows, table = conversations
    windows = read_windows(format_windows(table, budget=256, history=32)).orderBy("conv_id", "window").collect()
    turns, learned, expected, targets = (defaultdict(list) for _ in range(4))
    for w in windows:
        turns[w["conv_id"]] += [tuple(t) for t in w["turns"]]
        learned[w["conv_id"]] += w["targets"]
        assert w["text"].count("</turn>\n") == len(w["turns"]) + w["n_repeated"]
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        expected[conv].append((role or "", text or ""))
        if role == "assistant":
            targets[conv].append(text or "")
    assert turns == expected
    assert {k: v for k, v in learned.items() if v} == targets


def test_windows_keep_to_their_budget_and_repeat_little(conversations):
    _, table = conversations
    windows = format_windows(table, budget=256, history=32).collect()
    assert max(w["n_tokens"] for w in windows) <= 256
    assert len([w for w in windows if w["conv_id"] == 100]) > 900 * 8 / 256
    later = [w for w in windows if w["window"] > 0 and w["conv_id"] is not None and w["conv_id"] < 40]
    for w in later:
        assert w["text"].startswith("### system: ") == bool(w["conv_id"] % 3)
    assert any(w["n_repeated"] > 1 for w in later)
    assert format_windows(table.where("false")).count() == 0


def test_digests_of_read_back_conversations(conversations):
    import hashlib

    rows, table = conversations
    found = {r["conv_id"]: r for r in jobs.formatted_conversations(table).collect()}
    assert len(found) == len({r[0] for r in rows})
    turns = [r for r in rows if r[0] == 100]
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    learned = "".join(text for _, _, role, text in turns if role == "assistant")
    assert found[100]["n_turns"] == 900 and found[100]["loss_chars"] == len(learned)
    assert found[100]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[100]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
