"""Operators that run vectorized code in tasks, against plain versions, other libraries or held-out labels."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicktrail.llm import bpe
from clicktrail.llm.components import connected_components
from clicktrail.llm.importance import bucket_count, importance_weights, resample
from clicktrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from clicktrail.llm.repeated_passages import remove_repeated_passages
from clicktrail.llm.toxicity import ToxicField, fit_toxic_field, tag_toxic_spans

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def groups_by_hand(texts, percent=85):
    sets = {}
    for doc, text in texts:
        words = SPACED.findall((text or "").translate(LOWER))
        n = min(5, len(words))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small < percent * large or not sets[a] & sets[b]:
                continue
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


def test_near_duplicates(documents, texts, no_documents):
    got = near_duplicate_groups(documents)
    assert got.count() == len(texts)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == groups_by_hand(texts)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {d for d, x in groups_by_hand(texts).items() if x[2]}
    assert kept.count() == len({r[0] for r in kept.select("doc_id").collect()})
    assert near_duplicate_groups(no_documents).count() == 0


def test_large_groups_of_near_duplicates_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("clicktrail.llm.near_duplicates.BLOCK", 8)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):  # one group around a text, and chains that drift away from it
        copy = list(words)
        copy[draw.randrange(120)] = f"x{i}"
        texts.append((i, " ".join(copy)))
    for chain in range(4):
        drifting = list(words)
        for i in range(25):
            drifting[4 * i : 4 * i + 2] = [f"c{chain}", f"d{i}"]
            texts.append((1000 + 100 * chain + i, " ".join(drifting)))
    draw.shuffle(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_groups(docs).collect()} == groups_by_hand(texts)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [
        (1, first), (1, first), (2, f"{first} end"), (2, "a text of its own under the same id"),
        (None, f"{first} end"), (None, second), (None, second), (None, f"{second} end"),
        (3, third), (None, third), (4, ""), (4, ""), (5, ""), (None, None), (None, None),
    ]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = Counter((r["doc_id"], (r["text"] or "").removesuffix(" end")) for r in kept.collect())
    assert found == Counter(
        [(1, first), (2, rows[3][1]), (None, second), (3, third), (4, ""), (5, ""), (None, ""), (None, "")]
    )


def test_large_group_of_near_copies_is_linked_across_blocks(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(700):
        words = list(base)
        for _ in range(rng.randrange(0, 6)):
            words[rng.randrange(120)] = f"n{rng.random()}"
        texts.append((i, " ".join(words)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_groups(frame).collect()} == groups_by_hand(texts)


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 105), (105, 103), (103, 100), (7, 7), (200, 200), (100, 105)]
    frame = spark.createDataFrame(chain, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 103: 100, 105: 100, 200: 200}


@pytest.mark.parametrize("window", [20, 5])
def test_repeated_passages(documents, texts, no_documents, window):
    seen, wanted = set(), Counter()
    for doc, text in sorted(texts, key=lambda x: (x[0], x[1] is None, x[1] or "")):
        words = SPACED.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            gram = tuple(words[i : i + window])
            if gram in seen:
                gone.update(range(i, i + window))
            seen.add(gram)
        wanted[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(documents, window).collect())) == wanted
    assert sum(key[2] > 0 for key in wanted) > 5
    assert remove_repeated_passages(no_documents, window).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_tokens_equal_those_of_the_tokenizers_library(documents, texts, tokenizer_file, no_documents):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)
    rows = bpe.decode(bpe.encode(documents, tokenizer_file), tokenizer_file).collect()
    wanted = Counter()
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted[doc, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r["doc_id"], bytes(r["token_ids"]), r["decoded"]) for r in rows) == wanted
    assert bpe.encode(no_documents, tokenizer_file).count() == 0


def test_tokens_of_every_kind_of_character(tokenizer_file):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        own = bpe.Tokenizer(file.read())
    rng = random.Random(5)
    letters = [chr(c) for c in [*range(0x250), *range(0x1680, 0x1690), *range(0x2000, 0x2070), *range(0x3000, 0x3050), 0x1F600]]
    texts = ["".join(rng.choice(letters + [" ", " ", "a", "'s", "\n"] * 20) for _ in range(30)) for _ in range(3_000)]
    texts += ["".join(rng.choices("aeinrst", k=rng.randrange(1, 90))) for _ in range(3_000)]
    for text, ids in zip(texts, own.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_marginals_equal_those_over_every_word():
    field = ToxicField({"bad": 6.0, "worse": 9.0}, -3.0, -1.0, 0.5, 0.2)
    words = "a b bad c worse bad d e f g bad h".split()
    active = [i for i, w in enumerate(words) if field.weight(w)]
    gaps = np.diff(active, prepend=-1) - 1
    got = field.marginals([(int(g), field.weight(words[i])) for g, i in zip(gaps, active)], len(words) - 1 - active[-1])
    total, toxic = 0.0, np.zeros(len(words))
    for tags in range(2 ** len(words)):
        tags = [tags >> i & 1 for i in range(len(words))]
        score = sum(
            {(0, 0): 0.0, (0, 1): field.enter, (1, 0): field.leave, (1, 1): field.stay}[a, b] + b * (field.bias + field.weight(w))
            for a, b, w in zip([0, *tags], tags, words)
        )
        total += np.exp(score)
        toxic += np.exp(score) * np.array(tags)
    assert np.allclose(got, (toxic / total)[active])


def test_toxicity_on_held_out_documents(spark, data_dir, documents, no_documents):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    field = fit_toxic_field(docs, labels.where(f"not ({held_out})"))
    tested = tag_toxic_spans(docs.join(labels.where(held_out).select("doc_id", "toxic"), "doc_id"), field)
    counts = Counter((r["toxic"], r["score"] >= 0.5) for r in tested.select("toxic", "score").collect())
    assert counts[1, True] > 0.8 * (counts[1, True] + counts[1, False])
    assert counts[0, True] < 0.01 * (counts[0, True] + counts[0, False])
    for r in tag_toxic_spans(documents, field).where("size(toxic_spans) > 0").limit(5).collect():
        assert all(r["text"][s["start"] : s["end"]].isalpha() for s in r["toxic_spans"])
    assert tag_toxic_spans(documents, None).where("score > 0").count() == 0
    assert tag_toxic_spans(no_documents, field).count() == 0
    assert fit_toxic_field(no_documents, labels.where("false")) is None


def test_toxic_words_are_learned_from_short_comments(spark):
    # Invented comments; "grumblefink" stands for an insult.
    rng = random.Random(2)
    plain = "the weather was fine and we went to see a play about old ships".split()
    rows = []
    for i in range(400):
        toxic = int(i % 4 == 0)
        rows.append((i, " ".join([*rng.choices(plain, k=6), *["grumblefink"] * toxic, *rng.choices(plain, k=3)]), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = tag_toxic_spans(docs, fit_toxic_field(docs.drop("toxic"), docs.drop("text")))
    assert {(r["toxic"], r["score"] >= 0.5, len(r["toxic_spans"])) for r in scored.collect()} == {(0, False, 0), (1, True, 1)}


def test_importance_resampling_prefers_the_target(spark, no_documents):
    rng = random.Random(1)
    kinds = ["sun sea sand wave".split(), "tax law form fee".split()]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=30))) for i in range(600)] + [(601, None), (602, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chosen = resample(importance_weights(docs, docs.where("doc_id % 2 = 0 and doc_id < 100")), 0.4)
    picked = [r["doc_id"] for r in chosen.where("selected").collect()]
    assert len(picked) == round(0.4 * 602) and sum(d % 2 == 0 for d in picked) > 0.98 * len(picked)
    assert {r["log_weight"] for r in chosen.where("doc_id > 600").collect()} == {0.0}
    assert resample(importance_weights(no_documents, docs)).count() == 0


def test_importance_weights_equal_those_worked_out_in_python(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("sun Sea tax law".split(), k=rng.randrange(1, 12)))) for i in range(80)]
    rows += [(80, None), (81, " "), (3, "sun sun")]
    good = {i for i in range(0, 80, 3)}
    grams = []
    for doc, text in rows:
        words = (text or "").lower().split()
        grams.append((doc, [(w,) for w in words] + list(zip(words, words[1:]))))
    raw = Counter(g for _, found in grams for g in found)
    target = Counter(g for doc, found in grams if doc in good for g in found)
    sizes = 10_000 + sum(raw.values()), 10_000 + sum(target.values())
    expected = [
        (doc, len(found), round(sum(math.log((target[g] + 1) / sizes[1]) - math.log((raw[g] + 1) / sizes[0]) for g in found), 9))
        for doc, found in grams
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance_weights(docs, spark.createDataFrame([(i,) for i in good], "doc_id long"))
    assert Counter((r.doc_id, r.n_grams, round(r.log_weight, 9)) for r in got.collect()) == Counter(expected)


def test_buckets_grow_with_the_corpus(spark):
    docs = spark.range(8).selectExpr("id as doc_id", "repeat('word ', 4000000) as text")
    assert bucket_count(docs.where("doc_id = 0")) == round(3 * 20_000_000**0.5)
    assert bucket_count(docs) == round(3 * 160_000_000**0.5)
    assert bucket_count(docs.where("doc_id < 0")) == 10_000
