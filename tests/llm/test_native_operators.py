"""Operators made of column expressions, against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from clicktrail.llm import personal_data as pii
from clicktrail.llm.decontamination import drop_contaminated, find_benchmark_passages
from clicktrail.llm.quality_rules import apply_quality_rules
from clicktrail.llm.sharding import assign_shards
from clicktrail.llm.url_filter import build_cascade, judge_urls

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = []
    for rank, (pattern, keep) in enumerate(rules):
        if rank == 0 and "@" not in text or rank == 1 and "." not in text:
            continue
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if keep(m.group())]
    return sorted(found)


@pytest.fixture(scope="module")
def candidate_model(documents):
    return pii.fit_candidate_model(documents)


def test_strict_spans_and_redaction(documents, texts, candidate_model, no_documents):
    found = pii.find_personal_data(documents, candidate_model)
    assert [c for c in documents.columns if c not in found.columns] == []
    got = Counter((r["doc_id"], tuple(map(tuple, r["strict_spans"]))) for r in found.collect())
    assert got == Counter((i, tuple(strict_spans(t or ""))) for i, t in texts)
    for row in found.collect():
        assert {tuple(s) for s in row["strict_spans"]} <= {tuple(s) for s in row["spans"]}
    clean = pii.redact(documents, None)
    assert clean.columns == documents.columns
    by_id = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert by_id[10_000] is None and by_id[10_003] == "word"
    assert by_id[10_015].startswith("cards [CARD] and 4111-1111-1111-1112, [CARD]; [PHONE], ")
    assert not [i for i, t in by_id.items() if t and "@mail.example.com" in t]
    assert pii.find_personal_data(no_documents, pii.fit_candidate_model(no_documents)).count() == 0


def test_model_finds_numbers_without_their_country_mark(spark):
    rows = [(i, f"please call +1 ({200 + i}) 555-{1000 + i} today") for i in range(300)]
    rows += [(1000 + i, f"order no {10_000_000 + 7919 * i} was sent") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.fit_candidate_model(docs)
    new = spark.createDataFrame([(1, "or call 1 (777) 555-4321 now"), (2, "order no 55512345 came")], docs.schema)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in pii.find_personal_data(new, model).collect()}
    assert spans == {1: [(8, 3, 24)], 2: []}


def test_model_learns_from_every_document_of_a_large_table(spark):
    # Made-up numbers in a few of 60,000 documents, all outside the third that one hash of the text would pick.
    rows = [(i, f"please call +1 ({200 + i}) 555-{1000 + i} today") for i in range(300)]
    rows += [(1000 + i, f"order no {10_000_000 + 7919 * i} was sent") for i in range(300)]
    few = spark.createDataFrame(rows, "doc_id long, text string").where("pmod(xxhash64(text), 3) != 0")
    model = pii.fit_candidate_model(few.union(spark.range(10_000, 70_000).selectExpr("id", "'no numbers here'")))
    assert model is not None and "phone" in model.thresholds


def benchmark_windows(items) -> dict[tuple, set]:
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    return windows


def test_benchmark_passages(spark, data_dir, documents, texts, no_documents):
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    items += [(900, "Five, six SEVEN eight nine ten eleven twelve thirteen fourteen fifteen!"), (901, "line TWO"), (902, None), (903, "a"), (903, "a")]
    windows = benchmark_windows(items)
    lengths = {len(w) for w in windows}
    wanted = Counter()
    for doc, text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= owners
        wanted[doc, len(words), len(hit), tuple(sorted(found)), bool(hit)] += 1
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(documents, frame)
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got.collect()) == wanted
    assert sum(n for key, n in wanted.items() if key[-1]) > 5
    assert drop_contaminated(documents, frame).count() == sum(n for key, n in wanted.items() if not key[-1])
    assert find_benchmark_passages(no_documents, frame).count() == 0
    assert find_benchmark_passages(documents, frame.where("false")).where("contaminated or n_hit > 0").count() == 0


def test_only_contaminated_texts_are_dropped(spark):
    item = "which of these ten words in a row is the answer"
    rows = [
        (None, f"so {item}"), (None, "clean without an id"), (None, None),
        (1, f"{item} then"), (1, "clean under the same id"), (2, "clean"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(x for x in rows if item not in (x[1] or ""))


def test_quality_rules(documents, texts, no_documents):
    def measures(text):
        text = text or ""
        words = SPACED.findall(text)
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if counts[g] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = apply_quality_rules(documents)
    rows = judged.select("doc_id", *names, "kept").collect()
    assert Counter(tuple(r)[:-1] for r in rows) == Counter((i, *measures(t)) for i, t in texts)
    assert not [r for r in rows if r["base_failed"] and r["kept"]]
    assert apply_quality_rules(no_documents).count() == 0


def test_prose_is_kept_in_any_language(spark):
    prose = {
        "it": "Ieri mattina siamo andati al mercato con la nonna per comprare il pane e la frutta che non era cara, poi siamo tornati a casa.",
        "pl": "Wczoraj rano poszliśmy na targ z babcią i kupiliśmy chleb, a potem wróciliśmy do domu, bo nie było już nic do zrobienia w mieście.",
        "ru": "Вчера утром мы пошли на рынок с бабушкой и купили хлеб, а потом вернулись домой, потому что дел в городе больше не было совсем.",
        "fi": "Eilen aamulla menimme torille isoäidin kanssa ja ostimme leipää, sitten palasimme kotiin, koska kaupungissa ei ollut enää mitään tekemistä meille kaikille tänään.",
    }
    junk = "buy now cheap deals click here fast win prize bonus offer today only free gift card code save more stuff cheap watches"
    docs = spark.createDataFrame([*prose.items(), ("en", junk), (None, prose["it"]), (None, junk)], "lang string, text string")
    kept = Counter((r["lang"], r["text"] == junk) for r in apply_quality_rules(docs).where("kept").collect())
    assert kept == Counter([*((lang, False) for lang in prose), (None, False)])


def test_url_rules(spark):
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    urls = [
        None, "", "no scheme", "http://", "http://Shop.Example.COM/en/1?x=/a#b", "https://www.example.com/en/1", "https://www.example.com/En/1",
        "http://a.b.net/fr/", "http://net/es/x", "http://xnet/es/x", "http://b.com", "http://b.com/?q", "http://b.com/a://c.net/es/", "ftp://x.org/en/",
    ] + [f"https://h{i}.example.{t}/{p}/{i}" for i in range(200) for t in ("com", "net", "org") for p in ("en", "es", "fr")]

    def judge(url):
        host, path = "", ""
        if url and "://" in url:
            rest = re.split("[?#]", url.split("://", 1)[1])[0]
            host, slash, path = rest.partition("/")
            host, path = host.translate(LOWER), slash + path
        fits = [r for r in allow + block if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, "block" if rule in block else "allow"

    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, allow, block).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), allow, block).count() == 0
    assert judge_urls(pages, [], []).where("verdict <> 'allow' or rule is not null").count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 20_000, 7).selectExpr("concat('k', id) as key")
    cascade = build_cascade(listed, universe)
    assert len(cascade.filters) > 1
    found = universe.where(cascade.has(universe["key"]))
    assert found.count() == listed.count() and found.join(listed, "key", "left_anti").count() == 0


def test_shards_are_balanced_and_slots_gapless(spark, documents, texts, no_documents):
    rows = assign_shards(documents, 7).collect()
    assert Counter((r["doc_id"], r["size"] - 16) for r in rows) == Counter((i, len((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(no_documents, 7).count() == 0
    same = spark.createDataFrame([(1 if i % 3 else i, "t" * (i % 50)) for i in range(8_000)], "doc_id long, text string")
    sizes = Counter()
    for r in assign_shards(same, 5).collect():
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 5 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_very_long_texts_of_numbers_and_benchmark_passages(spark):
    """Both took minutes where work grew with the square of the matches in a text."""
    # Invented numbers of a phone's length.
    text = " ".join(f"a +49 30 {i:07d}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = pii.find_personal_data(docs, None).first()["strict_spans"]
    assert len(found) == 20_000 and [tuple(s) for s in found[-1:]] == [(len(text) - 14, 3, len(text))]
    assert pii.redact(docs, None).first()["text"] == " ".join(["a [PHONE]"] * 20_000)

    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, " ".join([item] * 10_000) + " other")], "doc_id long, text string")
    row = find_benchmark_passages(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).first()
    assert (row["n_words"], row["n_hit"]) == (110_001, 110_000)
