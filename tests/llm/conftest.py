from __future__ import annotations

import pytest

# Invented texts: personal data, insults and damaged passages are made up for the tests.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " \
    "seventeen eighteen nineteen twenty twenty-one twenty-two twenty-three twenty-four"
ODD_TEXTS = [
    None, "", " \t\n ", "word", "two words", PASSAGE, PASSAGE, PASSAGE.upper(), PASSAGE + " and a new end",
    "Before it all: " + PASSAGE, PASSAGE + " " + PASSAGE, "x" * 30_000, "a b " * 3_000, "é\u00a0É\u2003ß 漢字 😀 \x1c end <|endoftext|>",
    "mail me.you+x@mail.example.com_b@c.de or a@b, 1.2.3.4.5.6.7.8, 256.1.1.1 and 10.0.0.255.",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559; +1 (042) 555-7845, +12-34 (, +49 30 901820.",
    "a.b.c@" + "d." * 5_000 + "e", "9" * 20_000, "line one\nline one\n\n  \nline two\nline one",
]


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """Real documents and odd ones, with extra columns whose names the operators use themselves."""
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows += [(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(10_005, PASSAGE)]  # a repeated row
    frame = spark.createDataFrame(
        [(i, t, "x", 1.5, "key", 7) for i, t in rows],
        "doc_id long, text string, words string, score double, key string, n_words int",
    )
    return frame.repartition(5).persist()


@pytest.fixture(scope="session")
def texts(documents):
    return [(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
