"""The search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from adlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(text):
    return Counter(term.translate(LOWER) for term in TERM.findall(text or ""))


def plain_search(docs, items, most):
    counts = [(doc_id, counted(text)) for doc_id, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for term, k in holding.items()}
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            length = 25 + 75 * c.total() * n // total if c else 0
            score = sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, times in counted(text).items() if t in c)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:most], 1):
            yield item_id, rank, doc_id, -score


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, so that scores tie, and with odd characters; one is very long."""
    rnd = random.Random(8)
    words = ["the", "The", "a", "été", "Été", "日本", "x1", "1", "_", "\x1f", "rare"] + [f"w{k}" for k in range(60)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(0, 60))) for _ in range(300)]
    return made + made[:40] * 3 + [None, "", "- -", " ".join(rnd.choices(words, k=50_000))]


def test_best_documents_equal_a_plain_search(spark, texts):
    docs = [*enumerate(texts), (None, "rare w1"), (5, texts[5])]
    items = [(k, text) for k, text in enumerate(texts[:30])] + [(40, "the the rare"), (41, "nowhere"), (42, ""), (None, "été w3")]
    table = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, score long, rank string").repartition(7)
    asked = spark.createDataFrame([*items, items[0], (50, None)], "item_id long, text string")
    found = [tuple(row) for row in lexical_search.search(table, asked).collect()]
    assert sorted(found, key=str) == sorted(plain_search(docs, items, 10), key=str)


def test_blocks_of_items_change_nothing(spark, texts, monkeypatch):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    asked = docs.where("doc_id < 12").withColumnRenamed("doc_id", "item_id")
    whole = lexical_search.search(docs, asked, 3).collect()
    split = lexical_search.blocks
    monkeypatch.setattr(lexical_search, "blocks", lambda items: split(items, 500))
    assert sorted(lexical_search.search(docs, asked, 3).collect()) == sorted(whole)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
