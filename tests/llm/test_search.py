import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, queries, best):
    bags = [(i, Counter(terms(text))) for i, text in documents]
    bags = [(i, bag) for i, bag in bags if bag]
    n, words, holders = len(bags), sum(sum(bag.values()) for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in queries:
        scored = []
        for i, bag in bags:
            norm = 100 - 50 + 50 * sum(bag.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 20 * norm))
                        for t in set(terms(text)) if t in bag)
            if score:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:best], 1)]
    return out


@pytest.mark.parametrize("block_words", [1, 400, 1 << 22])
def test_ranking_matches_scoring_every_document(spark, texts, monkeypatch, block_words):
    monkeypatch.setattr(search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(search, "QUERIES", 7)
    draw = random.Random(3)
    common, rare = "a b c d e f".split(), [f"w{i}" for i in range(60)]
    documents = list(enumerate(texts)) + [(None, "a w1")] + [
        (1000 + i, " ".join(draw.choices(common, k=draw.randint(1, 20)) + draw.choices(rare, k=draw.randint(0, 4)))) for i in range(300)]
    queries = [(1, "A b, c d e f"), (2, "a w1 w2"), (2, "a w1 w2"), (3, None), (4, "nowhere"), (None, "b\\nW7 e"), (5, texts[20]), (6, texts[33])]
    queries += [(10 + i, " ".join(draw.choices(common + rare, k=8))) for i in range(12)]
    table = spark.createDataFrame([(*row, "kept") for row in documents], "doc_id long, text string, term string").repartition(4)
    found = search.search(table, spark.createDataFrame(queries, "item_id long, text string"), 10).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(documents, queries, 10), key=str)


def test_empty_tables(spark, folder):
    assert search.ranked_documents(spark, folder(documents=[], benchmark=[(1, "a")])).count() == 0
    assert search.ranked_documents(spark, folder(documents=[(1, "a b")], benchmark=[])).count() == 0
