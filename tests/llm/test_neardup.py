import re

import numpy as np
import pytest

from tidemark.llm import neardup
from tidemark.llm.components import components


def expected(documents):
    sets = {}
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        width = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return [(i, len(sets[i]), group[i], i == group[i]) for i in sorted(sets)]


@pytest.fixture(scope="module")
def chains():
    """Made-up chains of texts: each differs a little from the last, so their ends differ much."""
    draw = np.random.RandomState(2)
    out = []
    for _ in range(6):
        words = [f"w{i}" for i in draw.randint(0, 10**6, 120)]
        for _ in range(12):
            words[draw.randint(0, 120)] = f"x{draw.randint(0, 10**6)}"
            out.append(" ".join(words))
    return out


def test_groups_match_comparing_all_pairs(spark, folder, texts, chains):
    documents = [(7 * i % 1009, t) for i, t in enumerate(texts[:-1] + chains)]
    rows = neardup.grouped_documents(spark, folder(documents=documents)).collect()
    assert sorted(map(tuple, rows)) == expected(documents)
    assert len({r.component_id for r in rows}) < len(rows) - 60


def test_a_loose_group_of_long_and_short_texts(spark, folder):
    """Made-up copies of two texts, changed so much that only some pairs are links."""
    draw, out = np.random.RandomState(5), []
    for size, changes in ((150, 6), (1800, 60)):
        words = [f"w{i}" for i in draw.randint(0, 10**6, size)]
        for _ in range(25):
            copy = list(words)
            for at in draw.randint(0, size, draw.randint(0, changes)):
                copy[at] = f"x{draw.randint(0, 10**6)}"
            out.append(" ".join(copy))
    documents = list(enumerate(out))
    rows = neardup.grouped_documents(spark, folder(documents=documents)).collect()
    assert sorted(map(tuple, rows)) == expected(documents)


def test_empty_tables_and_repeated_rows(spark, folder):
    assert neardup.grouped_documents(spark, folder(documents=[])).count() == 0
    rows = neardup.grouped_documents(spark, folder(documents=[(4, "a b")] * 2 + [(5, "A  b"), (6, None), (7, " ")])).collect()
    assert sorted(map(tuple, rows)) == [(4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True), (7, 0, 7, True)]


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)] + [(500, 400), (400, 400)], "a long, b long")
    assert {tuple(r) for r in components(path).collect()} == {(i, 0) for i in range(1, 101)} | {(500, 400)}


def test_near_copies_without_an_id_are_linked(spark, folder, chains):
    copies = [(None, chains[0]), (None, chains[1]), (5, chains[12]), (None, chains[13]), (None, None)]
    rows = neardup.grouped_documents(spark, folder(documents=copies)).collect()
    assert sorted([(r.doc_id, r.component_id, r.kept) for r in rows], key=str) == [
        (5, 5, True), (None, 5, False), (None, None, False), (None, None, True), (None, None, True)]
