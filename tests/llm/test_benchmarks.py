import hashlib
import re

from tidemark.llm import benchmarks


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(documents, items):
    out = []
    for doc_id, text in documents:
        have, hit, ids = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            width = min(10, len(wanted))
            windows = {tuple(wanted[i:i + width]) for i in range(len(wanted) - width + 1)} if wanted else set()
            for i in range(len(have) - width + 1):
                if tuple(have[i:i + width]) in windows:
                    hit |= set(range(i, i + width))
                    ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((doc_id, len(have), len(hit), len(ids), digest, bool(hit)))
    return sorted(out)


def test_windows_of_items_are_found_everywhere(spark, folder, texts, monkeypatch):
    documents = list(enumerate(texts[:-1]))
    passage = texts[10].split(" ")
    items = [(1, " ".join(passage[:14])), (2, texts[25]), (10, "One, TWO!"), (3, None), (4, ""), (5, "not in any text"),
             (2, texts[25]), (6, texts[31] + " more")]
    path = folder(documents=documents, benchmark=items)
    rows = benchmarks.contaminated_documents(spark, path)
    assert sorted(map(tuple, rows.collect())) == expected(documents, items)
    assert rows.where("contaminated").count() > 3
    monkeypatch.setattr(benchmarks, "BLOCK_WORDS", 15)
    assert sorted(map(tuple, benchmarks.contaminated_documents(spark, path).collect())) == expected(documents, items)


def test_empty_tables(spark, folder):
    path = folder(documents=[(1, "some text"), (1, "some text"), (None, None)], benchmark=[])
    assert [r.contaminated for r in benchmarks.contaminated_documents(spark, path).collect()] == [False] * 3
    assert benchmarks.contaminated_documents(spark, folder(documents=[], benchmark=[(1, "a")])).count() == 0
