import hashlib
from collections import defaultdict

from tidemark.llm import lines

SPACE = " \t\n\x0b\x0c\r"


def expected(documents):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in documents:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.append((doc_id, len(all_lines), len(all_lines) - len(kept), digest))
    return sorted(out)


def test_shared_lines_stay_in_one_document(spark, folder, texts):
    documents = list(enumerate(texts))
    rows = lines.documents_without_shared_lines(spark, folder(documents=documents)).collect()
    assert sorted(map(tuple, rows)) == expected(documents)
    assert sum(r.n_dropped for r in rows) > 20


def test_a_full_filter_changes_nothing(spark, folder, texts):
    documents = list(enumerate(texts))
    table = spark.read.parquet(folder(documents=documents) + "/documents.parquet")
    left = {r.doc_id: r for r in lines.drop_shared_lines(table, filter_bits=1 << 8).collect()}
    assert [(i, left[i].n_lines, left[i].n_dropped) for i in sorted(left)] == [r[:3] for r in expected(documents)]


def test_repeated_rows_count_once_and_empty_tables_stay_empty(spark, folder):
    line = "a line of more than twenty characters"
    path = folder(documents=[(1, line)] * 3 + [(2, line), (None, line), (None, None)])
    rows = lines.documents_without_shared_lines(spark, path).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 0)]
    assert lines.documents_without_shared_lines(spark, folder(documents=[])).count() == 0
