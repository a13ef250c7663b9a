import hashlib
from collections import Counter

import pytest

from tidemark.llm import repeats


def expected(documents, width=400):
    texts = [(i, (t or "").encode()) for i, t in documents]
    seen = Counter(t[p:p + width] for _, t in texts for p in range(len(t) - width + 1))
    out = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - width + 1):
            if seen[text[p:p + width]] > 1:
                gone[p:p + width] = b"\1" * width
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def passages(texts):
    """Made-up texts with passages whose ends, surroundings and lengths differ by a few bytes."""
    body = texts[-1].encode()[:1500].decode("utf-8", "ignore")
    out = [f"{k} {body[k:k + 395 + 3 * k]} {k * 7}" for k in range(12)]
    out += [body[900:] * 2, "ab" * 600, "x" * 401, "x" * 399, texts[-1][:20_000] + body[:700]]
    return texts[:-1] + out


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_bytes_match_comparing_all_windows(spark, folder, passages, crowd, monkeypatch):
    documents = list(enumerate(passages))
    monkeypatch.setattr(repeats, "remove_repeats", lambda d, f=repeats.remove_repeats: f(d, crowd=crowd))
    rows = repeats.documents_without_repeats(spark, folder(documents=documents)).collect()
    assert sorted(map(tuple, rows)) == expected(documents)


def test_anchors_do_not_depend_on_blocks(passages, monkeypatch):
    data = max(passages, key=lambda t: len(t or "")).encode()
    covered = [(gram, at) for gram, at, first, last in repeats.anchors(data) for _ in range(first, last + 1)]
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    assert covered == [(gram, at) for gram, at, first, last in repeats.anchors(data) for _ in range(first, last + 1)]
    assert len(covered) == len(data) - 399


def test_intervals_form_the_tree():
    assert set(repeats.prefix_intervals([b"a", b"ab", b"abc", b"abd", b"b"])) == {(1, 0, 3), (2, 1, 3)}


def test_empty_tables_and_repeated_rows(spark, folder):
    assert repeats.documents_without_repeats(spark, folder(documents=[])).count() == 0
    documents = [(1, "word " * 100), (1, "word " * 100), (2, None), (3, "")]
    rows = repeats.documents_without_repeats(spark, folder(documents=documents)).collect()
    assert sorted(map(tuple, rows)) == expected(documents)


def test_texts_without_an_id_count(spark, folder):
    passage = "".join(f"{i * i} " for i in range(100))[:450]
    documents = [(None, "one " + passage), (2, passage + " two")]
    rows = repeats.documents_without_repeats(spark, folder(documents=documents)).collect()
    assert sorted((r.doc_id or 0, *r[1:]) for r in rows) == expected([(i or 0, t) for i, t in documents])
    assert all(r.n_removed == 450 for r in rows)
