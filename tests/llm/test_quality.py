import math
import re
from collections import Counter

import pytest

from tidemark.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_statistics_match_plain_counting(texts):
    for text in [*texts[:-1], "a b a b a b", "x\nx\n x\nx", "<a> & | é\x0b\x0b é", "a a a a"]:
        assert quality.text_statistics(text)[:5] == expected(text)


def test_bound_is_the_exact_binomial_tail():
    for n, rate, chance in [(10, 0.3, 0.05), (200, 0.02, 0.01), (900, 0.004, 0.03), (5, 0.5, 0.9)]:
        tail = [sum(math.comb(n, i) * rate**i * (1 - rate)**(n - i) for i in range(k + 1)) for k in range(n + 1)]
        assert quality.most_rejections(n, rate, chance) == max([k for k in range(n) if tail[k] <= chance], default=-1)


@pytest.fixture()
def labelled(texts):
    """Made-up prose and, every tenth document, prose with a symbol behind each word."""
    prose = [" ".join(f"w{(i * k * k + k) % 997}" for k in range(80)) for i in range(1, 5001)]
    documents = [(i, t.replace(" ", "### ") if i % 10 == 0 else t, "en") for i, t in enumerate(prose)]
    return documents, [(i, int(i % 10 != 0), 0) for i, _, _ in documents if i % 5 != 1]


def test_junk_goes_and_good_documents_stay(spark, folder, labelled):
    documents, labels = labelled
    rows = quality.judged_documents(spark, folder(documents=documents, labels=labels)).collect()
    assert len(rows) == 5000
    assert all(r.kept == (r.doc_id % 10 != 0) for r in rows if not r.base_failed)


def test_without_labels_only_the_base_rules_reject(spark, folder, texts):
    documents = [(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)] + [(None, None, None), (3, texts[3], "en")]
    rows = quality.judged_documents(spark, folder(documents=documents, labels=[(1, None, None), (None, 1, 0)])).collect()
    assert len(rows) == len(documents) and all(r.kept != r.base_failed for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert quality.judged_documents(spark, folder(documents=[], labels=[])).count() == 0


def test_a_language_with_few_labels_loses_its_junk(spark, folder, labelled):
    documents, labels = labelled
    few = [(i, t, "es") for i, t, _ in documents[:130]] + [(i, t, ["en", "de", "fr"][i % 3]) for i, t, _ in documents[130:160]]
    rows = quality.judged_documents(spark, folder(documents=few, labels=[(i, int(i % 10 != 0), 0) for i in range(130)])).collect()
    assert all(r.kept == (r.doc_id % 10 != 0) for r in rows if r.doc_id < 130 and not r.base_failed)
    assert sum(not r.base_failed for r in rows) > 100
