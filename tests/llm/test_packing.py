import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing


def test_whole_documents_fill_sequences_without_gaps(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up odd texts: a special token in the text, and white space of every kind around spaces.
    odd = ["a <|endoftext|> b", "a  b", "a \nb", " a b ", "don't  stop \u00a0 x", "x\u2003 y", "a\x1c b", "  "]
    documents = list(enumerate(texts + odd))
    rows = packing.packed_documents(spark, folder(documents=documents)).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_document[doc_id], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert [p.start for p in pieces] == list(np.cumsum([0, *[p.length for p in pieces]])[:-1])
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == 2048 for p in pieces[1:])
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == list(np.cumsum([0, *[n for _, n in places]])[:-1])
        assert sum(n for _, n in places) <= 2048
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 2048) + 1


@pytest.mark.parametrize("counts", [{5: 2, 3: 1, 8: 1}, {7: 3}, {4: 1, 9: 1, 2: 4}, {1: 3}])
def test_fullest_combination_matches_trying_all(counts):
    import itertools
    pool = [length for length, n in counts.items() for _ in range(n)]
    rest = list(pool)
    rest.remove(max(pool))
    best = max(s for k in range(len(rest) + 1) for c in itertools.combinations(rest, k) if (s := sum(c) + max(pool)) <= 11)
    chosen = packing.fullest(counts, 11)
    assert sum(length * n for length, n in chosen.items()) == best
    assert all(n <= counts[length] for length, n in chosen.items())


def test_equal_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(3,)] * 7 + [(10,)], "length long")
    packed = packing.pack(rows, 10).collect()
    assert len(packed) == 8 and len({r.sequence_id for r in packed}) == 4
    assert len({(r.sequence_id, r.offset) for r in packed}) == 8
    assert packing.pack(rows.limit(0), 10).count() == 0
