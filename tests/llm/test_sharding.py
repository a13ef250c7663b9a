import zlib

from tidemark.llm import sharding


def test_shards_are_even_and_gapless(spark, folder, texts):
    texts = texts[:-1] + ["the same text"] * 60
    rows = sharding.sharded_documents(spark, folder(documents=list(enumerate(texts)))).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = dict.fromkeys(range(8), 0)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "bytes")
        sizes[row.shard] += row.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    for shard in sizes:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_repeated_keys_and_an_empty_table(spark, folder):
    path = folder(documents=[(1, "a")] * 50 + [(None, None)] * 3)
    rows = sharding.sharded_documents(spark, path).collect()
    assert len(rows) == 53 and len({(r.shard, r.slot) for r in rows}) == 53
    assert sharding.sharded_documents(spark, folder(documents=[])).count() == 0
