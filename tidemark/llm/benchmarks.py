"""Find benchmark passages in documents.

A set-containment join with a prefix filter: an item is cut into windows of consecutive words, the
words of a window are ordered by how rare they are in the corpus, and since all of them must occur,
the rarest one is the prefix that a document has to share.  Where it does, its place in the window
fixes where the window would begin and end, and the words there are compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import keeping_others, small_batches, with_columns_from
from tidemark.sources.files import read_table

WINDOW = 10
#: Item words per block.  Blocks are broadcast, so this bounds what an executor holds of the items.
BLOCK_WORDS = 1 << 20
#: Every ASCII byte but a-z, A-Z and 0-9 parts words; A-Z are lower-cased.
_WORD_BYTES = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def item_windows(words: list[bytes], width: int = WINDOW) -> set[tuple[bytes, ...]]:
    """Runs of `width` words; of all words if there are fewer, but some."""
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _blocks(items: DataFrame, width: int) -> Iterator[dict[tuple[bytes, ...], set]]:
    """The items' windows with the ids of the items that hold them, a bounded number at a time."""
    block, size = defaultdict(set), 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = words_of(text)
        for window in item_windows(words, width):
            block[window].add(item_id)
        size += len(words)
        if size >= BLOCK_WORDS:
            yield dict(block)
            block, size = defaultdict(set), 0
    if block:
        yield dict(block)


def word_counts(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of `vocabulary` occurs in all documents."""
    wanted = documents.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(filter(wanted.value.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


@keeping_others("text")
def find_items(documents: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """`documents` (text and any others) with n_words, `hits` and `items` added.

    `hits` are the disjoint runs [start, end) of document words inside occurrences of an item's
    windows, `items` the ids of those items.  Texts without words have neither, equal items all count.
    The items are read in blocks of bounded size; each block sees every document.
    """
    found = documents.select("*", F.lit(None).cast("array<struct<start:int,end:int>>").alias("hits"),
                             F.lit(None).cast("array<bigint>").alias("items"))
    for block in _blocks(items, width):
        found = _find_block(found, block)
    return with_columns_from(found, ["text"], "n_words bigint", lambda text: (len(words_of(text)),)).select(
        *documents.columns, "n_words", *[F.coalesce(c, F.array()).alias(c) for c in ("hits", "items")])


def _find_block(documents: DataFrame, windows: dict[tuple[bytes, ...], set]) -> DataFrame:
    counts = word_counts(documents, {word for window in windows for word in window})
    by_rarest = defaultdict(list)
    for window, ids in windows.items():
        at = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        by_rarest[window[at]].append((at, list(window), ids))
    prefixes = documents.sparkSession.sparkContext.broadcast(dict(by_rarest))

    def find(text: str | None, hits: list[dict] | None, items: list | None) -> tuple[list[dict], list]:
        words, index = words_of(text), prefixes.value
        spans, ids = [(h["start"], h["end"]) for h in hits or ()], set(items or ())
        for i in [i for i, word in enumerate(words) if word in index]:
            for at, window, holders in index[words[i]]:
                start, end = i - at, i - at + len(window)
                if start >= 0 and end <= len(words) and words[start:end] == window:
                    spans.append((start, end))
                    ids |= holders
        merged = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(end, merged[-1]["end"])
            else:
                merged.append({"start": start, "end": end})
        return merged, list(ids)

    renamed = documents.withColumnsRenamed({"hits": "_hits", "items": "_items"})
    return with_columns_from(renamed, ["text", "_hits", "_items"], "hits array<struct<start:int,end:int>>, items array<bigint>",
                             find).drop("_hits", "_items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    found = find_items(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])
    ids = F.array_sort(F.transform("items", lambda i: F.coalesce(i.cast("string"), F.lit(""))))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
