"""Rank documents for queries by the words they share, without scoring every document.

Spark cuts the documents into blocks and writes an inverted index of each.  A query goes through the
lists of its words from the one that can add most to a score to the one that can add least.  Once the
words left can't lift a new document among the best any more, only documents already met go on.  Words
that stand in many documents seldom have their highest scores together, so for pairs of them the
documents holding both are listed first, with the most that the pair adds to one: a closer bound than
two separate ones, and so fewer documents to look at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.benchmarks import words_of
from tidemark.llm.rows import small_batches, stage, with_columns_from
from tidemark.sources.files import read_table

BEST = 50
#: Words of a block of documents, at least unless they are the last.  Bounds what a task holds of the index.
BLOCK_WORDS = 1 << 22
#: Queries that go through a block together.
QUERIES = 1024
#: Pairs are listed for words in at least one of so many documents of a block.
PAIR_SHARE = 8
#: Stands for a null doc_id, which ranks last among equal scores.
NO_ID = 2**63 - 1
INDEX = "block bigint, term string, documents array<int>, counts array<int>, ids array<bigint>"


def index_block(block: int, ids: list[int], texts: list[np.ndarray], terms: list[bytes]) -> pa.RecordBatch:
    """The inverted index of documents given as arrays of term numbers.

    One row per term lists its documents, by place in the block, and how often each holds it.  The
    row without a term has all documents' ids, and how many words each has.
    """
    sizes = np.array([len(text) for text in texts], np.int32)
    pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) << 32 | np.repeat(np.arange(len(texts)), sizes), return_counts=True)
    borders = np.searchsorted(pairs >> 32, np.arange(len(terms) + 1))

    def lists(borders: np.ndarray, values: np.ndarray) -> pa.Array:
        """A list per term, and what is behind the last border for the row without one."""
        return pa.ListArray.from_arrays(np.append(borders, len(values)).astype(np.int32), pa.array(values))

    return pa.RecordBatch.from_arrays(
        [pa.array([block] * (len(terms) + 1), pa.int64()), pa.array([*terms, None], pa.string()),
         lists(borders, (pairs & 0xFFFFFFFF).astype(np.int32)), lists(borders, np.append(counts.astype(np.int32), sizes)),
         lists(0 * borders, np.array(ids, np.int64))], names=["block", "term", "documents", "counts", "ids"])


def build_index(documents: DataFrame) -> DataFrame:
    """Write the inverted index of all documents with a word, block by block (see `index_block`)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, texts, size, numbers = [], [], 0, defaultdict()
        numbers.default_factory = numbers.__len__
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = words_of(text)
                if words:
                    ids.append(NO_ID if doc_id is None else doc_id)
                    texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield index_block(block, ids, texts, list(numbers))
                    block, size = block + 1, 0
                    ids.clear(), texts.clear(), numbers.clear()
        if texts:
            yield index_block(block, ids, texts, list(numbers))

    return stage(documents.select("doc_id", "text").mapInArrow(run, INDEX))


@dataclass
class Postings:
    """A word's documents in a block, what it adds to the score of each, and the most it adds."""

    documents: np.ndarray
    impacts: np.ndarray
    most: int

    def added(self, documents: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.documents, documents), len(self.documents) - 1)
        return np.where(self.documents[at] == documents, self.impacts[at], 0)


@dataclass
class Part:
    """One or two words of a query with the most that they add to a score; of two, also the documents holding both."""

    most: int
    words: list[Postings]
    both: np.ndarray | None = None


class Block:
    """The searched words of a block, and the pairs of those that are frequent in it."""

    def __init__(self, ids: np.ndarray, postings: dict[str, Postings]):
        self.ids, self.postings, self.pairs = ids, postings, {}
        frequent = [term for term, p in postings.items() if len(p.documents) * PAIR_SHARE >= len(ids)]
        for i, a in enumerate(frequent):
            first, impacts = postings[a], np.full(len(ids), -1)
            impacts[first.documents] = first.impacts
            for b in frequent[:i]:
                second = postings[b]
                common = impacts[second.documents] >= 0
                both = second.documents[common]
                together = (impacts[both] + second.impacts[common]).max(initial=0)
                self.pairs[a, b] = self.pairs[b, a] = Part(max(first.most, second.most, int(together)), [first, second], both)

    def parts(self, terms: list[str]) -> list[Part]:
        """The terms in pairs where that lowers the bound, best first, and the rest alone; highest bounds first."""
        savings = sorted(((self.postings[a].most + self.postings[b].most - self.pairs[a, b].most, a, b)
                          for i, a in enumerate(terms) for b in terms[:i] if (a, b) in self.pairs), reverse=True)
        free, parts = set(terms), []
        for saved, a, b in savings:
            if saved and a in free and b in free:
                free -= {a, b}
                parts.append(self.pairs[a, b])
        alone = [Part(self.postings[term].most, [self.postings[term]]) for term in free]
        return sorted(parts + alone, key=lambda part: -part.most)

    def find(self, terms: list[str], least: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the `best` with a score of `least` or more."""
        parts, scores, done = self.parts(terms), np.zeros(len(self.ids), np.int64), 0
        rest = np.cumsum([0, *[part.most for part in reversed(parts)]])[::-1].tolist()
        while rest[done] and rest[done] >= least:
            for word in parts[done].words:
                scores[word.documents] += word.impacts
            done += 1
            if len(scores) >= best and scores.max() > rest[done]:
                least = max(least, int(np.partition(scores, -best)[-best]))
        met = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
        scores = scores[met]
        for part, later in zip(parts[done:], rest[done + 1:], strict=True):
            if part.both is not None:
                at = np.minimum(np.searchsorted(part.both, met), len(part.both) - 1)
                more = np.where(part.both[at] == met, part.most, max(w.most for w in part.words)) if len(part.both) else part.most
                may = scores + more + later >= least
                met, scores = met[may], scores[may]
            scores = scores + sum(word.added(met) for word in part.words)
            may = scores + later >= least
            met, scores = met[may], scores[may]
        return scores, self.ids[met]


def _best(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:best]
    return scores[order], ids[order]


def _searched_blocks(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[tuple[int, Block, dict]]:
    """Each block with its query group, and the terms of each query, from rows sorted by group, block and term."""
    key, postings, queries = None, {}, defaultdict(list)
    for batch in batches:
        for row in range(batch.num_rows):
            group, block, term, holders, counts, ids, weight, askers = (column[row] for column in batch.columns)
            holders, counts, ids = (c.values.to_numpy(zero_copy_only=False) if c.is_valid else None for c in (holders, counts, ids))
            if not term.is_valid:
                if postings:
                    yield key, Block(own, postings), queries
                key, own, postings, queries = group.as_py(), ids, {}, defaultdict(list)
                norms = 20 * (50 + 50 * counts.astype(np.int64) * documents // words)
                continue
            counts = counts.astype(np.int64)
            impacts = weight.as_py() * (1_000_000_000 * counts // (1000 * counts + norms[holders]))
            postings[term.as_py()] = Postings(holders, impacts, int(impacts.max()))
            for asker in askers.as_py():
                queries[asker["query"], asker["item_id"]].append(term.as_py())
    if postings:
        yield key, Block(own, postings), queries


def search(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents for each row of `queries` (item_id, text): item_id, rank, doc_id, score.

    A word weighs more the fewer documents hold it, and counts for more the more often and in the
    shorter a document it stands; repeats in a query don't count.  Equal scores go by doc_id, nulls
    last.  Queries that share no word with any document, or have none, have no rows; equal rows of
    either table are ranked each for itself.
    """
    index = build_index(documents)
    n, words = index.where("term IS NULL").agg(
        F.sum(F.size("ids")), F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, c: total + c))).first()
    asked = stage(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"))
    groups = asked.count() // QUERIES + 1
    terms = with_columns_from(asked, ["text"], "terms array<string>", lambda text: ([w.decode() for w in set(words_of(text))],)).select(
        F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), "query", "item_id", F.explode("terms").alias("term"))
    # Written, the queries' terms have a known size, so the index isn't shuffled to meet a few of them.
    holders = index.join(stage(terms.select("term").distinct()), "term").groupBy("term").agg(F.sum(F.size("documents")).alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (n or 0) + 2) / (2 * F.col("holders") + 1)))
    wanted = terms.groupBy("group", "term").agg(F.collect_list(F.struct("query", "item_id")).alias("askers")).join(holders, "term")
    postings = index.join(stage(wanted.withColumn("weight", weight)), "term")
    every = index.where("term IS NULL").select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                                               F.lit(None).cast("bigint").alias("weight"), F.lit(None).alias("askers"))
    columns = ["group", "block", "term", "documents", "counts", "ids", "weight", "askers"]
    rows = postings.select(*columns).unionByName(every.select(*columns)).repartition("group", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last = {}, None

        def result() -> pa.RecordBatch:
            rows = [(*query, *pair) for query, hits in found.items() for pair in zip(*(a.tolist() for a in hits), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                                              names=["query", "item_id", "score", "doc_id"])

        for group, block, asked_here in _searched_blocks(batches, n, words):
            if group != last and found:
                yield result()
                found = {}
            last = group
            for query, terms_here in asked_here.items():
                scores, ids = found.get(query, (np.zeros(0, np.int64),) * 2)
                least = int(scores[-1]) if len(scores) == best else 1
                more = block.find(terms_here, least, best)
                found[query] = _best(np.append(scores, more[0]), np.append(ids, more[1]), best)
        if any(len(scores) for scores, _ in found.values()):
            yield result()

    hits = rows.sortWithinPartitions("group", "block", F.asc_nulls_first("term")).mapInArrow(
        run, "query bigint, item_id bigint, score bigint, doc_id bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= best).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 highest-scoring documents for every benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
