"""Group documents that share most of their word shingles.

Every distinct shingle set has a MinHash signature.  Sets are posted in a list for each value of each
signature coordinate.  Two similar sets agree in MATCHES coordinates or more, so they meet in a list
even if each set is posted only under its COORDINATES - MATCHES + 1 rarest values (prefix), and values
no other set has need no list at all (skip).  Pairs of a list whose sketches, one bit for each of many
more coordinates, agree often enough are confirmed on the full sets.

Large groups of near copies would make every pair of a list a candidate.  So each set is first
compared with one hub per list; then only pairs that these links leave in different groups are.
A loose group has many such pairs just below the limit, which sketches cannot tell from links.  Sets
that meet one are therefore compared by samples of their shingles, which hold most sets whole.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.hashing import mix, shingle_hashes
from tidemark.llm.rows import keeping_others, stage, with_columns_from
from tidemark.sources.files import read_table

SHINGLE_WORDS = 5
#: Percent of the union that two linked sets share at least.
SIMILARITY = 75
#: At that similarity, fewer matches than MATCHES have a chance below 1 in a million.
COORDINATES, MATCHES = 16, 3
_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))[:, None] | np.uint64(1)
#: Coordinates of which a sketch keeps one bit each.  At the similarity asked for 7/8 of the bits agree,
#: and fewer than SKETCH_MATCHES again with a chance of about 3 in a million.
SKETCH_BITS, SKETCH_MATCHES = 512, 411
_SKETCH_SEEDS = mix(np.arange(1000, 1000 + SKETCH_BITS, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)
#: Shingles in a sample, and the percent that samples of larger sets share at least (again 3 in a million).
SAMPLE, SAMPLE_SIMILARITY = 1024, 68
#: Shingles that are compared with all coordinates at a time.
BLOCK = 1 << 11


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, without words none."""
    return np.unique(shingle_hashes((text or "").encode().lower().split(), SHINGLE_WORDS))


def _least(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Per seed, the least of all shingles in an order of its own."""
    blocks = [((shingles[i:i + BLOCK] ^ seeds) * seeds).min(axis=1) for i in range(0, len(shingles), BLOCK)]
    return functools.reduce(np.minimum, blocks)


def signature(shingles: np.ndarray) -> np.ndarray:
    return mix(_least(shingles, _SEEDS) ^ _SEEDS[:, 0])


def sketch(shingles: np.ndarray) -> np.ndarray:
    least = _least((shingles >> np.uint64(32)).astype(np.uint32), _SKETCH_SEEDS)
    bits = mix(least.astype(np.uint64) << np.uint64(32) | _SKETCH_SEEDS[:, 0]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def sample(text: str | None) -> tuple[list[int], int]:
    """The least shingles of a text, and up to which value they are all it has."""
    least = (shingle_set(text)[:SAMPLE] >> np.uint64(1)).tolist()
    return least, least[-1] if len(least) == SAMPLE else 2**63 - 1


def _describe(text: str | None) -> tuple[int, bytes | None, list[int] | None, list[int] | None]:
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, None, None, None
    return (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles).view(np.int64).tolist(),
            sketch(shingles).tolist())


def _alike(a: str, b: str) -> Column:
    """Whether enough bits of two sketches agree."""
    differ = functools.reduce(operator.add, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)])
    return differ <= SKETCH_BITS - SKETCH_MATCHES


def _share_samples() -> Column:
    """Whether the samples (least, upto) and (other_least, other_upto) share enough where both are complete."""
    upto = F.least("upto", "other_upto")
    shared = F.size(F.array_intersect("least", "other_least"))
    known = F.size(F.filter("least", lambda x: x <= upto)) + F.size(F.filter("other_least", lambda x: x <= upto))
    # shared / (sizes - shared) reaches a share
    return F.when(upto == 2**63 - 1, (100 + SIMILARITY) * shared >= SIMILARITY * (F.size("least") + F.size("other_least"))).otherwise(
        (100 + SAMPLE_SIMILARITY) * shared >= SAMPLE_SIMILARITY * known)


def posting_lists(sets: DataFrame) -> DataFrame:
    """value, node, lists, sketch: the lists of two or more `sets` (node, values, sketch) that decide about links.

    `lists` holds all values under which the node is posted.
    """
    posted = sets.select("node", F.explode("values").alias("value"))
    common = stage(posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"))
    ranked = posted.join(common, "value").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("held"))
    alone = COORDINATES - F.size("held")
    prefix = F.slice("held", 1, F.greatest(COORDINATES - MATCHES + 1 - alone, F.lit(0)))
    listed = ranked.select("node", prefix["value"].alias("lists")).join(sets.select("node", "sketch"), "node")
    return listed.select("node", "lists", "sketch", F.explode("lists").alias("value"))


def confirm(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The `pairs` (a, b) of nodes whose full shingle sets are similar enough; `documents` has node and text."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = documents.join(wanted, "node", "left_semi")
    sets = stage(with_columns_from(texts, ["text"], "shingles binary", lambda t: (shingle_set(t).tobytes(),)).drop("text"))
    both = (pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b"))

    def similar(a: bytes, b: bytes) -> tuple[bool]:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return (100 * shared >= SIMILARITY * (len(a) + len(b) - shared),)

    return with_columns_from(both, ["_a", "_b"], "similar boolean", similar).where("similar").select("a", "b")


def links_between_groups(grouped: DataFrame, documents: DataFrame) -> DataFrame:
    """Likely links (a, b) between sets of different components in the posting lists `grouped`.

    In each list, sets outside its largest group meet all sets of other groups; a pair with several
    common lists meets in one of them.
    """
    largest = (grouped.groupBy("value", "component").count().groupBy("value")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    split = stage(grouped.join(largest, "value"))
    others = split.where("component != largest").select(F.col("value").alias("at"), F.col("node").alias("other"), F.col("lists").alias("other_lists"),
                                                       F.col("sketch").alias("other_sketch"), F.col("component").alias("of"))
    meet = (F.col("value") == F.col("at")) & (F.col("component") != F.col("of")) & _alike("sketch", "other_sketch")
    split = stage(split.join(others, meet, "left_semi"))
    others = stage(others.join(split, meet, "left_semi"))

    wanted = split.select("node").union(others.select("other")).distinct()
    texts = documents.join(wanted, "node", "left_semi")
    samples = stage(with_columns_from(texts, ["text"], "least array<bigint>, upto bigint", sample).drop("text"))
    here = F.array_min(F.array_intersect("lists", "other_lists")) == F.col("value")
    return (others.join(samples.toDF("other", "other_least", "other_upto"), "other").join(split.join(samples, "node"),
                                                                                       meet & here & _share_samples())
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def near_groups(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `documents` (doc_id, text and any others) with a unique `_row`, and the group of each row.

    Groups have _row, doc_id, n_shingles and `first`: doc_id and _row of the group's row with the
    smallest doc_id, nulls last.  Rows are told apart by `_row` alone, so ids may be null or repeated.
    Documents without words stand alone.
    """
    # Written with their texts, since row numbers only last in a table that is not computed again.
    described = stage(with_columns_from(documents.withColumn("_row", F.monotonically_increasing_id()), ["text"],
                                        "n_shingles bigint, same binary, values array<bigint>, sketch array<bigint>", _describe))
    nodes = stage(described.where("same is not null").groupBy("same").agg(F.min("_row").alias("node")))
    sets = described.select(F.col("_row").alias("node"), "values", "sketch").join(nodes, "node", "left_semi")
    lists = stage(posting_lists(sets))
    texts = described.select(F.col("_row").alias("node"), "text")

    hubs = lists.groupBy("value").agg(F.min_by(F.struct("node", "sketch"), F.xxhash64("node", "value")).alias("hub"))
    to_hubs = stage(lists.join(hubs, "value").select("node", "sketch", F.col("hub.node").alias("hub"), F.col("hub.sketch").alias("hub_sketch"))
                    .where((F.col("node") != F.col("hub")) & _alike("sketch", "hub_sketch"))
                    .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct())
    links = stage(confirm(to_hubs, texts))
    grouped = lists.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))

    more = confirm(stage(links_between_groups(grouped, texts).join(to_hubs, ["a", "b"], "left_anti")), texts)

    final = components(links.union(more))
    placed = stage(described.select("_row", "doc_id", "n_shingles", "same").join(nodes, "same", "left").join(final, "node", "left")
                   .select("_row", "doc_id", "n_shingles", F.coalesce("component", "node", "_row").alias("component")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = stage(placed.groupBy("component").agg(F.min(order).alias("first")))
    return described.select("_row", *documents.columns), placed.join(first, "component").drop("component")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, per row of `documents` (doc_id, text).

    The component is the smallest doc_id reachable over links; that document is kept, with all rows
    that repeat it.  Of documents linked only to others without a doc_id, one row is kept.
    """
    _, groups = near_groups(documents.select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                         F.coalesce(F.col("doc_id") == F.col("first.doc_id"), F.col("_row") == F.col("first._row")).alias("kept"))


@keeping_others("doc_id", "text")
def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id."""
    rows, groups = near_groups(documents)
    return rows.join(groups.where("_row = first._row"), "_row", "left_semi").select(*documents.columns)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
