"""Pack tokenised documents into training sequences of a fixed length, leaving as little room as possible.

Minimum bin slack: each sequence takes the fullest feasible combination of the lengths still
available, found by a subset-sum search over bitsets.  Only the number of pieces of each length
matters for that, so the search runs on at most `capacity` counts whatever the corpus size, and one
combination serves as many sequences as the counts allow.  Spark then deals the pieces out by their
rank among the pieces of equal length.
"""

from __future__ import annotations

import functools
import os
import zlib

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import keeping_others, stage, with_columns_from
from tidemark.llm.tokens import VOCABULARY, vocabulary
from tidemark.sources.files import read_table

CAPACITY = 2048
#: Closes every document.
END_ID = (0).to_bytes(4, "little")
#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers at a time.
REMEMBERED_WORDS = 1 << 19


class TokenIds(dict):
    """Text to token ids, packed as little-endian unsigned 32-bit numbers.

    A token holds a space only in front, so a single space between two visible characters always
    starts one.  Hence the ids of a word after a space are looked up here, and found once.
    """

    def __init__(self, path: str):
        super().__init__()
        words = vocabulary(path)
        self.special = words.special
        self.tokens = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens=words.special)

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first[-1:].isspace() and not any(s in text for s in self.special):
            try:
                return self.pack(first) + b"".join(map(self.__getitem__, words))
            except ValueError:
                pass
        return self.pack(text)

    def pack(self, text: str) -> bytes:
        return self.tokens.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("more white space beside the space")
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.pack(" " + word)
        return ids


@functools.lru_cache(maxsize=1)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and one closing id; a null text is empty.  Only documents above
    `capacity` are cut, into full pieces behind a first one that may be shorter.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pieces(text: str | None) -> tuple[list[dict]]:
        ids = _token_ids(path).encode(text or "") + END_ID
        size = len(ids) // 4
        cuts = [0, *range(size % capacity or capacity, size, capacity), size]
        return ([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))],)

    fields = "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
    texts = documents.select("doc_id", "text")
    return with_columns_from(texts, ["text"], fields, pieces).select("doc_id", F.inline("pieces"))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, each at most as often as `counts` has it, whose sum comes closest to `capacity`.

    The longest available length is always part of it: long pieces are hardest to place later.
    """
    longest = max(counts)
    room, reach, before = capacity - longest, 1, []
    full = 1 << room
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            if reach & full:
                break
            before.append((length, reach))
            reach |= (reach << length) & (2 * full - 1)
    left, chosen = reach.bit_length() - 1, {longest: 1}
    for length, sums in reversed(before):
        if not sums >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Combinations of lengths that together use up `counts`.

    One tuple per combination and length in it: length, its first rank and the rank behind its last,
    pieces of it per sequence, the combination's first sequence, and the length's offset in each.
    Every combination is used until one of its lengths runs short, so there are at most
    capacity * (1 + ln capacity) of them, however many pieces there are.
    """
    counts, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen, offset = fullest(counts, capacity), 0
        times = min(counts[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            plan.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


@keeping_others("length")
def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` from 1 to `capacity`.

    No sequence exceeds `capacity`, offsets leave no gaps, and an empty table stays empty.  Pieces
    of equal length are interchangeable, equal rows too.
    """
    spark = pieces.sparkSession
    placed = stage(pieces.withColumn("_part", F.spark_partition_id()))
    per_part = placed.groupBy("length", "_part").count()
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = F.broadcast(spark.createDataFrame(
        packing_plan(counts, capacity),
        "_length long, _from long, _to long, _each long, _sequence long, _offset long"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_part").orderBy(*pieces.columns)
    ranked = (placed.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    at = F.col("_rank") - F.col("_from")
    here = (F.col("length") == F.col("_length")) & (at >= 0) & (F.col("_rank") < F.col("_to"))
    return ranked.join(plan, here).select(
        *pieces.columns, (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2048 tokens."""
    return pack(token_pieces(read_table(spark, data_dir, "documents")))
