"""Drop lines that many documents share, from all documents but one.

Two Bloom filters note the hashes of lines seen once and seen again.  Only lines that the second one
holds are shuffled, to count their documents exactly and to choose the document that keeps them.
The filters have a fixed size: with more lines they suspect more of them, the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import SPACE, keeping_others, small_batches, stage, with_columns_from
from tidemark.sources.files import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Bits of each filter (16 MB, all that is broadcast), and the slices in which they are filled.
FILTER_BITS = 1 << 27
SLICES = 64


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """Each line's key: 128-bit hash of the line stripped and with A-Z lower-cased; None if it is short."""
    lines = (text or "").encode().lower().split(b"\n")
    stripped = [line.strip(SPACE) for line in lines]
    return [xxhash.xxh3_128_digest(line) if len(line) >= min_chars and len(line.decode()) >= min_chars else None
            for line in stripped]


def _bits(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in a filter, a slice of which takes the hashes of one residue."""
    return (hashes >> np.uint64(8)) % np.uint64(bits), (hashes >> np.uint64(36)) % np.uint64(bits)


def _hashes(keys: set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def seen_again(documents: DataFrame, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """Filter of the lines found in two documents or more, one row of packed bits per slice."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys = [_hashes(set(line_keys(t, min_chars)) - {None}) for t in batch.column(0).to_pylist()]
            hashes = np.concatenate([*keys, np.zeros(0, np.uint64)])
            of = hashes % np.uint64(SLICES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([hashes[of == s].tobytes() for s in range(SLICES)])],
                names=["slice", "hashes"])

    bits = filter_bits // SLICES

    def fill(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for rows in groups:
            for at, packed in zip(rows["slice"], rows["hashes"], strict=True):
                once, again = filters.setdefault(at, (np.zeros(bits, bool), np.zeros(bits, bool)))
                hashes, counts = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
                a, b = _bits(hashes, bits)
                known = (once[a] & once[b]) | (counts > 1)
                again[a[known]] = again[b[known]] = True
                once[a] = once[b] = True
        if filters:
            yield pd.DataFrame({"slice": list(filters), "bits": [np.packbits(again).tobytes() for _, again in filters.values()]})

    slices = (documents.select("text").mapInArrow(gather, "slice int, hashes binary")
              .repartition(SLICES, "slice").mapInPandas(fill, "slice int, bits binary").collect())
    found = np.zeros((SLICES, (bits + 7) // 8), np.uint8)
    for row in slices:
        found[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return found


@keeping_others("doc_id", "text")
def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      filter_bits: int = FILTER_BITS, by_text: bool = False) -> DataFrame:
    """`documents` (doc_id, text and any others) with the `text` left, and n_lines and n_dropped added.

    Lines whose key has at least `min_chars` characters and stands in at least `min_documents`
    documents stay only in the largest doc_id that holds them.  A null text is one empty line, short
    lines always stay, rows of equal doc_id count as one document, a null doc_id as the smallest.
    With `by_text`, only rows of equal doc_id and text count as one, so ids may be missing or repeated.
    """
    spark = documents.sparkSession
    again = spark.sparkContext.broadcast(seen_again(documents, min_chars, filter_bits))
    bits = filter_bits // SLICES

    def suspects(text: str | None) -> tuple[list[bytes]]:
        keys = list(set(line_keys(text, min_chars)) - {None})
        hashes = _hashes(keys)
        of, noted = (hashes % np.uint64(SLICES)).astype(int), True
        for bit in _bits(hashes, bits):
            bit = bit.astype(int)
            noted = noted & (again.value[of, bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)
        return ([key for key, is_noted in zip(keys, noted, strict=True) if is_noted] if keys else [],)

    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    if by_text:
        order = F.struct(order.alias("doc_id"), F.md5(F.coalesce("text", F.lit(""))).alias("text"))
    held = stage(with_columns_from(documents.select("doc_id", "text"), ["text"], "_keys array<binary>", suspects)
                 .select(order.alias("_id"), F.explode("_keys").alias("_key")).distinct())
    # Written before the join, which can then split a line that very many documents hold.
    shared = stage(held.groupBy("_key").agg(F.count("*").alias("_n"), F.max("_id").alias("_keeper")).where(F.col("_n") >= min_documents))
    dropped = held.join(shared, "_key").where("_id < _keeper").groupBy("_id").agg(F.collect_list("_key").alias("_drop"))

    def keep(text: str | None, drop: list[bytes] | None) -> tuple[str, int, int]:
        text = text or ""
        if not drop:
            return text, text.count("\n") + 1, 0
        drop, lines = set(drop), text.split("\n")
        kept = [line for line, key in zip(lines, line_keys(text, min_chars), strict=True) if key not in drop]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    joined = documents.withColumn("_id", order).join(dropped, "_id", "left").drop("_id")
    return (with_columns_from(joined, ["text", "_drop"], "_kept string, n_lines bigint, n_dropped bigint", keep)
            .select(*[F.col("_kept").alias(c) if c == "text" else c for c in documents.columns], "n_lines", "n_dropped"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went, and a digest of the text that is left."""
    left = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
