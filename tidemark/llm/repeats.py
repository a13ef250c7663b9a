"""Remove long byte strings that occur more than once in a corpus.

Of all suffixes of all texts, only those that start at an anchor are sorted: the least-hashed short
gram of each window of WIDTH bytes, so equal windows have equal anchors.  Suffixes behind one anchor gram form an
enhanced suffix array (sorted suffixes and the lengths of their common prefixes).  A scan with a stack
turns it into the tree of common-prefix intervals.  For every interval, the occurrences are told apart
by what stands before them: those that agree far enough to the left too form a repeat, with all its
occurrences.

Equal texts, and equal surroundings of an anchor, are counted before anything is sorted.  Grams with
more surroundings than one task should hold go another exact way: all their windows are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import window_hashes
from tidemark.llm.rows import sorted_groups, stage, with_columns_from
from tidemark.sources.files import read_table

WIDTH = 400
GRAM = 32
#: Surroundings of one gram that are sorted in one task (about 0.6 kB each).
CROWD = 20_000
#: Windows searched for anchors at a time, in which positions take the low bits of the hashes.
BLOCK, POSITION_BITS = 1 << 20, np.uint64(21)


def anchors(data: bytes, width: int = WIDTH) -> list[tuple[int, int, int, int]]:
    """(gram hash, position, first window, last window) for each anchor of the data's windows."""
    out, position = [], np.uint64((1 << int(POSITION_BITS)) - 1)
    for at in range(0, len(data) - width + 1, BLOCK):
        grams = window_hashes(data[at:at + BLOCK + width - 1], GRAM)
        ranked, size, span = grams & ~position | np.arange(len(grams), dtype=np.uint64), 1, width - GRAM + 1
        windows = len(ranked) - span + 1
        while 2 * size <= span:
            ranked, size = np.minimum(ranked[:-size], ranked[size:]), 2 * size
        least = np.minimum(ranked[:windows], ranked[span - size:][:windows])
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        where = (least[first] & position).astype(np.int64)
        last = np.append(first[1:], windows) - 1
        out += zip(grams[where].view(np.int64).tolist(), (where + at).tolist(), (first + at).tolist(), (last + at).tolist(), strict=True)
    return out


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def prefix_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each run of the sorted `suffixes` whose longest common prefix that is."""
    stack = []
    for i in range(1, len(suffixes) + 1):
        length, start = _common(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0, i - 1
        while stack and stack[-1][0] > length:
            above, start = stack.pop()
            yield above, start, i - 1
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def reaches(before: list[bytes], after: list[bytes], width: int = WIDTH) -> list[tuple[int, int]]:
    """How far each place lies in repeats of `width` bytes or more: bytes before and bytes after it.

    `before` holds what stands in front of each place, backwards, and `after` what follows.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    reach = [(0, 0)] * len(after)
    for length, first, last in prefix_intervals([after[i] for i in order]):
        places = sorted(order[first:last + 1], key=before.__getitem__)
        for a, b in zip(places, places[1:], strict=False):
            left = _common(before[a], before[b])
            if left + length >= width:
                for i in (a, b):
                    reach[i] = max(left, reach[i][0]), max(length, reach[i][1])
    return reach


def _sorted_way(places: DataFrame, width: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "gram"):
            reach = reaches([r["before"] for r in rows], [r["after"] for r in rows], width)
            found = [(r["gram"], r["around"], *sides) for r, sides in zip(rows, reach, strict=True) if any(sides)]
            if found:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), (pa.int64(), pa.binary(), pa.int32(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["gram", "around", "left", "right"])

    together = places.select("gram", "around", "before", "after").repartition("gram").sortWithinPartitions("gram")
    return together.mapInArrow(search, "gram bigint, around binary, left int, right int")


def _counted_way(places: DataFrame, width: int) -> DataFrame:
    """The same for grams of any number of places: windows are rows, and rows of equal hash are counted."""
    def windows(before: bytes, after: bytes) -> tuple[list[dict]]:
        hashes = window_hashes(before[::-1] + after, width).view(np.int64).tolist()
        return ([{"window": h, "left": len(before) - i} for i, h in enumerate(hashes)],)

    each = stage(with_columns_from(places, ["before", "after"], "windows array<struct<window:bigint,left:int>>", windows)
                 .select("gram", "around", F.inline("windows")))
    repeated = stage(each.groupBy("gram", "window", "left").count().where("count > 1").drop("count"))
    return each.join(repeated, ["gram", "window", "left"]).groupBy("gram", "around").agg(
        F.max("left").alias("left"), (width - F.min("left")).alias("right"))


def repeated_spans(documents: DataFrame, width: int = WIDTH, crowd: int = CROWD) -> DataFrame:
    """text_id (MD5 of the text) and start, end of the parts that repeats cover; parts may overlap."""
    # A null id would match nothing when the text is read again.
    doc_id = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id")
    texts = documents.select(doc_id, F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.md5("text"))
    found = "size bigint, anchors array<struct<gram:bigint,at:int,first:int,last:int>>"
    marked = with_columns_from(texts, ["text"], found, lambda t: (len(t.encode()), [
        dict(zip(("gram", "at", "first", "last"), a, strict=True)) for a in anchors(t.encode(), width)]))
    distinct = stage(marked.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"),
                                                   F.first("size").alias("size"), F.first("anchors").alias("anchors")))
    copied = distinct.where((F.col("copies") > 1) & (F.col("size") >= width)).select("text_id", F.lit(0).alias("start"), F.col("size").cast("int").alias("end"))

    # Only grams found twice can belong to a repeat; only for them are texts read.
    each = distinct.select("text_id", "doc_id", F.inline("anchors"))
    # Written, as are other counts below: a join with a table that is not counted in the same step can split a frequent gram.
    twice = stage(each.groupBy("gram").count().where("count > 1").select("gram"))
    wanted = each.join(twice, "gram").groupBy("text_id", "doc_id").agg(F.collect_list(F.struct("gram", "at", "first", "last")).alias("anchors"))

    def surroundings(text: str, anchors: list[dict]) -> tuple[list[dict]]:
        data, out = text.encode(), []
        for a in anchors:
            before, after = data[a["first"]:a["at"]][::-1], data[a["at"]:a["last"] + width]
            around = xxhash.xxh3_128_digest(len(before).to_bytes(4) + before + after)
            out.append(a | {"around": around, "before": before, "after": after})
        return (out,)

    fields = "found array<struct<gram:bigint,at:int,first:int,last:int,around:binary,before:binary,after:binary>>"
    joined = texts.join(wanted, ["text_id", "doc_id"])
    places = stage(with_columns_from(joined, ["text", "anchors"], fields, surroundings).select("text_id", F.inline("found")))
    kinds = stage(places.groupBy("gram", "around").agg(F.count("*").alias("n"), F.first("before").alias("before"), F.first("after").alias("after")))
    several = kinds.join(stage(kinds.groupBy("gram").count().where("count > 1")), "gram")
    reach = (_sorted_way(several.where(F.col("count") <= crowd), width)
             .union(_counted_way(several.where(F.col("count") > crowd), width)))
    # Equal surroundings found twice are repeated as a whole.
    whole = kinds.where("n > 1").select("gram", "around", F.octet_length("before").alias("left"), F.octet_length("after").alias("right"))
    reach = stage(reach.union(whole).groupBy("gram", "around").agg(F.max("left").alias("left"), F.max("right").alias("right")))
    covered = places.select("text_id", "gram", "at", "around").join(reach, ["gram", "around"])
    return copied.union(covered.select("text_id", F.expr("at - left"), F.expr("at + right")))


def remove_repeats(documents: DataFrame, width: int = WIDTH, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, `removed` (disjoint runs [start, end) of bytes) and `kept`, the other bytes.

    Every byte goes that lies in a string of `width` bytes which also starts elsewhere, in the same
    text or another.  Removal may split characters, so `kept` is binary.  A null text is empty.
    """
    spans = stage(repeated_spans(documents, width, crowd).groupBy("text_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.md5("text"))

    def cut(text: str, spans: list[dict] | None) -> tuple[int, list[dict], bytes]:
        data, runs, kept, at = text.encode(), [], [], 0
        for span in spans or ():
            if runs and span["start"] <= runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], span["end"])
            else:
                runs.append(dict(span))
        for run in runs:
            kept.append(data[at:run["start"]])
            at = run["end"]
        return len(data), runs, b"".join([*kept, data[at:]])

    fields = "n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary"
    return with_columns_from(texts.join(spans, "text_id", "left"), ["text", "spans"], fields, cut).select("doc_id", "n_bytes", "removed", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many went in how many runs, and a digest of the rest."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
