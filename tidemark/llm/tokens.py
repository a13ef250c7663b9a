"""Turn texts into the token ids of a byte-level BPE vocabulary, and ids into texts.

The words that are frequent in a corpus make up most of it.  They are encoded once and compiled, with
their ids, into a minimal acyclic automaton.  It goes to every executor as one file, which all Python
workers of a machine map into memory, and numbers the words of many texts at once.  Words that it
does not hold are merged byte pair by byte pair, so the ids never depend on what it holds.
"""

from __future__ import annotations

import functools
import io
import json
import os
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.automaton import Automaton
from tidemark.llm.rows import small_batches, stage, with_columns_from
from tidemark.sources.catalog import checkpoint_dir
from tidemark.sources.files import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Frequent words in the automaton.  More only make it larger and the rest of the words fewer.
LEXICON_WORDS = 1 << 16
#: Distinct words that a worker counts, or remembers the merges of, at a time.
REMEMBERED_WORDS = 1 << 18
LETTER, NUMBER, SPACE, OTHER = range(4)
#: What a word can end with when it begins with an apostrophe.
SHORT_FORMS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


def _byte_of_sign() -> dict[str, int]:
    """The bytes by the signs that vocabulary files write for them: themselves if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary file: the bytes of every id, the merges of one word, the special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        signs = _byte_of_sign()
        self.ranks = {bytes(map(signs.__getitem__, token)): i
                      for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.bytes_of = {i: token for token, i in self.ranks.items()} | {i: token.encode() for token, i in self.special.items()}
        # One pattern for everything: what is merged here is one word already.
        self._merges = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def merge(self, word: bytes) -> list[int]:
        return self._merges.encode_ordinary(word.decode())

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; broken characters become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def character_classes(path: str) -> np.ndarray:
    """For every code point, whether the vocabulary's own splitter takes it as letter, number, space or other sign."""
    splitter = Tokenizer.from_file(path).pre_tokenizer
    classes = np.full(0x110000, OTHER, np.uint8)
    points = np.delete(np.arange(0x110000), np.arange(0xD800, 0xE000))
    for _, (start, end) in splitter.pre_tokenize_str("".join(map(chr, points))):
        sign = chr(points[end - 1])
        joined = [len(splitter.pre_tokenize_str(before + sign)) == 1 for before in ("x", "1", "\n", "!")]
        classes[points[start:end]] = joined.index(True)
    classes[ord(" ")] = SPACE
    return classes


def word_starts(points: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character of texts that lie one behind the other.

    `first` marks where texts begin.  Words are runs of one class, with the blank before them if there
    is one; of longer white space, the last character stands apart from the rest if a word follows.
    """
    kind = classes[points]
    space = kind == SPACE
    change = first.copy()
    change[1:] |= kind[1:] != kind[:-1]
    follows = np.zeros(len(points), bool)
    follows[:-1] = ~space[1:] & ~first[1:]
    blank = np.zeros(len(points), bool)
    blank[1:] = (points[:-1] == ord(" ")) & ~first[1:]
    starts = np.where(space, change | follows, change & ~blank)
    quotes = np.flatnonzero(starts & (points == ord("'")))
    for form in SHORT_FORMS:
        at, size = quotes[quotes + len(form) < len(points)], len(form)
        for i, letter in enumerate(form, 1):
            at = at[(points[at + i] == letter) & ~first[at + i]]
        starts[at + 1] = False
        behind = at + size + 1
        starts[behind[behind < len(points)]] = True
    return starts


class Lexicon:
    """Encodes texts by a compiled lexicon, given as the bytes or the memory map of its file."""

    def __init__(self, arrays: np.ndarray, vocabulary_path: str):
        sizes = arrays[1:1 + arrays[0]]
        *automaton, self.first_id, self.ids, classes = np.split(arrays[1 + len(sizes):], np.cumsum(sizes)[:-1])
        self.automaton, self.classes = Automaton(*automaton), classes.view(np.uint8)
        self.vocabulary, self.merged = vocabulary(vocabulary_path), {}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")")

    @staticmethod
    def compile(words: list[bytes], vocabulary_path: str) -> np.ndarray:
        """One array for a file: how many parts, their sizes, and the parts."""
        words = sorted(words)
        ids = [vocabulary(vocabulary_path).merge(word) for word in words]
        automaton = Automaton.compile(words)
        parts = [*vars(automaton).values(), np.cumsum([0, *map(len, ids)]), np.array([i for word in ids for i in word]),
                 character_classes(vocabulary_path).view(np.int32)]
        return np.concatenate([[len(parts)], [len(part) for part in parts], *parts]).astype(np.int32)

    def merge(self, word: bytes) -> bytes:
        ids = self.merged.get(word)
        if ids is None:
            if len(self.merged) >= REMEMBERED_WORDS:
                self.merged.clear()
            ids = self.merged[word] = array("i", self.vocabulary.merge(word)).tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if self.vocabulary.special and self.specials.search("\n".join(texts)):
            return [b"".join(self._encode_around_specials(text)) for text in texts]
        return self._encode(texts)

    def _encode_around_specials(self, text: str) -> Iterator[bytes]:
        parts = self.specials.split(text)
        for ids, special in zip(self._encode(parts[::2]), [*parts[1::2], None], strict=True):
            yield ids
            if special is not None:
                yield self.vocabulary.special[special].to_bytes(4, "little")

    def _encode(self, texts: list[str]) -> list[bytes]:
        joined = "".join(texts)
        if not joined:
            return [b""] * len(texts)
        raw = joined.encode()
        data = np.frombuffer(raw, np.uint8)
        points = data if len(raw) == len(joined) else np.frombuffer(joined.encode("utf-32-le"), "<u4")
        borders = np.cumsum([0, *map(len, texts)])
        first = np.zeros(len(points) + 1, bool)
        first[borders] = True
        start = np.flatnonzero(word_starts(points, self.classes, first[:-1]))
        words_before = np.searchsorted(start, borders)
        if points is not data:
            start = np.flatnonzero((data & 0xC0) != 0x80)[start]
        end = np.append(start[1:], len(data))
        rank = self.automaton.ranks(data, start, end)
        new = np.flatnonzero(rank < 0)
        merged = [self.merge(raw[a:b]) for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        table = np.concatenate([self.ids, np.frombuffer(b"".join(merged), np.int32)])
        source, count = self.first_id[rank].astype(np.int64), self.first_id[rank + 1] - self.first_id[rank]
        source[new], count[new] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        ends = np.cumsum(count)
        ids = table[np.arange(ends[-1]) + np.repeat(source - ends + count, count)].astype("<u4").tobytes()
        cuts = 4 * np.concatenate([[0], ends])[words_before]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


@functools.lru_cache(maxsize=1)
def _lexicon(file: str, vocabulary_path: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(file), mmap_mode="r").view(np.ndarray), vocabulary_path)


def frequent_words(documents: DataFrame, size: int) -> list[bytes]:
    """The most frequent words of all texts, `size` at most, counted in Spark.

    They are those above a count; how many there would be for each of some counts decides it.  A word
    that stands only once isn't frequent.
    """
    words = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+")

    def tally(chunks: Counter) -> pa.RecordBatch:
        counts = Counter()
        for chunk, n in chunks.items():
            for word in words.findall(" " + chunk):
                counts[word] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                chunks.update((text or "").split(" "))
            if len(chunks) > REMEMBERED_WORDS:
                yield tally(chunks)
                chunks.clear()
        yield tally(chunks)

    counted = stage(documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
                    .where("n > 1").withColumn("step", F.floor(16 * F.log2("n"))))
    steps, total = sorted(counted.groupBy("step").count().collect(), reverse=True), 0
    least = None
    for step, words_there in steps:
        total += words_there
        if total > size:
            break
        least = step
    return [row["word"].encode() for row in counted.where(F.col("step") >= F.lit(least)).select("word").collect()]


def share_lexicon(spark: SparkSession, words: list[bytes], vocabulary_path: str) -> str:
    """Compile `words` and give the file to all executors, later ones included; returns its name there."""
    file, name = io.BytesIO(), f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(file, Lexicon.compile(words, vocabulary_path))
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(file.getvalue())
    stream.close()
    spark.sparkContext.addFile(path)
    return name


def with_token_ids(documents: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """`documents` with `ids`: the token ids of `text` as little-endian unsigned 32-bit numbers.

    They are those that the vocabulary's own library gives, special tokens in a text included.  A null
    or empty text has none.
    """
    file = share_lexicon(documents.sparkSession, frequent_words(documents, lexicon_words), vocabulary_path)

    def encode(texts: list[str | None]) -> list[bytes]:
        return _lexicon(file, vocabulary_path).encode([text or "" for text in texts])

    return with_columns_from(documents, ["text"], "ids binary", encode, whole=True)


def with_decoded_text(rows: DataFrame, vocabulary_path: str) -> DataFrame:
    """`rows` with `decoded`: the text that the token ids in `ids` stand for; null ids give an empty one."""
    return with_columns_from(rows, ["ids"], "decoded string", lambda ids: (vocabulary(vocabulary_path).decode(ids or b""),))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_decoded_text(with_token_ids(documents, path).drop("text"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
