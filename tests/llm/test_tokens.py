import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import tokens
from tidemark.llm.automaton import Automaton, minimal_states


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_automaton_ranks_words_like_a_sorted_list():
    draw = random.Random(1)
    words = sorted({bytes(draw.choices(b"abc \xc3\xa9", k=draw.randint(0, 6))) for _ in range(800)})
    asked = [*words, *[bytes(draw.choices(b"abcd", k=draw.randint(0, 9))) for _ in range(800)]]
    ends = np.cumsum([len(word) for word in asked])
    found = Automaton.compile(words).ranks(np.frombuffer(b"".join(asked), np.uint8), ends - [len(w) for w in asked], ends)
    places = {word: i for i, word in enumerate(words)}
    assert found.tolist() == [places.get(word, -1) for word in asked]


def test_automaton_shares_endings():
    assert len(minimal_states([b"nation", b"ration", b"station"])) == 8
    assert Automaton.compile([]).ranks(np.zeros(1, np.uint8), np.array([0]), np.array([1])).tolist() == [-1]


def test_odd_strings_get_the_ids_of_the_library(vocabulary_path, library):
    lexicon = tokens.Lexicon(tokens.Lexicon.compile([b" the", b"a", b"'s", b" ", b"\n", b" '"], vocabulary_path), vocabulary_path)
    draw = random.Random(2)
    # Made-up strings of what splitters treat specially; U+0558 is a letter only to some Unicode versions.
    signs = [*" \n\t'sstdmrevla2é.,中\x1c\x85ß🙂 ՘̀", "'s", "'re", "'ll", " the", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(5000)]
    assert lexicon.encode(texts) == list(map(library, texts))


@pytest.mark.parametrize("lexicon_words", [0, 50, 1 << 16])
def test_documents_survive_the_round_trip(spark, texts, vocabulary_path, library, lexicon_words):
    rows = [(i, text, "kept") for i, text in enumerate([*texts, "x" * 200_000, "a <|endoftext|> b"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    done = tokens.with_decoded_text(tokens.with_token_ids(documents, vocabulary_path, lexicon_words), vocabulary_path)
    assert done.columns == ["doc_id", "text", "ids", "decoded"]
    found = done.collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.ids) == library(row.text or "") and row.decoded == (row.text or "")


def test_digests_and_an_empty_table(spark, folder, library):
    row, = tokens.encoded_documents(spark, folder(documents=[(7, "It's 1 été.\n")])).collect()
    ids = library("It's 1 été.\n")
    assert row == (7, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256("It's 1 été.\n".encode()).hexdigest())
    assert tokens.encoded_documents(spark, folder(documents=[])).count() == 0
