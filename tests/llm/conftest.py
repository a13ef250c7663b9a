import random
import uuid

import pytest

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, shard string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string, verdict string",
    "conversations": "conv_id long, turn long, role string, text string, layout string",
}


@pytest.fixture()
def folder(spark, scratch):
    """Writes tables, given as rows, to a folder of their own.  Missing last values are null."""
    def write(**tables):
        path = f"{scratch}/{uuid.uuid4().hex}"
        for name, rows in tables.items():
            width = SCHEMAS[name].count(",") + 1
            full = [(*row, *[None] * (width - len(row))) for row in rows]
            spark.createDataFrame(full, SCHEMAS[name]).repartition(3).write.parquet(f"{path}/{name}.parquet")
        return path
    return write


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, near copies, shared lines and passages, and odd cases."""
    draw = random.Random(5)
    words = [a + b for a in "ba Ré do ßu mi".split() for b in "na te 7 lo, ko. ri".split()]
    out = [None, "", " ", "\n\n", "one", "One two", "a b c d e f g", "\t x \x0b\r\n X \n", "é" * 25 + "\n" + "É" * 25, "🙂 " * 40]
    line = " ".join(draw.choices(words, k=9))
    passage = " ".join(draw.choices(words, k=120))
    for i in range(60):
        body = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(draw.randint(1, 9))]
        if i % 4 == 0:
            body.insert(draw.randint(0, len(body)), f"  {line.upper() if i % 8 else line}\t")
        if i % 7 == 0:
            body.insert(draw.randint(0, len(body)), passage[i:])
        out.append("\n".join(body))
    out += out[10:14] * 2 + [out[20]] * 9
    for text in out[30:40]:
        changed = text.split(" ")
        changed[draw.randrange(len(changed))] = "changed"
        out.append(" ".join(changed))
    out.append(" ".join(draw.choices(words, k=30_000)))
    return out
