import hashlib

import pytest

from tidemark.llm import chat

# Made-up texts that hold the template's own markers, escaped ones too.
ODD = [r"\### Assistant: </turn> ok", "<turn user>\nhi\n</turn>\n", r"\</turn> \\<turn", "ends in \\", "", None, "é🙂\r\n\n", "$1 \\$"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_come_back_from_the_format(spark, folder):
    rows = [(c, t, role, ODD[(c + t) % len(ODD)]) for c in range(9) for t, role in enumerate(["user", "assistant", "a >\n b", None, "assistant"])]
    path = folder(conversations=rows + [(None, None, None, None)])
    found = {r.conv_id: r for r in chat.conversation_digests(spark.read.parquet(f"{path}/conversations.parquet").drop("layout")).collect()}
    assert len(found) == 10
    for c in range(9):
        own = [r for r in rows if r[0] == c]
        learnt = "".join(text or "" for *_, role, text in own if role == "assistant")
        assert found[c].n_turns == 5 and found[c].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learnt), digest(learnt))


def test_a_long_conversation_spans_batches(spark):
    turns = spark.range(25_000).selectExpr("1L conv_id", "id turn", "'user' role", "string(id) text")
    row, = chat.conversation_digests(turns).collect()
    assert row.turns_sha256 == digest("".join(f"user\n{i}\n" for i in range(25_000)))


def test_layouts_are_told_apart_by_the_fields_they_fill(spark):
    message = "struct<role:string,content:string>"
    records = spark.sql(f"""
        SELECT 1 id, array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')) messages,
               string(null) prompt, string(null) response, string(null) instruction, string(null) input, string(null) output, 5 other
        UNION ALL SELECT 2, cast(null AS array<{message}>), 'q', 'a', null, null, null, 5
        UNION ALL SELECT 3, null, null, null, 'do', null, 'done', 5
        UNION ALL SELECT 4, null, null, null, 'do', 'it', 'done', null
        UNION ALL SELECT 5, null, 'q', null, null, null, null, 5
        UNION ALL SELECT 6, array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')), 'q', null, null, null, null, 5
        UNION ALL SELECT 7, array(named_struct('role', 'assistant', 'content', 'a')), 'q', null, null, null, null, 5
        UNION ALL SELECT 8, null, null, null, 'do', null, null, 5
        UNION ALL SELECT 9, null, null, null, null, null, null, 5""")
    turns = chat.to_turns(records, ["id"]).orderBy("id", "position").collect()
    assert [(r.id, r.role, r.text) for r in turns] == [
        (1, "user", "q"), (1, "assistant", "a"), (2, "user", "q"), (2, "assistant", "a"), (3, "user", "do"), (3, "assistant", "done"),
        (4, "user", "do"), (4, "user", "it"), (4, "assistant", "done"), (5, "user", "q"),
        (6, "user", "q"), (6, "assistant", "a"), (7, "user", "q"), (7, "assistant", "a"), (8, "user", "do"), (9, None, None)]
    with pytest.raises(Exception, match="No layout has just the fields instruction, response"):
        chat.to_turns(records.selectExpr("id", "messages", "prompt", "'a' response", "'do' instruction", "input", "output").where("id = 9"), ["id"]).collect()


def test_an_empty_table(spark, folder):
    path = folder(conversations=[])
    assert chat.conversation_digests(spark.read.parquet(f"{path}/conversations.parquet")).count() == 0
