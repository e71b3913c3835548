import random

from pyspark.sql import functions as F

from mulewatch.llm.chat_format import format_chats, learnt_text, read_chat

# All conversations here are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string"


def _read(turns):
    out = format_chats(turns).select("conv_id", "formatted", "segments", read_chat(F.col("formatted")).alias("turns"),
                                     learnt_text(F.col("segments")).alias("learnt"))
    return {r.conv_id: r for r in out.collect()}


def test_template_and_merged_turns(spark):
    rows = [(1, 2, "assistant", "4."), (1, 1, "user", "Twice?"), (1, 0, "user", "2 + 2?"), (2, 0, "system", "Be kind.")]
    found = _read(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found[1].formatted == "<turn user>\n2 + 2?\n<next>\nTwice?\n</turn>\n<turn assistant>\n4.\n</turn>\n"
    assert found[2].formatted == "<turn system>\nBe kind.\n</turn>\n" and found[2].learnt == ""
    assert "".join(s.text for s in found[1].segments) == found[1].formatted
    assert [s.text for s in found[1].segments if s.loss] == ["4."]


def test_any_text_and_role_comes_back(spark):
    rng = random.Random(3)
    parts = ["\\", "\\\\", "<turn ", "<next>", "</turn>", "\n", "a", " ", "<turn user>", "$1", "é😀", ">", "%"]
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "assistant", "a >\n%", "", None])
            text = "".join(rng.choices(parts, k=rng.randrange(7))) if rng.random() < 0.9 else None
            rows.append((conv, turn, role, text))
    found = _read(spark.createDataFrame(rows, SCHEMA).repartition(4))
    for conv in range(300):
        want = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in found[conv].turns] == want
        assert found[conv].learnt == "".join(t for r, t in want if r == "assistant")


def test_ties_repeated_rows_nulls_other_columns_and_no_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "system", "s"), (1, 1, "assistant", "x"),
            (1, 1, "assistant", "x"), (None, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("formatted", F.lit(1)).withColumn("turns", F.lit(2))
    found = _read(turns)
    assert [t.text for t in found[1].turns] == ["s", "a", "b", "x", "x"]
    assert found[None].turns[0].text == "alone"
    assert not _read(turns.limit(0))


def test_long_conversation(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.repeat(F.lit("ab "), 20).alias("text"))
    found = _read(turns)[1]
    assert len(found.turns) == 20_000 and len(found.learnt) == 60 * sum(i % 3 > 0 for i in range(20_000))
