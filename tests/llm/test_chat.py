"""All chat turns here are made up for the tests."""

import json

from pyspark.sql import functions as F

from skyroute.llm.chat import END, START, canonical_turns, format_chats, learned_text, read_turns

HARD = ["", "<|end|>", "<\\|end|>", "a<|start|>b\\", "</s>[INST] ok [/INST]", "[\\INST]<", "|<", "\\", "<", "é😀\n\t$1 \\$0", "x<|" * 5000]


def record(turns, kind="messages", role="role", text="content"):
    return json.dumps({kind: [{text: t, role: r} for r, t in turns]}, ensure_ascii=False)


def test_layouts_give_the_same_turns(spark):
    want = [("user", "Hi"), ("assistant", "Hello")]
    records = {
        record(want): want,
        record([("human", "Hi"), ("gpt", "Hello")], "conversations", "from", "value"): want,
        '{"completion": "Hello", "prompt": "Hi"}': want,
        '{"instruction": "Hi", "output": "Hello"}': want,
        '{"instruction": "Hi", "input": "", "output": "Hello"}': want,
        '{"instruction": "Say", "input": "it", "output": "Hello"}': [("user", "Say\n\nit"), ("assistant", "Hello")],
        '{"system": "Be", "prompt": "Hi", "response": "Hello"}': [("system", "Be"), *want],
        '{"messages": [{"role": null, "content": null}]}': [("", "")],
        '{"prompt": null, "completion": "Hello"}': [("user", ""), ("assistant", "Hello")],
        '{"question": "Hi"}': None, "not json": None, "": None, None: None,
    }
    df = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    for row in df.select("id", canonical_turns(F.col("record")).alias("t")).collect():
        want = list(records.values())[row.id]
        assert (row.t and [tuple(t) for t in row.t]) == want, row.id


def test_exact_round_trip(spark):
    chats = [[("user", a), ("assistant", b), ("<|x", a)] for a in HARD for b in HARD]
    rows = [(i, record(c), 1, 2) for i, c in enumerate(chats)]
    df = format_chats(spark.createDataFrame(rows, "id long, record string, Loss int, turns int"))
    assert df.columns == ["id", "record", "turns", "formatted", "loss"]
    for row in df.select("id", "formatted", read_turns(F.col("formatted")).alias("read"), learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect():
        assert [tuple(t) for t in row.read] == chats[row.id]
        assert row.learned == chats[row.id][1][1]
        assert row.formatted.count(START) == row.formatted.count(END) == 3
        assert "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_no_chats(spark):
    assert format_chats(spark.createDataFrame([], "record string")).count() == 0
    row = format_chats(spark.createDataFrame([('{"x": 1}',)], "record string")).first()
    assert row.formatted is None and row.loss is None


def test_very_long_texts(spark):
    long = spark.range(1).select(F.concat(F.repeat(F.lit("<s>é "), 4_300_000), F.lit("end")).alias("text"))  # 21.5 million characters
    said = F.array(F.struct(F.lit("user").alias("role"), F.lit("q").alias("content")), F.struct(F.lit("assistant").alias("role"), F.col("text").alias("content")))
    made = format_chats(long.select("text", F.to_json(F.struct(said.alias("messages"))).alias("record")))
    row = made.select((learned_text(F.col("formatted"), F.col("loss")) == F.col("text")).alias("same"), F.size(read_turns(F.col("formatted"))).alias("n")).first()
    assert row.same and row.n == 2


def test_texts_that_look_like_json_and_broken_records(spark):
    hard = ['{"a": "b"}', '"x": "y"', "\\", '\\"', "a\\\\", '": "', "\n\" :"] * 3000
    df = spark.createDataFrame([(record([("user", "".join(hard)), ("assistant", '" : {')]),), ('{"prompt": "\\x", "completion": "b"}',)], "record string")
    rows = df.select(canonical_turns(F.col("record")).alias("t")).collect()
    assert [tuple(t) for t in rows[0].t] == [("user", "".join(hard)), ("assistant", '" : {')]
    assert rows[1].t is None
