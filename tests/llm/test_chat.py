"""Formatted conversations read back exactly. All turns here are made up."""

import hashlib
import random

from payscope.llm.chat import Template, conversation_digests, format_conversations, read_turns
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_with_marks_and_backslashes_read_back(spark):
    rng = random.Random(7)
    bits = [*Template().controls, "\\", "<", "|", ">", "/s>", "<\\|im_end|>", "a", "é\U0001f600", "\n", "$1", "[", "\\E", "\\Q"]
    rows = [
        (conv, turn, rng.choice(("user", "assistant", "system", "odd\nrole<s>", None)), "".join(rng.choices(bits, k=rng.randint(0, 12))))
        for conv in range(150) for turn in range(rng.randint(1, 7))
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.conv_id: r for r in format_conversations(df).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in conversation_digests(df).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text) for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert [tuple(t) for t in got[conv].turns] == turns
        assert "".join(s.text for s in got[conv].segments) == got[conv].formatted
        assert tuple(digests[conv])[1:6] == (
            len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(got[conv].formatted),
        )


def test_turn_order_follows_the_state_machine(spark):
    orders = {
        "user assistant": True, "system user assistant": True, "user assistant user assistant": True,
        "user": False, "assistant user": False, "user user assistant": False, "user system assistant": False,
        "system assistant": False, "user tool assistant": False, "broken user assistant": False,
    }
    rows = [(i, t, role, "x") for i, order in enumerate(orders) for t, role in enumerate(order.split())]
    got = {r.conv_id: r.in_order for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(orders))] == list(orders.values())


def test_template_is_a_parameter(spark):
    template = Template(open="[[", text="]]", close="[/]", learned=("user",), last=("user",))
    df = spark.createDataFrame([(1, 2, "user", "b [[ c"), (1, 1, "system", None)], SCHEMA)
    row = format_conversations(df, template).first()
    assert row.formatted == "[[system]][/][[user]]b [\\[ c[/]" and row.in_order
    assert [s.text for s in row.segments if s.loss] == ["b [\\[ c"]


def test_nulls_repeats_clashes_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, 1, "user", "x")], SCHEMA).withColumn("turns", F.lit(1))
    assert {r.conv_id: r.n_turns for r in conversation_digests(df).collect()} == {1: 2, None: 1}
    assert conversation_digests(df.limit(0)).count() == 0
