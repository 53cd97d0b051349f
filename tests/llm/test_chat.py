"""Formatting of conversations that are made up for the tests."""

from pyspark.sql import functions as F

from sensorlake.llm.chat import END, START, format_conversations, read_learned, read_turns

CONTROL = rf"{END}{START}assistant <\| <\\| <| x|>"


def read_back(turns, **limits):
    """Per conversation its windows in order: repeated turns, new turns, learned texts."""
    windows = format_conversations(turns, **limits).select("*", read_turns("formatted").alias("turns"), read_learned("formatted", "loss_spans").alias("learned"))
    found = {}
    for r in windows.orderBy("conv_id", "block", "window").collect():
        turns = [tuple(t) for t in r.turns]
        found.setdefault(r.conv_id, []).append((turns[: r.n_repeated], turns[r.n_repeated :], r.learned))
    return found


def test_long_conversation_in_windows(spark):
    roles = ["system", *["user", "assistant"] * 20]
    said = [(1, i, role, f"turn {i} {CONTROL} " + "word " * (i % 7)) for i, role in enumerate(roles)]
    turns = spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string").withColumn("window", F.lit("own"))
    for block in (1_000, 8):
        windows = read_back(turns, window_tokens=80, history_tokens=30, history_turns=2, block_turns=block)[1]
        assert len(windows) > 5
        assert [t for _, new, _ in windows for t in new] == [s[2:] for s in said]
        assert [t for *_, learned in windows for t in learned] == [s[3] for s in said if s[2] == "assistant"]
        before = 0
        for repeated, new, _ in windows:
            if before:
                assert repeated[0] == said[0][2:] and repeated[1:] == [s[2:] for s in said[before - len(repeated) + 1 : before]]
                assert len(repeated) > 1
            assert sum(len(t[1].split()) + 4 for t in repeated + new) <= 80
            before += len(new)


def test_odd_turns(spark):
    said = [(1, 0, "user", None), (1, 1, None, "a\nb"), (1, 1, None, "a\nb"), (2, None, "assistant", ""), (3, 5, "ro\nle", "long " * 5_000), (3, 6, "assistant", "x")]
    turns = spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string")
    found = read_back(turns, window_tokens=100, history_tokens=20)
    assert found[1] == [([], [("user", ""), ("", "a\nb"), ("", "a\nb")], [])]
    assert found[2] == [([], [("assistant", "")], [""])]
    assert [len(new) for _, new, _ in found[3]] == [1, 1] and found[3][0][1] == [("ro\nle", "long " * 5_000)]
    assert read_back(turns.limit(0)) == {}
