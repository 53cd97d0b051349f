"""Format conversations as training windows of bounded length.

A conversation is cut into windows at turn boundaries, chosen by running sums
of the turns' tokens. Every window after the first repeats the system turn and
a little of what was said before it; only the assistant turns that are new in a
window count towards the loss, so each is learned once.

Turns are marked with control strings. Where a text holds such a string itself
it is escaped, and reading the output back restores it exactly.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import text_or_empty

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
HISTORY_TURNS = 4
# Turn numbers that are formatted together, so that a very long conversation is spread over tasks.
BLOCK_TURNS = 256

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNED_ROLE = "assistant"
# What the markers of a turn add to its words.
MARKER_TOKENS = 4


def escape(text: Column) -> Column:
    """A text in which no control string can occur: one more backslash goes into each ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS, history_turns: int = HISTORY_TURNS, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Returns per window ``conv_id``, ``block`` and ``window`` (their order within
    the conversation), ``formatted``, ``n_repeated`` (how many turns at its
    start are repeated) and ``loss_spans`` (start and length, in characters, of
    the texts to learn). Turns are counted in words. A turn is never cut: one
    that is longer than a window has its own. Null texts and roles count as
    empty, a null turn number as 0; turns of equal number are ordered by role and text.
    """
    number = F.coalesce("turn", F.lit(0)).cast("bigint")
    text = text_or_empty("text")
    turns = turns.select(
        "conv_id", number.alias("turn"), F.floor(number / block_turns).alias("block"),
        F.replace(escape(text_or_empty("role")), F.lit("\n"), F.lit(LINE)).alias("role"), escape(text).alias("text"),
        (F.size(F.split(F.trim(text), r"\s+")) + MARKER_TOKENS).alias("tokens"))
    said = F.struct("turn", "role", "text", "tokens")

    # The last turns of a block are history for the next, and the first system turn goes to all later blocks.
    own = turns.select("conv_id", F.col("block"), F.lit("own").alias("kind"), said.alias("said"))
    history = turns.where(F.pmod("turn", F.lit(block_turns)) >= block_turns - history_turns).select("conv_id", F.col("block") + 1, F.lit("history"), said)
    system = turns.where("role = 'system'").groupBy("conv_id").agg(F.min(said).alias("said"), F.min("block").alias("since"))
    later = turns.where("block > 0").select("conv_id", "block").distinct().join(system, "conv_id").where("block > since")
    grouped = own.union(history).union(later.select("conv_id", "block", F.lit("system"), "said")).groupBy("conv_id", "block")
    blocks = grouped.agg(*(F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.col("said")))).alias(k) for k in ("own", "history", "system")))
    blocks = blocks.where("size(own) > 0")

    # The system turn, and after how many of the block's own turns it is known.
    blocks = blocks.withColumn("known_after", F.expr("if(size(system) > 0, 0, array_position(transform(own, t -> t.role), 'system'))"))
    blocks = blocks.withColumn("system", F.expr("if(size(system) > 0 OR known_after = 0, system, slice(own, cast(known_after AS int), 1))"))
    room = f"({window_tokens - history_tokens} - if(size(system) > 0, system[0].tokens, 0))"
    # from and upto are running sums of tokens, at the start of the window and now.
    blocks = blocks.withColumn("starts", F.expr(f"""
        aggregate(own, named_struct('starts', array(1), 'turn', 1, 'from', 0L, 'upto', 0L),
            (s, t) -> if(s.upto > s.from AND s.upto + t.tokens - s.from > {room},
                named_struct('starts', array_append(s.starts, s.turn), 'turn', s.turn + 1, 'from', s.upto, 'upto', s.upto + t.tokens),
                named_struct('starts', s.starts, 'turn', s.turn + 1, 'from', s.from, 'upto', s.upto + t.tokens)),
            s -> s.starts)"""))
    windows = blocks.select("*", F.posexplode("starts").alias("window", "first"))
    windows = windows.withColumn("new", F.expr("slice(own, first, coalesce(get(starts, window + 1), size(own) + 1) - first)"))
    windows = windows.withColumn("before", F.expr("filter(concat(history, slice(own, 1, first - 1)), t -> t.role != 'system')"))
    windows = windows.withColumn("before", F.expr(f"slice(before, greatest(size(before) - {history_turns}, 0) + 1, {history_turns})"))
    fits = f"aggregate(slice(before, i + 1, {history_turns}), 0L, (n, x) -> n + x.tokens) <= {history_tokens}"
    windows = windows.withColumn("repeated", F.expr(f"concat(if(first > known_after, system, slice(system, 1, 0)), filter(before, (t, i) -> {fits}))"))

    windows = windows.withColumn("marked", F.expr(f"transform(concat(repeated, new), t -> concat('{START}', t.role, '\\n', t.text, '{END}\\n'))"))
    none = "cast(array() AS array<struct<start: int, length: int>>)"
    spans = F.expr(f"""
        aggregate(new, named_struct('at', length(array_join(slice(marked, 1, size(repeated)), '')), 'spans', {none}),
            (s, t) -> named_struct(
                'at', s.at + length(t.role) + length(t.text) + {len(START + END) + 2},
                'spans', if(t.role = '{LEARNED_ROLE}', array_append(s.spans, named_struct('start', s.at + length(t.role) + {len(START) + 1}, 'length', length(t.text))), s.spans)),
            s -> s.spans)""")
    return windows.select("conv_id", "block", "window", F.array_join("marked", "").alias("formatted"), F.size("repeated").alias("n_repeated"), spans.alias("loss_spans"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted window, as an array of role and text."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: Column | str, loss_spans: Column | str) -> Column:
    """The texts under the loss mask of a formatted window."""
    whole = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(loss_spans, lambda s: unescape(F.substring(whole, s["start"] + 1, s["length"])))
