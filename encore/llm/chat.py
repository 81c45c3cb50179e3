"""Format conversations as training windows with a token budget and a loss mask.

Running sums of turn tokens cut a conversation into spans of whole turns. A window is one span,
preceded by the system turn and by as many of the last turns before the span as fit into the history
budget. Repeated turns give context only: the loss mask covers each assistant text once, in the
window whose span holds it. All steps are DataFrame operations.

A turn is written as `<|im_start|>role`, a line break, its text, `<|im_end|>` and a line break.
Control strings inside roles and texts are escaped, so that no text can open or close a turn:
a backslash becomes `\\b`, `<|` becomes `\\l`, and a line break in a role becomes `\\n`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

START, END = "<|im_start|>", "<|im_end|>"
BUDGET = 1024
HISTORY = 256
CHUNK_TURNS = 512
# Tokens are counted as pieces of up to four letters A-Z, three digits or one other character; a single
# space belongs to the word after it.
TOKEN = "[A-Za-z]{1,4}|[0-9]{1,3}|[^ A-Za-z0-9]| (?= )"
TURN_TOKENS = 4  # the marks and the role


def escaped(text: Column, role: bool = False) -> Column:
    text = F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\l"))
    return F.replace(text, F.lit("\n"), F.lit("\\n")) if role else text


def unescaped(text: Column, role: bool = False) -> Column:
    text = F.replace(text, F.lit("\\n"), F.lit("\n")) if role else text
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def token_count(text: Column) -> Column:
    """About how many tokens a text has; characters beyond ASCII count as many as they have bytes.

    No vocabulary with byte pieces needs more for them, so scripts without spaces are not counted low.
    """
    return (F.regexp_count(text, F.lit(TOKEN)) + F.octet_length(text) - F.length(text)).cast("long")


def with_positions(turns: DataFrame) -> DataFrame:
    """Add `start`, `total` and `reserved`.

    These are the tokens before each turn, those of its conversation, and those of the conversation's
    system turn, 0 if it has none.

    Turns are summed within chunks of a conversation and the chunks' sums are summed again, so a
    very long conversation is spread over many tasks.
    """
    turns = turns.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-1 << 62)))
    order = ["turn", "role", "text"]
    inside = Window.partitionBy("conv_id", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "chunk").agg(
        F.sum("tokens").alias("size"), F.min(F.struct("turn", "role", (-F.col("tokens")).alias("less"))).alias("opening"))
    along = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("conv_id").alias("_c"), F.col("chunk").alias("_k"),
                       F.coalesce(F.sum("size").over(along), F.lit(0)).alias("before"),
                       F.sum("size").over(Window.partitionBy("conv_id")).alias("total"),
                       F.min("opening").over(Window.partitionBy("conv_id")).alias("opening"))
    reserved = F.when(F.col("opening.role") == "system", -F.col("opening.less")).otherwise(F.lit(0))
    return (turns.withColumn("start", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .join(sums, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("chunk") == F.col("_k")))
            .withColumns({"start": F.col("start") + F.col("before"), "reserved": reserved})
            .drop("_c", "_k", "before", "chunk", "opening"))


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window, formatted, loss, n_turns, n_repeated and n_tokens.

    window is the number of tokens before the span. loss lists the start and length, in characters
    of formatted, of the texts to learn. n_turns counts the turns written, of which the first
    n_repeated, the system turn and history, are also in an earlier window. A window has at most
    `budget` tokens, the system turn (a first turn of that role) and history included. Turns are never
    cut: where the system turn and one more do not fit together, the window holds just these two.

    Null roles and texts count as empty. Turns of equal number are ordered by role and text, and
    repeated rows are repeated turns. Rows without conv_id form one conversation. Other columns of
    conversations are ignored.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = with_positions(turns.withColumn("tokens", token_count(F.col("text")) + TURN_TOKENS))
    free = budget - F.col("reserved")
    room = F.greatest(free - history, F.floor(free / 2), F.lit(1))  # a long system turn leaves less for history
    step = F.ceil(room * 0.75)  # a span starts every so many tokens; the rest is for its last turn
    end = F.col("start") + F.col("tokens")
    cell = F.floor(F.col("start") / step)
    alone = (end > cell * step + room) & (F.col("tokens") > room - step)
    span = Window.partitionBy("conv_id", "cell", "alone")
    turns = (turns.withColumns({"cell": cell, "alone": alone})
             .withColumns({"first": F.min("start").over(span), "last": F.max(end).over(span)})
             .withColumn("system", (F.col("start") == 0) & (F.col("role") == "system")))
    follows = (F.col("last") < F.col("total")) & (F.col("last") - F.col("start") <= history) & ~F.col("system")
    places = F.array_compact(F.array(F.struct(F.col("first").alias("window"), F.lit(False).alias("repeated")),
                                     F.when(follows, F.struct(F.col("last").alias("window"), F.lit(True).alias("repeated")))))
    placed = turns.withColumn("place", F.explode(places)).select(
        "conv_id", "place.*", "start", "role", "text", "tokens", "reserved")
    own = F.sum(F.when(~F.col("repeated"), F.col("tokens")))
    windows = placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(
        F.struct("start", "repeated", "role", "text", "tokens"))).alias("turns"),
        (F.col("window") - F.greatest(budget - own - F.max("reserved"), F.lit(0))).alias("since"))
    # A turn longer than a span leaves less room for history.
    windows = windows.withColumn("turns", F.filter("turns", lambda t: ~t["repeated"] | (t["start"] >= F.col("since"))))
    system = turns.where("system").select(
        F.col("conv_id").alias("_c"), F.array(F.struct("start", F.lit(True).alias("repeated"), "role", "text", "tokens")).alias("_system"))
    windows = windows.join(system, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("window") > 0), "left")
    windows = windows.withColumn("turns", F.concat(F.coalesce("_system", F.slice("turns", 1, 0)), "turns"))

    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escaped(t["role"], role=True), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"),
        (~t["repeated"] & (t["role"] == "assistant")).alias("learn")))
    tail = F.lit(f"{END}\n")
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))
    loss = F.aggregate("written", empty, lambda done, t: F.struct(
        (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END) + 1).alias("at"),
        F.when(t["learn"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
        .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    return windows.withColumn("written", written).select(
        "conv_id", "window",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], tail)), "").alias("formatted"),
        loss.alias("loss"), F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted window, as an array of structs of role and text."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        length = F.length(part) - F.length(role) - len(END) - 2  # two line breaks
        return F.struct(unescaped(role, role=True).alias("role"),
                        unescaped(F.substr(part, F.length(role) + 2, length)).alias("text"))

    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30), turn)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: turns, their digest, and the digest of all that is learned.

    turns_sha256 covers role, line break, text and line break of every turn once; loss_sha256 the
    texts under the loss mask, in order.
    """
    own = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.greatest(F.col("n_turns") - F.col("n_repeated"), F.lit(0)))
    learned = F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(learned, "").alias("learned"), F.size(own).alias("n"), F.length("formatted").alias("chars")).alias("w"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    turns, text = F.array_join("w.turns", ""), F.array_join("w.learned", "")

    def total(name: str) -> Column:
        return F.aggregate(f"w.{name}", F.lit(0).cast("long"), lambda n, x: n + x)

    return whole.select("conv_id", total("n").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(text).cast("long").alias("loss_chars"), F.sha2(text, 256).alias("loss_sha256"),
                        total("chars").alias("formatted_chars"))


__all__ = ["conversation_digests", "format_conversations", "read_turns"]
