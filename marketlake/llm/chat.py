"""Chat formatting: conversations as training windows with a loss mask.

Each turn is written as ``<turn ROLE>``, its text and ``</turn>``.  Running sums
of turn sizes cut a conversation into spans of whole turns.  Every span becomes
one window: the system turn, the last turns of the span before it as context as
far as the budget has room for both, then its own turns.  The loss mask covers the texts of assistant turns
where they are new, so each is learnt once however often it is repeated.
Only column expressions are used.  Every ``<`` inside a text is escaped, which
keeps control strings in texts from being read as marks.

One conversation is one training example, so all its turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens in a window, at most; only a single turn that is longer exceeds it.
WINDOW_TOKENS = 1024
#: Turns of the span before that are repeated in a window, at most.
HISTORY_TURNS = 2
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without ``<``: a backslash becomes ``\\b`` and ``<`` becomes ``\\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(">"), F.lit("\\g"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\g"), F.lit(">")))


def chat_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """``conv_id, window, n_repeated, text, loss`` from rows of ``conv_id, turn, role, text``.

    ``loss`` lists start and end (code points of ``text``, end exclusive) of what
    is to be learnt; the first ``n_repeated`` turns are context from earlier
    windows.  Turns with equal numbers are ordered by role and text, and repeated
    rows are repeated turns.  Null roles and texts are empty; rows without a
    ``conv_id`` form one conversation.  A turn's tokens are taken as a quarter of
    its UTF-8 bytes plus four for its marks.  A system turn over half the budget
    is not repeated.
    """
    order = ["turn", "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    so_far = conversation.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("size", F.floor(F.octet_length("text") / 4) + 4)
    rows = rows.withColumns({
        "at": F.row_number().over(conversation), "start": F.sum("size").over(so_far) - F.col("size"),
        "system": F.first(F.when(F.col("role") == "system", F.struct(F.lit(1).alias("at"), "role", "text", "size"))).over(so_far)})
    system = F.coalesce("system.size", F.lit(0))
    # New turns fill cells of what the system turn leaves.  A turn across the edge of two cells has a window of its own.
    room = window_tokens - F.when(2 * system <= window_tokens, system).otherwise(0)
    first, last = F.floor(F.col("start") / room), F.floor((F.col("start") + F.col("size") - 1) / room)
    rows = rows.withColumn("window", 2 * first + (first < last).cast("int"))
    everything = Window.partitionBy("conv_id").orderBy("at")
    left = window_tokens - F.sum("size").over(Window.partitionBy("conv_id", "window"))
    rows = rows.withColumn("left", left).withColumn("with_system", (2 * system <= window_tokens) & (system <= F.col("left")))
    rows = rows.withColumn("left", F.col("left") - F.when(F.col("with_system"), system).otherwise(0))
    later = [F.when(F.lead("window", k).over(everything) > F.col("window"), F.struct(
        F.lead("window", k).over(everything).alias("window"),
        (F.lead("start", k).over(everything) - F.col("start") <= F.lead("left", k).over(everything)).alias("fits")))
        for k in range(1, history_turns + 1)]
    rows = rows.withColumn("later", F.coalesce(*later) if later else F.lit(None).cast("struct<window: bigint, fits: boolean>"))
    rows = rows.withColumn("next_window", F.when(F.col("later.fits"), F.col("later.window")))
    opens = F.col("window") != F.coalesce(F.lag("window").over(everything), F.lit(-1))
    rows = rows.withColumn("system", F.when(opens & F.col("with_system"), F.col("system")))
    copies = F.filter(F.array(
        F.struct(F.col("window"), F.lit(1).alias("new"), "at", "role", "text"),
        F.when(F.col("next_window").isNotNull(), F.struct(
            F.col("next_window").alias("window"), F.lit(0).alias("new"), "at", "role", "text")),
        F.when(F.col("system").isNotNull() & (F.col("at") > 1), F.struct(
            F.col("window"), F.lit(0).alias("new"), F.col("system.at"), F.col("system.role"), F.col("system.text")))),
        lambda x: x.isNotNull())
    # The system turn may also be among the history that is repeated: a set keeps it once.
    gathered = (rows.select("conv_id", F.explode(copies).alias("t")).groupBy("conv_id", F.col("t.window").alias("window"))
                .agg(F.array_sort(F.array_distinct(F.collect_list(F.struct("t.at", "t.new", "t.role", "t.text")))).alias("t")))
    heads = F.transform("t", lambda t: F.concat(F.lit("<turn "), _escape_role(t["role"]), F.lit(">\n")))
    gathered = gathered.select("conv_id", "window", "t", heads.alias("heads"),
                               F.transform("t", lambda t: escape(t["text"])).alias("bodies"))
    sizes = F.zip_with("heads", "bodies", lambda h, b: F.length(h) + F.length(b) + len(TURN_END))
    gathered = gathered.withColumn("sizes", sizes)
    loss = F.transform("t", lambda t, i: F.when(
        (t["new"] == 1) & (t["role"] == "assistant"),
        F.aggregate(F.slice("sizes", F.lit(1), i), F.length(F.col("heads")[i]), lambda a, b: a + b)))
    spans = F.transform(loss, lambda s, i: F.when(
        s.isNotNull(), F.struct(s.alias("start"), (s + F.length(F.col("bodies")[i])).alias("end"))))
    return gathered.select(
        "conv_id", "window", F.size(F.filter("t", lambda t: t["new"] == 0)).alias("n_repeated"),
        F.array_join(F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(TURN_END))), "").alias("text"),
        F.filter(spans, lambda s: s.isNotNull()).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``: role and text of the turns that are new in each, read from its text."""
    marked = F.filter(F.split("text", TURN_END), lambda x: x != "")
    fresh = F.slice(marked, F.col("n_repeated") + 1, F.greatest(F.size(marked), F.lit(1)))
    return windows.withColumn("turns", F.transform(fresh, lambda x: F.struct(
        _unescape_role(F.substring_index(F.substr(x, F.lit(7)), ">\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, ">\n") + 2)).alias("text"))))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its learnt text as read back from the windows."""
    windows = read_turns(chat_windows(turns))
    learnt = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr("text", s["start"] + 1, s["end"] - s["start"]))), "")
    parts = windows.select(
        "conv_id", F.length("text").cast("long").alias("chars"), F.size("turns").cast("long").alias("n"),
        F.struct("window", F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), learnt.alias("loss")).alias("w"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w"))
    turns_text = F.array_join(F.transform("w", lambda w: w["turns"]), "")
    loss_text = F.array_join(F.transform("w", lambda w: w["loss"]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns_text, 256).alias("turns_sha256"), F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"), "formatted_chars")
