"""Formats conversations for chat training, in windows of a limited number of tokens.

The running sum of a conversation's tokens places every turn in a window, so
windows begin and end with whole turns. A later window repeats the system turn
and a little history before its own turns. Only an assistant's text in the
window of its own is trained on; what is repeated is masked.

A turn is written as ``<|role|>``, a line break, its text, ``</s>`` and a line
break. Marks inside a text get a backslash after their ``<``, one more than
they may have had, so reading the turns back gives the same texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>\n"
#: Tokens that a turn's marks count for.
MARKS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(\||/s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(\||/s>)", "<$1$2")


def escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>")


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|\\(\\*)>", "|$1>"))


def count_tokens(text: Column) -> Column:
    """An estimate that needs no vocabulary: runs of up to six letters or digits, and single marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,6}|[^\s\p{L}\p{N}]"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    Returns conv_id, window (a number that rises along the conversation),
    formatted, n_repeated (turns at its start that stand in an earlier window)
    and loss, the (start, length) of each text to train on in characters of
    ``formatted``. Repeated turns take at most ``history`` tokens beside the
    system turn. Only a turn longer than half of what these two leave can make a
    window exceed the budget, as turns are never cut.

    Rows with equal turn numbers follow each other by role and text, and
    repeated rows are repeated turns. A null role or text is empty; a null
    conv_id is a conversation of its own. Other columns aren't looked at, and
    an empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", count_tokens(F.col("text")) + MARKS)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(order))
    system = F.first(F.when(F.col("role") == "system", F.struct("place", "role", "text", "tokens")), ignorenulls=True)
    rows = rows.withColumns({"begin": F.sum("tokens").over(so_far) - F.col("tokens"), "system": system.over(so_far)})
    # One step for the whole conversation, so that a turn's window follows from its place alone.
    # The last turn of a window may pass the step, so room is left for the longest one.
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    free = F.lit(budget - history) - F.coalesce(system.over(whole)["tokens"], F.lit(0))
    rows = rows.withColumns({"free": F.greatest(free, F.lit(2)), "longest": F.max("tokens").over(whole)})
    step = F.greatest(F.col("free") - F.col("longest"), F.floor(F.col("free") / 2))
    rows = rows.withColumn("window", F.floor(F.col("begin") / step))
    end = F.max(F.col("begin") + F.col("tokens")).over(Window.partitionBy("conv_id", "window"))
    rows = rows.withColumn("first", F.coalesce(F.lag("window").over(order) < F.col("window"), F.lit(True)))
    rows = rows.withColumn("later", F.col("begin") >= end - history)
    is_system = F.coalesce(F.col("place") == F.col("system.place"), F.lit(False))
    turn = lambda at, repeated, role, text: F.struct(at.alias("place"), F.lit(repeated).alias("repeated"), role.alias("role"), text.alias("text"))
    own = F.struct(F.col("window").alias("window"), turn(F.col("place"), False, F.col("role"), F.col("text")).alias("turn"))
    again = F.struct((F.col("window") + 1).alias("window"), turn(F.col("place"), True, F.col("role"), F.col("text")).alias("turn"))
    kept = F.struct(F.col("window").alias("window"), turn(F.col("system.place"), True, F.col("system.role"), F.col("system.text")).alias("turn"))
    # the system turn goes with the first turn of each later window; its own window has it anyway
    carried = F.col("first") & F.col("system").isNotNull() & ~is_system
    uses = F.array_compact(F.array(own, F.when(F.col("later") & ~is_system, again), F.when(carried, kept)))
    placed = rows.select("conv_id", F.explode(uses).alias("use")).select("conv_id", "use.window", "use.turn")
    windows = placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    windows = windows.where(F.exists("turns", lambda t: ~t["repeated"]))  # history that no turn follows

    head = lambda t: F.concat(F.lit("<|"), escape_role(t["role"]), F.lit("|>\n"))
    written = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("text"), (~t["repeated"] & (t["role"] == "assistant")).alias("train")))
    windows = windows.select("conv_id", "window", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"), written.alias("written"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def step_on(a: Column, w: Column) -> Column:
        begin, length = a["at"] + F.length(w["head"]), F.length(w["text"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"), F.when(w["train"], F.concat(a["loss"], span)).otherwise(a["loss"]).alias("loss"))

    return windows.select(
        "conv_id", "window", F.array_join(F.transform("written", lambda w: F.concat(w["head"], w["text"], F.lit(END))), "").alias("formatted"),
        "n_repeated", F.aggregate("written", start, step_on, lambda a: a["loss"]).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Checksums of each conversation's turns and trained texts, read from its formatted windows.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break of every turn), loss_chars, loss_sha256 and formatted_chars.
    """
    parts = F.split("formatted", END)
    own = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))

    def turn(part: Column) -> Column:
        cut = F.instr(part, F.lit("|>\n"))
        return F.concat(unescape_role(F.substr(part, F.lit(3), cut - 3)), F.lit("\n"), unescape(F.substr(part, cut + 3)), F.lit("\n"))

    loss = F.array_join(F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", "window", F.size(own).alias("n"), F.array_join(F.transform(own, turn), "").alias("turns"),
                          loss.alias("loss"), F.length("formatted").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("w"))
    text = lambda field: F.array_join(F.col(f"w.{field}"), "")
    return whole.select("conv_id", "n_turns", F.sha2(text("turns"), 256).alias("turns_sha256"),
                        F.length(text("loss")).cast("long").alias("loss_chars"), F.sha2(text("loss"), 256).alias("loss_sha256"), "formatted_chars")
