"""Formatting conversations for training, in windows of a token budget.

Prefix sums of the turns' tokens choose spans of whole turns.  Every window
repeats the system turn and some history before its new turns; the loss mask
holds each assistant turn once, in the window where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUDGET = 1_024
HISTORY = 256
OPEN, CLOSE = "### ", " </turn>\n"


def escaped(text: Column) -> Column:
    """`text` without the template's control strings: a backslash is put
    before every backslash, `#` and `<`."""
    return F.regexp_replace(text, r"([\\#<])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#<:])", "$1")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The turns of each window, one row each: conv_id, window, turn_no (its
    place in the conversation), role, `formatted` text, and `loss_start` and
    `loss_stop`, the characters of it under the loss mask (equal if none are).
    Sorted by turn_no and joined, the rows of a window are its text.

    A turn counts as a quarter of its characters in tokens, rounded up, and as
    one at least.  A window begins with the leading system turn and up to
    `history` tokens of whole earlier turns, as far as `budget` has room for them
    beside the new turns.  It has more than `budget` tokens only if one new turn
    and the system turn alone do; a turn is never cut.  Windows are numbered
    from 0 without gaps.
    Turns are in the order of `turn`, then role and text, nulls first; null
    roles and texts are empty; repeated rows are turns of their own.  Rows with
    a null conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.greatest(F.lit(1), F.ceil(F.length(F.coalesce("text", F.lit(""))) / 4)).cast("long")
    sized = turns.select("conv_id", "turn", "role", "text", tokens.alias("tokens")).select(
        "conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (F.row_number().over(order) - 1).alias("turn_no"), F.sum("tokens").over(so_far).alias("stop"), "tokens",
        F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(so_far).alias("led"))
    new = _numbered(sized, budget, history)
    system = (F.col("turn_no") == 0) & (F.col("role") == "system")
    size = F.max("stop") - F.min("start")
    room = F.when(size + F.first("led") > budget, history).otherwise(F.least(F.lit(history), budget - F.first("led") - size))
    begins = new.filter(~system).groupBy("conv_id", "window").agg(F.min("start").alias("begin"), room.alias("room")).withColumnsRenamed(
        {"conv_id": "_conv", "window": "_window"})
    # History starts at most `history` tokens before its window: in one of two
    # stretches of that length.
    stretch = max(1, history)
    near = F.sequence(F.floor((F.col("begin") - stretch) / stretch), F.floor((F.col("begin") - 1) / stretch))
    later = new.filter(~system).withColumn("_stretch", F.floor(F.col("start") / stretch)).join(
        begins.withColumn("_near", F.explode(near)), F.equal_null("conv_id", "_conv") & (F.col("_stretch") == F.col("_near"))).filter(
        (F.col("start") < F.col("begin")) & (F.col("begin") - F.col("start") <= F.col("room")))
    led = new.filter(system).join(begins, F.equal_null("conv_id", "_conv") & (F.col("_window") > F.col("window")))
    columns = ["conv_id", F.col("_window").alias("window"), "turn_no", "role", "text", F.lit(False).alias("fresh")]
    rows = (new.select("conv_id", "window", "turn_no", "role", "text", F.lit(True).alias("fresh"))
            .union(later.select(*columns)).union(led.select(*columns)))
    role = F.replace(escaped(F.col("role")), F.lit(":"), F.lit("\\:"))  # a colon ends it
    head = F.concat(F.lit(OPEN), role, F.lit(": "))
    text = escaped(F.col("text"))
    start = F.length(head)
    learned = F.col("fresh") & (F.col("role") == "assistant")
    return rows.select("conv_id", "window", "turn_no", "role", "fresh", F.concat(head, text, F.lit(CLOSE)).alias("formatted"),
                       start.alias("loss_start"), F.when(learned, start + F.length(text)).otherwise(start).alias("loss_stop"))


def _numbered(sized: DataFrame, budget: int, history: int) -> DataFrame:
    """`sized` with the `window` where each turn is new, and `start` and `stop`
    counted from the end of the leading system turn, which has `led` tokens.

    The tokens are laid out in cells of what a window can hold.  The turns that
    end in a cell are one window, or two if the first of them began so far
    before the cell that they exceed it together.
    """
    system = (F.col("turn_no") == 0) & (F.col("led") > 0)
    # A system turn that fills the budget by itself leaves no room to keep.
    left = F.when(F.col("led") < budget, budget - F.col("led")).otherwise(budget)
    cell = F.greatest(left - history, F.ceil(left / 2)).cast("long")
    placed = sized.withColumn("stop", F.col("stop") - F.col("led")).withColumns({
        "start": F.col("stop") - F.col("tokens"), "_holds": cell,
        "_cell": F.when(system, -1).otherwise(F.floor((F.col("stop") - 1) / cell)).cast("long")})
    first = F.min("start").over(Window.partitionBy("conv_id", "_cell"))
    placed = placed.withColumn("_second", (F.col("start") > first) & (F.col("stop") - first > F.col("_holds")))
    rank = F.dense_rank().over(Window.partitionBy("conv_id").orderBy("_cell", "_second"))
    window = F.greatest(F.lit(0), rank - 1 - (F.col("led") > 0).cast("int")).cast("long")
    return placed.withColumn("window", window).drop("_holds", "_cell", "_second")


def read_turn(formatted: Column) -> tuple[Column, Column]:
    """(role, text) of a formatted turn."""
    role = F.regexp_extract(formatted, r"(?s)\A### ((?:[^\\:]++|\\.)*+): ", 1)
    body = F.substr(formatted, F.length(role) + len(OPEN) + 3, F.length(formatted) - F.length(role) - len(OPEN) - 2 - len(CLOSE))
    return unescaped(role), unescaped(body)


def chat_report(turns: DataFrame) -> DataFrame:
    """For each conversation, read back from its windows: number and digest of
    the turns, length and digest of what is under the loss mask, and the length
    of all windows."""
    formatted = format_windows(turns)
    role, text = read_turn(F.col("formatted"))
    learned = unescaped(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start")))
    # Repeated turns count for the length only.
    own = formatted.select("conv_id", F.length("formatted").alias("size"), F.when(F.col("fresh"), F.struct(
        "turn_no", F.concat(role, F.lit("\n"), text, F.lit("\n")).alias("turn"), learned.alias("learned"))).alias("t"))
    whole = own.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"), F.sum("size").cast("long").alias("formatted_chars"))
    loss = F.array_join("t.learned", "")
    return whole.select("conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(F.array_join("t.turn", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
