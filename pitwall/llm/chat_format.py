"""Reply trees as training conversations.

A message may have several replies.  Every way from a tree's first message to
a message without replies is a branch; the branches with the best scores are
written as one conversation text each, in a template whose control strings
cannot be forged by message texts.

Ways are followed by repeated self-joins that double their reach, so a thread
of a thousand replies takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.support import stored
from pitwall.session import checkpoint_dir

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|lf|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without ``<|``: a backslash is put before the bar, one more if some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chain_messages(turns: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """Messages of plain conversations, where each turn replies to the one before (ties: by role, then text)."""
    place = F.row_number().over(Window.partitionBy(tree).orderBy(order, "role", "text"))
    return turns.select(F.col(tree).alias("tree"), place.alias("message"), (F.nullif(place, F.lit(1)) - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _ways_up(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Per node the total score up to its first message, and tables of the ancestors 1, 2, 4, ... steps up."""
    known = messages.select(F.col("node").alias("up"))
    ways = (
        messages.join(known, "up", "left_semi").select("node", "up", "score")
        .union(messages.join(known, "up", "left_anti").select("node", F.lit(None).alias("up"), "score"))
        .checkpoint()
    )
    limit, steps = ways.count(), []
    while not ways.where("up is not null").isEmpty() and 2 ** len(steps) <= limit:
        steps.append(ways.where("up is not null").select("node", "up"))
        above = ways.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"))
        ways = (
            ways.join(above, "up", "left")
            .select("node", F.col("further").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
            .checkpoint()
        )
    return ways.where("up is null"), steps


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` highest-scored ways through every reply tree, one row per message on them.

    ``messages`` has ``tree``, ``message`` (its id in the tree), ``parent``,
    ``role``, ``text`` and ``score``.  A branch scores the sum over its
    messages; of equal ones the lower last id wins.  Returns ``tree``,
    ``leaf`` (the last message's id), ``above`` (steps from the leaf),
    ``role`` and ``text``.

    A message without a known parent starts a way.  Null scores count as 0.
    Of messages with one id in a tree one stays, the last in order of role and
    text.  Messages that reply to each other in a circle are left out.
    """
    checkpoint_dir(messages.sparkSession)
    node = lambda name: F.struct("tree", F.col(name).cast("string").alias("id"))
    messages = stored(  # the joins below then read ids and scores only, not the texts
        messages.select(
            node("message").alias("node"),
            F.struct("role", "text", F.when(F.col("parent").isNotNull(), node("parent")).alias("up"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), "message").alias("m"),
        )
        .groupBy("node")
        .agg(F.max("m").alias("m"))
        .select("node", "m.*")
    )
    totals, steps = _ways_up(messages.select("node", "up", "score"))
    leaves = totals.join(messages.select(F.col("up").alias("node")).where("node is not null"), "node", "left_anti")
    ranked = leaves.join(messages.select("node", "message"), "node").withColumn(
        "rank", F.row_number().over(Window.partitionBy("node.tree").orderBy(F.desc("score"), "message"))
    )
    way = ranked.where(F.col("rank") <= branches).select(F.col("message").alias("leaf"), "node", F.lit(0).alias("above"))
    for k in reversed(range(len(steps))):
        further = way.join(steps[k], "node").select("leaf", F.col("up").alias("node"), (F.col("above") + 2**k).alias("above"))
        way = way.union(further).checkpoint()
    return way.join(messages, "node").select("node.tree", "leaf", "above", "role", "text")


def format_branches(branches: DataFrame, learned: str = LEARNED_ROLE) -> DataFrame:
    """One row per branch: ``tree``, ``leaf``, the ``formatted`` text, and ``loss_spans``.

    The spans (``start``, ``end`` in characters, end exclusive) mark the
    texts of the ``learned`` role, the ones to train on.  Null roles and texts
    count as empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    turn = F.struct((-F.col("above")).alias("place"), head.alias("head"), escape(text).alias("text"), (role == learned).alias("learned"))
    turns = branches.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    tail = f"{END}\n"
    spans = "array<struct<start: int, end: int>>"

    def mark(done: Column, t: Column) -> Column:
        start = done["length"] + F.length(t["head"])
        end = start + F.length(t["text"])
        more = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("length"), F.when(t["learned"], F.concat(done["spans"], more)).otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("length"), F.array().cast(spans).alias("spans"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(tail))), "")
    return turns.select("tree", "leaf", written.alias("formatted"), F.aggregate("turns", begin, mark, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Turns (``role``, ``text``) of a formatted conversation, exactly as they were written."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    role = lambda piece: F.substring_index(piece, "\n", 1)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(F.replace(F.substr(role(piece), F.lit(len(START) + 1)), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
            unescape(F.substr(piece, F.length(role(piece)) + 2)).alias("text"),
        ),
    )


def read_learned(formatted: Column, spans: Column) -> Column:
    """Texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation (``conv_id``, ``turn``, ``role``, ``text``) and digest what the result reads back as."""
    formatted = format_branches(best_branches(chain_messages(conversations)))
    read = formatted.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
