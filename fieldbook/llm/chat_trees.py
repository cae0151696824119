"""Conversations from reply trees, formatted for chat training.

Messages that reply to one another form trees, and every path from a first message to an
unanswered one is a conversation. Paths are found by joining the table of ancestors with
itself: each round doubles the distance covered, so few rounds reach the top of deep trees.
Branches are ranked by the scores of their messages before any path is listed, and each chosen
path becomes one text.

In that text a turn is ``<|im_start|>role``, a line break, the message and ``<|im_end|>``.
Wherever a message contains a control string of this or another common chat template, a
backslash is put into it, so it can't act as one; taking the backslash out restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control strings after their first character: <|name|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\|\w+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into each control string; a null text becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def branch_scores(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every path of the reply trees by its last message (``leaf``), with its ``tree_id``, the
    mean ``score`` and the ``length``; and the jumps that find the messages of a path.

    The n-th table of jumps leads from each message to the one 2**n replies above it, if there is
    one. Sums of scores grow along with the jumps, so there is one row per message, not one per
    message and path. Messages that reply in a circle have no first message, and neither have
    replies to them: they are on no path.
    """
    rows = messages.select("message_id", "parent_id", "tree_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = rows.select(F.col("message_id").alias("top"), F.lit(True).alias("found"))
    placed = rows.withColumnRenamed("parent_id", "top").join(known, "top", "left")
    answered = rows.select(F.col("parent_id").alias("message_id"), F.lit(True).alias("answered")).distinct()
    reach = cut_lineage(placed.join(answered, "message_id", "left").select(
        "message_id", "tree_id", F.isnull("answered").alias("last"),
        F.when(F.col("found"), F.col("top")).alias("top"), "total", F.lit(1).alias("length"),
    ))
    count, jumps = reach.count(), []
    while 2 ** len(jumps) <= count:
        moving = reach.where("top IS NOT NULL")
        if moving.isEmpty():
            break
        jumps.append(moving.select("message_id", "top"))
        above = reach.select(
            F.col("message_id").alias("top"), F.col("top").alias("next"),
            F.col("total").alias("more"), F.col("length").alias("further"),
        )
        moved = moving.join(above, "top").select(
            "message_id", "tree_id", "last", F.col("next").alias("top"),
            (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("further")).alias("length"),
        )
        reach = cut_lineage(reach.where("top IS NULL").union(moved))
    branches = reach.where("last AND top IS NULL")
    return branches.select(
        F.col("message_id").alias("leaf"), "tree_id", (F.col("total") / F.col("length")).alias("score"), "length"
    ), jumps


def best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """The messages of the ``per_tree`` best paths of each tree (all, if None), with the path's
    ``leaf`` and the number of replies ``above`` it, up to the first message.

    A path's rank follows the mean ``score`` of its messages (null counts as 0), then its length,
    then the smaller leaf. Only the chosen paths are listed. ``messages`` has unique non-null
    ``message_id`` and a ``parent_id``, which is null for first messages; a parent that is not in
    the table counts as null. Other columns are kept, but for any called ``leaf`` or ``above``.
    """
    branches, jumps = branch_scores(messages)
    if per_tree is not None:
        order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("length"), "leaf")
        branches = branches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)
    paths = branches.select("leaf", F.col("leaf").alias("message_id"), F.lit(0).alias("above"))
    for level, jump in enumerate(jumps):
        higher = paths.join(jump, "message_id")
        paths = cut_lineage(paths.union(higher.select("leaf", F.col("top").alias("message_id"), F.col("above") + 2**level)))
    return paths.join(messages.drop("leaf", "above"), "message_id")


def format_branches(branches: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per path: ``tree_id``, ``leaf``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists the parts of ``formatted`` that training should predict, the messages
    of ``trained_role``, as ``start`` (from 0) and ``size`` in characters. Roles are
    percent-encoded, so any role stays on its line; null roles become empty.
    """
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = branches.select(
        "tree_id", "leaf", "above",
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
        head.alias("head"), escape(F.col("text")).alias("body"),
    )
    before = Window.partitionBy("leaf").orderBy(F.desc("above"))
    turn = F.concat("head", "body", F.lit(TURN_END))
    end = F.sum(F.length(turn)).over(before)
    size = F.length("body")
    placed = turns.withColumn("start", end - len(TURN_END) - size)
    listed = F.sort_array(F.collect_list(F.struct(
        "start", turn.alias("turn"), size.alias("size"), "trained",
    )))
    return placed.groupBy("leaf").agg(F.first("tree_id").alias("tree_id"), listed.alias("turns")).select(
        "tree_id",
        "leaf",
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["trained"]),
            lambda t: F.struct(t["start"].alias("start"), t["size"].alias("size")),
        ).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Array of (``role``, ``text``) of the turns of a formatted conversation."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            F.url_decode(F.substring_index(F.substring(turn, len(TURN_START) + 1, 2**30), "\n", 1)).alias("role"),
            unescape(F.substring(turn, F.locate("\n", turn) + 1, 2**30)).alias("text"),
        ),
    )


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Reply trees of conversations (``conv_id``, ``turn``, ``role``, ``text``) in which each
    row answers the one before. Equal turns follow one another by role and text; a null
    ``conv_id`` is a conversation of its own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.withColumn("place", F.row_number().over(order))
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    return rows.select(
        F.concat_ws("/", name, "place").alias("message_id"),
        F.when(F.col("place") > 1, F.concat_ws("/", name, F.col("place") - 1)).alias("parent_id"),
        name.alias("tree_id"), F.lit(0.0).alias("score"), "conv_id", "role", "text",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and describe each from its formatted text: number and digest
    of its turns, length and digest of the text that training predicts."""
    formatted = format_branches(best_branches(conversation_messages(conversations)))
    trained = F.transform(
        "loss_spans", lambda span: unescape(F.substring(F.col("formatted"), span["start"] + 1, span["size"]))
    )
    read = formatted.withColumns({"turns": parse_turns(F.col("formatted")), "trained": F.array_join(trained, "")})
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        F.when(F.col("tree_id") != "none", F.col("tree_id").cast("long")).alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
