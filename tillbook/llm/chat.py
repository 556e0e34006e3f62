"""Formatting reply trees as conversations for training.

A message names the one it replies to, so messages form trees, and every path
from a root to a leaf is a conversation. Joins of the table with itself follow
the replies upwards in steps that double, so that their number grows with the
logarithm of the longest path. The best paths of each tree are then laid out
the same way and written with a template that marks turns.

Control strings inside messages are escaped so that they can't end a turn, and
``parse`` gives the messages back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.tables import shared_dir

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_TURNS_A_PART = 256


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escape_role(role: Column) -> Column:
    r"""Escape a role so that it has no line break and no ``<``."""
    return F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")),
                     F.lit("<"), F.lit("\\l"))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "l": "<"}.get(m[1], m[1]), role)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted conversation, or of one of its parts."""
    for turn in _TURN.finditer(formatted):
        yield unescape_role(turn[1]), unescape(turn[2])


def as_chains(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as reply trees: every row replies to the one before it.

    Adds ``tree_id``, ``message_id``, ``parent_id`` and ``score`` to ``role``
    and ``text``. Rows are ordered by turn, null first, then by role and text;
    a repeated row is a further turn. Rows are numbered over the whole table in
    sorted order, so that a long conversation may lie in many partitions.
    """
    shared_dir(conversations.sparkSession)
    rows = (conversations.select(F.col(conversation).alias("tree_id"), F.col(turn).alias("turn"), "role", "text")
            .orderBy("tree_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()).checkpoint())
    partition = F.shiftrightunsigned("place", 33)
    sizes = rows.groupBy(partition.alias("partition")).count().orderBy("partition").collect()  # one row a partition
    before, total = [], 0
    for size in sizes:
        before += [F.lit(size["partition"]), F.lit(total)]
        total += size["count"]
    number = (F.element_at(F.create_map(*before), partition) if before else F.lit(0)) + F.col("place") % (1 << 33)
    numbered = rows.withColumn("message_id", number.cast("long"))
    previous = numbered.select(F.col("tree_id").alias("its_tree"), F.col("message_id").alias("parent_id"))
    follows = (F.col("message_id") - 1 == F.col("parent_id")) & F.col("tree_id").eqNullSafe(F.col("its_tree"))
    return numbered.join(previous, follows, "left").select(
        "tree_id", "message_id", "parent_id", "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The messages on the ``paths`` best root-to-leaf paths of every tree.

    Returns ``tree_id``, ``path`` (its rank from 1), ``place`` (from 0, the
    root) and ``message_id``. Paths rank by the mean ``score`` of their
    messages, null counting as 0; then longer ones come first, then smaller
    leaf ids. A message whose parent is unknown is a root; one that only leads
    to itself is left out. Ids belong to their tree: other trees may use the same
    ones. Repeated rows of a message count once.
    """
    return _paths(_by_tree(messages), paths).withColumn("message_id", F.col("message_id.id"))


def _by_tree(messages: DataFrame) -> DataFrame:
    """``messages`` with ids that hold their tree's."""
    return messages.withColumns({c: F.when(F.col(c).isNotNull(), F.struct("tree_id", F.col(c).alias("id")))
                                 for c in ("message_id", "parent_id")})


def _paths(messages: DataFrame, paths: int) -> DataFrame:
    shared_dir(messages.sparkSession)
    nodes = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(
        F.min(F.struct("tree_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("own")
    ).select("message_id", "own.*")
    # ``up``: the ancestor 2^n steps above; ``total`` and ``length`` cover the messages below it.
    # A root looks up itself, so that roots don't all meet at a null key.
    known = nodes.select(F.col("message_id").alias("above"))
    state = nodes.withColumn("above", F.coalesce("parent_id", "message_id")).join(
        known.withColumn("known", F.lit(True)), "above", "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
        F.col("score").alias("total"), F.lit(1).cast("long").alias("length")).checkpoint()
    steps: list[DataFrame] = []
    most = state.count()
    while 1 << len(steps) <= most and not state.where("up IS NOT NULL").isEmpty():
        below = state.where("up IS NOT NULL")
        steps.append(below.select(F.col("message_id").alias("node"), "up"))
        above = state.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
                             F.col("length").alias("longer"))
        risen = below.join(above, "up").select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("length") + F.col("longer")).alias("length"))
        state = state.where("up IS NULL").union(risen).checkpoint()
    leaves = state.where("up IS NULL")
    if steps:
        leaves = leaves.join(steps[0].select(F.col("up").alias("message_id")), "message_id", "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "message_id")
    found = (leaves.withColumn("path", F.row_number().over(order)).where(F.col("path") <= paths)
             .select("tree_id", "path", (F.col("length") - 1).alias("place"), "message_id"))
    # Every distance from the leaf is one sum of doubling steps, so each message is reached once.
    for n in reversed(range(len(steps))):
        higher = found.join(steps[n], F.col("message_id") == F.col("node")).select(
            "tree_id", "path", (F.col("place") - (1 << n)).alias("place"), F.col("up").alias("message_id"))
        found = found.union(higher).checkpoint()
    return found


def format_trees(messages: DataFrame, paths: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The ``paths`` best conversations of every reply tree, formatted for training.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; see ``best_paths`` for how paths are chosen.

    Returns ``tree_id``, ``path``, ``part``, ``text`` and ``loss``, an array of
    ``start`` and ``end`` (code points of ``text``, end exclusive) over the
    messages whose role is ``learn_from``. A conversation of over 256 turns goes
    on in further parts, so that none has to fit into one row. A null role or
    text counts as empty. An empty table gives no rows.
    """
    messages = _by_tree(messages)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    turns = (messages.where("message_id IS NOT NULL").dropDuplicates(["message_id"]).select(
        "message_id", head.alias("head"), escape(text).alias("body"), (role == learn_from).alias("learn")))
    parts = (_paths(messages, paths).join(turns, "message_id")
             .groupBy("tree_id", "path", F.floor(F.col("place") / _TURNS_A_PART).alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "head", "body", "learn"))).alias("turns")))

    def span(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(turn["head"])
        end = start + F.char_length(turn["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(turn["learn"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return parts.select(
        "tree_id", "path", "part",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("spans")), span, lambda s: s["spans"]).alias("loss"))
