"""Chat transcripts from reply trees.

Every message knows the one it answers. Self-joins that double their reach each time list all
messages on the way from each leaf to its root. A tree's branches are ranked by the mean score of
their messages, and the chosen ones are each written as one conversation. All steps are DataFrame
operations.

A turn is ``<turn>role``, a line end, the text and ``</turn>``. Backslashes and the ``<`` of these
marks are escaped inside roles and texts, so no text can open or close a turn, and reading the
transcript gives back every text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incumbency.session import materialize

OPEN, CLOSE = "<turn>", "</turn>"


def _replaced(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escaped(text: Column) -> Column:
    text = _replaced(F.coalesce(text, F.lit("")), "\\", "\\b")
    return _replaced(_replaced(text, OPEN, "\\lturn>"), CLOSE, "\\l/turn>")


def unescaped(text: Column) -> Column:
    return _replaced(_replaced(text, "\\l", "<"), "\\b", "\\")


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, above): every message on the path from each leaf to its root; ``above``
    counts the steps from the leaf. Paths that never reach a root (replies in a circle) are left out.

    The joins needed grow with the logarithm of the longest path.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = materialize(nodes.join(known, ["tree", "parent"], "left_semi").select(
        "tree", "node", F.col("parent").alias("up")))
    inner = jumps.select("tree", F.col("up").alias("node")).distinct()
    roots = nodes.join(jumps, ["tree", "node"], "left_anti").select("tree", "node")
    paths = materialize(nodes.join(inner, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("above")))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < largest and not jumps.isEmpty():
        higher = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("above") + step).alias("above"))
        paths = materialize(paths.unionByName(higher))
        further = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = materialize(jumps.join(further, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")))
        step *= 2
    whole = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(whole, ["tree", "leaf"], "left_semi")


def conversations(messages: DataFrame, per_tree: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best ``per_tree`` branches of each tree as transcripts: ``tree``, ``leaf``, ``n_turns``,
    ``formatted`` and ``loss``, the {start, length} in code points of each text to learn from.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null or unknown: a root),
    ``role``, ``text`` and ``score``. Null roles and texts are empty, null scores 0; of equally good
    branches the smaller leaf comes first. An empty table gives an empty result.
    """
    paths = branches(messages)
    turns = paths.join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    ranked = turns.groupBy("tree", "leaf").agg(F.avg(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("mean"))
    # a bounded list per tree: the best branches merge without ordering all of a tree's leaves
    if per_tree == 1:
        best = ranked.groupBy("tree").agg(F.min(F.struct(-F.col("mean"), "leaf")).alias("b")).select("tree", "b.leaf")
    else:
        place = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))
        best = ranked.withColumn("place", place).filter(F.col("place") <= per_tree).select("tree", "leaf")
    head = F.concat(F.lit(OPEN), _replaced(escaped(F.col("role")), "\n", "\\n"), F.lit("\n"))
    chosen = turns.join(best, ["tree", "leaf"], "left_semi").select(
        "tree", "leaf", "above", head.alias("head"), escaped(F.col("text")).alias("body"),
        F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"))
    order = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    length = F.length("head") + F.length("body") + len(CLOSE)
    placed = chosen.withColumn("start", (F.sum(length).over(order) - F.length("body") - len(CLOSE)).cast("bigint"))
    turn = F.struct("start", F.concat("head", "body", F.lit(CLOSE)).alias("turn"),
                    F.length("body").cast("bigint").alias("length"), "learned")
    return placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("t")).select(
        "tree", "leaf", F.size("t").cast("bigint").alias("n_turns"), F.array_join("t.turn", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["learned"]), lambda t: F.struct(
            t["start"].alias("start"), t["length"].alias("length"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns {role, text} of a transcript."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(_replaced(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1), "\\n", "\n")).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, as it was before it was escaped."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def threads(rows: DataFrame) -> DataFrame:
    """Messages of linear chats (conv_id, turn, role, text), each answering the one before it."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    # a struct keeps rows without a conv_id together through the joins
    return rows.select(F.struct("conv_id").alias("tree"), place.alias("node"), (place - 1).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def transcript_digests(rows: DataFrame) -> DataFrame:
    """Each chat of ``rows`` as its transcript holds it: turns, checksums and the text to learn from."""
    chats = materialize(conversations(materialize(threads(rows))))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = read_loss(F.col("formatted"), F.col("loss"))
    return chats.select(F.col("tree.conv_id").alias("conv_id"), "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
