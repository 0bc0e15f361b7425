"""Chat formatting: keep the longest snapshot of each logged conversation, then render.

Logging a chat after every turn leaves many snapshots, each a prefix of the
next.  A running hash over the turns names every prefix; a conversation whose
whole hash is a shorter prefix of another one goes.  All steps are SQL
operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import table_path

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``pos`` (from 1) and ``prefix``, a 2 x 64-bit hash of all turns up to this one.

    The hash is a running sum of one hash per (position, role, text), so the
    window streams over a conversation and never holds it whole.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("pos", F.row_number().over(ordered))
    running = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.xxhash64(F.lit(seed), "pos", "role", "text").cast("decimal(20,0)")).over(running) for seed in (1, 2)]
    return placed.withColumn("prefix", F.concat_ws(":", "pos", *[s.cast("string") for s in sums]))


def maximal_chats(turns: DataFrame) -> DataFrame:
    """Render conversations that are no shorter snapshot of another one.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, n_turns and
    ``text``: per turn a start mark, the role, a line break, the text and an
    end mark.  Marks that stand in a text get a blank after ``<``, so that no
    text can open a turn.

    * Turns go by number; equal numbers by role, then text.  A row that
      repeats exactly counts once.
    * Of conversations with equal turns the smallest conv_id stays.
    * A null role reads ``user``, a null text is empty, a null turn number
      comes first.  Rows without conv_id belong to no conversation.
    """
    clean = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = _prefix_hashes(clean.dropDuplicates(["conv_id", "turn", "role", "text"]))
    body = F.regexp_replace("text", r"<(?=\|im_(?:start|end)\|>)", "< ")
    line = F.concat(F.lit(TURN_START), "role", F.lit("\n"), body, F.lit(TURN_END + "\n"))
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("pos", "prefix")).alias("end"))
    longest = ends.groupBy("end.prefix").agg(F.min("conv_id").alias("conv_id"))
    # every prefix but a conversation's last: the next turn exists
    follows = F.lead("pos").over(Window.partitionBy("conv_id").orderBy("pos")).isNotNull()
    inner = hashed.select("prefix", follows.alias("inner")).where("inner").select("prefix").distinct()
    kept = longest.join(inner, "prefix", "left_anti").select("conv_id")
    chats = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("pos", line.alias("line")))).alias("lines"))
    return chats.join(kept, "conv_id", "left_semi").select("conv_id", F.size("lines").cast("long").alias("n_turns"), F.array_join("lines.line", "").alias("text"))


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Collapse the snapshots in the conversations table and render what remains."""
    return maximal_chats(spark.read.parquet(table_path(root, "conversations")))
