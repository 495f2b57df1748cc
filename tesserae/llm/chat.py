"""Chat formatting with cumulative snapshots collapsed.

Chat services often log the whole conversation after every turn, so most logged
conversations are the beginning of a longer one. Each turn gets a hash of everything up
to and including it. A conversation whose last hash occurs inside another one is a
snapshot and is dropped by an anti-join; of equal conversations the smallest id stays.
The rest is rendered with role markers. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"
NO_ROLE = "user"
# Turn numbers that are ordered and hashed together.
BLOCK_TURNS = 256


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Add ``position`` (from 0) and the hashes ``so_far`` of all turns up to each one.

    Turns are ordered by number, null numbers last, then by role and text; exact repeats
    count once. Positions and hashes are first taken within blocks of turn numbers and then
    carried over from block to block, so no task holds more than a block of a conversation.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit((1 << 62)))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(NO_ROLE)).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("__block", block)
    order = Window.partitionBy("conv_id", "__block").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("__in", F.row_number().over(order) - 1)
    blocks = rows.groupBy("conv_id", "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("conv_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv_id", "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    rows = rows.join(starts, ["conv_id", "__block"]).withColumn("position", F.col("__start") + F.col("__in"))
    # The hash of a prefix combines its turns' own hashes, each of which includes the position.
    own = [F.xxhash64(F.lit(seed), "position", "role", "text") for seed in (1, 2)]
    rows = rows.withColumns({"__h1": own[0], "__h2": own[1]})
    sums = rows.groupBy("conv_id", "__block").agg(F.bit_xor("__h1").alias("__s1"), F.bit_xor("__h2").alias("__s2"))
    carried = sums.select("conv_id", "__block", *[
        F.coalesce(F.bit_xor(f"__s{k}").over(earlier), F.lit(0)).alias(f"__c{k}") for k in (1, 2)])
    within = Window.partitionBy("conv_id", "__block").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = F.struct(*[F.bit_xor(f"__h{k}").over(within).bitwiseXOR(F.col(f"__c{k}")).alias(f"h{k}") for k in (1, 2)])
    return (rows.join(carried, ["conv_id", "__block"]).withColumn("so_far", hashes)
            .select("conv_id", "position", "role", "text", "so_far"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids and turn counts of the conversations that are no beginning of another one."""
    last = turns.groupBy("conv_id").agg(F.max(F.struct("position", "so_far")).alias("last"))
    ends = last.select("conv_id", (F.col("last.position") + 1).alias("n_turns"), F.col("last.so_far").alias("so_far"))
    inner = (turns.join(ends.select("conv_id", "n_turns"), "conv_id")
             .where(F.col("position") + 1 < F.col("n_turns")).select("so_far").distinct())
    unique = ends.groupBy("so_far").agg(F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"))
    return unique.join(inner, "so_far", "left_anti").select("conv_id", "n_turns")


def render_turn(role: Column, text: Column) -> Column:
    """One marked turn; markers inside the text are broken up so that they cannot end it."""
    return F.concat(F.lit(START), role, F.lit("\n"), F.replace(text, F.lit("<|"), F.lit("< |")), F.lit(END + "\n"))


def format_conversations(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """One row (conv_id, part, n_turns, text) per maximal conversation.

    With ``part_turns`` a longer conversation continues in further rows of so many turns,
    numbered by ``part``, for readers that can't take it whole. A null role is ``user``, a null text is empty, and turns without
    a conversation id are left out, since they belong to no conversation. Other columns
    are ignored.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
    ordered = ordered_turns(known)
    hashed = write_and_read(ordered.select("conv_id", "position", "so_far"), "chat_prefixes")
    kept = maximal_conversations(hashed)
    part = F.floor(F.col("position") / part_turns) if part_turns else F.lit(0).cast("long")
    turn = F.struct("position", render_turn(F.col("role"), F.col("text")).alias("text"))
    return (ordered.join(kept, "conv_id").withColumn("part", part).groupBy("conv_id", "part", "n_turns")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "part", "n_turns", F.array_join("turns.text", "").alias("text")))


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one contains, rendered for training."""
    return format_conversations(read_table(spark, root, "conversations"))
