"""Chat formatting of preference pairs: the common start once, the two endings as completions.

Chosen and rejected conversations usually share their first turns.  The longest common
prefix of turns is rendered as the prompt; what follows in each is its completion, in
which only the assistant's turns are to be learnt.  Everything is built from arrays of
turns with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """A role or text in which the markers cannot occur, so that nobody can write a turn of their own into another."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def _rendered(turns: Column) -> Column:
    """Each turn as text; an array, so that lengths stay known."""
    return F.transform(turns, lambda t: F.concat(F.lit(START), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(f"{END}\n")))


def _mask(turns: Column, rendered: Column) -> Column:
    """[start, end) in characters of what is learnt: each assistant turn after its header, end marker included."""
    sized = F.zip_with(turns, rendered, lambda t, r: F.struct((t["role"] == "assistant").alias("learnt"), F.length(r).alias("length")))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def further(seen: Column, turn: Column) -> Column:
        # The end so far is carried along, so each turn is looked at once.
        end = seen["end"] + turn["length"]
        own = F.struct((seen["end"] + len(f"{START}assistant\n")).alias("start"), (end - 1).alias("end"))
        spans = F.when(turn["learnt"], F.concat(seen["spans"], F.array(own))).otherwise(seen["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    return F.aggregate(sized, nothing, further)["spans"]


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the rows (conv_id, turn, role, text) of each conversation in order of ``turn``.

    Rows that are equal in all four columns count once; rows with the same turn
    number follow each other by role and text, and a NULL turn comes first.
    """
    # One conversation is one value of the result, so its turns have to meet in one row.
    turn = F.struct("turn", "role", "text")
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))


def preference_pairs(pairs: DataFrame) -> DataFrame:
    """Format pairs (pair_id, chosen, rejected), both arrays of turns with role and text.

    Returns ``pair_id, n_shared`` (turns in common), ``prompt``, and for both endings the
    text (``chosen``, ``rejected``) and the character spans to learn (``chosen_mask``,
    ``rejected_mask``).  A prompt and a completion joined are the whole conversation.  A
    NULL conversation is an empty one, NULL roles and texts are empty strings and equal
    each other.  Equal conversations leave both completions empty.  Every row gives one row,
    repeated pairs too, so an empty table gives an empty result; other columns are ignored.
    Long conversations are formatted whole, in a time that grows with their number of turns.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    only = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), empty)
    both = pairs.select("pair_id", only(F.col("chosen")).alias("c"), only(F.col("rejected")).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    # The first place where they differ; past the end of the shorter one if they don't before.
    differ = F.array_position(F.transform(F.slice(same, F.lit(1), F.least(F.size("c"), F.size("r"))), lambda x: ~x), True)
    shared = F.when(differ > 0, differ - 1).otherwise(F.least(F.size("c"), F.size("r"))).cast("int")
    rest = lambda c: F.slice(c, F.col("n") + 1, F.greatest(F.size(c) - F.col("n"), F.lit(0)))
    cut = both.withColumn("n", shared).select(
        "pair_id", "n", F.slice("c", F.lit(1), F.col("n")).alias("p"), rest("c").alias("c"), rest("r").alias("r")
    )
    shown = cut.select("*", *[_rendered(F.col(x)).alias(f"{x}_text") for x in "pcr"])
    return shown.select(
        "pair_id",
        F.col("n").cast("long").alias("n_shared"),
        F.array_join("p_text", "").alias("prompt"),
        F.array_join("c_text", "").alias("chosen"),
        _mask(F.col("c"), F.col("c_text")).alias("chosen_mask"),
        F.array_join("r_text", "").alias("rejected"),
        _mask(F.col("r"), F.col("r_text")).alias("rejected_mask"),
    )
