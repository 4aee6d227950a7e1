"""Preference data from pairs of conversations, with DataFrame functions only.

A chosen and a rejected conversation usually begin alike. Their common turns are
rendered once, as the prompt; what follows in each is a completion, in which only
the assistant's own words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preference_pairs(turns: DataFrame, begin: str = "<|{role}|>\n", end: str = "<|end|>\n", learned: str = "assistant") -> DataFrame:
    """One row for each pair_id of ``turns`` (pair_id, side, turn, role, text).

    side is chosen or rejected. Result: pair_id; prompt, the common turns as
    text; n_prompt_turns; chosen and rejected, each a list of (text, learned)
    that joins to the completion. Headers and turns of other roles aren't learned.

    Turns go by number, then role, then text; equal rows count once. A null role
    reads ``unknown``, a null text is empty. If one side is missing or is the
    other's beginning, its completion is empty. Other columns are ignored.
    """
    clean = turns.select("pair_id", "side", F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("x"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("x")))).alias(name)
    pairs = clean.groupBy("pair_id").agg(side("chosen"), side("rejected"))

    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("n_prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))

    before, after = begin.split("{role}")
    header = lambda t: F.concat(F.lit(before), t["role"], F.lit(after))
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learned"))

    def completion(name: str) -> Column:
        rest = F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))
        return F.flatten(F.transform(rest, lambda t: F.array(part(header(t), F.lit(False)), part(F.concat(t["text"], F.lit(end)), t["role"] == learned))))

    prompt = F.transform(F.slice("chosen", 1, F.col("n_prompt_turns")), lambda t: F.concat(header(t), t["text"], F.lit(end)))
    return pairs.select("pair_id", F.array_join(prompt, "").alias("prompt"), "n_prompt_turns", completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
