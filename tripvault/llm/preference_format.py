"""Format preference pairs for training: the turns that the chosen and the
rejected conversation have in common are rendered once, as the prompt; what
follows is rendered for each, with a mask that says which parts are learned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import let

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def _same_start(a: Column, b: Column) -> Column:
    """Number of turns that both begin with."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit(CLOSE))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _completion(turns: Column, shared: Column, learned: str) -> Column:
    """Parts of the turns after the shared ones: what stands for the role is
    never learned, and text and end mark only where ``learned`` speaks."""
    rest = F.slice(turns, shared + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("learned")), F.struct(_body(t).alias("text"), t["role"].eqNullSafe(F.lit(learned)).alias("learned")))))


def preference_examples(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected", learned_role: str = "assistant") -> DataFrame:
    """``pairs`` with its two arrays of turns (role, text) replaced by
    ``prompt`` and by arrays of parts (text, learned), so that prompt and parts
    joined are the whole conversation.

    A null conversation counts as one without turns; null roles and texts as
    empty, though a null equals only a null. If one conversation begins with
    all of the other, the other's completion is empty; equal ones leave both
    empty. Repeated rows stay, and an empty table gives no rows.
    """
    turns = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    formatted = let(F.struct(turns(chosen_col).alias("c"), turns(rejected_col).alias("r")), lambda p: let(_same_start(p["c"], p["r"]), lambda n: F.struct(
        F.array_join(F.transform(F.slice(p["c"], F.lit(1), n), lambda t: F.concat(_head(t), _body(t))), "").alias("prompt"),
        _completion(p["c"], n, learned_role).alias("chosen"), _completion(p["r"], n, learned_role).alias("rejected"))))
    others = [F.col(c) for c in pairs.columns if c not in (chosen_col, rejected_col)]
    if "prompt" in {c.lower() for c in pairs.columns}:
        raise ValueError("pairs must not have a column prompt")
    return pairs.select(*others, formatted.alias("_formatted")).select(*others, "_formatted.*")
