"""Document quality by weak supervision, in DataFrame operations only.

Simple rules vote that a text is good or bad, or abstain. How reliable each
rule is comes from how the votes of all documents agree
(expectation-maximisation over the distinct vote patterns), and a document is
judged by the probability that it is good given its votes, not by passing
every rule.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import BREAKS, keep, keep_only, let, words_of

# Below so many words, or with a larger share of words in repeated runs, a text
# fails whatever the votes.
LEAST_WORDS, MOST_REPEATED = 20, 0.30
RUN = 8  # words in a run that counts as repeated when found again

# measure: (good at least or at most, bad beyond); between them a rule abstains.
# Each measure is "the smaller the better".
RULES = {
    "symbols_per_word": (0.02, 0.10),
    "marks_in_words": (0.12, 0.18),  # share of characters in words that are not letters
    "repeated_words": (0.10, 0.25),
    "repeated_lines": (0.05, 0.30),
    "word_length_off": (3.0, 6.0),  # distance of the mean word length from six letters
    "brevity": (1 / 50, 1 / 25),  # one over the number of words
}
ROUNDS = 12


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words found twice or more."""

    def joined(hashes: Column, step: int) -> Column:
        n = F.size(hashes) - step
        return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + step, n), lambda a, b: F.xxhash64(a, b))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])).alias("again"))), lambda x: x["again"]),
            lambda x: x["i"])))
        return let(again, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(RUN), F.coalesce(F.get(p, k + 1) - i, F.lit(RUN)))), F.lit(0), lambda a, b: a + b))

    def counted(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))

    one = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= RUN, 0).otherwise(
        let(one, lambda a: let(joined(a, 1), lambda b: let(joined(b, 2), lambda c: let(joined(c, 4), counted)))))


def measures(text: Column) -> Column:
    """Counts over a whole text as one struct; a null text has no words.

    n_words; word_chars: characters in words; n_symbols: characters of
    ``#*$%&|<>``; n_lines: lines with a word; n_dup_lines: those equal to an
    earlier one; n_repeat_words: words in repeated runs; n_letters.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BREAKS)) != "")
    of_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), _repeated_words(w).cast("long").alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda s: F.struct(
        s["w"]["n"].alias("n_words"), s["w"]["chars"].alias("word_chars"), (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        s["l"]["n"].alias("n_lines"), s["l"]["dup"].alias("n_dup_lines"), s["w"]["repeated"].alias("n_repeat_words"),
        (F.length(text) - F.length(F.regexp_replace(text, "\\p{L}+", ""))).cast("long").alias("n_letters")))


def _votes(m: str) -> list[Column]:
    """1 good, -1 bad, 0 abstains, in the order of RULES."""
    at_least_one = lambda c: F.greatest(F.col(f"{m}.{c}"), F.lit(1))
    value = {
        "symbols_per_word": F.col(f"{m}.n_symbols") / at_least_one("n_words"),
        "marks_in_words": 1 - F.col(f"{m}.n_letters") / at_least_one("word_chars"),
        "repeated_words": F.col(f"{m}.n_repeat_words") / at_least_one("n_words"),
        "repeated_lines": F.col(f"{m}.n_dup_lines") / at_least_one("n_lines"),
        "word_length_off": F.abs(F.col(f"{m}.word_chars") / at_least_one("n_words") - 6),
        "brevity": 1 / at_least_one("n_words"),
    }
    return [F.when(value[r] <= good, 1).when(value[r] > bad, -1).otherwise(0) for r, (good, bad) in RULES.items()]


def _log_odds(votes: list[Column], model: dict) -> Column:
    """Log odds that a text with these votes is good."""
    parts = [F.when(v == 1, log(r["good"][1] / r["bad"][1])).when(v == -1, log(r["good"][-1] / r["bad"][-1])).otherwise(0.0) for v, r in zip(votes, model["rules"])]
    return reduce(lambda a, b: a + b, parts, F.lit(log(model["share"] / (1 - model["share"]))))


# Where the estimation starts: most texts are good, few of those get a bad vote,
# and a bad text gets one from some of the rules.
START = {"good": {1: 0.9, -1: 0.02}, "bad": {1: 0.6, -1: 0.3}}


def estimate(patterns: DataFrame) -> dict:
    """Share of good texts and how often each rule votes either way on good and
    on bad ones, from a table of vote patterns v0, v1, ... and their number n
    (at most three to the power of the rules, for any input).

    A vote never counts against its own direction, which settles which of the
    two groups is the good one.
    """
    votes = [F.col(f"v{i}") for i in range(len(RULES))]
    model = {"share": 0.8, "rules": [START] * len(RULES)}
    for _ in range(ROUNDS):
        good = F.col("n") / (1 + F.exp(-_log_odds(votes, model)))
        weight = {"good": good, "bad": F.col("n") - good}
        sums = {(kind, i, way): F.sum(F.when(v == way, weight[kind])) for kind in weight for i, v in enumerate(votes) for way in (1, -1)}
        totals = patterns.agg(F.sum(weight["good"]), F.sum(weight["bad"]), *sums.values()).first()
        n = {"good": totals[0] or 0.0, "bad": totals[1] or 0.0}
        rules = [{"good": {}, "bad": {}} for _ in RULES]
        for (kind, i, way), found in zip(sums, totals[2:]):
            rules[i][kind][way] = ((found or 0.0) + 10 * START[kind][way]) / (n[kind] + 10)
        for r in rules:
            r["bad"][1] = min(r["bad"][1], r["good"][1])
            r["good"][-1] = min(r["good"][-1], r["bad"][-1])
        model = {"share": (n["good"] + 8) / (n["good"] + n["bad"] + 10), "rules": rules}
    return model


def rated(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Two structs for every row: ``doc`` with the row's columns (or those to
    ``carry``) and ``quality`` with its counts, ``base_failed``, ``good`` (the
    probability) and ``kept``. Repeated rows are rated alike; an empty table
    gives no rows. What is carried is written once, so that texts are measured
    once."""
    measured = keep(docs.select(F.struct(*(carry or docs.columns)).alias("doc"), measures(F.col(text_col)).alias("m")), "measures")
    votes = _votes("m")
    patterns = keep(measured.groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes)]).agg(F.count("*").alias("n")).coalesce(1), "votes")
    good = 1 / (1 + F.exp(-_log_odds(votes, estimate(patterns))))
    failed = (F.col("m.n_words") < LEAST_WORDS) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * round(100 * MOST_REPEATED))
    return measured.select("doc", F.struct("m.*", failed.alias("base_failed"), good.alias("good"), (~failed & (good >= 0.5)).alias("kept")).alias("quality"))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept. Only digests of the texts that go are
    written on the way, never the texts."""
    digest = F.xxhash64(text_col)
    texts = docs.select(digest.alias("_digest"), text_col)
    gone = keep_only("poor-texts", lambda: rated(texts, text_col, ["_digest"]).where("not quality.kept").select("doc._digest").distinct())
    return docs.withColumn("_digest", digest).join(gone, "_digest", "left_anti").select(*docs.columns)
