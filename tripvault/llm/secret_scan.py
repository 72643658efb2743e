"""Find secrets in every version of every document, scanning each text once.

Texts are addressed by a digest of their content. A ledger records which rule,
in which version, has been applied to which content and what it found; a scan
applies only the missing pairs and then joins the findings back to every path
that holds the content. DataFrame operations only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripvault.llm.common import keep

LEDGER = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"


class Rule(NamedTuple):
    name: str
    version: int  # raise it when the rule changes: every content is then scanned anew
    pattern: str
    group: int  # the part of a match whose length counts
    least: int


RULES = [
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
]


def content_address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _hits(text: Column, rule: Rule) -> Column:
    """For each match: characters since the match before, its length, and the
    length that counts."""
    pattern = F.lit(rule.pattern)
    lengths = lambda found: F.transform(found, lambda x: F.length(x))
    hits = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("whole"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("counted"))
    return F.when(text.rlike(rule.pattern), hits)


def _findings(blobs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(blob, rule, spans) for (blob, text, pending), where pending names the
    rules to apply."""
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.least).alias("least"), F.when(F.array_contains("pending", r.name), _hits(F.col("text"), r)).alias("hits")) for r in rules])
    hits = blobs.select("blob", F.explode(F.filter(per_rule, lambda x: x["hits"].isNotNull())).alias("r")).select(
        "blob", "r.rule", "r.least", F.posexplode("r.hits").alias("at", "hit")).distinct()  # a repeated row brings the same text twice
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("hit.gap") + F.coalesce("hit.whole", F.lit(0))).over(so_far)
    return (
        hits.withColumn("end", end.cast("int")).where("hit.counted >= least")
        .groupBy("blob", "rule").agg(F.array_sort(F.collect_set(F.struct((F.col("end") - F.col("hit.whole")).alias("start"), "end"))).alias("spans")))


def scan(versions: DataFrame, ledger_path: str, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, blob, findings) for every row of ``versions``, all historical
    versions of all documents; findings is an array of (start, order, rule,
    end) by start and then by the order of the rules, in characters, end
    exclusive.

    The ledger at ``ledger_path`` is created or added to. Null texts count as
    empty, repeated rows each get their findings, and an empty table gives no
    rows.
    """
    spark = versions.sparkSession
    paths = keep(versions.select(F.col(id_col).alias("id"), content_address(F.col(text_col)).alias("blob")), "paths")
    ledger = spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path) or spark.read.schema(LEDGER).parquet(ledger_path)
    all_rules = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])).alias("r")
    holders = paths.groupBy("blob").agg(F.min("id").alias("id"))  # one path is enough to read a content
    pending = holders.select("blob", "id", all_rules).select("blob", "id", "r.*").join(ledger, ["blob", "rule", "version"], "left_anti")
    pending = keep(pending, "pending")
    wanted = pending.groupBy("blob", "id").agg(F.collect_set("rule").alias("pending"))
    texts = versions.select(F.col(id_col).alias("own_id"), content_address(F.col(text_col)).alias("own_blob"), F.col(text_col).alias("text"))
    unseen = texts.join(wanted, (F.col("own_blob") == F.col("blob")) & F.col("own_id").eqNullSafe(F.col("id"))).select("blob", "text", "pending")
    found = pending.select("blob", "rule", "version").join(_findings(unseen, rules), ["blob", "rule"], "left")
    found.select("blob", "rule", "version", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans")).write.mode("append").parquet(ledger_path)

    current = F.create_map(*[F.lit(x) for r in rules for x in (f"{r.name}/{r.version}", rules.index(r))])
    known = (
        spark.read.schema(LEDGER).parquet(ledger_path).withColumn("order", current[F.concat_ws("/", "rule", "version")])
        .where("order is not null and size(spans) > 0").select("blob", "order", "rule", F.explode("spans").alias("s"))
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("s.start", "order", "rule", "s.end"))).alias("findings")))
    empty = F.array().cast("array<struct<start:int,order:int,rule:string,end:int>>")
    return paths.join(known, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("findings", empty).alias("findings"))


def masked(docs: DataFrame, ledger_path: str, rules: list[Rule] = RULES, text_col: str = "text", mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``.

    Findings are joined by content, so only texts with a secret change; null
    texts stay null.
    """
    work = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"))
    findings = scan(work.select(F.xxhash64("text").alias("doc_id"), "text"), ledger_path, rules).where("size(findings) > 0")
    findings = findings.select("blob", "findings").dropDuplicates(["blob"])
    joined = work.withColumn("blob", content_address(F.col("text"))).join(findings, "blob", "left")
    # walk the findings by start; where two overlap, only the part after the first is cut
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate("findings", start, lambda s, f: F.struct(
        F.greatest(s["at"], f["end"]).alias("at"),
        F.when(f["start"] >= s["at"], F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, f["start"] - s["at"]), F.lit(mask))).otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    clean = F.when(F.col("findings").isNull(), F.col("text")).otherwise(cut)
    return joined.withColumn("clean", clean).select(*[F.col("clean").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
