import re
from collections import Counter

from pyspark.sql import functions as F

from tripvault.llm.quality_rules import good_documents, measures, rated


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if n[r] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated), sum(c.isalpha() for c in text or ""))


def test_measures_equal_plain_counts(documents, odd_documents, spark):
    made_up = ["a b c d e f g h " * 3, "x " * 30, " \t\n", "one\n one\none\n\n\n", "ÄÖ ß |||", "a b c d e f g h a b c d e f g", "a b c d e f g h i a b c d e f g h"]
    own = spark.createDataFrame([(i, t) for i, t in enumerate(made_up)], "doc_id long, text string")
    for docs in (documents, odd_documents, own):
        rows = docs.select("text", measures(F.col("text")).alias("m")).collect()
        assert [tuple(r.m) for r in rows] == [_measures(r.text) for r in rows]


def test_verdicts_agree_with_labels(spark, data_root, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    rows = rated(documents).select("doc.doc_id", "quality.kept", "quality.base_failed").join(labels, "doc_id").where("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality], [r.kept for r in rows if not r.quality]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.25 * len(bad), (sum(good), len(good), sum(bad), len(bad))


def test_odd_rows(spark, prose):
    rows = [(1, None, 7), (2, "", 7), (None, prose(1, 40), 7), (3, prose(2, 200), 7), (3, prose(2, 200), 7), (4, "same words again and again for ever " * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert all(r.doc_id in (3, None) for r in kept.collect())
    assert rated(docs).count() == 6
    assert good_documents(docs.limit(0)).collect() == []
