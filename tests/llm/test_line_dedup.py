import random
import re

from pyspark.sql import functions as F

from tripvault.llm.line_dedup import _keys, _sketch, without_repeated_lines

SCHEMA = "doc_id long, text string, line string"


def test_equals_comparing_all_lines(spark, prose):
    """Lines with a few words or letters changed, against the edit distance of
    every pair."""
    r, docs = random.Random(2), []
    bases = [re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], prose(i, n)) for i, n in enumerate((5, 8, 8, 11, 12, 14, 20, 30, 60))]
    for i in range(60):
        lines = []
        for _ in range(3):
            words = r.choice(bases).split()
            for _ in range(r.randrange(1 + len(words) // 7)):
                words[r.randrange(len(words))] = r.choice(["other", "words", "here"])
            words[r.randrange(len(words))] += r.choice(["", "x"])
            lines.append(" ".join(words).title() + ".")
        docs.append((i, "\n".join(lines), "-"))
    normal = {t: t.lower().rstrip(".") for _, text, _ in docs for t in text.split("\n")}
    distinct = spark.createDataFrame([(t,) for t in sorted(set(normal.values()))], "a string")
    pairs = distinct.join(distinct.toDF("b"), F.expr("a < b and 5 * levenshtein(a, b) <= greatest(length(a), length(b))")).collect()
    group = {t: t for t in normal.values()}
    for a, b in pairs:
        old, new = group[a], group[b]
        group = {k: new if g == old else g for k, g in group.items()}
    assert len(pairs) > 100
    seen, want = set(), {}
    for i, text, _ in docs:
        kept = []
        for line in text.split("\n"):
            if group[normal[line]] not in seen:
                seen.add(group[normal[line]])
                kept.append(line)
        want[i] = "\n".join(kept)
    out = without_repeated_lines(spark.createDataFrame(docs, SCHEMA))
    assert {r.doc_id: r.text for r in out.collect()} == want


def test_short_lines_and_lines_without_blanks(spark):
    """Equal ones go, however short; long ones without blanks also if nearly equal."""
    han = "我们在这个城市里住了很多年每天早上都去公园散步"
    rows = [(1, f"yes\n---\n\n{han}", ""), (2, f"Yes!\n---\n\n{han[:-1]}跑\nyet", ""), (3, f"{han}\n***", "")]
    assert [r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()] == [rows[0][1], "\nyet", "***"]


def test_figures_tell_lines_apart(spark):
    rows = [(1, "Total revenue in euro 1,204,331 1,310,220", ""), (2, "Total revenue in euro 87,415 92,006", ""), (3, "Total revenue in euro: 87,415 92,006", "")]
    assert [r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()] == [rows[0][1], rows[1][1], ""]


def test_odd_rows(spark, prose):
    line = "A line of five words"
    rows = [(1, f"{line}\nyes\n\n{line}!", "a"), (2, f"yes\n{line.upper()} 77\nother words are here", "b"), (3, None, "c"), (4, "", "d"), (5, line, "e"), (5, line, "e"),
            (6, prose(3, 40_000), None), (None, "null ids come first\n" + line, "g")]
    out = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "line"]
    assert sorted((str(r.doc_id), str(r.text)) for r in out.collect()) == sorted(
        [("1", "yes\n"), ("2", "other words are here"), ("3", "None"), ("4", ""), ("5", ""), ("5", ""), ("6", rows[6][1]), ("None", rows[7][1])])
    assert without_repeated_lines(out.limit(0)).collect() == []


def test_common_short_words_bring_no_lines_together(spark, prose):
    """Lines that have only such words in common are never compared."""
    lines = spark.createDataFrame([(f"it is one of the best in the end {' '.join(w + str(i) for w in prose(i, 12).split())}",) for i in range(100)], "norm string")
    keys = lines.select(_sketch(F.col("norm")).alias("sketch")).select(F.explode(_keys("sketch")).alias("key"))
    assert keys.count() == keys.distinct().count() == 1500


def test_common_phrases_bring_no_long_lines_together(spark, prose):
    """However many unlike lines quote a phrase, they are never compared."""
    quote = "never before had anyone measured these distant glaciers"
    words = lambda i, n: " ".join(f"{w}{i}" for w in prose(i, n).split())
    lines = spark.createDataFrame([(f"{words(i, 4 + i % 8)} {quote} {words(i + 100, 36)}",) for i in range(100)], "norm string")
    keys = lines.select(_sketch(F.col("norm")).alias("sketch")).select(F.explode(_keys("sketch")).alias("key"))
    assert keys.count() == keys.distinct().count() == 2500


def test_lines_meet_across_both_kinds_of_sketches(spark, prose):
    """Copies with words added, the longer ones also sketched by their ends."""
    rows = [(i, " ".join(prose(1, 40).split()[:i]), "") for i in range(20, 41)]
    out = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert [r.text for r in out.orderBy("doc_id").collect()] == [rows[0][1]] + [""] * 20
