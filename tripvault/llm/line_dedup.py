"""Remove lines that repeat, exactly or nearly, across all documents, in
DataFrame operations only.

Lines are normalised (letters and digits only, lower case). Lines that are equal
then are one; others are linked if their edit similarity is high enough. To find
those, each distinct line is sketched by the few least hashes of its runs of two
neighbouring words, and lines that have two of them in common meet. Runs of short
words count last, since unlike lines share them too. Long lines must have one in
common near each end, so that a phrase which many unlike lines quote brings none of
them together. Of each connected group the first occurrence stays.

Lines of few words are also sketched by their runs of three characters. Pairs are
found less surely if small edits are spread over most of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import keep, keep_only, let, sieve
from tripvault.llm.components import connected_components

SKETCH = 6
# Lines of at least LONG words are sketched by their first and last two fifths, END_SKETCH
# hashes each, and those of less than LONG_ONLY words as a whole. Between the two, lines
# have both sketches.
LONG, LONG_ONLY, END_SKETCH = 24, 48, 5
# Lines of at most FEW_WORDS words are sketched by their characters, those of at
# least SOME_WORDS by their words, so that lines of like length have runs of one kind.
SOME_WORDS, FEW_WORDS = 3, 4
# Two neighbouring words of at least so many characters tell lines apart better than shorter ones.
TELLING = 10

# Thai to Tibetan, Burmese, Khmer, kana and Han put no blanks between words: each
# character counts as a word.
_UNPARTED = "([\\u0E00-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}])"


def _normal(line: Column) -> Column:
    """Letters and digits only, in lower case, words parted by one blank. A line
    without any is its other characters, and one of white space is empty."""
    words = F.trim(F.regexp_replace(F.lower(line), "[^a-z0-9\\p{L}\\p{M}\\p{N}]+", " "))
    return let(words, lambda w: F.when(w != "", w).otherwise(F.regexp_replace(line, "[\\s\\p{Z}]+", "")))


def _rank(a: Column, b: Column) -> Column:
    """A hash of two neighbouring words. Those of short words, which many lines
    have in common by chance, are greater than all others."""
    of_pair = F.shiftrightunsigned(F.xxhash64(a, b), 1)
    return F.when(F.length(a) + F.length(b) >= TELLING, of_pair.bitwiseOR(F.lit(-(1 << 63)))).otherwise(of_pair)


def _least(runs: Column, n: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, n)


def _by_length(runs: Column) -> Column:
    """The least hashes of a line's runs of words: of all, of both ends, or of all these."""
    n, none = F.size(runs), F.array().cast("array<bigint>")
    part = F.ceil(n * 2 / 5).cast("int")
    end = lambda some: F.when(n < LONG, none).otherwise(_least(some, END_SKETCH))
    return F.struct(
        F.when(n < LONG_ONLY, _least(runs, SKETCH)).otherwise(none).alias("whole"),
        end(F.slice(runs, 1, part)).alias("first"), end(F.slice(runs, n - part + 1, part)).alias("last"))


def _sketch(line: Column) -> Column:
    """The line's least hashes of runs, as a whole and by its ends."""
    unparted = (F.octet_length(line) > F.length(line)) & line.rlike(_UNPARTED)
    words = F.split(F.when(unparted, F.trim(F.regexp_replace(F.regexp_replace(line, _UNPARTED, " $1 "), " +", " "))).otherwise(line), " ")
    runs = lambda w: F.zip_with(w, F.concat(F.slice(w, 2, F.size(w)), F.slice(w, 1, 1)), _rank)
    of_letters = _least(F.transform(F.sequence(F.lit(1), F.greatest(F.length(line) - 2, F.lit(1))), lambda i: F.xxhash64(F.substring(line, i, F.lit(3)))), SKETCH)
    none = F.array().cast("array<bigint>")
    few = lambda w: F.struct(F.when(F.size(w) < SOME_WORDS, of_letters).otherwise(F.concat(of_letters, _least(runs(w), SKETCH))).alias("whole"), none.alias("first"), none.alias("last"))
    return let(words, lambda w: F.when(F.size(w) > FEW_WORDS, let(runs(w), _by_length)).otherwise(few(w)))


def _keys(sketch: str) -> Column:
    """A key for every two hashes of a line's whole sketch, and for every two of different ends."""
    whole, first, last = (F.col(f"{sketch}.{part}") for part in ("whole", "first", "last"))
    of_whole = F.transform(whole, lambda x, i: F.transform(F.slice(whole, i + 2, F.size(whole)), lambda y: F.xxhash64(x, y)))
    return F.flatten(F.concat(of_whole, F.transform(first, lambda x: F.transform(last, lambda y: F.xxhash64(x, y, F.lit(2))))))


def _close(a: str, b: str, similarity: float) -> Column:
    """Whether two lines may be alike, by their lengths."""
    u, v = F.col(f"{a}.length"), F.col(f"{b}.length")
    return F.abs(u - v) <= _most(F.greatest(u, v), similarity)


def _most(length: Column, similarity: float) -> Column:
    """The most edits that leave lines of this length alike."""
    return F.floor(length * F.lit(1 - similarity) + F.lit(1e-6)).cast("int")


def _related(u: Column, v: Column, similarity: float) -> Column:
    """Whether two lines are of like length and, unless they are of a few words,
    have three fifths of their distinct words in common."""
    words = lambda line: F.array_distinct(F.split(line, " "))
    common = let(F.struct(words(u).alias("u"), words(v).alias("v")), lambda w: (F.least(F.size(w["u"]), F.size(w["v"])) <= 2 * FEW_WORDS) | (
        5 * F.size(F.array_intersect(w["u"], w["v"])) >= 3 * F.greatest(F.size(w["u"]), F.size(w["v"]))))
    return F.when(F.abs(F.length(u) - F.length(v)) > _most(F.greatest(F.length(u), F.length(v)), similarity), False).otherwise(common)


def _alike(u: Column, v: Column, similarity: float) -> Column:
    """Whether the edit distance of two lines is at most the share
    ``1 - similarity`` of the longer one's length. Where swapping words in place
    is cheap enough, the distance need not be worked out."""
    most = _most(F.greatest(F.length(u), F.length(v)), similarity)
    swaps = F.zip_with(F.split(u, " "), F.split(v, " "), lambda a, b: F.when(a == b, 0).otherwise(F.greatest(F.length(a), F.length(b)) + 1))
    swapped = F.aggregate(swaps, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(1 << 20)))
    within = lambda edits: F.call_function("levenshtein", u, v, F.floor(edits).cast("int")) >= 0
    # quicker for lines with fewer edits
    return F.when(swapped <= most, True).when(within(most / 64), True).when(within(most / 16), True).when(within(most / 4), True).otherwise(within(most))


def _confirmed(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The (u, v) of ``pairs`` whose lines are alike."""
    pairs = keep(pairs.distinct(), "line-pairs")
    ends = pairs.select(F.col("u").alias("line")).union(pairs.select("v")).distinct()
    texts = keep(sieve(lines.select("line", "norm"), ends, "line").join(ends, "line", "left_semi").dropDuplicates(["line"]), "line-texts")
    # few bytes but much work: dealt to many tasks
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(tasks, "u").join(texts.toDF("u", "text_u"), "u").repartition(tasks, "v").join(texts.toDF("v", "text_v"), "v")
    both = both.where(_related(F.col("text_u"), F.col("text_v"), similarity))
    compared = both.repartition(tasks, "u", "v").select("u", "v", _alike(F.col("text_u"), F.col("text_v"), similarity).alias("alike"))
    return keep(compared, "line-links").where("alike").select("u", "v")


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of lines linked to others by an edit similarity of at
    least ``similarity``. ``lines`` has columns line, norm and sketch.

    Lines that share a key are first compared with one of them, the hub. What is
    left to compare are lines of different components, so a group of many similar
    lines never meets pair by pair.
    """
    keyed = lines.select(F.explode(_keys("sketch")).alias("key"), F.struct("line", F.length("norm").alias("length")).alias("x"))
    hubs = keyed.groupBy("key").agg(F.min("x.line").alias("hub"), F.max("x.line").alias("last")).where("hub < last").select("key", "hub")
    hubs = keep(hubs, "hubs")
    shared = keep(sieve(keyed, hubs, "key").distinct().join(hubs, "key"), "shared-keys")
    own = shared.where("x.line = hub").select("key", F.col("x").alias("y"))
    met = shared.where("x.line <> hub").join(own, "key").where(_close("x", "y", similarity))
    links = _confirmed(met.select(F.col("x.line").alias("u"), F.col("y.line").alias("v")), lines, similarity)
    groups = connected_components(links, "u", "v")

    placed = shared.join(groups, F.col("x.line") == F.col("node"), "left").select("key", "x", "hub", F.coalesce("component", "x.line").alias("group"))
    mixed = placed.groupBy("key").agg(F.min_by("group", "x.line").alias("main"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = keep(placed.join(mixed.select("key", "main"), "key"), "mixed-keys")
    apart = placed.where("group <> main").select("key", "x", F.col("group").alias("group_x"))
    rest = placed.where("x.line <> hub").select("key", F.col("x").alias("y"), F.col("group").alias("group_y"))
    pairs = apart.join(rest, "key").where((F.col("group_x") != F.col("group_y")) & _close("x", "y", similarity))
    more = _confirmed(pairs.select(F.greatest("x.line", "y.line").alias("u"), F.least("x.line", "y.line").alias("v")), lines, similarity)
    return connected_components(links.union(more), "u", "v")


def _repeated_lines(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """(row, gone): the places of lines that go, for each row that has any."""
    source = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = source.select("row", "id", F.posexplode(F.transform(F.split("text", "\n"), _normal)).alias("pos", "norm")).where("norm <> ''")
    lines = lines.withColumn("line", F.xxhash64("norm")).withColumn("sketch", _sketch(F.col("norm")))
    lines = keep(lines, "lines")
    groups = similar_lines(lines, similarity)
    repeated = lines.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("id", "row", "pos")).alias("first"))
    repeated = repeated.join(groups, F.col("line") == F.col("node"), "left").where("n > 1 or component is not null").withColumn("group", F.coalesce("component", "line"))
    firsts = repeated.groupBy("group").agg(F.min("first").alias("stays"))
    gone = lines.join(repeated.join(firsts, "group").select("line", "stays"), "line").where("row <> stays.row or pos <> stays.pos")
    return gone.groupBy("row").agg(F.collect_set("pos").alias("gone"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with each line kept only where its group first occurs, by id and
    place in the text. No document goes: one whose lines all occur earlier is
    left with an empty text.

    Blank lines always stay, and lines of fewer than LEAST_WORDS words go only
    if they are equal to an earlier one. Null texts stay null. Rows equal in id
    and text count as one document given twice and keep the same lines.
    """
    gone = keep_only("repeated-lines", lambda: _repeated_lines(docs, id_col, text_col, similarity))
    rest = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    marked = docs.withColumn("_row", F.xxhash64(id_col, text_col)).join(gone.toDF("_row", "_gone"), "_row", "left")
    return marked.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(rest)).select(*docs.columns)
