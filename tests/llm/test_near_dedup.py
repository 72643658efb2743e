import itertools
import random
import re

from tripvault.llm.components import connected_components
from tripvault.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, same string"


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, size, percent):
    """Union of all linked pairs, every pair compared."""
    sets = {i: _shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    having = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    pairs = {p for ids in having.values() for p in itertools.combinations(sorted(ids), 2)}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def _got(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_equals_brute_force(documents, odd_documents):
    for docs in (documents, odd_documents):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        for size in (4, 5):
            assert _got(near_duplicates(docs, shingle_words=size)) == brute_force(rows, size, 80)


def test_large_family_in_blocks(spark, prose, monkeypatch):
    """Copies of one text with more and more words replaced, searched in many blocks."""
    from tripvault.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 20)
    r, base, rows = random.Random(3), prose(1, 120).split(), []
    for i in range(200):
        words = list(base)
        for _ in range(r.randrange(12)):
            words[r.randrange(len(words))] = f"new{r.randrange(500)}"
        rows.append((i, " ".join(words), "x"))
    df = spark.createDataFrame(rows, SCHEMA)
    assert _got(near_duplicates(df, shingle_words=4)) == brute_force([x[:2] for x in rows], 4, 80)


def test_odd_rows(spark, prose):
    text = prose(2, 50)
    rows = [(5, text, "a"), (3, text.upper(), "b"), (3, text.upper(), "b"), (7, None, "c"), (8, "", "d"), (9, " \n", "e"), (10, "one two", "f"),
            (11, "One  two", "g"), (12, "two one", "h"), (None, text, "i"), (13, prose(4, 60_000), "j")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()), key=str)
    n = len(_shingles(text, 5))
    assert got == sorted([(5, n, 3, False), (3, n, 3, True), (3, n, 3, True), (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True), (10, 1, 10, True),
                          (11, 1, 10, False), (12, 1, 12, True), (None, n, None, True), (13, len(_shingles(rows[-1][1], 5)), 13, True)], key=str)
    left = without_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, [3, 3, 7, 8, 9, 10, 12, None, 13]))
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 102), (102, 100), (103, 103)] + [(200, 200 + i) for i in range(1, 40)] + [(None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in (100, 101, 102)}, **{200 + i: 200 for i in range(40)}}
