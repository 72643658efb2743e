import hashlib

from tripvault.llm.fingerprints import edit_resistance, fingerprints, lexicon, likeness


def test_edited_texts(odd_documents):
    rows = edit_resistance(odd_documents).collect()
    docs = sorted((r.doc_id, r.text or "") for r in odd_documents.collect())
    assert sorted(r.doc_id for r in rows) == [i for i, _ in docs]
    want = {}
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        part = len(text) // 4
        want[i] = (len(text), hashlib.sha256((text[: len(text) - part] + following[:part]).encode()).hexdigest())
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == want
    texts = dict(docs)
    by_text = {}
    for r in rows:
        by_text.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert all(len(x) == 1 for x in by_text.values())
    assert sum(r.near_edited for r in rows) > 5 * sum(r.near_next for r in rows)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_band_of_the_lexicon(spark):
    """Terms of one document or of nearly all are left out."""
    docs = spark.createDataFrame([(i, f"all own{i} " + ("few" if i < 5 else "")) for i in range(100)], "doc_id long, text string")
    assert len(lexicon(docs)) == 1


def test_many_near_copies(spark, prose):
    """A text that a third of the documents copy, each with a word changed."""
    words = prose(0, 60).split()
    copies = [(i, " ".join(words[:i] + ["changed"] + words[i + 1 :])) for i in range(50)]
    docs = spark.createDataFrame(copies + [(i, prose(i, 60)) for i in range(50, 150)], "doc_id long, text string")
    marks = [r.fingerprint for r in fingerprints(docs, lexicon(docs)).orderBy("doc_id").collect()]
    assert not any(m.startswith("text:") for m in marks)
    assert min(likeness(marks[0], m) for m in marks[1:50]) > 0.3 > max(likeness(marks[0], m) for m in marks[50:])


def test_texts_without_terms_of_the_band(spark, prose):
    docs = spark.createDataFrame([(i, " ".join(f"{w}own{i}" for w in prose(i, 200).split())) for i in range(5)], "doc_id long, text string")
    words = lexicon(docs)
    assert len(words) == 0
    changed = docs.union(docs.selectExpr("doc_id + 5", "concat(text, ' more')"))
    marks = [r.fingerprint for r in fingerprints(changed, words).orderBy("doc_id").collect()]
    assert all(likeness(a, b) > 0.5 for a, b in zip(marks[:5], marks[5:]))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, "abcd"), (None, "wxyz"), (5, None), (3, "abcd"), (4, "")], "doc_id long, text string")
    rows = edit_resistance(docs).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in rows) == sorted(
        [("None", 4, sha("wxya")), ("3", 4, sha("abca")), ("3", 4, sha("abc")), ("4", 0, sha("")), ("5", 0, sha(""))])
    assert edit_resistance(docs.limit(0)).collect() == []
    marked = fingerprints(docs, lexicon(docs)).collect()
    assert len({r.fingerprint for r in marked if r.text == "abcd"}) == 1
