import re

from tripvault.llm.secret_scan import RULES, masked, scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


# Made up for the test: none of these is a real credential.
INVENTED = [
    "é😀 Password: 'hunter22xyz' and TOKEN=abc secret=token: abcdef", "AKIA" + "Q7" * 10 + " x " + "0a" * 15, "api_key = " + "f0" * 20 + "\npasswd:abcdef",
    "token=token=ab password=''", None, "", "0123456789abcdef" * 4000,
]


def test_equals_plain_search(documents, odd_documents, spark, scratch):
    own = spark.createDataFrame(list(enumerate(INVENTED)) + [(0, INVENTED[0]), (None, INVENTED[1])], "doc_id long, text string")
    for i, docs in enumerate((documents, odd_documents, own)):
        got = sorted((str(r.doc_id), [(f.start, f.order, f.end) for f in r.findings]) for r in scan(docs, f"{scratch}/{i}").collect())
        assert got == sorted((str(r.doc_id), _plain(r.text)) for r in docs.collect())
    assert scan(own.limit(0), scratch + "/none").collect() == []


def test_only_unseen_content_and_rules_are_scanned(spark, scratch):
    ledger = scratch + "/ledger"
    old = spark.createDataFrame([(1, INVENTED[0]), (2, "nothing")], "doc_id long, text string")
    scan(old, ledger).collect()
    assert spark.read.parquet(ledger).count() == 2 * len(RULES)
    new = old.union(spark.createDataFrame([(3, INVENTED[0]), (4, INVENTED[1])], old.schema))
    assert all([(f.start, f.order, f.end) for f in r.findings] == _plain(r.text) for r in scan(new, ledger).join(new, "doc_id").collect())
    assert spark.read.parquet(ledger).count() == 3 * len(RULES)
    raised = [RULES[0]._replace(version=2), *RULES[1:]]
    assert scan(new, ledger, raised).count() == 4
    assert spark.read.parquet(ledger).count() == 3 * len(RULES) + 3


def test_masking(spark, scratch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(INVENTED)], "doc_id long, text string, blob string")
    clean = masked(docs, scratch + "/ledger")
    assert clean.columns == docs.columns
    for r in clean.collect():
        text, out, at = INVENTED[r.doc_id], "", 0
        for start, _, end in _plain(text):
            if start >= at:
                out += text[at:start] + "<secret>"
            at = max(at, end)
        assert r.text == (None if text is None else out + text[at:])
