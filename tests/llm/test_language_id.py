import math

from pyspark.sql import functions as F

from tripvault.llm import language_id
from tripvault.llm.language_id import ORDER, SYMBOLS, held_out_languages, predict, train

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(documents):
    rows = held_out_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def _ppm_bits(texts, text, to):
    """Code length of ``text``, counted context by context."""
    counts = {}
    for t in texts:
        s = [0] * ORDER + [int(to[b]) for b in t.encode()]
        for i in range(ORDER, len(s)):
            for k in range(ORDER + 1):
                seen = counts.setdefault(tuple(s[i - k : i]), {})
                seen[s[i]] = seen.get(s[i], 0) + 1

    def probability(context, symbol):
        if not context:
            below = lambda x: 1 / SYMBOLS
        else:
            below = lambda x: probability(context[1:], x)
        seen = counts.get(context)
        if not seen:
            return below(symbol)
        total, kinds = sum(seen.values()), len(seen)
        if symbol in seen:
            return seen[symbol] / (total + kinds)
        return kinds / (total + kinds) * below(symbol) / sum(below(x) for x in range(SYMBOLS) if x not in seen)

    s = [0] * ORDER + [int(to[b]) for b in text.encode()]
    return sum(-math.log2(probability(tuple(s[i - ORDER : i]), s[i])) for i in range(ORDER, len(s)))


def test_code_lengths_equal_a_plain_context_tree(spark):
    own = ["the cat sat on the mat", "the dog"]
    model = train(spark.createDataFrame([(1, own[0], "x"), (2, own[1], "x"), (3, "ça été à", "y")], SCHEMA))
    grams = language_id._grams("then a été cat", model["symbols"])
    assert math.isclose(model["bits"][grams, 0].sum(), _ppm_bits(own, "then a été cat", model["symbols"]), rel_tol=1e-4)


def test_odd_rows(spark, prose):
    model = train(spark.createDataFrame([(1, "the cat sat", "en"), (2, "der hund und", "de"), (3, None, "fr"), (4, "x", None)], SCHEMA))
    assert model["langs"] == ["de", "en"]
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "12 ?!", "a"), (4, "the cat", "a"), (4, "the cat", "a"), (None, "und der hund " * 20_000, None)], SCHEMA)
    got = [(r.doc_id, r.lang_pred, r.score > 0.5) for r in predict(docs, model).collect()]
    assert sorted(got, key=str) == sorted([(1, "und", False), (2, "und", False), (3, "und", False), (4, "en", True), (4, "en", True), (None, "de", True)], key=str)
    nothing = train(docs.limit(0))
    assert [r.lang_pred for r in predict(docs, nothing).collect()] == ["und"] * 6
    assert held_out_languages(docs.select("doc_id", "text", "lang").where(F.lit(False))).collect() == []
