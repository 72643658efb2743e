import itertools
import os
import random

from sentencepiece import SentencePieceProcessor

from tripvault.llm.subword_lattice import decode, encode, encode_words, piece_table
from tripvault.session import shared_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_round_trip(spark, odd_documents):
    pieces, model = piece_table(spark, PATH), SentencePieceProcessor(model_file=PATH)
    own = [(1, None), (2, ""), (3, "  two  blanks \n\ttab "), (4, "日本語 😀 ﬁn"), (4, "日本語 😀 ﬁn"), (None, "null"), (5, "a" * 300)]
    docs = odd_documents.where("doc_id % 10 = 0").select("doc_id", "text").union(spark.createDataFrame(own, "doc_id long, text string"))
    rows = decode(encode(docs, pieces), pieces).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.distinct().collect()]
    assert sorted((str(r.doc_id), r.ids) for r in rows) == sorted((str(i), model.encode(t)) for i, t in texts)
    assert sorted((str(r.doc_id), r.text) for r in rows) == sorted((str(i), t) for i, t in texts)
    assert encode(docs.limit(0), pieces).collect() == []


def test_large_texts_stay_in_their_task(spark, prose):
    """Many words or one very long one: no word is written to disk on the way."""
    pieces, model = piece_table(spark, PATH), SentencePieceProcessor(model_file=PATH)
    texts = [prose(1, 20_000), prose(2, 20_000).replace(" ", "")]
    folder = shared_folder(spark)
    size = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)
    before = size()
    encoded = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces)
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == [model.encode(t) for t in texts]
    assert size() - before < 4_000


def test_unigram_path_has_the_best_score(spark):
    r = random.Random(4)
    scores = {"".join(p): -r.randint(5, 60) / 4 for n in (1, 2, 3) for p in itertools.product("ab", repeat=n)}
    rows = [(p, i, s, p.encode().hex()) for i, (p, s) in enumerate(sorted(scores.items()))] + [(None, 100 + b, 0.0, f"{b:02X}") for b in range(256)]
    pieces = spark.createDataFrame(rows, "piece string, id int, score double, hex string")
    words = ["".join(r.choice("ab") for _ in range(n)) for n in range(1, 10)]
    names = {i: p for p, i, _, _ in rows}
    for row in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces, unigram=True).collect():
        parts = [names[i] for i in row.ids]
        assert "".join(parts) == row.word
        cuts = [c for n in range(len(row.word)) for c in itertools.combinations(range(1, len(row.word)), n)]
        best = max(sum(scores.get(row.word[a:b], -1e9) for a, b in zip((0, *c), (*c, len(row.word)))) for c in cuts)
        assert sum(scores[p] for p in parts) == best
