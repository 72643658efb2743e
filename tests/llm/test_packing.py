import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripvault.llm.packing import _token_ids, _WordIds, best_fit_decreasing, pack, packed_documents, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string"


def _check_layout(rows, length):
    """Sequences are filled from 0 without gaps and not over their length."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= length
    return len(sequences)


def test_documents_round_trip(odd_documents):
    rows = [r.asDict() for r in packed_documents(odd_documents, PATH).collect()]
    used = _check_layout(rows, 2048)
    assert used <= 1.01 * sum(r["length"] for r in rows) / 2048 + 1
    encode = Tokenizer.from_file(PATH).encode
    want = []
    for doc in odd_documents.collect():
        ids = encode(doc.text or "", add_special_tokens=False).ids + [0]
        want += [(doc.doc_id, i, i * 2048, len(ids[i * 2048 : (i + 1) * 2048]), np.array(ids[i * 2048 : (i + 1) * 2048], "<u4").tobytes())
                 for i in range(-(-len(ids) // 2048))]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows) == sorted(want)


def test_marks_case_and_special_tokens_keep_their_ids():
    """Runs are parted and lower-cased before they are looked up."""
    ends = ["the,", "É,$$$", "it's", "IT'S.", "a'", "ΑΣ.", "x\u0301,", "a<\u0338", "b=\u0338,", "İ!", "\u0958!", "\ufb1d,", "Ё,", "й!", "y|>", "z>", "c<|", "漢字,", "7.", "_d_,", "e\x01,",
            "A<|ENDOFTEXT|>", "f<|endoftext|>", "<|endoftext|>,"]
    texts = [*ends, *(f"{x} G" for x in ends), *(f"{x}\u00a0{x}\n" for x in ends), "", " \n", None]
    tokenizer = Tokenizer.from_file(PATH)
    for part in (texts, [None, ""], []):
        found = _token_ids(pa.array(part, pa.string()), _WordIds(PATH))
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in part]


def test_best_fit_takes_the_tightest_sequence():
    r = random.Random(5)
    for _ in range(50):
        lengths = [r.randint(1, 30) for _ in range(r.randint(1, 80))]
        room, want = [], [None] * len(lengths)
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [b for b in room if b >= lengths[i]]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 30) - lengths[i])
        sequence, offset = best_fit_decreasing(lengths, 30)
        assert max(sequence) + 1 == len(room)
        _check_layout([{"sequence_id": s, "offset": o, "length": n} for s, o, n in zip(sequence, offset, lengths)], 30)


def test_groups_and_odd_rows(spark, monkeypatch):
    from tripvault.llm import packing

    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    pieces = spark.range(400).selectExpr("id", "1 + id % 60 AS length", "if(id % 7 = 0, null, 'x') AS note")
    rows = [r.asDict() for r in pack(pieces.union(pieces), 64).collect()]
    assert len(rows) == 800
    together = max(best_fit_decreasing([r["length"] for r in rows], 64)[0]) + 1
    assert together <= _check_layout(rows, 64) <= together + 2 * 16
    with pytest.raises(ValueError):
        pack(pieces.withColumn("offset", pieces.id), 64)
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a b"), (3, "word " * 30_000)], SCHEMA)
    got = packed_documents(docs, PATH, 2048).collect()
    assert sorted((str(r.doc_id), r.piece, r.length) for r in got) == sorted(
        [("1", 0, 1), ("1", 0, 1), ("2", 0, 1), ("None", 0, 3)] + [("3", i, min(2048, 30_001 - 2048 * i)) for i in range(15)])
    assert packed_documents(docs.limit(0), PATH).collect() == []
    assert token_pieces(docs, PATH).columns == ["doc_id", "piece", "start", "length", "ids"]
