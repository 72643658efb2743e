import zlib

from tripvault.llm.sharding import SLOTS, assign_shards, balanced_map, load_map, save_map, sharded_documents


def _places(rows):
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    return places


def test_documents(documents, odd_documents, scratch):
    for i, docs in enumerate((documents, odd_documents)):
        rows = sharded_documents(docs, 8, f"{scratch}/{i}").collect()
        _places(rows)
        texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
        assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
        load = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
        assert max(load) - min(load) < 0.01 * sum(load) / 8


def test_rebalancing_moves_few_slots(spark, scratch):
    sizes = {s: 1000 + 37 * s % 501 for s in range(SLOTS)}
    first = balanced_map(sizes, 16)
    grown = balanced_map(sizes, 17, first)
    moved = [s for s in first if first[s] != grown[s]]
    assert sum(sizes[s] for s in moved) < 1.2 * sum(sizes.values()) / 17
    assert sum(grown[s] == 16 for s in moved) > 0.9 * len(moved)
    load = [sum(b for s, b in sizes.items() if grown[s] == i) for i in range(17)]
    assert max(load) - min(load) < 0.02 * sum(load) / 17
    save_map(spark, scratch + "/map", 1, first)
    save_map(spark, scratch + "/map", 2, grown)
    assert (load_map(spark, scratch + "/map", 1), load_map(spark, scratch + "/map", 2)) == (first, grown)


def test_odd_rows(spark, scratch):
    docs = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, "b", 1), (None, None, 2), (2, "", None)], "doc_id long, text string, size int")
    rows = sharded_documents(docs, 3, scratch + "/map").collect()
    assert len(rows) == 5 and sum(len(p) for p in _places(rows).values()) == 5
    assert sharded_documents(docs.limit(0), 3, scratch + "/none").collect() == []
    kept = assign_shards(docs, ["doc_id"], {s: 0 for s in range(SLOTS)})
    assert kept.columns == ["doc_id", "text", "size", "shard", "position"]
    assert sorted(r.position for r in kept.collect()) == [0, 1, 2, 3, 4]
