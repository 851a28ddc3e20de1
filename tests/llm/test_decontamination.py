import numpy as np

from orderlens.llm.decontamination import contaminated, tile, without_contaminated


def longest_first_tiles(a, b, least):
    """Greedy string tiling by trying every pair of places."""
    a, b, tiles = list(a), list(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] is not None and a[i + k] is not None:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < least:
            return tiles
        tiles.append(k)
        a[i : i + k] = [None] * k
        b[j : j + k] = [object()] * k


def test_tiles_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        a, b = (rng.integers(1, 4, rng.integers(1, 30)).astype(np.uint64) for _ in range(2))
        found = tile(a, b, 3)
        assert all((a[i : i + k] == b[j : j + k]).all() for i, j, k in found)
        assert len({p for i, _, k in found for p in range(i, i + k)}) == sum(k for *_, k in found)
        lengths = [k for *_, k in found]
        assert lengths == sorted(lengths, reverse=True)
        expected = longest_first_tiles(a.tolist(), b.tolist(), 3)
        assert lengths[:1] == expected[:1]


def test_finds_moved_and_edited_items_only(spark, documents, words):
    item, short = words(40, 1), "only four words here"
    parts = item.split()
    moved = " ".join(parts[20:] + parts[:20])
    edited = " ".join(parts[:18] + ["other"] + parts[19:])
    half = " ".join(parts[:20])
    around = words(100, 2)
    docs = documents(
        f"{around} {item.upper()}. {around}", f"{around} {moved}", edited, f"{half} {around}", around, None, "",
        short, f"{item} {words(50_000, 3)} {item}",
    )
    benchmark = spark.createDataFrame(
        [(1, item), (2, short), (3, None), (4, ""), (5, item)], "item_id long, text string"
    )
    found = contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, i) for d in (0, 1, 2, 8) for i in (1, 5)]
    assert {r.doc_id: r.tiles for r in found} == {0: 1, 1: 2, 2: 2, 8: 1}
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7]
    assert contaminated(docs.limit(0), benchmark).count() == 0
    assert without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_finds_the_repeated_part_of_an_item(spark, documents, words):
    """The share counts places of words, so a phrase that an item repeats counts each time."""
    repeated = " ".join([words(6, 1)] * 5)
    benchmark = spark.createDataFrame([(1, f"{repeated} {words(10, 2)}")], "item_id long, text string")
    found = contaminated(documents(f"{words(50, 3)} {repeated} {words(50, 4)}", words(50, 3)), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(0, 1, 0.75)]
