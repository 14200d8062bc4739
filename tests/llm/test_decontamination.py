import random

import pytest

from tessera.llm.decontamination import benchmark_leaks, benchmark_overlaps, drop_contaminated
from tests.conftest import data_root


def plain(text):
    return "".join(" " if c in '.,;:!?()"' else c for c in (text or "").lower()).split()


def overlaps_by_hand(docs, items):
    """The best share of every item's words over all alignments with every document."""
    best = {}
    for i, text in docs:
        own = plain(text)
        places = {}
        for at, w in enumerate(own):
            places.setdefault(w, []).append(at)
        for k, item in items:
            item, lines = plain(item), {}
            for at, w in enumerate(item):
                for there in places.get(w, ()):
                    lines[there - at] = lines.get(there - at, 0) + 1
            if lines and (share := max(lines.values()) / len(item)) >= 0.5:
                best[i, k] = max(share, best.get((i, k), 0))
    return best


def test_documents_match_all_alignments(spark):
    root = data_root("sf0.01")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = {(r.doc_id, r.item_id): r.overlap for r in benchmark_leaks(spark, root).collect()}
    by_hand = overlaps_by_hand(docs, items)
    assert found.keys() <= by_hand.keys() and found == {k: pytest.approx(by_hand[k]) for k in found}
    # Chance overlaps of a short item's frequent words are no passages and may be missed.
    assert {k for k, v in by_hand.items() if v > 0.6} <= found.keys()


def test_replaced_words_short_items_and_odd_rows(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    changed = [w if i % 7 else "other" for i, w in enumerate(passage)]
    noise = lambda n: [f"n{rng.randrange(999)}" for _ in range(n)]
    docs = [
        (1, " ".join(noise(50) + passage + noise(9))),
        (2, " ".join(noise(5) + changed)),
        (3, " ".join(noise(30_000) + passage)),
        (4, " ".join(noise(80))),
        (5, None), (6, ""), (7, " \n"),
        (None, " ".join(passage).upper()),
        (8, "so: Tiny, item! here"),
        (8, "so: Tiny, item! here"),
        (9, "item tiny"),
        (10, " ".join(passage[12:])),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(70, " ".join(passage)), (71, "tiny item"), (72, None), (73, ""), (70, " ".join(passage))], "item_id long, text string")
    found = {(r.id, r.item_id): (r.start, r.overlap) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {
        (1, 70): (50, 1.0), (2, 70): (5, 34 / 40), (3, 70): (30_000, 1.0), (None, 70): (0, 1.0), (8, 71): (1, 1.0), (10, 70): (-12, 28 / 40)
    }
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {4, 5, 6, 7, 9}
    assert benchmark_overlaps(docs.limit(0), items).collect() == []
    assert benchmark_overlaps(docs, items.limit(0)).collect() == []


def test_a_nine_word_item_is_found_at_any_place(spark):
    item = " ".join(f"p{i}" for i in range(9))
    docs = spark.createDataFrame([(k, "before " * k + item + " after") for k in range(8)], "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.id, r.start, r.overlap) for r in found} == {(k, k, 1.0) for k in range(8)}


def test_quotes_from_long_items_and_parted_items(spark):
    item = [f"p{i}" for i in range(200)]
    short = [f"q{i}" for i in range(60)]
    docs = [
        (1, ["so"] * 7 + item[50:140] + ["end"]),
        (2, short[:20] + ["new"] + short[20:40] + ["new"] + short[40:]),
        (3, item[50:70]),
        (4, [w if i % 3 == 0 else "other" for i, w in enumerate(item)]),
    ]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.id, r.item_id): (r.start, r.overlap) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 1): (-43, 0.45), (2, 2): (0, 1.0)}
