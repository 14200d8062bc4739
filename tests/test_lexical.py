"""Search by shared rare words, against scores worked out in plain Python."""

import math
import re
from collections import Counter

from tessera.operators import lexical
from tessera.plans import text
from tests.conftest import data_root


def pairs(s):
    units = re.findall(r"[0-9a-z]+|[^\W_]", s.lower())
    return [a + b for a, b in zip(units, units[1:])]


# Made-up sentences.
CHUNKS = {1: "返品は30日以内です", 2: "返品は3日以内です 返品は3日以内です", 3: "Free parking for 2 hours", 4: "配送は3日です", 5: None, 6: ""}
ASKED = {1: "返品は30日？", 2: "PARKING for free", 3: "xyz", 4: "", 5: None}


def test_ranks_match_plain_python(spark):
    chunks = spark.createDataFrame(list(CHUNKS.items()), "id long, text string")
    questions = spark.createDataFrame(list(ASKED.items()), "q long, question string")
    index = lexical.build_index(chunks, ["id"]).checkpoint()
    got = lexical.search(questions, index, chunks, ["id"], question_id="q", text="question", k=2).collect()

    counts = {i: Counter(pairs(t or "")) for i, t in CHUNKS.items()}
    held = Counter(term for c in counts.values() for term in c)
    mean = sum(c.total() for c in counts.values()) / len(counts)
    rarity = {t: math.log1p((len(counts) - n + 0.5) / (n + 0.5)) for t, n in held.items()}
    for q, question in ASKED.items():
        ranked = [r["id"] for r in sorted((r for r in got if r["q"] == q), key=lambda r: r["rank"])]
        if question is None:
            assert ranked == []
            continue
        wanted = sorted(set(pairs(question)) & set(rarity), key=lambda t: (-rarity[t], t))
        total, before, telling = sum(rarity[t] for t in wanted), 0.0, set()
        for t in wanted:
            if before < total / 2:
                telling.add(t)
            before += rarity[t]
        scores = dict.fromkeys(sorted(counts)[:2], -math.inf)
        for i, c in counts.items():
            if telling & set(c):
                scores[i] = round(sum(rarity[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for t in wanted if t in c), 6)
        assert ranked == sorted(scores, key=lambda i: (-scores[i], i))[:2], question


def test_no_chunks(spark):
    chunks = spark.createDataFrame([], "id long, text string")
    questions = spark.createDataFrame([(1, "返品は？")], "q long, question string")
    assert lexical.search(questions, lexical.build_index(chunks, ["id"]), chunks, ["id"], question_id="q", text="question").count() == 0


def test_questions_find_the_guide_they_name(spark, scratch_dir):
    rows = text.retrieval_quality(spark, data_root("sf0.1"), out=f"{scratch_dir}/quality").collect()
    ranks = {}
    for r in rows:
        ranks.setdefault(r["question_id"], []).append(r["rank"])
    assert rows and all(sorted(found) == [1, 2, 3] for found in ranks.values())
    assert spark.read.parquet(f"{scratch_dir}/quality/report").first()["share"] >= 0.9
