import random
import re
from collections import Counter, defaultdict

from tessera.llm import phrases
from tessera.llm.phrases import document_collocations, frequent_phrases, top_collocations
from tests.conftest import data_root


def phrases_by_hand(rows, least, longest=3, first=2000, inside=50):
    """Count every run of words, then score, drop and rank."""
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        scored = []
        for p, a in often.items():
            if p in longer and 100 * longer[p] >= inside * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return sorted(out)


def test_documents_match_all_phrases(spark):
    root = data_root("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()]
    found = sorted(tuple(r) for r in document_collocations(spark, root).collect())
    assert found == phrases_by_hand(rows, 10)
    assert len(found) > 1000


def test_odd_texts(spark):
    rng = random.Random(3)
    words = ["a", "B", "b", "é", "É", "the", "x\x1cy", "'", "naïve", "　", "zz"]
    joins = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", " !", "\r\n", "\x0b"]
    make = lambda n: "".join(rng.choice(words) + rng.choice(joins) for _ in range(n))
    rows = [(rng.choice(["en", "EN", None, "und", ""]), make(rng.randint(0, 60))) for _ in range(120)]
    rows += [("en", None), (None, None), ("en", ""), ("en", " \t "), ("en", "."), ("de", "a " * 9), ("en", "long words " * 5000)]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, `key` int").repartition(5)
    for longest in (2, 3, 4):
        found = sorted(tuple(r) for r in top_collocations(docs, 30, least=4, longest=longest).collect())
        assert found == phrases_by_hand(rows, 4, longest, 30)
    assert top_collocations(docs.limit(0)).collect() == []


def test_shards_do_not_change_the_counts(spark):
    docs = spark.createDataFrame([("en", f"one two three w{i} one two") for i in range(40)], "lang string, text string")
    once, often = (sorted(map(tuple, frequent_phrases(docs, shards=n).collect())) for n in (1, 7))
    assert once == often
    assert ("en", "one two", 2, 80) in once and ("en", "one two three", 3, 40) in once and ("en", "", 0, 240) in once


def test_rare_phrases_are_stored_packed(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(phrases, "work_dir", lambda *_: scratch_dir)
    docs = spark.createDataFrame([("en", " ".join(f"w{i}x{j}" for j in range(1000))) for i in range(50)], "lang string, text string")
    assert [tuple(r) for r in frequent_phrases(docs, longest=2, shards=2).collect()] == [("en", "", 0, 50000)]
    assert spark.read.parquet(f"{scratch_dir}/step=0", f"{scratch_dir}/step=1").count() < 5000
