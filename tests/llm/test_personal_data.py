import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tessera.llm.personal_data import (
    LABELS,
    Marks,
    PersonalDataModel,
    document_personal_data,
    find_personal_data,
    fit_personal_data,
    pattern_spans,
)
from tests.conftest import data_root


def by_plain_patterns(text):
    """The definition, word for word; slow on long runs."""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, good in kinds for m in re.finditer(p, text or "") if good(m[0]))


def written(spans):
    return ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for k, a, b in spans)


def test_patterns_match_their_definition():
    rng = random.Random(5)
    # Made-up pieces of numbers and addresses.
    parts = ["@", ".", "-", " ", "+", "(", ")", "a.b", "x", "é", "0255", "256", "1", "10.0.0.1", "4465758382889437", "+1 (743) 555-3824", "q@a.bc", "@a.b@c.d", "99999"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert written(pattern_spans(text)) == by_plain_patterns(text), text


def test_long_runs_stay_fast():
    assert pattern_spans("a" * 500_000 + " " + "1" * 500_000 + " " + "1." * 200_000 + " x@y.z")[-1][0] in (0, 1)


def test_messages_are_exact_without_loops():
    rng = np.random.default_rng(1)
    k = len(LABELS)
    model = PersonalDataModel(rng.normal(size=(3, k)), rng.normal(size=(k, k)), 1.3)
    marks = Marks(np.zeros(4, int), np.zeros((4, 2), int), rng.normal(size=(4, 3)), np.array([0, 0, 3, 0]), np.array([[0, 1], [1, 2]]), np.array([[0, 3]]))
    own, expected = marks.features @ model.weights, np.zeros((4, k))
    for way in itertools.product(range(k), repeat=4):
        if way[2] == 3:
            weight = np.exp(sum(own[i, way[i]] for i in (0, 1, 3)) + model.bonds[way[0], way[1]] + model.bonds[way[1], way[2]] + 1.3 * (way[0] == way[3]))
            expected[range(4), way] += weight
    assert model.beliefs(marks, 200) == pytest.approx(expected / expected.sum(1, keepdims=True), abs=1e-3)


def test_numbers_that_patterns_miss(spark):
    root = data_root("sf0.1")
    model = fit_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    # Made-up numbers: a repeated card hides itself from the pattern, a phone number swallows the card behind it.
    texts = [
        "pay 4465758382889437 4465758382889437 now",
        "call +1 (743) 555-3824 4465758382889437 now",
        "no 4465758382889438 4465758382889438 now",
        "Version 2.0. Licence 3. and 4.0 of 1999",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_ip int, `key` string")
    found = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    assert found[0].spans == "card:4:20,card:21:37" and found[0].n_card == 0
    assert "card:23:39" in found[1].spans
    assert [found[i].spans for i in range(2, 6)] == [""] * 4
    assert found[5].base_sha256 == hashlib.sha256(b"").hexdigest() and found[5].key == "x"
    assert find_personal_data(docs.limit(0), model).collect() == []
    unlearnt = fit_personal_data(docs.limit(0))
    assert {r.spans for r in find_personal_data(docs, unlearnt).collect()} == {""}


def test_documents_keep_all_pattern_spans(spark):
    root = data_root("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_personal_data(spark, root).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        base = by_plain_patterns(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == (base.count(",") + 1 if base else 0)
