import re
from collections import defaultdict

from tessera.llm.licences import TEMPLATES, document_licences, licence_notices
from tests.conftest import data_root


def pairs(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return set(zip(words, words[1:], strict=False))


def notices_by_hand(rows, least=0.8):
    """Compare every line, every paragraph and every run of words as long as a template with every template."""
    out, known = {}, [(name, [w for w in re.split(r"[\W_]+", t.lower()) if w]) for name, texts in TEMPLATES.items() for t in texts]
    for i, text in rows:
        best = {}

        def compare(passage, own, name, template, best=best):
            wanted = set(zip(template, template[1:], strict=False))
            dice = 2 * len(own & wanted) / (len(own) + len(wanted))
            if dice >= least:
                best[passage] = min(best.get(passage, (0, "")), (-dice, name))

        blocks = [p for p in re.split(r"\n\s*\n", text or "") if "\n" in p.strip(" ")]
        for passage in {*(text or "").split("\n"), *blocks}:
            for name, template in known:
                compare(passage, pairs(passage), name, template)
        words, windows = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w], set()
        places = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            places[pair].append(at)
        for name, template in known:
            wanted = set(zip(template, template[1:], strict=False))
            # A window without any of the template's bigrams can't match it.
            near = {s for pair in wanted for at in places[pair] for s in range(max(0, at - len(template) + 2), at + 1)}
            for s in near:
                window = words[s : s + len(template)]
                own = set(zip(window, window[1:], strict=False))
                dice = 2 * len(own & wanted) / (len(own) + len(wanted))
                if dice >= least:
                    windows.add((s, s + len(window), -dice, name))
        for s, e, dice, name in windows:
            if not any(t < e and s < f and other != name and (d, t - f, other) < (dice, s - e, name) for t, f, d, other in windows):
                passage = " ".join(words[s:e])
                best[passage] = min(best.get(passage, (0, "")), (dice, name))
        for dice, name in best.values():
            out[i, name] = max(out.get((i, name), 0), -dice)
    return out


def test_documents_match_all_comparisons(spark):
    root = data_root("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    found = {(r.doc_id, r.licence): r.dice for r in document_licences(spark, root).collect()}
    assert found == notices_by_hand(rows) and len({name for _, name in found}) >= 4


def test_long_notices_and_odd_rows(spark):
    long = TEMPLATES["MIT"][1]
    words = long.split()
    wrapped = "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
    texts = [
        None, "", "\n\n \n", "licence", long, f"Some text.\n\n{wrapped}\n\nMore.", f"{long} {long}", "word " * 50_000,
        "ALL RIGHTS RESERVED", "All rights reserved.\nAll rights reserved.\nReleased under the MIT licence.", long.replace("Software", "Work"),
    ]
    rows = [*enumerate(texts), (None, "All rights reserved."), (8, "ALL RIGHTS RESERVED")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    found = {(r.id, r.licence): r.dice for r in licence_notices(docs).collect()}
    assert found == notices_by_hand(rows)
    assert {(4, "MIT"), (5, "MIT"), (8, "All-rights-reserved"), (None, "All-rights-reserved")} <= found.keys()
    assert licence_notices(docs.limit(0)).collect() == []


def test_close_relatives_get_their_own_name(spark):
    notices = {
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    }
    every = [(name, text) for name, texts in TEMPLATES.items() for text in texts] + list(notices.items())
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(every)], "doc_id long, text string")
    assert {(r.id, r.licence) for r in licence_notices(docs).collect()} == {(i, name) for i, (name, _) in enumerate(every)}


def test_notices_inside_sentences(spark):
    texts = {
        "MIT": ["This project is licensed under the MIT License.", "See the docs. This file is released under the MIT License. Thanks!"],
        "All-rights-reserved": ["Copyright 2020 Example Inc. All rights reserved."],
        "GPL-2.0": ["Note: this work is licensed under the\nGNU General Public License, version 2. " + "More words follow here. " * 200],
    }
    rows = [(f"{name} {i}", t) for name, some in texts.items() for i, t in enumerate(some)] + [("none 0", "He rights the boat, all reserved seats under the licence of the day.")]
    found = {(r.id, r.licence) for r in licence_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {(i, i.split()[0]) for i, _ in rows[:-1]}
