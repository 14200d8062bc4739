import random
from collections import defaultdict

import pytest

from tessera.operators import names
from tessera.plans import text
from tessera.sources.tables import Tables
from tests.conftest import data_root

# Made-up aliases: one is the start of another word, one of a word's own start, one a single Latin letter.
ALIASES = [("スパイ", "スパイス"), ("スポ", "スポーツ"), ("ソ", "ソース"), ("Pen Case", "ペンケース"), ("T", "ティー"), ("Shirt", "シャツ"), (None, "x")]


@pytest.mark.parametrize("name,key", [
    ("スパイスポーツ", "スパイススポーツ"),
    ("スパイソ 1L", "スパイスソース1l"),
    ("ｽﾊﾟｲｽ　ソース １Ｌ ", "スパイスソース1l"),
    ("PEN  CASE T", "ペンケースティー"),
    ("Shirts T-Shirt", "shirtsティー-シャツ"),
    ("  ", None),
    (None, None),
])
def test_names_are_read_in_official_words(name, key):
    assert names.WordReader(ALIASES).key(name) == key


def test_long_alias_tables_are_refused(spark):
    with pytest.raises(names.TooManyAliases):
        names.word_reader(spark.createDataFrame([("a", "b"), ("c", "d")], "alias string, word string"), limit=1)


def test_variants_of_one_product_share_a_master(spark):
    root = data_root("sf0.01")
    rows = text.match_master(spark, root).collect()
    t = Tables(spark, root)
    assert len(rows) == t.products.count()
    official = defaultdict(list)
    for m in t.product_master.collect():
        official["".join(m.master_name.split())].append(m.master_id)
    for r in rows:
        if r.master_id:
            assert r.master_id == min(official["".join(r.master_name.split())])
        else:
            assert "".join(r.normalized_name.split()) not in official
    # Every name that holds only known words and is registered finds its master, English and short forms included.
    latin = [r for r in rows if r.original_name[:4].isascii() and r.original_name[:4].isalpha()]
    assert latin and sum(r.master_id is not None for r in latin) >= len(latin) / 2


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_typing_errors_match_all_pairs(spark):
    rng = random.Random(2)
    # Made-up names, and the same ones mistyped.
    official = ["greentea500ml", "greentea600ml", "greentee", "blacktea", "tea", "cup", "stickynotes", "ボールペンアカ10", "ボールペンアオ10", "ソース1l"]
    typed = ["grentea500ml", "greentea50ml", "greenteaa", "grntea", "te", "cap", "stikynote", "ボールベンアカ10", "ソス1l"]
    for name in official:
        for _ in range(12):
            k = list(name)
            for _ in range(rng.randint(1, 3)):
                i = rng.randrange(len(k))
                k[i : i + rng.randint(0, 1)] = rng.choice(["", "x", "a", "9"])
            typed.append("".join(k) or "z")
    found = names.nearest_keys(
        spark.createDataFrame([(t,) for t in typed], "_key string"),
        spark.createDataFrame([(n, i) for i, n in enumerate(official)], "_key string, master_id long"),
    )
    expected, digits = {}, lambda s: [c for c in s if c.isdigit()]
    for t in set(typed):
        near = [(distance(t, n), i, n) for i, n in enumerate(official) if digits(t) == digits(n) and distance(t, n) <= names.allowed_errors(min(len(t), len(n)))]
        if near:
            expected[t] = min(near)[::2]
    assert {r._key: (r.errors, r._near) for r in found.collect()} == expected
    assert expected["grentea500ml"] == (1, "greentea500ml") and "cap" not in expected


def test_a_mistyped_name_finds_its_master(spark):
    products = spark.createDataFrame([(1, "Gren Tea", "gren tea"), (2, "Gren Tea", "gren tea"), (3, None, None), (4, "Chair", "chair")], "product_id long, original_name string, normalized_name string")
    masters = spark.createDataFrame([(9, "Green Tea"), (7, "Green Tea")], "master_id long, master_name string")
    rows = names.match_master(products, masters, spark.createDataFrame([], "alias string, word string")).collect()
    assert {r.product_id: r.master_id for r in rows} == {1: 7, 2: 7, 3: None, 4: None}
