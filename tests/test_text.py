"""Text jobs against brute-force Python versions and DuckDB."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import retrieval
from tessera.plans import text, text_sql
from tessera.sources.tables import Tables
from tests.conftest import data_root
from tests.oracle import assert_same


def norm(s):
    return None if s is None else re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s)).strip().lower()


def test_normalized_names_match_python(spark, scratch_dir):
    root = data_root("odd")
    out = {r["product_id"]: r for r in text.normalize_product_names(spark, root, scratch_dir + "/n").collect()}
    for p in Tables(spark, root).products.collect():
        assert out[p["product_id"]]["normalized_name"] == norm(p["product_name"])
        assert out[p["product_id"]]["original_name"] == p["product_name"]


def test_width_case_space_laws(spark):
    # Made-up variants of one name.
    df = spark.createDataFrame(
        [(1, "ｻﾝﾌﾟﾙ　Ｔｅａ", "c", 1.0), (2, "サンプル tea", "c", 3.0), (3, "  サンプル   TEA ", "c", None)],
        "product_id long, product_name string, category string, price double",
    )
    from tessera.operators import text as ops

    groups = ops.variant_groups(ops.normalize_products(df)).collect()
    assert len(groups) == 1 and groups[0]["variant_count"] == 3 and groups[0]["avg_price"] == 2.0
    stats = {r["metric"]: r["value"] for r in ops.normalization_stats(ops.normalize_products(df)).collect()}
    assert stats == {"total_rows": 3.0, "distinct_names": 1.0, "reduction_pct": 66.7}


def test_variant_groups_match_python(spark):
    root = data_root("odd")
    got = {(r["normalized_name"], r["category"]): r for r in text.variant_groups(spark, root).collect()}
    groups = defaultdict(list)
    for p in Tables(spark, root).products.collect():
        groups[(norm(p["product_name"]), p["category"])].append(p)
    assert set(got) == set(groups)
    for k, rows in groups.items():
        assert got[k]["variant_count"] == len(rows)
        assert got[k]["variants"] == sorted(r["product_name"] for r in rows)


def _python_chunks(path, txt, size=500, step=400):
    starts = [m.start() for m in re.finditer(r"(?m)^#{1,4} ", txt)]
    bounds = ([0] if not starts or starts[0] != 0 else []) + starts + [len(txt)]
    out = []
    for a, b in zip(bounds, bounds[1:]):
        sec = txt[a:b]
        if not sec.strip(" \t\n\r\f\v　"):
            continue
        m = re.match(r"^#{1,4} +([^\n]*)", sec)
        head = m.group(1).strip(" ") if m else None
        for off in range(0, len(sec), step):
            out.append((path, len(out) + 1, head, sec[off: off + size]))
    return out


def test_chunks_match_python(spark):
    root = data_root("odd")
    got = Counter(tuple(r) for r in text.chunk_documents(spark, root).collect())
    want = Counter()
    for d in Tables(spark, root).guide_docs.collect():
        want.update(_python_chunks(d["path"], d["text"]))
    assert got == want


def test_embeddings_unit_length(spark):
    rows = text.embed_chunks(spark, data_root("sf0.01")).collect()
    assert rows
    for r in rows:
        assert abs(np.linalg.norm(np.array(r["embedding"], dtype=float)) - 1) < 1e-5


def test_exact_search_matches_sql(spark):
    root = data_root("sf0.01")
    assert_same(text.vector_search(spark, root), root, text_sql.VECTOR_SEARCH)


def test_exact_search_on_odd_vectors(spark):
    root = data_root("odd")
    assert_same(text.vector_search(spark, root), root, text_sql.VECTOR_SEARCH)


def test_approx_search_recall(spark):
    root = data_root("sf0.01")
    exact = defaultdict(list)
    for r in text.vector_search(spark, root).collect():
        exact[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    approx = defaultdict(list)
    for r in text.approx_vector_search(spark, root).collect():
        approx[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    found = total = 0
    for q, hits in exact.items():
        got = {v for _, v, _ in approx.get(q, [])}
        kth = min(s for _, _, s in hits)
        for _, v, s in hits:
            total += 1
            found += v in got or (abs(s - kth) < 1e-12 and any(abs(x - kth) < 1e-12 for _, _, x in approx.get(q, [])))
        ranks = [r for r, _, _ in sorted(approx.get(q, []))]
        assert ranks == list(range(1, len(ranks) + 1))
        assert q not in got
    assert found / total >= 0.9


def test_approx_search_compares_few_pairs_of_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    n, k = 3000, 5
    near = rng.normal(size=(60, 16))[np.arange(n) % 60] + 0.1 * rng.normal(size=(n, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "id long, v array<double>").checkpoint()
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    truth = np.argsort(-cosine, axis=1)[:, :k]
    found = defaultdict(dict)
    for r in retrieval.approx_top_k(vectors, "id", "v", k=k).collect():
        found[r["query_id"]][r["rank"]] = r["vec_id"]
    assert len(found) == n and all(sorted(hits) == [1, 2, 3, 4, 5] for hits in found.values())
    assert np.mean([len(set(truth[q]) & set(hits.values())) / k for q, hits in found.items()]) >= 0.9

    good = retrieval.valid_vectors(vectors, "id", "v")
    queries, cands = retrieval.pairs_to_compare(good, *retrieval.vector_index(good))
    compared = queries.groupBy("_cl").count().join(cands.groupBy("_cl").count().toDF("_cl", "n"), "_cl").selectExpr("sum(count * n) as s")
    assert compared.first()["s"] < 0.2 * n * n


def test_approx_search_copies_vectors_to_few_blocks(spark):
    n = 3000
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(n, 16)))], "id long, v array<double>")
    good = retrieval.valid_vectors(vectors, "id", "v").checkpoint()
    index = retrieval.vector_index(good)
    queries, cands = retrieval.blocks_to_compare(good, *index, block_rows=1000)
    blocks = max(3, math.ceil(math.sqrt(spark.sparkContext.defaultParallelism)))
    assert cands.count() <= (blocks + 1) * n and queries.count() <= 2 * (blocks + 1) * n
    # No pair is lost: each query meets all vectors of the clusters that it searches, once.
    met = queries.withColumnRenamed("_id", "q").join(cands, ["_qb", "_region"]).where("array_contains(_cls, _cl)").groupBy("q", "_id").count()
    pairs, members = retrieval.pairs_to_compare(good, *index)
    sizes = members.groupBy("_cl").agg(F.count("*").alias("n"))
    assert met.agg(F.count("*"), F.max("count")).first() == (pairs.join(sizes, "_cl").agg(F.sum("n")).first()[0], 1)


def test_approx_search_on_odd_vectors_fills_all_ranks(spark):
    root = data_root("odd")
    exact = Counter(r["query_id"] for r in text.vector_search(spark, root).collect())
    assert Counter(r["query_id"] for r in text.approx_vector_search(spark, root).collect()) == exact


def test_model_called_once_per_distinct_prompt(spark, scratch_dir):
    root = data_root("odd")
    store = scratch_dir + "/answers"
    out = text.batch_text_inference(spark, root, store=store)
    prompts = out.select("prompt").distinct().count()
    assert spark.read.parquet(store).count() == prompts
    assert out.count() == Tables(spark, root).products.count()


def test_retrieval_answers_have_ordered_sources(spark):
    rows = text.retrieval_answers(spark, data_root("sf0.01")).collect()
    assert rows
    for r in rows:
        assert 1 <= len(r["sources"]) <= 3
        assert r["answer"] is not None


def test_blocked_search_against_other_table(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, embedding array<double>")
    c = spark.createDataFrame([(10, [1.0, 0.1]), (11, [0.1, 1.0]), (12, [-1.0, 0.0])], "id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in retrieval.top_k_against(q, "id", c, "id", "embedding", k=2).collect()}
    assert got == {(1, 1): 10, (1, 2): 11, (2, 1): 11, (2, 2): 10}
