"""Document chunks, embeddings and cosine top-k search without materialising all pairs.

Search compares blocks of queries with blocks of candidates in one numpy
matrix product per task and emits only each query's best k per block; the
final top k per query merges at most k rows per block.  Exact search pairs
every query block with every candidate block; approximate search (an
inverted-file index) compares a query only with its nearest k-means
clusters, which are gathered into regions so that vectors are copied rarely.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, NGram, Normalizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tessera.functions.text import HEADING_LINE, SECTION_SPLIT


def chunk_documents(docs: DataFrame, *, size: int = 500, step: int = 400, key: str = "path", text: str = "text") -> DataFrame:
    """Split at Markdown headings, then into windows of ``size`` characters every ``step`` characters.

    Text before the first heading is a section with a NULL heading; sections
    that are empty or white space only are skipped.  chunk_no counts windows
    in document order.
    """
    sections = docs.select(key, F.posexplode(F.split(F.col(text), SECTION_SPLIT)).alias("_sec_no", "_sec"))
    sections = sections.where(~F.col("_sec").rlike(r"^[\s\x{3000}]*$"))
    heading = F.when(
        F.col("_sec").rlike(HEADING_LINE),
        F.trim(F.regexp_extract(F.col("_sec"), r"^#{1,4} +([^\n]*)", 1)),
    )
    n = F.char_length("_sec")
    windows = sections.select(
        key, "_sec_no", heading.alias("heading"), "_sec",
        F.posexplode(F.sequence(F.lit(0), n - 1, F.lit(step))).alias("_w", "_off"),
    )
    chunks = windows.select(key, "_sec_no", "_off", "heading", F.substring(F.col("_sec"), F.col("_off") + 1, size).alias("text"))
    w = Window.partitionBy(key).orderBy("_sec_no", "_off")
    return chunks.select(key, F.row_number().over(w).cast("int").alias("chunk_no"), "heading", "text")


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition CPU-heavy rows over the cluster's cores.

    Adaptive execution sizes partitions by bytes, so a few megabytes of text
    would otherwise be embedded or searched in a single task.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *cols) if cols else df.repartition(n)


def char_ngram_model(texts: DataFrame, text: str = "text", *, dims: int = 1024) -> PipelineModel:
    """Hashed character unigram and bigram TF-IDF with L2 normalisation, fitted on ``texts``.

    Characters rather than words, since Japanese has no spaces between words.
    Every stage is a JVM transformer, so no Python runs per row.
    """
    stages = [
        SQLTransformer(statement=f"SELECT *, split(`{text}`, '') AS _chars FROM __THIS__"),
        NGram(n=2, inputCol="_chars", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_chars, _bigrams) AS _grams FROM __THIS__"),
        HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=dims),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_unit_tfidf", p=2.0),
        Normalizer(inputCol="_tf", outputCol="_unit_tf", p=2.0),
    ]
    return Pipeline(stages=stages).fit(texts.select(text))


def _nonzero(a):
    return (F.array_max(a) > 0) | (F.array_min(a) < 0)


def embed(df: DataFrame, model: PipelineModel, text: str = "text", *, out: str = "embedding") -> DataFrame:
    """Add a unit-length float array; text whose weighted vector is zero falls back to raw counts.

    Text with no characters gets NULL.  Store the result (or checkpoint it)
    before searching, so search plans start from plain arrays.
    """
    v = model.transform(df)
    v = v.withColumn("_a", vector_to_array("_unit_tfidf", "float32")).withColumn("_b", vector_to_array("_unit_tf", "float32"))
    chosen = F.when(_nonzero(F.col("_a")), F.col("_a")).when(_nonzero(F.col("_b")), F.col("_b"))
    drop = ["_chars", "_bigrams", "_grams", "_tf", "_tfidf", "_unit_tfidf", "_unit_tf", "_a", "_b"]
    return v.withColumn(out, chosen).drop(*drop)


def valid_vectors(df: DataFrame, key: str, vec: str) -> DataFrame:
    """Rows with a non-NULL, NULL-free, non-zero vector: key, vector (double) and its dimension.

    Built-in array functions only (no per-element lambdas); vectors are
    normalised to unit length inside the numpy kernels.
    """
    raw = df.select(F.col(key).alias("_id"), F.col(vec).cast("array<double>").alias("_v"))
    ok = (
        F.col("_v").isNotNull()
        & (F.size("_v") > 0)
        & (F.size(F.array_compact("_v")) == F.size("_v"))
        & _nonzero(F.col("_v"))
    )
    return raw.where(ok).select("_id", "_v", F.size("_v").alias("_dim"))


def _unit_rows(m: np.ndarray) -> np.ndarray:
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _topk_blocks(k: int, exclude_self: bool):
    def kernel(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or cpdf.empty:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "vec_id": pd.Series([], dtype="int64"),
                                 "score": pd.Series([], dtype="float64")})
        q = _unit_rows(np.vstack(qpdf["_v"].to_numpy()))
        c = _unit_rows(np.vstack(cpdf["_v"].to_numpy()))
        qid = qpdf["_id"].to_numpy()
        cid = cpdf["_id"].to_numpy()
        s = q @ c.T
        if exclude_self:
            s[qid[:, None] == cid[None, :]] = -np.inf
        out_q, out_c, out_s = [], [], []
        take = min(k, len(cid))
        for i in range(len(qid)):
            row = s[i]
            order = np.lexsort((cid, -row))[:take]
            keep = order[np.isfinite(row[order])]
            out_q.append(np.full(len(keep), qid[i]))
            out_c.append(cid[keep])
            out_s.append(row[keep])
        return pd.DataFrame({"query_id": np.concatenate(out_q).astype("int64"), "vec_id": np.concatenate(out_c).astype("int64"),
                             "score": np.concatenate(out_s).astype("float64")})

    return kernel


def _merge_top(partial: DataFrame, k: int) -> DataFrame:
    # With a limit on the row number, Spark drops all but each task's best hits before it shuffles them.
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return partial.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _block_rows(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def exact_top_k(vectors: DataFrame, key: str, vec: str, *, k: int = 5, block_rows: int = 1024) -> DataFrame:
    """Cosine top-k for every vector against all others of the same dimension (exact)."""
    good = valid_vectors(vectors, key, vec)
    per_dim = {r["_dim"]: r["n"] for r in good.groupBy("_dim").agg(F.count(F.lit(1)).alias("n")).collect()}
    spark = vectors.sparkSession
    # At least enough blocks that the block pairs keep every core busy.
    floor_blocks = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
    sizes = [(d, max(_block_rows(n, block_rows), min(floor_blocks, n))) for d, n in per_dim.items()]
    blocks = spark.createDataFrame(sizes or [(0, 1)], "_dim int, _nb int")
    tagged = good.join(F.broadcast(blocks), "_dim").withColumn("_b", F.pmod(F.xxhash64("_id"), F.col("_nb")).cast("int"))
    queries = tagged.select("_id", "_v", "_dim", F.col("_b").alias("_qb"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_cb"))
    cands = tagged.select("_id", "_v", "_dim", F.col("_b").alias("_cb"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_qb"))
    cands = cands.select(*[F.col(c).alias(c) for c in cands.columns])
    kernel = _topk_blocks(k, exclude_self=True)
    partial = queries.groupBy("_dim", "_qb", "_cb").cogroup(cands.groupBy("_dim", "_qb", "_cb")).applyInPandas(
        lambda q, c: kernel(q, c), "query_id long, vec_id long, score double"
    )
    return _merge_top(partial, k)


def _nearest_clusters(centers, width: int, sizes: np.ndarray | None = None, k: int = 0):
    """The ``width`` nearest clusters of each vector, nearest first; ``centers`` is a broadcast matrix.

    With the clusters' ``sizes``, as many more as it takes to meet more than ``k`` vectors.
    """

    @F.pandas_udf(ArrayType(IntegerType()))
    def nearest(vectors: pd.Series) -> pd.Series:
        near = _unit_rows(np.vstack(vectors.to_numpy())) @ centers.value.T
        order = np.argsort(-near, axis=1, kind="stable").astype("int32")
        if sizes is None:
            return pd.Series(list(order[:, :width]))
        short = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([row[: max(width, n)] for row, n in zip(order, short, strict=True)])

    return nearest


def _probes_needed(good: DataFrame, centers, k: int, recall: float, sample: int, seed: int) -> int:
    """How many clusters a query must search to find ``recall`` of its true neighbours.

    ``sample`` queries are compared with all vectors.  For each true neighbour, the place of its cluster among the query's
    nearest clusters tells how many clusters the query would have searched before it met that neighbour.
    """
    count = len(centers.value)
    asked = good.orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(sample).checkpoint()
    truth = top_k_against(asked, "_id", good, "_id", "_v", k=k + 1).where("query_id != vec_id")
    ranked = asked.select(F.col("_id").alias("query_id"), _nearest_clusters(centers, count)("_v").alias("_order"))
    home = good.select(F.col("_id").alias("vec_id"), _nearest_clusters(centers, 1)("_v")[0].alias("_home"))
    places = truth.join(ranked, "query_id").join(home, "vec_id").select(F.array_position("_order", F.col("_home")).alias("_place"))
    needed = places.agg(F.percentile("_place", F.lit(recall)).alias("p")).first()["p"]
    return count if needed is None else min(count, math.ceil(needed))


def vector_index(good: DataFrame, *, k: int = 5, recall: float = 0.95, clusters: int | None = None, per_cluster: int = 64,
                 sample: int = 200, seed: int = 7) -> tuple[np.ndarray, int]:
    """Cluster centres for vectors of one dimension, and how many clusters a query must search to reach ``recall``.

    There are as many clusters as the square root of the number of vectors, so a search over strongly clustered vectors takes
    a share of the table that falls as it grows.  The centres are fitted on about ``per_cluster`` vectors for each of them.
    """
    n = good.count()
    count = min(n, clusters or math.ceil(math.sqrt(n)))
    fitted = good.sample(min(1.0, count * per_cluster / n), seed) if n > count * per_cluster else good
    units = Normalizer(inputCol="_raw", outputCol="_fv", p=2.0).transform(fitted.select(array_to_vector("_v").alias("_raw")))
    model = KMeans(k=count, seed=seed, featuresCol="_fv", maxIter=10, initMode="random").fit(units)
    centers = np.vstack([np.asarray(c, dtype=float) for c in model.clusterCenters()])
    shared = good.sparkSession.sparkContext.broadcast(centers)
    return centers, _probes_needed(good, shared, k, recall, sample, seed)


def _placed(good: DataFrame, centers: np.ndarray, probes: int, k: int) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Queries with the clusters that they search (``_cls``), candidates with their own (``_cl``), and the clusters' sizes."""
    shared = good.sparkSession.sparkContext.broadcast(centers)
    cands = good.select("_id", "_v", _nearest_clusters(shared, 1)("_v")[0].alias("_cl"))
    sizes = np.zeros(len(centers), dtype="int64")
    for row in cands.groupBy("_cl").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[row["_cl"]] = row["n"]
    return good.select("_id", "_v", _nearest_clusters(shared, probes, sizes, k)("_v").alias("_cls")), cands, sizes


def pairs_to_compare(good: DataFrame, centers: np.ndarray, probes: int, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Queries and candidates by the cluster in which they meet: ``_id``, ``_v``, ``_cl``."""
    queries, cands, _ = _placed(good, centers, probes, k)
    return queries.select("_id", "_v", F.explode("_cls").alias("_cl")), cands


def _regions(sizes: np.ndarray, room: int) -> tuple[list[int], list[int]]:
    """Each cluster's first and last region: small clusters share one of about ``room`` vectors, large ones have several."""
    first, last, region, filled = [], [], 0, 0
    for size in sizes.tolist():
        if filled and filled + size > room:
            region, filled = region + 1, 0
        first.append(region)
        region += max(0, math.ceil(size / room) - 1)
        last.append(region)
        filled += size
    return first, last


def blocks_to_compare(good: DataFrame, centers: np.ndarray, probes: int, k: int = 5, block_rows: int = 8192) -> tuple[DataFrame, DataFrame]:
    """The pairs of ``pairs_to_compare``, with few copies of each vector: queries and candidates by block (``_qb``) and ``_region``."""
    queries, cands, sizes = _placed(good, centers, probes, k)
    # At least enough blocks that their pairs keep every core busy.
    least = math.ceil(math.sqrt(good.sparkSession.sparkContext.defaultParallelism))
    room = min(block_rows, math.ceil(sizes.sum() / least))
    blocks = math.ceil(sizes.sum() / room)
    first, last = (F.lit(x) for x in _regions(sizes, room))
    searched = F.array_distinct(F.flatten(F.transform("_cls", lambda c: F.sequence(F.get(first, c), F.get(last, c)))))
    queries = queries.select("_id", "_v", "_cls", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int").alias("_qb"), F.explode(searched).alias("_region"))
    start, end = F.get(first, F.col("_cl")), F.get(last, F.col("_cl"))
    own = start + F.pmod(F.xxhash64("_id"), end - start + 1).cast("int")
    cands = cands.select("_id", "_v", "_cl", own.alias("_region"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_qb"))
    return queries, cands.select(*[F.col(x).alias(x) for x in cands.columns])


def _topk_clusters(k: int):
    """Each query's best ``k`` candidates among those of a region whose clusters it searches."""

    def kernel(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))]
        if len(queries) and len(cands):
            cands = cands.sort_values("_id")
            q, c = _unit_rows(np.vstack(queries["_v"].to_numpy())), _unit_rows(np.vstack(cands["_v"].to_numpy()))
            qid, cid, home = queries["_id"].to_numpy(), cands["_id"].to_numpy(), cands["_cl"].to_numpy()
            asked = np.concatenate(queries["_cls"].to_numpy())
            asking = np.repeat(np.arange(len(q)), queries["_cls"].map(len))
            for cluster in np.unique(home):
                members, rows = np.flatnonzero(home == cluster), asking[asked == cluster]
                step = max(1, (1 << 22) // len(members))
                for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                    scores = q[part] @ c[members].T
                    scores[qid[part][:, None] == cid[members][None, :]] = -np.inf
                    # Candidates stand by id, so the smaller id comes first among equal scores.
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    score = np.take_along_axis(scores, best, axis=1)
                    real = np.isfinite(score)
                    found.append((np.broadcast_to(qid[part][:, None], best.shape)[real], cid[members][best][real], score[real]))
        query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pd.DataFrame({"query_id": query[best], "vec_id": vec[best], "score": score[best]})

    return kernel


def approx_top_k(vectors: DataFrame, key: str, vec: str, *, k: int = 5, recall: float = 0.95, block_rows: int = 8192, seed: int = 7) -> DataFrame:
    """Cosine top-k from an inverted-file index over k-means clusters of the unit vectors.

    Each vector lies in its nearest cluster, and each query searches as many clusters as ``recall`` takes, which is measured on
    a sample (see ``vector_index``): few for strongly clustered vectors, about half of all for vectors without structure.
    Scores are exact for the pairs compared.  Clusters are gathered into regions of about ``block_rows`` vectors, and a query
    is sent once to each region, however many clusters it searches there.
    """
    spark = vectors.sparkSession
    good = spread(valid_vectors(vectors, key, vec)).checkpoint()
    parts = []
    for row in good.select("_dim").distinct().collect():
        sub = good.where(F.col("_dim") == row["_dim"])
        q, c = blocks_to_compare(sub, *vector_index(sub, k=k, recall=recall, seed=seed), k, block_rows)
        kernel, meet = _topk_clusters(k), ["_qb", "_region"]
        found = q.groupBy(*meet).cogroup(c.groupBy(*meet)).applyInPandas(lambda a, b: kernel(a, b), "query_id long, vec_id long, score double")
        parts.append(found)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return _merge_top(reduce(DataFrame.unionByName, parts), k)


def top_k_against(queries: DataFrame, qkey: str, candidates: DataFrame, ckey: str, vec: str, *, k: int = 5, block_rows: int = 1024) -> DataFrame:
    """Cosine top-k candidates for each query (different tables, same vector column name)."""
    q = spread(valid_vectors(queries, qkey, vec))
    c = spread(valid_vectors(candidates, ckey, vec))
    counts = {r["side"]: r["n"] for r in q.select(F.lit("q").alias("side")).unionByName(c.select(F.lit("c").alias("side")))
              .groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    nq, nc = counts.get("q", 0), counts.get("c", 0)
    bq, bc = _block_rows(nq, block_rows), _block_rows(nc, block_rows)
    qb = q.withColumn("_qb", F.pmod(F.xxhash64("_id"), F.lit(bq)).cast("int")).withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1))))
    cb = c.withColumn("_cb", F.pmod(F.xxhash64("_id"), F.lit(bc)).cast("int")).withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))
    cb = cb.select(*[F.col(x).alias(x) for x in cb.columns])
    kernel = _topk_blocks(k, exclude_self=False)
    partial = qb.groupBy("_dim", "_qb", "_cb").cogroup(cb.groupBy("_dim", "_qb", "_cb")).applyInPandas(
        lambda a, b: kernel(a, b), "query_id long, vec_id long, score double"
    )
    return _merge_top(partial, k)
