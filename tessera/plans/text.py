"""Text jobs: product-name normalisation, document chunks, embeddings, vector search and retrieval."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import HEADING_LINE
from tessera.operators import lexical, names, retrieval, text
from tessera.session import checkpoint_root, work_dir
from tessera.sources.tables import Tables


def normalize_product_names(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Normalized product table; written with overwrite so its rows and schema are replaced."""
    out = target or work_dir(spark, "products-normalized")
    text.normalize_products(Tables(spark, root).products).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return text.normalize_products(Tables(spark, root).products)


def variant_groups(spark: SparkSession, root: str) -> DataFrame:
    return text.variant_groups(_normalized(spark, root))


def normalization_stats(spark: SparkSession, root: str) -> DataFrame:
    return text.normalization_stats(_normalized(spark, root))


def match_master(spark: SparkSession, root: str) -> DataFrame:
    """Each product with the official record of its name, whatever variant it is listed under."""
    t = Tables(spark, root)
    return names.match_master(_normalized(spark, root), t.product_master, t.word_aliases)


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.chunk_documents(Tables(spark, root).guide_docs.select("path", "text"))


def embed_chunks(spark: SparkSession, root: str, dims: int = 1024) -> DataFrame:
    """path, chunk_no and a unit-length embedding per chunk (hashed character n-gram TF-IDF)."""
    checkpoint_root(spark)
    chunks = retrieval.spread(chunk_documents(spark, root), "path", "chunk_no").checkpoint(eager=True)
    model = retrieval.char_ngram_model(chunks, dims=dims)
    return retrieval.embed(chunks, model).select("path", "chunk_no", "embedding")


def vector_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return retrieval.exact_top_k(Tables(spark, root).embeddings, "vec_id", "embedding", k=k)


def approx_vector_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return retrieval.approx_top_k(Tables(spark, root).embeddings, "vec_id", "embedding", k=k)


def retrieval_answers(spark: SparkSession, root: str, k: int = 3, model=text.quoting_model) -> DataFrame:
    """Per question: the top k chunks as ordered context and source ids, and the model's answer."""
    checkpoint_root(spark)
    chunks = retrieval.spread(chunk_documents(spark, root), "path", "chunk_no")
    # Questions name a guide by its title, so a chunk is found by the title and its own text.  Bare headings answer nothing.
    titles = Tables(spark, root).guide_docs.select("path", F.regexp_extract("text", r"^# *([^\n]*)", 1).alias("title"))
    chunks = chunks.where(F.trim(F.regexp_replace("text", r"(?m)^#.*$|\s", "")) != "").join(titles, "path")
    chunks = chunks.withColumn("passage", F.col("text")).withColumn("text", F.concat_ws("\n", "title", "text"))
    chunks = chunks.withColumn("chunk_id", F.xxhash64("path", "chunk_no")).checkpoint(eager=True)
    emb_model = retrieval.char_ngram_model(chunks, dims=1024)
    # Stored vectors: search starts from plain arrays, and the embedding is computed once.
    vectors = retrieval.embed(chunks, emb_model).select("chunk_id", "embedding").checkpoint(eager=True)
    asked = Tables(spark, root).guide_questions.where("question is not null").withColumnRenamed("question", "text")
    questions = retrieval.embed(asked, emb_model).withColumnRenamed("text", "question").checkpoint(eager=True)
    hits = retrieval.top_k_against(questions, "question_id", vectors, "chunk_id", "embedding", k=k)
    ctx = hits.join(chunks.select("chunk_id", "path", "chunk_no", F.col("passage").alias("text")), hits.vec_id == chunks.chunk_id)
    grouped = ctx.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "text", F.concat_ws("#", "path", F.col("chunk_no").cast("string")).alias("src")))).alias("_hits")
    )
    packed = grouped.select(
        F.col("query_id").alias("question_id"),
        F.array_join(F.transform("_hits", lambda h: F.concat(F.lit("["), h.src, F.lit("] "), h.text)), "\n---\n").alias("context"),
        F.col("_hits.src").alias("sources"),
    )
    prompts = questions.select("question_id", "question").join(packed, "question_id").withColumn(
        "prompt", F.concat(F.lit("Context:\n"), F.col("context"), F.lit("\nQuestion: "), F.col("question"))
    )
    answered = text.ask_model(prompts, "prompt", model)
    return answered.select("question_id", "question", "context", "sources", "answer")


def retrieval_quality(spark: SparkSession, root: str, k: int = 3, out: str | None = None) -> DataFrame:
    """The top ``k`` guide chunks per customer question, each judged by whether its guide is the one that the question names.

    A question names a guide by its title in 「」.  Below ``out``, ``hits`` has the rows and ``report`` the number of questions
    whose guide exists, how many of them found it, and their share, which is logged as well.
    """
    out = out or work_dir(spark, "retrieval-quality")
    t, ids = Tables(spark, root), ["path", "chunk_no"]
    titles = t.guide_docs.select("path", F.trim(F.regexp_extract("text", f"(?m){HEADING_LINE} *(.*)$", 1)).alias("title"))
    chunks = chunk_documents(spark, root).join(titles, "path").withColumn("text", F.concat_ws("\n", "title", "text")).checkpoint()
    index = lexical.build_index(chunks, ids).checkpoint()
    named = F.nullif(F.regexp_extract("question", "^[^「]*「([^」]*)」", 1), F.lit(""))
    asked = t.guide_questions.where("question is not null").select("question_id", "question", named.alias("named"))

    hits = lexical.search(asked, index, chunks, ids, question_id="question_id", text="question", k=k)
    judged = hits.join(titles, "path").join(asked.select("question_id", "named"), "question_id")
    is_right = F.coalesce(F.col("title") == F.col("named"), F.lit(False))
    judged.select("question_id", "rank", *ids, is_right.alias("is_right")).write.parquet(f"{out}/hits")
    judged = spark.read.parquet(f"{out}/hits")

    answerable = asked.join(titles.select(F.col("title").alias("named")), "named", "left_semi").select("question_id")
    found = judged.groupBy("question_id").agg(F.bool_or("is_right").alias("found"))
    report = answerable.join(found, "question_id", "left").agg(F.count(F.lit(1)).alias("questions"), F.count_if("found").alias("found"))
    report.withColumn("share", F.try_divide("found", "questions")).write.parquet(f"{out}/report")
    logging.getLogger(__name__).info("questions that found their guide: %s", spark.read.parquet(f"{out}/report").first())
    return judged


def batch_text_inference(spark: SparkSession, root: str, model=text.rule_model, store: str | None = None) -> DataFrame:
    """One model answer per product row, the model called once per distinct prompt and its answers stored."""
    products = Tables(spark, root).products.select("product_id", "product_name")
    prompts = products.withColumn("prompt", F.concat(F.lit("次の商品名を正規化してください:"), F.col("product_name")))
    return text.ask_model(prompts, "prompt", model, store=store or work_dir(spark, "model-answers"))
