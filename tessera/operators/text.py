"""Product-name normalisation, variant groups and batch prompts to a model."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalize_text, normalized_name


def normalize_products(products: DataFrame) -> DataFrame:
    """product_id, original_name, category, price, normalized_name (width, spacing and case folded)."""
    return products.select(
        "product_id",
        F.col("product_name").alias("original_name"),
        "category",
        "price",
        normalized_name("product_name").alias("normalized_name"),
    )


def variant_groups(normalized: DataFrame) -> DataFrame:
    """Per normalized name and category: variant count, sorted original names, mean price (2 decimals)."""
    return normalized.groupBy("normalized_name", "category").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sort_array(F.collect_list("original_name")).alias("variants"),
        F.round(F.avg("price"), 2).alias("avg_price"),
    )


def normalization_stats(normalized: DataFrame) -> DataFrame:
    """total_rows, distinct_names and reduction_pct as metric/value rows."""
    agg = normalized.agg(
        F.count(F.lit(1)).cast("double").alias("total_rows"),
        F.count_distinct("normalized_name").cast("double").alias("distinct_names"),
    )
    pct = F.round((F.lit(1.0) - F.try_divide(F.col("distinct_names"), F.col("total_rows"))) * 100, 1)
    return agg.withColumn("reduction_pct", pct).select(
        F.expr("stack(3, 'total_rows', total_rows, 'distinct_names', distinct_names, 'reduction_pct', reduction_pct) as (metric, value)")
    )


Model = Callable[[list[str]], list[str]]


def rule_model(prompts: list[str]) -> list[str]:
    """A deterministic local stand-in for a hosted model: answers with the normalized text after the last ':'."""
    return [normalize_text(p.rsplit(":", 1)[-1]) for p in prompts]


def quoting_model(prompts: list[str]) -> list[str]:
    """A deterministic local stand-in that answers from the context: the sentence closest to the question, with its source.

    A prompt has passages that begin with ``[source] `` in lines of their own, then a line ``Question: ...``.  Closeness is
    the number of shared character pairs; the first sentence wins ties.  Without a passage the answer is empty.
    """
    answers = []
    for prompt in prompts:
        context, _, question = prompt.rpartition("\nQuestion: ")
        wanted, source, best = set(zip(question, question[1:], strict=False)), "", (-1, "")
        for line in context.splitlines():
            if found := re.match(r"\[([^\]]+#\d+)\] (.*)", line):
                source, line = found.groups()
            # Headings repeat the question's words but say nothing.
            told = source and not line.lstrip().startswith("#")
            for sentence in re.findall(r"[^。.!?！？]+[。.!?！？]?", line) if told else ():
                shared = len(wanted & set(zip(sentence, sentence[1:], strict=False)))
                if shared > best[0]:
                    best = shared, f"{sentence.strip()} [{source}]"
        answers.append(best[1])
    return answers


def ask_model(df: DataFrame, prompt_col: str, model: Model = rule_model, *, store: str | None = None) -> DataFrame:
    """Add ``answer``: the model is called once per distinct prompt, on the executors, in Arrow batches.

    Answers are written to ``store`` when given and joined back from there, so a
    re-evaluated plan never calls the model again.
    """
    prompts = df.select(F.col(prompt_col).alias("prompt")).where(F.col("prompt").isNotNull()).distinct()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = model(pdf["prompt"].tolist())
            yield pd.DataFrame({"prompt": pdf["prompt"], "answer": answers})

    answered = prompts.mapInPandas(call, "prompt string, answer string")
    if store:
        answered.write.mode("errorifexists").parquet(store)
        answered = df.sparkSession.read.parquet(store)
    return df.join(answered.withColumnRenamed("prompt", prompt_col), prompt_col, "left")
