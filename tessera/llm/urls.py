"""Judge URLs by host and path rules, and the others by a character language model of accepted and rejected URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import cut, small
from tessera.sources.tables import read_table

#: Verdict, host and path.  A rule holds for the host and all below it, and for every path that starts with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Characters of context at most, and the weight of a shorter context's estimate, in characters seen.
ORDER, WEIGHT = 4, 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; NULL if none does."""
    kind = "struct<rule:string,verdict:string>"
    found = F.lit(None).cast(kind)
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")).cast(kind)).otherwise(found)
    return found


def characters(urls: DataFrame, *columns: str) -> DataFrame:
    """One row for each character of ``name`` and for its end, with the string of the character and its context."""
    # Control characters mark the start and the end; the marks at the start are context only.
    marked = F.concat(F.lit("\x02" * ORDER), "name", F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("name") + 1)
    return urls.select(*columns, F.explode(F.transform(places, lambda i: F.substring(marked, i, ORDER + 1))).alias("gram"))


def fit_characters(labelled: DataFrame) -> DataFrame:
    """A log-likelihood difference for every string of a character and up to four before it: ``gram``, ``value``.

    ``labelled`` has ``name`` and ``accepted``.  In both classes, the estimate for a context is its own counts mixed with
    the estimate for the next shorter context, down to all characters alike.
    """
    full = characters(labelled, "accepted").groupBy("gram").agg(
        F.count_if(F.col("accepted")).alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    full = cut(full)
    shorter, model = None, None
    for order in range(ORDER + 1):
        grams = full.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        if order == 0:
            yes, no = full.agg(F.coalesce(F.sum("yes"), F.lit(0)), F.coalesce(F.sum("no"), F.lit(0))).first()
            alike = F.lit(1 / 256)
            grams = grams.withColumns({"all_yes": F.lit(yes), "all_no": F.lit(no), "before_yes": alike, "before_no": alike})
        else:
            context = Window.partitionBy(F.substring("gram", 1, order))
            grams = grams.withColumns({"all_yes": F.sum("yes").over(context), "all_no": F.sum("no").over(context)})
            below = shorter.select(F.col("gram").alias("end"), F.col("p_yes").alias("before_yes"), F.col("p_no").alias("before_no"))
            grams = grams.join(small(below), F.substring("gram", 2, order) == F.col("end"))
        estimate = lambda k: (F.col(k) + WEIGHT * F.col(f"before_{k}")) / (F.col(f"all_{k}") + WEIGHT)
        shorter = cut(grams.select("gram", estimate("yes").alias("p_yes"), estimate("no").alias("p_no")))
        model = shorter if model is None else model.union(shorter)
    return cut(model.select("gram", (F.log("p_yes") - F.log("p_no")).alias("value")))


def difference(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``name`` and ``score``: the mean over its characters, each with the longest context that the model knows."""
    rows, known = characters(urls, "name"), small(model)
    for order in range(ORDER, -1, -1):
        end = F.substring("gram", ORDER + 1 - order, order + 1)
        own = known.toDF(f"gram_{order}", f"value_{order}")
        rows = rows.join(own, end == F.col(f"gram_{order}"), "left").drop(f"gram_{order}")
    value = F.coalesce(*[f"value_{order}" for order in range(ORDER, -1, -1)], F.lit(0.0))
    return rows.groupBy("name").agg(F.avg(value).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, *, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest rule that fits decides.  The other URLs are scored by the language model: how much more likely their host
    and path are among accepted URLs than among rejected ones, per character.  The limit is the score that parts the
    URLs with a rule best.  If the rules accept nothing or reject nothing, the others are allowed.  NULL and URLs
    without ``://`` have empty host and path and are judged as such.  Columns of the names above are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c.lower() != url_column.lower()])
    parts = pages.withColumns({"host": host, "path": path})
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    names = parts.select(F.concat("host", "path").alias("name"), (F.col("rule.verdict") == "allow").alias("accepted"))
    # Every name becomes dozens of rows, one for each character, so the names are spread over all cores first.
    cores = pages.sparkSession.sparkContext.defaultParallelism
    names = cut(names.groupBy("name", "accepted").count().repartition(cores, "name"))
    model = fit_characters(names.where("accepted is not null"))
    scores = cut(difference(names.select("name"), model))

    # Scores in steps of a hundredth: a limit is as good as the labelled URLs that it puts on their own side.
    steps = names.where("accepted is not null").join(scores, "name").groupBy(F.round(F.col("score") * 100).cast("int").alias("step"))
    steps = steps.agg(F.sum(F.when(F.col("accepted"), F.col("count")).otherwise(0)), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("count"))))
    counted = sorted(map(tuple, steps.collect()))
    yes, no = sum(c[1] for c in counted), sum(c[2] for c in counted)
    limit = None
    if yes and no:
        best, wrong_yes, wrong_no = None, 0, no
        for step, accepted, rejected in counted:
            if best is None or wrong_yes / yes + wrong_no / no < best:
                best, limit = wrong_yes / yes + wrong_no / no, (step - 0.5) / 100
            wrong_yes, wrong_no = wrong_yes + accepted, wrong_no - rejected
    blocked = scores.where(F.col("score") < limit) if limit is not None else scores.limit(0)
    blocked = cut(blocked.select(F.col("name").alias("blocked_name")))
    judged = parts.join(small(blocked, texts="blocked_name"), F.concat("host", "path") == F.col("blocked_name"), "left")
    own = F.when(F.col("blocked_name").isNull(), F.lit("allow")).otherwise(F.lit("block"))
    return judged.withColumn("verdict", F.coalesce("rule.verdict", own)).withColumn("rule", F.col("rule.rule")).drop("blocked_name")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
