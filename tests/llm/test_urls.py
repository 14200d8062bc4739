import re

from pyspark.sql import functions as F

from tessera.llm.urls import RULES, judge_urls, page_verdicts
from tests.conftest import data_root


def by_hand(url):
    """Host, path and the longest rule, by plain string work."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_pages(spark):
    root = data_root("sf0.1")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    found = page_verdicts(spark, root).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path, rule, verdict = by_hand(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_the_model_judges_what_no_rule_fits(spark):
    # Invented hosts: accepted ones end in com, rejected ones in net/es or net/fr.
    rows = [f"https://garden{i % 40}.com/plants/{i}" for i in range(300)] + [f"https://casino{i % 40}.net/es/win/{i}" for i in range(300)]
    odd = ["https://garden7.org/plants/1", "https://casino7.org/es/win/1", None, "", "no scheme", "HTTP://É.COM", "x://y.com?a/b", "a://b://c.net/es/\n", "x://" + "a/" * 9000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows + odd + odd)], "page_id long, url string, `count` string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(rows) + 2 * len(odd)
    assert [found[600 + i].verdict for i in range(2)] == ["allow", "block"]
    for i, url in enumerate(odd):
        assert (found[600 + i].host, found[600 + i].path, found[600 + i].rule) == by_hand(url)[:3]
        assert found[600 + i].verdict == found[609 + i].verdict in ("allow", "block")


def test_without_examples_of_both_kinds_everything_else_is_allowed(spark):
    pages = spark.createDataFrame([(1, "x://a.org/"), (2, "x://b.com/")], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"allow"}
    assert judge_urls(pages.where(F.lit(False))).collect() == []
