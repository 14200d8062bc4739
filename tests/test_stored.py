import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import stored, text
from tessera.plans import ledger, ledger_sql
from tessera.plans.text import retrieval_answers
from tessera.streaming import bucketed
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture()
def table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "1.50"), (2, "b", None)], "id int, name string, amount string")
    rows.selectExpr("id", "name", "cast(amount as decimal(5,2)) amount").write.parquet(f"{tmp_path}/t")
    return f"{tmp_path}/t"


def content(spark, path):
    return sorted((r.id, r.name, r.amount and str(r.amount)) for r in spark.read.parquet(path).collect())


def test_inserted_values_take_the_declared_types(spark, table):
    stored.insert_values(spark.createDataFrame([("3", "c", "2.345")], "x string, y string, z string"), table)
    assert content(spark, table) == [(1, "a", "1.50"), (2, "b", None), (3, "c", "2.35")]


@pytest.mark.parametrize("row", [("four", "d", "1"), ("4", "d", "12345.00")])
def test_a_value_that_does_not_fit_fails_the_insert(spark, table, row):
    before = content(spark, table)
    with pytest.raises(PySparkException):
        stored.insert_values(spark.createDataFrame([("3", "c", "1"), row], "x string, y string, z string"), table)
    assert content(spark, table) == before


def keyed(spark, table, keys):
    stored.save_keyed(spark.read.parquet(table), f"{table}-keyed", keys)
    return f"{table}-keyed"


def merged(spark, path):
    return sorted((r.id, r.name, r.amount and str(r.amount)) for r in bucketed.read_current(spark, path).collect())


def test_upsert_by_two_keys_and_again(spark, table):
    path = keyed(spark, table, ["id", "name"])
    source = spark.createDataFrame([("b", None, 2), ("z", 9, 1)], "name string, amount int, id int").selectExpr("name", "cast(amount as decimal(5,2)) amount", "id")
    for _ in range(2):
        stored.merge_upsert(source, path, ["id", "name"])
        assert merged(spark, path) == [(1, "a", "1.50"), (1, "z", "9.00"), (2, "b", None)]


@pytest.mark.parametrize("keys", [[None], [5, 5]])
def test_bad_source_keys_are_refused(spark, table, keys):
    path = keyed(spark, table, ["id"])
    before = merged(spark, path)
    with pytest.raises(stored.BadSourceKey):
        stored.merge_upsert(spark.createDataFrame([(k, "x", None) for k in keys], "id int, name string, amount decimal(5,2)"), path, ["id"])
    assert merged(spark, path) == before


def test_an_upsert_leaves_other_buckets_alone(spark, tmp_path):
    path = f"{tmp_path}/t"
    stored.save_keyed(spark.range(1000).withColumn("v", F.lit(0)), path, ["id"])
    before = bucketed.manifest(spark, path)["folders"]
    stored.merge_upsert(spark.sql("select 7 id, 1 v"), path, ["id"])
    after = bucketed.manifest(spark, path)["folders"]
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    assert bucketed.read_current(spark, path).agg(F.count("*"), F.sum("v")).first() == (1000, 1)


def test_a_stop_on_the_way_loses_no_row(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    stored.save_keyed(spark.range(100).withColumn("v", F.lit(0)), path, ["id"])
    source = spark.range(50, 150).withColumn("v", F.lit(1))

    def stop(*args):
        raise RuntimeError("stopped between writing the buckets and publishing them")

    with monkeypatch.context() as m:
        m.setattr(bucketed, "_publish", stop)
        with pytest.raises(RuntimeError):
            stored.merge_upsert(source, path, ["id"])
    assert bucketed.read_current(spark, path).agg(F.count("*"), F.sum("v")).first() == (100, 0)
    assert stored.merge_upsert(source, path, ["id"]).agg(F.count("*"), F.sum("v")).first() == (150, 100)
    assert len(bucketed.unused_folders(spark, path)) == 2


def test_a_version_is_published_once(spark, tmp_path):
    bucketed._publish(spark, f"{tmp_path}/t", 0, {})
    with pytest.raises(bucketed.ChangedMeanwhile):
        bucketed._publish(spark, f"{tmp_path}/t", 0, {})


def test_ledger_jobs_match_their_sql(spark):
    root = data_root("sf0.001")
    assert_same(ledger.insert_values(spark, root), root, ledger_sql.INSERT_VALUES)
    assert_same(ledger.merge_upsert(spark, root), root, ledger_sql.MERGE_UPSERT)


def test_answers_quote_their_source():
    # A made-up guide and question.
    prompt = "Context:\n[g/a.md#0] # Parking\nThe car park opens at nine. Bikes are free.\n---\n[g/b.md#2] Gifts are wrapped.\nQuestion: When does the car park open?"
    assert text.quoting_model([prompt, "Question: x"]) == ["The car park opens at nine. [g/a.md#0]", ""]


def test_guide_answers_come_from_the_context(spark):
    rows = retrieval_answers(spark, data_root("sf0.01")).collect()
    assert rows
    for r in rows:
        sentence, _, source = r.answer.rpartition(" [")
        assert sentence and sentence in r.context and source.rstrip("]") in r.sources
