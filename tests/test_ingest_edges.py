"""Files and rows that are easily lost: reordered headers, odd names, NULL partition values, many categories."""

import json

import pytest
from tessera.operators.layout import write_compacted
from tessera.streaming import cdc_incremental, ingest


def test_csv_columns_match_by_name(spark, tmp_path):
    landing, types = tmp_path / "in", {"id": "bigint", "qty": "int"}
    landing.mkdir()
    (landing / "1.csv").write_text("id,qty\n1,10\n")
    columns = ingest.evolve_and_ingest(spark, str(landing), f"{tmp_path}/t", f"{tmp_path}/c", [f"{landing}/1.csv"], types)
    (landing / "a b+2.csv").write_text('id,channel,qty\n2,"web, new",7\n')
    (landing / "3.csv").write_text("qty,id\n9,3\n\n")
    new = [f"{landing}/a b+2.csv", f"{landing}/3.csv"]
    columns = ingest.evolve_and_ingest(spark, str(landing), f"{tmp_path}/t", f"{tmp_path}/c", new, types, previous_columns=columns)
    rows = ingest.read_table(spark, f"{tmp_path}/t", merge_schema=True).select("id", "qty", "channel", "source_file").collect()
    assert sorted(map(tuple, rows)) == [(1, 10, None, "1.csv"), (2, 7, "web, new", "a b+2.csv"), (3, 9, None, "3.csv")]


def test_pinned_columns_match_by_name(spark, tmp_path):
    landing, out = tmp_path / "in", f"{tmp_path}/out"
    landing.mkdir()
    (landing / "1.csv").write_text("qty,id\n5,1\n", encoding="utf-8-sig")
    (landing / "2 +é.csv").write_text("id,note,qty\r\n2,x,\r\n")
    for _ in range(2):
        ingest.ingest_csv(spark, str(landing), f"{out}/t", f"{out}/c", "id bigint, name string, qty int")
    (landing / "3.csv").write_text("id,name\n3,c\n")
    ingest.ingest_csv(spark, str(landing), f"{out}/t", f"{out}/c", "id bigint, name string, qty int")
    rows = ingest.read_table(spark, f"{out}/t").select("id", "name", "qty", "source_file").collect()
    assert sorted(map(tuple, rows)) == [(1, None, 5, "1.csv"), (2, None, None, "2 +é.csv"), (3, "c", None, "3.csv")]


def test_a_byte_order_mark_adds_no_row(spark, tmp_path):
    landing, types = tmp_path / "in", {"id": "bigint", "qty": "int"}
    landing.mkdir()
    (landing / "1.csv").write_text("id,qty\n1,10\n", encoding="utf-8-sig")
    ingest.evolve_and_ingest(spark, str(landing), f"{tmp_path}/t", f"{tmp_path}/c", [f"{landing}/1.csv"], types)
    assert [tuple(r) for r in ingest.read_table(spark, f"{tmp_path}/t").select("id", "qty").collect()] == [(1, 10)]


def test_compaction_keeps_rows_without_a_partition_value(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, None)], "id long, day string")
    write_compacted(rows, "day", f"{tmp_path}/t", rows_per_file=1, tiebreak=["id"])
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/t").collect()) == [1, 2, 3]


def test_a_feed_file_without_a_clean_row_is_passed_over(spark, tmp_path):
    landing, paths = tmp_path / "in", cdc_incremental.CdcPaths(f"{tmp_path}/out")
    landing.mkdir()
    # Made-up change events.
    event = {"id": "k1", "firstname": "A", "operation": "APPEND", "operation_date": "12-01-2025 10:00:00"}
    (landing / "1.json").write_text(json.dumps({"operation": "APPEND"}) + "\n")
    (landing / "2.json").write_text(json.dumps(event) + "\n")
    cdc_incremental.apply_feed_files(spark, str(landing), paths, files_per_batch=1)
    assert [r.id for r in cdc_incremental.read_scd1(spark, paths).collect()] == ["k1"]
