import json

from tessera.streaming import typed_json


def write(path, rows):
    path.write_text("".join((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in rows))


def test_values_that_do_not_fit_are_rescued(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    # Made-up lines with values of every kind.
    lines = [
        {"id": "a", "n": "12", "x": "1.5", "ok": "Yes", "day": "2025-02-28"},
        {"id": "b", "n": " 12", "x": "1.", "ok": "yes", "day": "2025-02-30"},
        {"id": "c", "n": "3000000000", "x": "N/A", "ok": "No", "more": {"a": 1}},
        {"id": "d", "n": 7, "x": -2, "ok": None},
        {"id": "e", "n": "1e3", "x": "1e3", "ok": True},
        "no json",
    ]
    write(landing / "1.json", lines)
    types = {"id": "string", "n": "int", "x": "double", "ok": "boolean", "day": "date"}
    for _ in range(2):
        typed_json.ingest_typed(spark, str(landing), f"{tmp_path}/t", f"{tmp_path}/c", types)
    rows = {r.id: r for r in spark.read.parquet(f"{tmp_path}/t").collect()}
    values = {k: (r.n, r.x, r.ok, str(r.day) if r.day else None, r._rescued_data and json.loads(r._rescued_data)) for k, r in rows.items()}
    assert values == {
        "a": (12, 1.5, True, "2025-02-28", None),
        "b": (None, None, None, None, {"n": " 12", "x": "1.", "ok": "yes", "day": "2025-02-30"}),
        "c": (None, None, False, None, {"n": "3000000000", "x": "N/A", "more": {"a": 1}}),
        "d": (7, -2.0, None, None, None),
        "e": (None, None, None, None, {"n": "1e3", "x": "1e3", "ok": True}),
        None: (None, None, None, None, {"_unparsed": "no json"}),
    }


def test_inferred_types_widen(spark, tmp_path):
    landing, table, checkpoint = tmp_path / "in", f"{tmp_path}/t", f"{tmp_path}/c"
    landing.mkdir()
    load = lambda: typed_json.ingest_inferred(spark, str(landing), table, checkpoint)
    write(landing / "1.json", [{"id": 12, "x": 3, "flag": True}, {"id": 13, "x": None}])
    load()
    assert dict(typed_json.read_inferred(spark, table).dtypes) == {"id": "bigint", "x": "bigint", "flag": "boolean", "source_file": "string"}
    write(landing / "2.json", [{"id": "a7", "x": 2.5, "note": {"k": [1]}}])
    write(landing / "3.json", [{"x": 4}])
    load()
    load()
    found = typed_json.read_inferred(spark, table, {"late": "date"})
    assert dict(found.dtypes) == {"late": "date", "id": "string", "x": "double", "flag": "boolean", "note": "string", "source_file": "string"}
    rows = sorted((r.source_file, r.id or "", r.x, r.flag, r.note) for r in found.collect())
    assert rows == [
        ("1.json", "12", 3.0, True, None),
        ("1.json", "13", None, None, None),
        ("2.json", "a7", 2.5, None, '{"k":[1]}'),
        ("3.json", "", 4.0, None, None),
    ]
