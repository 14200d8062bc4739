"""Load JSON lines with types: declared ones, rescuing what doesn't fit, or inferred ones that widen from load to load."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.ingest import decoded_path, drain, relative_file_path

#: Inferred types by the kinds of values a field holds; any other mix is text.
WIDENED = {
    frozenset({"bigint"}): "bigint",
    frozenset({"double"}): "double",
    frozenset({"bigint", "double"}): "double",
    frozenset({"boolean"}): "boolean",
}
_NUMBER = {"int": r"^-?[0-9]+$", "bigint": r"^-?[0-9]+$", "double": r"^-?[0-9]+(\.[0-9]+)?$"}


def fields_of(line: Column) -> Column:
    """The fields of a JSON object by name; NULL for text that isn't one."""
    return F.from_json(line, "map<string,variant>")


def _text(value: Column) -> Column:
    """Text as it is, anything else as JSON."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).otherwise(F.to_json(value))


def typed_value(text: Column, kind: str, yes: str = "Yes", no: str = "No") -> Column:
    """``text`` in the declared type, or NULL if it doesn't fit as a whole: nothing is trimmed, rounded or cut off."""
    if kind == "string":
        return text
    if kind == "boolean":
        return F.when(text == yes, True).when(text == no, False)
    pattern = _NUMBER.get(kind)
    value = text.try_cast(kind)
    return F.when(text.rlike(pattern), value) if pattern else value


def rescue_typed(line: Column, types: dict[str, str], **words: str) -> list[Column]:
    """Parse JSON text into columns of declared ``types``, plus ``_rescued_data``.

    A value that doesn't fit its type is NULL in its column and stands in ``_rescued_data``, a JSON object that also takes the
    fields without a declared type; it is NULL when there are none.  A line that is no JSON object is kept whole as
    ``_unparsed``.  ``yes`` and ``no`` are the words for true and false.
    """
    fields = fields_of(line)
    values = {c: typed_value(_text(fields[c]), kind, **words) for c, kind in types.items()}
    names = F.map_keys(fields)
    # A field is odd if it is unknown, or if its column came out NULL although it holds something.
    lost = [F.when(value.isNull(), F.lit(c)) for c, value in values.items()]
    unfit = F.array_union(F.array_compact(F.array(*lost)), F.array_except(names, F.array(*map(F.lit, types))))
    rescued = F.map_filter(fields, lambda k, v: F.array_contains(unfit, k) & (F.schema_of_variant(v) != "VOID"))
    text = F.when(fields.isNull(), F.to_json(F.create_map(F.lit("_unparsed"), line))).when(F.size(rescued) > 0, F.to_json(rescued))
    return [value.alias(c) for c, value in values.items()] + [text.alias("_rescued_data")]


def ingest_typed(
    spark: SparkSession, landing: str, target: str, checkpoint: str, types: dict[str, str], *, glob: str = "*.json", file_column: str = "source_file", **words: str
) -> None:
    """Append new JSON-lines files to ``target`` in declared types, rescuing what doesn't fit."""
    lines = spark.readStream.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(landing)
    parsed = lines.select(*rescue_typed(F.col("value"), types, **words), relative_file_path(spark, landing).alias(file_column))
    drain(parsed, target, checkpoint)


def _kinds(lines: DataFrame) -> dict[str, set[str]]:
    """The kinds of values that each field holds: bigint, double, boolean or string."""
    found = lines.select(F.explode(fields_of(F.col("value"))).alias("name", "value"))
    kind = F.schema_of_variant("value")
    plain = (
        F.when(kind.isin("BIGINT", "BOOLEAN"), F.lower(kind)).when((kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL"), "double").otherwise("string")
    )
    out = defaultdict(set)
    for name, k in found.where(kind != "VOID").select("name", plain.alias("kind")).distinct().collect():
        out[name].add(k)
    return out


def _widened(before: dict[str, str], kinds: dict[str, set[str]]) -> dict[str, str]:
    found = {name: WIDENED.get(frozenset(k | ({before[name]} if name in before else set())), "string") for name, k in kinds.items()}
    return before | found


def _schemas(spark: SparkSession, target: str) -> dict[int, dict[str, str]]:
    """The inferred types of every load, by its number."""
    rows = spark.read.schema("types string, load int").parquet(f"{target}/schemas").collect()
    return {r["load"]: json.loads(r["types"]) for r in rows}


def ingest_inferred(spark: SparkSession, landing: str, target: str, checkpoint: str, *, glob: str = "*.json", file_column: str = "source_file") -> None:
    """Append new JSON-lines files to ``target`` in types inferred from their values.

    Types start from those of the last load and only get wider: whole numbers and others give double, any other mix text.
    Rows that were loaded before stay as they are; ``read_inferred`` reads them in the wider type.  A load writes its rows and
    then its types in folders of its own, so a replay changes nothing and a load that stopped on the way isn't read.
    """
    spark.createDataFrame([], "types string").write.mode("append").parquet(f"{target}/schemas/load=-1")

    def load(lines: DataFrame, number: int) -> None:
        earlier = {n: types for n, types in _schemas(spark, target).items() if n < number}
        before = earlier[max(earlier)] if earlier else {}
        types = _widened(before, _kinds(lines))
        fields, columns = fields_of(F.col("value")), []
        for name, kind in types.items():
            value = fields[name]
            columns.append((_text(value) if kind == "string" else F.variant_get(value, "$", kind)).alias(name))
        rows = lines.where("trim(value) <> ''").select(*columns, F.col("_file").alias(file_column))
        rows.write.mode("overwrite").parquet(f"{target}/rows/load={number}")
        spark.createDataFrame([(json.dumps(types),)], "types string").coalesce(1).write.mode("overwrite").parquet(f"{target}/schemas/load={number}")

    lines = spark.readStream.format("text").option("pathGlobFilter", glob).load(landing)
    named = lines.select("value", F.regexp_extract(decoded_path(), "([^/]+)$", 1).alias("_file"))
    query = named.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_inferred(spark: SparkSession, target: str, open_types: dict[str, str] | None = None, *, file_column: str = "source_file") -> DataFrame:
    """All rows loaded by ``ingest_inferred``, in the widest types so far.

    ``open_types`` names columns to return even if no file held a value for them.
    """
    schemas = _schemas(spark, target)
    if not schemas:
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in {**(open_types or {}), file_column: "string"}.items()))
    types = {**(open_types or {}), **schemas[max(schemas)], file_column: "string"}
    # Loads with equal types are read together, so there are as many parts as there were changes of type.
    alike = defaultdict(list)
    for number, own in schemas.items():
        alike[json.dumps(own)].append(f"{target}/rows/load={number}")
    parts = []
    for own, folders in alike.items():
        own = {**json.loads(own), file_column: "string"}
        rows = spark.read.schema(", ".join(f"`{c}` {t}" for c, t in own.items())).parquet(*folders)
        parts.append(rows.select(*[(F.col(f"`{c}`") if c in own else F.lit(None)).cast(t).alias(c) for c, t in types.items()]))
    return reduce(DataFrame.unionByName, parts)
