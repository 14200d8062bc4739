"""Checkpointed file ingestion: each landed file is read once, appended to a Parquet table, then the stream stops.

``trigger(availableNow=True)`` drains every file not yet in the checkpoint and
stops, so a rerun with no new file adds nothing and a run after a failure
resumes where the last committed batch ended.  The Parquet sink keeps its own
commit log, so readers of the target only see committed files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _qualified_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def decoded_path() -> Column:
    """Path of the current file as it was written: ``_metadata`` has it percent-encoded, where a plus sign is a plus sign."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_file_path(spark: SparkSession, landing: str) -> Column:
    """Path of the current file below ``landing`` (``_metadata.file_path`` decoded, with the root removed)."""
    pattern = re.escape(_qualified_path(spark, landing)) + r"/(.*)$"
    return F.regexp_extract(decoded_path(), pattern, 1)


def drain(df: DataFrame, target: str, checkpoint: str, *, max_files: int | None = None) -> None:
    """Append a streaming DataFrame to a Parquet table until no unread input is left."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def csv_batches(
    spark: SparkSession, landing: str, checkpoint: str, columns: dict[str, str], each: Callable[[DataFrame, int], None],
    *, glob: str = "*.csv", max_files_per_trigger: int | None = None,
) -> None:
    """Hand every micro-batch of new CSV files to ``each``, with its number, then stop.

    Rows have ``columns`` (name and type), matched by the names in their own file's header, and ``_path`` and ``_file``.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def parse(lines: DataFrame, number: int) -> None:
        # One name for each new file, which the stream's own log holds on the driver, too.
        paths = [r[0] for r in lines.select("_path").distinct().collect()]
        headers = dict(zip((p.rsplit("/", 1)[-1] for p in paths), first_lines(spark, paths), strict=True))
        if headers:
            each(parsed_by_header(lines, headers, columns), number)

    lines = reader.load(landing).select("value", decoded_path().alias("_path"))
    query = lines.writeStream.foreachBatch(parse).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_csv(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    file_column: str | None = "source_file",
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest new CSV files (header row, types pinned by ``schema``) into ``target``, naming each row's file.

    Columns match by name, wherever they stand in a file's header; those that a file lacks are NULL.  Each micro-batch has a
    folder ``batch=<number>`` of its own, which a replay writes again.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def each(rows: DataFrame, number: int) -> None:
        rows = rows.withColumn(file_column, F.col("_file")) if file_column else rows
        rows.drop("_path", "_file").write.mode("overwrite").parquet(f"{target}/batch={number}")

    types = {f.name: f.dataType.simpleString() for f in schema}
    csv_batches(spark, landing, checkpoint, types, each, glob=glob, max_files_per_trigger=max_files_per_trigger)


def ingest_json(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    glob: str = "*.json",
) -> None:
    """Ingest new JSON-lines files with a fixed schema into ``target``."""
    df = spark.readStream.format("json").schema(schema).option("pathGlobFilter", glob).load(landing)
    drain(df, target, checkpoint)


def rescue_json(line: Column, fields: Sequence[str]) -> list[Column]:
    """Parse JSON text into string ``fields`` plus ``_rescued_data``.

    A field whose JSON value is not a string (or null) becomes NULL.  Every
    field outside ``fields``, and every mistyped one, is kept in
    ``_rescued_data`` as a JSON object with its original JSON type; NULL when
    there is none.  A line that is not a JSON object is rescued whole under
    ``_unparsed``.
    """
    obj = F.from_json(line, "map<string,variant>")
    kind = F.schema_of_variant
    cols = [
        F.when(kind(obj[f]) == "STRING", F.variant_get(obj[f], "$", "string")).alias(f) for f in fields
    ]
    known = list(fields)
    odd = F.map_filter(obj, lambda k, v: (~k.isin(*known)) | ((kind(v) != "STRING") & (kind(v) != "VOID")))
    rescued = (
        F.when(obj.isNull(), F.to_json(F.create_map(F.lit("_unparsed"), line)))
        .when(F.size(odd) > 0, F.to_json(odd))
    )
    return cols + [rescued.alias("_rescued_data")]


def ingest_json_rescued(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    fields: Sequence[str],
    *,
    file_column: str = "source_file",
    glob: str = "*.json",
) -> None:
    """Ingest JSON-lines files as text, typing ``fields`` as strings and rescuing the rest."""
    lines = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(landing)
    )
    parsed = lines.select(*rescue_json(F.col("value"), fields), relative_file_path(spark, landing).alias(file_column))
    drain(parsed, target, checkpoint)


def read_table(spark: SparkSession, target: str, *, merge_schema: bool = False) -> DataFrame:
    """Read an ingested table (only files committed by the sink)."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(target)


def first_lines(spark: SparkSession, files: Sequence[str], limit: int = 1 << 16) -> list[str]:
    """The first line of each file, read through the Hadoop file system (a few bytes per file, no Spark job)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        stream = path.getFileSystem(conf).open(path)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"), limit)
            # Some programs start a file with a byte order mark, which is no part of the first name.
            out.append((reader.readLine() or "").lstrip("\ufeff"))
        finally:
            stream.close()
    return out


def header_columns(header: str) -> list[str]:
    """Column names of a CSV header line."""
    return [h.strip().strip('"') for h in header.split(",")]


def parsed_by_header(lines: DataFrame, headers: dict[str, str], columns: dict[str, str]) -> DataFrame:
    """Parse CSV lines by the names in their own file's header.

    ``lines`` has ``value`` and ``_path``; ``headers`` gives the header line of every file name.  Columns that a file
    lacks are NULL.  A file that landed after the headers were read fails the run, which leaves it for the next one.
    """
    spark = lines.sparkSession
    known = spark.createDataFrame(list(headers.items()), "_file string, _header string")
    rows = lines.withColumn("_file", F.regexp_extract("_path", "([^/]+)$", 1))
    rows = rows.join(known, "_file", "left")
    unknown = F.raise_error(F.concat(F.lit("no header was read for "), F.col("_file"))).cast("string")
    rows = rows.withColumn("_header", F.coalesce("_header", unknown)).where(F.ltrim("value", F.lit("\ufeff")) != F.col("_header")).where("value <> ''")
    parsed = []
    for header in dict.fromkeys(headers.values()):
        names = header_columns(header)
        cells = F.from_csv("value", ", ".join(f"`_{i}` {columns.get(c, 'string')}" for i, c in enumerate(names)))
        parsed.append((F.col("_header") == header, {c: cells.getField(f"_{i}") for i, c in enumerate(names)}))

    def value(column: str, kind: str) -> Column:
        found = F.lit(None).cast(kind)
        for own, cells in parsed:
            if column in cells:
                found = F.when(own, cells[column]).otherwise(found)
        return found.alias(column)

    return rows.select(*[value(c, kind) for c, kind in columns.items()], "_path", "_file")


def evolve_and_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    new_files: Sequence[str],
    types: dict[str, str],
    *,
    previous_columns: Sequence[str] = (),
    file_column: str = "source_file",
) -> list[str]:
    """One ingestion run whose schema is the previous columns plus any new header columns.

    A stream's schema is fixed while it runs, so the schema evolves between
    runs: the headers of the files landed since the last run are read first,
    new columns are appended, and rows already loaded are never rewritten
    (readers merge the Parquet schemas, so older rows read NULL for new columns).
    Columns match by name, wherever they stand in a file's header.
    """
    headers = dict(zip((f.rsplit("/", 1)[-1] for f in new_files), first_lines(spark, new_files), strict=True))
    names = [c for c in previous_columns if c != file_column]
    for header in dict.fromkeys(headers.values()):
        names += [c for c in header_columns(header) if c and c not in names]
    if not names:
        return [file_column]
    lines = spark.readStream.format("text").option("pathGlobFilter", "*.csv").load(landing).select("value", decoded_path().alias("_path"))
    rows = parsed_by_header(lines, headers, {c: types.get(c, "string") for c in names})
    drain(rows.withColumn(file_column, F.col("_file")).drop("_file", "_path"), target, checkpoint)
    return names + [file_column]
