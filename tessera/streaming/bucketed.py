"""Bucketed tables kept current without MERGE: write new versions of the touched buckets, then switch readers over at once.

Rows lie in ``bucket = pmod(xxhash64(key), buckets)``.  An update writes the full new content of the buckets it touches to a
new folder ``version=<random id>`` and then publishes a manifest: a small file that names the folder of every bucket.
Readers follow the newest manifest, so they see all of an update or nothing of it.  A job that stops on the way leaves a folder
that nobody reads, and the rows of the last manifest stay as they were.  Other buckets are neither read nor written.

Superseded folders are kept, since a running query may still read them; ``unused_folders`` lists them for a clean-up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"


class BucketCountChanged(ValueError):
    """The table was written with another number of buckets, so its rows would be looked for in the wrong ones."""


class ChangedMeanwhile(RuntimeError):
    """Another job published a version of the table since this one read it."""


def keep_bucket_count(spark: SparkSession, path: str, buckets: int) -> None:
    """Record the bucket count of the table at ``path`` beside it, or refuse a count that differs from the recorded one."""
    record = f"{path}-buckets"
    if not exists(spark, f"{record}/_SUCCESS"):
        spark.range(buckets, buckets + 1, 1, 1).write.mode("overwrite").parquet(record)
    elif (stored := spark.read.schema("id long").parquet(record).first()["id"]) != buckets:
        raise BucketCountChanged(f"{path} has {stored} buckets, not {buckets}")


def bucket_of(key: str | Sequence[str], buckets: int) -> Column:
    keys = [key] if isinstance(key, str) else list(key)
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _at(spark: SparkSession, path: str):
    """A path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _at(spark, path)
    return files.exists(place)


def _names(spark: SparkSession, path: str) -> list[str]:
    place, files = _at(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def manifest(spark: SparkSession, path: str) -> dict | None:
    """The newest manifest of the table: ``number``, ``schema``, and ``folders`` by bucket; None when the table is new."""
    numbers = [n for n in _names(spark, f"{path}/_manifests") if n.endswith(".json")]
    if not numbers:
        return None
    text = spark.read.text(f"{path}/_manifests/{numbers[-1]}", wholetext=True).first()[0]
    return {"number": int(numbers[-1][:-5]), **json.loads(text)}


def _publish(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Write the manifest aside and give it its name in one step, which fails if that name is taken."""
    target, files = _at(spark, f"{path}/_manifests/{number:012}.json")
    draft, _ = _at(spark, f"{path}/_manifests/draft-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise ChangedMeanwhile(f"{path}: version {number} is there already")


def _read(spark: SparkSession, path: str, found: dict, buckets: Sequence[int] | None) -> DataFrame:
    schema = StructType.fromJson(found["schema"])
    wanted = found["folders"] if buckets is None else {str(b) for b in buckets} & found["folders"].keys()
    folders = [f"{path}/{found['folders'][b]}/{BUCKET}={b}" for b in sorted(wanted, key=int)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_buckets(spark: SparkSession, path: str, touched: Sequence[int]) -> DataFrame | None:
    """Rows of the given buckets, with ``bucket``; None when the table is new."""
    found = manifest(spark, path)
    return found and _read(spark, path, found, touched)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The whole table without the bucket column."""
    found = manifest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no table at {path}")
    return _read(spark, path, found, None).drop(BUCKET)


def replace_buckets(spark: SparkSession, content: DataFrame, path: str, touched: Sequence[int], applied: int | None = None) -> None:
    """Make ``content`` (with a ``bucket`` column) the full new content of the ``touched`` buckets of ``path``.

    ``content`` may read the table itself.  A bucket without rows disappears from the manifest.  ``applied`` is kept in the
    manifest: the number of the change that this update takes in, for jobs that must not take it in twice.
    """
    before = manifest(spark, path) or {"number": -1, "folders": {}}
    folder = f"version={uuid.uuid4().hex}"
    # Rows of a bucket go together, but a large bucket is split over several tasks and files.
    content.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    written = {n.split("=")[1] for n in _names(spark, f"{path}/{folder}") if n.startswith(f"{BUCKET}=")}
    kept = {b: f for b, f in before["folders"].items() if int(b) not in set(touched)}
    schema = StructType([f for f in content.schema if f.name != BUCKET]).add(BUCKET, "integer")
    folders = kept | dict.fromkeys(written, folder)
    _publish(spark, path, before["number"] + 1, {"schema": schema.jsonValue(), "folders": folders, "applied": applied})


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct buckets of a micro-batch (at most the bucket count reaches the driver)."""
    return sorted(r[BUCKET] for r in df.select(BUCKET).distinct().collect())


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Version folders that the newest manifest doesn't name; they can go once no query reads them and no update is running."""
    found = manifest(spark, path) or {"folders": {}}
    used = set(found["folders"].values())
    return [f"{path}/{n}" for n in _names(spark, path) if n.startswith("version=") and n not in used]
