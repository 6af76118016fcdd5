"""Test helpers for building input data and inspecting results."""

import io
import tarfile
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_vectors(data_dir):
    """Return a catalogue's sorted names and the corresponding embedding matrix."""
    rows = sorted(
        read_stored_rows(data_dir, "name_vectors"), key=lambda row: row["literal"]
    )
    return [row["literal"] for row in rows], np.array(
        [row["embedding"] for row in rows]
    )


def make_vector_df(spark, matrix):
    """Build an embedding DataFrame whose ``literal`` keys sort in the row order of ``matrix``."""
    rows = [(f"{index:05d}", vector) for index, vector in enumerate(matrix.tolist())]
    return make_df(spark, rows, "literal string, embedding array<float>")


def collect_sorted_by_name(df, column):
    """Collect a column into a NumPy array, sorted by ``literal``."""
    return np.array(
        [value for _, value in sorted(df.select("literal", column).collect())]
    )


def tar_bytes(members):
    """Build a tar archive from ``(name, content)`` pairs; None content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            info = tarfile.TarInfo(name)
            if content is None:
                info.type = tarfile.DIRTYPE
            else:
                info.size = len(content)
            archive.addfile(info, io.BytesIO(content or b""))
    return buffer.getvalue()


def fail_once(monkeypatch, target, name, after=False, skip=0):
    """Patch ``target.name`` to raise RuntimeError once, before or ``after`` the original runs."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != skip + 1:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(target, name, failing_wrapper)


def measure_job_cost(spark, job):
    """Run ``job`` and return its result, total shuffle write bytes and maximum tasks per stage."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for info in jobs for stage_id in info.stageIds}
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return (
        result,
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.numTasks() for stage in stages),
    )
