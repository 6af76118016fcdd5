"""Queries that backfill a streaming job from historical data and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from colophon.queries import definitions as sql
from colophon.sources.files import with_delivery_id
from colophon.sources.folders import join, workspace
from colophon.sources.tables import read_table
from colophon.streaming import records
from colophon.streaming.backfill import backfill_files, backfill_rows
from colophon.streaming.files import IngestFiles
from colophon.streaming.job import StreamJob
from colophon.streaming.reviews import ReviewPrecision


def _create_job(kind: type[StreamJob], spark: SparkSession, *settings) -> StreamJob:
    work_dir = workspace(spark, "stream")
    job = kind(spark, join(work_dir, "inbox"), work_dir, *settings)
    return job.with_partitions(spark.sparkContext.defaultParallelism)


def _backfill_from_dump(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill_rows(
        job, read_table(job.spark, data_dir, "dump_records"), "delivered_at"
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table incrementally as individual CSV files arrive in the input directory."""
    files = read_table(spark, data_dir, "dump_files").select("file_id", "payload")
    return with_delivery_id(
        backfill_files(_create_job(IngestFiles, spark), files), "file_id"
    )


def stream_distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct publisher with the date it was first seen."""
    return _backfill_from_dump(_create_job(records.DistinctPublishers, spark), data_dir)


STREAM_DISTINCT_PUBLISHERS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT literal, pub_omid, pub_cr, min(delivered_at)::DATE AS first_day
FROM parsed WHERE publisher IS NOT NULL GROUP BY ALL
"""


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publisher, OMID and Crossref ID coverage per update date, excluding late records."""
    return _backfill_from_dump(_create_job(records.DailyCoverage, spark), data_dir)


STREAM_DAILY_COVERAGE_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT updated_at::DATE AS update_day, count(*) AS num_records, count(publisher) AS with_publisher,
       count(pub_omid) AS with_omid, count(pub_cr) AS with_crossref
FROM parsed WHERE delivered_at <= updated_at + INTERVAL 48 HOUR GROUP BY update_day
"""


def stream_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names with multiple OMIDs and the date the second OMID was first seen."""
    return _backfill_from_dump(_create_job(records.NameConflicts, spark), data_dir)


STREAM_NAME_CONFLICTS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT literal, count(*) AS distinct_omids, sum(n)::BIGINT AS num_records,
       list_sort(list(first_seen))[2]::DATE AS conflict_day
FROM (SELECT literal, count(*) AS n, min(delivered_at) AS first_seen FROM parsed
      WHERE literal <> '' AND pub_omid IS NOT NULL GROUP BY literal, pub_omid)
GROUP BY literal HAVING count(*) > 1
"""


def stream_resolve_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incoming record to a stored publisher and report which rule matched."""
    stored = read_table(spark, data_dir, "stored_publishers")
    return _backfill_from_dump(
        _create_job(records.ResolvePublishers, spark, stored), data_dir
    )


_PREFERRED_NAME = """
SELECT coalesce(min(s.literal) FILTER (s.literal = p.literal), min(s.literal))
FROM stored_publishers s
"""
STREAM_RESOLVE_PUBLISHERS_SQL = f"""
WITH {sql.PARSED_RECORDS},
found AS (
    SELECT entry_id, literal,
           ({_PREFERRED_NAME} WHERE s.pub_omid = p.pub_omid) AS by_omid,
           ({_PREFERRED_NAME} WHERE s.pub_cr = p.pub_cr) AS by_crossref,
           ({_PREFERRED_NAME} WHERE s.literal = p.literal AND p.literal <> '') AS by_name
    FROM parsed p WHERE publisher IS NOT NULL
)
SELECT entry_id, literal,
       CASE WHEN by_omid IS NOT NULL THEN 'omid' WHEN by_crossref IS NOT NULL THEN 'crossref'
            WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by,
       coalesce(by_omid, by_crossref, by_name) AS known_name
FROM found
"""


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each publication's latest publisher, handling duplicate, updated and late records."""
    return _backfill_from_dump(_create_job(records.LatestRecords, spark), data_dir)


UPSERT_LATEST_RECORDS_SQL = f"""
WITH {sql.PARSED_RECORDS}
SELECT entry_id, literal, pub_omid, pub_cr FROM parsed WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entry_id
    ORDER BY updated_at DESC NULLS LAST, delivered_at DESC, publisher DESC NULLS LAST
) = 1
"""


def stream_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision per similarity band, using only the latest review of each pair."""
    reviews = read_table(spark, data_dir, "judged_pairs")
    return backfill_rows(_create_job(ReviewPrecision, spark), reviews, "review_id")


STREAM_REVIEW_PRECISION_SQL = f"""
WITH {sql.BANDS},
standing AS (
    SELECT * FROM judged_pairs
    WHERE name_from IS NOT NULL AND name_to IS NOT NULL AND is_duplicated IN (0, 1)
      AND similarity >= 0.75 AND similarity < 1.01
    QUALIFY row_number() OVER (
        PARTITION BY least(name_from, name_to), greatest(name_from, name_to)
        ORDER BY judged_at DESC, review_id DESC
    ) = 1
)
SELECT similarity_range, count(review_id) AS num_pairs, avg(is_duplicated) AS "precision"
FROM bands LEFT JOIN standing ON {sql.IN_BAND} GROUP BY similarity_range
"""
