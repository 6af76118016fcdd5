"""Streaming jobs that process dump records."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from colophon import schemas
from colophon.functions.identifiers import entry_id
from colophon.lineage import materialize
from colophon.operators.cleaning import (
    drop_missing_publishers,
    extract_entry_ids,
    parse_publishers,
)
from colophon.operators.merging import keep_latest
from colophon.operators.resolution import UNRESOLVED, Directory
from colophon.schemas import PUBLISHER_KEY
from colophon.sources.snapshots import KeyedTable, SnapshotTable
from colophon.sources.tables import Source, resolve_table
from colophon.streaming.job import StreamJob

_DAY_PARTITIONS = 4


class DistinctPublishers(StreamJob):
    """Deduplicate publishers, appending each to ``publishers`` in the first batch containing it."""

    input_schema = "publisher string, delivered_at timestamp_ntz"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Unlike dropDuplicates, an aggregation finds the earliest row in a batch and combines
        # hot keys before the shuffle. current_timestamp() is the batch timestamp, even on replay,
        # so a publisher is new when its minimum and maximum batch times are equal.
        parsed = parse_publishers(drop_missing_publishers(stream))
        publishers = (
            parsed.withColumn("batch_time", F.current_timestamp())
            .groupBy(*PUBLISHER_KEY)
            .agg(
                F.to_date(F.min("delivered_at")).alias("first_day"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

        def append_new(batch: DataFrame, batch_id: int) -> None:
            self.append_batch(
                batch.filter("is_new").drop("is_new"), "publishers", batch_id
            )

        return {
            "publishers": publishers.writeStream.outputMode("update").foreachBatch(
                append_new
            )
        }

    def result(self) -> DataFrame:
        schema = "literal string, pub_omid string, pub_cr string, first_day date"
        return self.read_batches("publishers", schema)


class DailyCoverage(StreamJob):
    """Maintain record and identifier counts per update date in ``coverage``.

    Records with no update time, or delivered more than ``max_delay_hours`` after it, go to
    ``set_aside``. Lateness is checked per record: a watermark would make the result depend on
    batch boundaries, and one state row per day needs no eviction.
    """

    input_schema = schemas.DUMP_RECORDS

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        max_delay_hours: int = 48,
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self._max_delay = timedelta(hours=max_delay_hours)
        self._coverage = SnapshotTable(
            spark,
            self.path("coverage"),
            "update_day date, num_records bigint, with_publisher bigint, with_omid bigint, "
            "with_crossref bigint",
        )

    def num_partitions(self) -> int:
        return min(super().num_partitions(), _DAY_PARTITIONS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = F.col("delivered_at") <= F.col("updated_at") + self._max_delay
        daily_counts = (
            parse_publishers(stream.filter(is_on_time))
            .groupBy(F.to_date("updated_at").alias("update_day"))
            .agg(
                F.count("*").alias("num_records"),
                F.count("publisher").alias("with_publisher"),
                F.count("pub_omid").alias("with_omid"),
                F.count("pub_cr").alias("with_crossref"),
            )
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Compute the batch even if it is already committed, or the state will not advance.
            self._coverage.advance(batch_id, materialize(batch).coalesce(1))

        return {
            "coverage": daily_counts.writeStream.outputMode("complete").foreachBatch(
                write_batch
            ),
            "set_aside": self.file_sink(
                stream.filter(~is_on_time.eqNullSafe(True)), "set_aside"
            ),
        }

    def result(self) -> DataFrame:
        return self._coverage.read()


class NameConflicts(StreamJob):
    """Maintain one row in ``alerts`` for each name associated with multiple OMIDs."""

    input_schema = "publisher string, delivered_at timestamp_ntz"

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self._sightings = KeyedTable(
            spark,
            self.path("sightings"),
            "literal string, pub_omid string, first_day date, num_records bigint",
            ["literal"],
            _aggregate_occurrences,
        )
        self._alerts = KeyedTable(
            spark,
            self.path("alerts"),
            "literal string, distinct_omids bigint, num_records bigint, conflict_day date",
            ["literal"],
            partial(keep_latest, key=["literal"], order=["num_records"]),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid = parse_publishers(stream).filter(
            (F.col("literal") != "") & F.isnotnull("pub_omid")
        )
        records = valid.select(
            "literal", "pub_omid", F.to_date("delivered_at").alias("first_day")
        )
        return {"alerts": records.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(
            _aggregate_occurrences(batch.withColumn("num_records", F.lit(1)))
        )
        self._sightings.upsert(batch_id, updates)
        self._alerts.upsert(
            batch_id,
            find_name_conflicts(self._sightings.read(updates.select("literal"))),
        )


def _aggregate_occurrences(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("literal", "pub_omid").agg(
        F.min("first_day").alias("first_day"), F.sum("num_records").alias("num_records")
    )


def find_name_conflicts(sightings: DataFrame) -> DataFrame:
    """Return an alert for each name with multiple OMIDs, given one row per name and OMID."""
    totals = sightings.groupBy("literal").agg(
        F.count("*").alias("distinct_omids"), F.sum("num_records").alias("num_records")
    )
    # Spark keeps only the top two rows per name in each task before the window shuffle.
    row_number = F.row_number().over(Window.partitionBy("literal").orderBy("first_day"))
    second_omids = sightings.withColumn("place", row_number).filter(F.col("place") == 2)
    conflict_days = second_omids.select(
        "literal", F.col("first_day").alias("conflict_day")
    )
    return totals.join(conflict_days, "literal")


class ResolvePublishers(StreamJob):
    """Resolve records against ``stored`` publishers.

    All results are written to ``resolved``. Unmatched records are also copied to ``to_review``.
    """

    input_schema = "id string, publisher string"

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, stored: Source
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self._stored = resolve_table(spark, stored, schemas.PUBLISHERS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        directory = Directory.of(self._stored)

        def resolve_batch(batch: DataFrame, batch_id: int) -> None:
            results = self.append_batch(
                directory.resolve(materialize(batch)), "resolved", batch_id
            )
            unresolved = results.filter(F.col("matched_by") == UNRESOLVED)
            self.append_batch(unresolved, "to_review", batch_id)

        parsed = parse_publishers(extract_entry_ids(drop_missing_publishers(stream)))
        return {
            "resolved": parsed.drop("publisher").writeStream.foreachBatch(resolve_batch)
        }

    def result(self) -> DataFrame:
        schema = "entry_id string, literal string, matched_by string, known_name string"
        return self.read_batches("resolved", schema)


class LatestRecords(StreamJob):
    """Upsert each publication's latest publisher into ``latest``, regardless of arrival order.

    Records without an entry ID go to ``quarantine``.
    """

    input_schema = schemas.DUMP_RECORDS

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        schema = f"updated_at timestamp_ntz, delivered_at timestamp_ntz, {schemas.RAW}"
        order_cols = ["updated_at", "delivered_at", "publisher"]
        combine = partial(keep_latest, key=["entry_id"], order=order_cols)
        self._latest = KeyedTable(
            spark, self.path("latest"), schema, ["entry_id"], combine
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"latest": stream.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return parse_publishers(self._latest.read()).select("entry_id", *PUBLISHER_KEY)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.append_batch(
            batch.filter(F.isnull(entry_id("id"))), "quarantine", batch_id
        )
        updates = extract_entry_ids(batch, "updated_at", "delivered_at").dropna(
            subset="entry_id"
        )
        self._latest.upsert(batch_id, updates)
