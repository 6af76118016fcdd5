"""Streaming jobs that process manual review verdicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from colophon import schemas
from colophon.functions.scores import BANDS, SimilarityBand
from colophon.lineage import materialize
from colophon.operators import evaluation
from colophon.operators.merging import keep_latest
from colophon.sources.snapshots import KeyedTable, SnapshotTable
from colophon.streaming.job import StreamJob

_PAIR_KEY = ("name_a", "name_b")
_RECENCY_ORDER = ("judged_at", "review_id")
_keep_latest_verdicts = partial(keep_latest, key=_PAIR_KEY, order=_RECENCY_ORDER)


class ReviewPrecision(StreamJob):
    """Maintain each pair's latest verdict in ``standing`` and per-band precision in ``report``."""

    input_schema = schemas.JUDGED_PAIRS

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self._standing = KeyedTable(
            spark,
            self.path("standing"),
            "name_a string, name_b string, judged_at timestamp_ntz, review_id bigint, "
            "similarity double, is_duplicated int",
            _PAIR_KEY,
            _keep_latest_verdicts,
        )
        self._report = SnapshotTable(
            spark,
            self.path("report"),
            "similarity_range string, num_pairs bigint, num_true bigint, precision double",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_in_range = SimilarityBand(BANDS[0].low, BANDS[-1].high).holds(
            F.col("similarity")
        )
        valid = evaluation.with_sorted_names(
            evaluation.with_verdict(stream).filter(is_in_range)
        )
        verdicts = valid.select(
            *_PAIR_KEY, *_RECENCY_ORDER, "similarity", "is_duplicated"
        )
        return {"report": verdicts.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        empty_df = self._standing.read().limit(0)
        report = (
            self._report.read()
            if self._report.version >= 0
            else self._revised(empty_df, empty_df)
        )
        return report.drop("num_true")

    def _revised(self, retracted: DataFrame, added: DataFrame) -> DataFrame:
        """Return the report with the ``retracted`` verdicts replaced by the ``added`` ones."""
        totals = self._report.read().drop("precision")
        for verdicts, sign in ((retracted, -1), (added, 1)):
            bands = evaluation.band_report(verdicts)
            totals = totals.union(
                bands.select(
                    "similarity_range", sign * bands.num_samples, sign * bands.num_true
                )
            )
        num_pairs = F.sum("num_pairs")
        num_true = F.sum("num_true")
        return totals.groupBy("similarity_range").agg(
            num_pairs.alias("num_pairs"),
            num_true.alias("num_true"),
            F.try_divide(num_true, num_pairs).alias("precision"),
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the report first: a replay must still find the verdicts that this batch replaces.
        updates = materialize(_keep_latest_verdicts(batch))
        existing = materialize(self._standing.read(updates))
        merged = _keep_latest_verdicts(existing.unionByName(updates))
        self._report.advance(batch_id, self._revised(existing, merged).coalesce(1))
        self._standing.upsert(batch_id, updates)
