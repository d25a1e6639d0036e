"""Top-K worklist, maintained incrementally from streams of predictions and examined marks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from scanward import schemas
from scanward.arguments import require_between
from scanward.functions import clock, priority
from scanward.operators.cases import as_cases, case_level, is_open
from scanward.operators.changes import with_default_weight
from scanward.operators.marks import has_valid_id, sortable_mark
from scanward.operators.ordering import TOP_K_DEPTH, paginate
from scanward.operators.worklist import LONGEST_WORKLIST, worklist_order
from scanward.sources.tables import get_table
from scanward.streaming.keyed import UpsertTable
from scanward.streaming.runner import start_stream

_CASE_SCHEMA = "prediction_id string, severity_level int, examined boolean"
_TICK_SECONDS = priority.SECONDS_PER_HUNDREDTH


class LiveWorklist:
    """Upserts every case into `worklist_cases` and publishes the most urgent ones as `worklist_head`.

    Re-ranking all cases after each batch would scan the full history. Instead, the head table keeps
    a buffer of extra rows beyond the displayed `limit`, and always contains every case ranked at or
    above its last row. Each batch is merged into the head only, and a full re-rank is needed only
    when examined cases have exhausted the buffer.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        limit: int = 100,
        head_rows: int = TOP_K_DEPTH,
    ):
        require_between("limit", limit, 1, LONGEST_WORKLIST)
        require_between("head_rows", head_rows, limit, TOP_K_DEPTH)
        self.limit, self.head_rows = limit, head_rows
        self.cases = UpsertTable(
            spark, output_dir, "worklist_cases", _CASE_SCHEMA, key=["prediction_id"]
        )
        self.head = get_table(
            spark,
            output_dir,
            "worklist_head",
            f"{_CASE_SCHEMA}, tick bigint, score bigint, row_no int",
        )

    def start(
        self,
        predictions: DataFrame,
        marks: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
        as_of: datetime | None = None,
    ) -> StreamingQuery:
        """Start the stream. Wait time is measured at `as_of` or at batch time, in 72-second scoring ticks.

        `predictions` may be a store's change log with signed weights. Deleted cases are kept with a null severity level.
        """

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            examined = coalesce("mark.examined", col("stored") > 0).alias("examined")
            level = (
                when(col("copies") > 0, col("level"))
                .cast("int")
                .alias("severity_level")
            )
            with_prediction = batch_df.filter("copies IS NOT NULL")
            changed_cases = self.cases.append(
                with_prediction.select("prediction_id", level, examined), tag
            )
            tick = clock.to_epoch_seconds(as_of) // _TICK_SECONDS
            candidates = self._merged_head(changed_cases, tick)
            if candidates is None:
                candidates = _with_priority_score(self.cases.read(), tick)
            self.head.replace(paginate(candidates, worklist_order(), self.head_rows))

        weight = col("weight")
        sum_columns = {
            "copies": weight,
            "level": weight * case_level(),
            "stored": when(is_open(), 0).otherwise(weight),
        }
        case_deltas = (
            as_cases(with_default_weight(predictions))
            .withColumns(sum_columns)
            .select("prediction_id", *sum_columns)
        )
        valid_marks = marks.filter(has_valid_id()).select(
            "prediction_id", sortable_mark().alias("mark")
        )
        case_state = (
            case_deltas.unionByName(valid_marks, allowMissingColumns=True)
            .groupBy("prediction_id")
            .agg(
                *[F.sum(name).alias(name) for name in sum_columns],
                F.max("mark").alias("mark"),
            )
        )
        return start_stream(
            case_state, process_batch, checkpoint_dir, mode="update", interval=interval
        )

    def read(self) -> DataFrame:
        top_cases = self.head.read().filter(col("row_no") <= self.limit)
        score = priority.priority_score(col("score")).alias("priority_score")
        return top_cases.select(
            "row_no", "prediction_id", "severity_level", score, "examined"
        )

    def _merged_head(self, changed_cases: DataFrame, tick: int) -> DataFrame | None:
        """Return all cases ranked at or above the previous head's last row, or None if there are fewer than `limit`.

        Each tick adds 0.01 to every time-dependent score, so a case outside the head cannot outrank
        that row through wait time alone.
        """
        if not self.head.exists():
            return None
        head = self.head.read().filter(col("tick") <= tick)
        cutoff_rank = head.agg(F.max(_rank_key())).scalar()
        # Both broadcast DataFrames are subsets of the head, so their size is bounded.
        updated = changed_cases.join(broadcast(head), "prediction_id", "left_semi")
        unchanged = head.join(broadcast(updated), "prediction_id", "left_anti")
        candidates = _with_priority_score(
            unchanged.select(*schemas.column_names(_CASE_SCHEMA)).unionByName(
                changed_cases
            ),
            tick,
        )
        merged = candidates.filter(_rank_key() <= cutoff_rank)
        return merged if merged.count() >= self.limit else None


def _with_priority_score(cases: DataFrame, tick: int) -> DataFrame:
    wait_seconds = priority.seconds_waiting(
        clock.creation_time(col("prediction_id")), tick * _TICK_SECONDS
    )
    score = priority.score_hundredths(col("severity_level"), wait_seconds)
    return cases.dropna(subset="severity_level").withColumns(
        {"tick": lit(tick).cast("bigint"), "score": score}
    )


def _rank_key() -> Column:
    """Return a worklist sort key that is comparable across ticks. Lower values are more urgent."""
    return struct(
        "examined", (col("tick") - col("score")).alias("slack"), "prediction_id"
    )
