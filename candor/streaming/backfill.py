"""Backfill a streaming job from historical tables to bootstrap its state before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from candor.cluster import map_concurrently
from candor.sources.tables import read_table
from candor.storage import Folder
from candor.streaming.runner import StreamJob, read_input_stream, read_inbox_stream

N_DELIVERIES = 3


class Backfill:
    """Replays entire input tables into a job's inbox directories, unmodified and in stored order.

    Each table's inbox is `<job_folder>/inbox/<table>`. Files added later are picked up by the next
    run, so the same directory and checkpoint can be reused for live data.

    With `in_place`, nothing is copied: the job streams directly from the input tables, including files
    added later. A checkpoint cannot switch between the two modes.
    """

    def __init__(
        self,
        data_dir: str,
        job_folder: Folder,
        in_place: bool = False,
        n_deliveries: int = N_DELIVERIES,
    ):
        self._data_dir = data_dir
        self._work = job_folder
        self._in_place = in_place
        self._deliveries = n_deliveries
        self._tables: list[str] = []

    def inbox(self, table: str) -> Folder:
        return self._work / "inbox" / table

    def stream(self, table: str) -> DataFrame:
        self._tables.append(table)
        in_place_marker = self._work / "reads_in_place"
        if (self.inbox(table) if self._in_place else in_place_marker).exists():
            raise ValueError(
                f"{self._work.path} was begun with in_place={not self._in_place}; rows would count twice"
            )
        if not self._in_place:
            return read_inbox_stream(self.inbox(table), table)
        in_place_marker.create()
        return read_input_stream(self._work.spark, self._data_dir, table)

    def run(self, job: StreamJob, state_partitions: int | None = None) -> None:
        """Deliver the input in batches, resuming the job from its checkpoint after each until it has caught up.

        `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
        """
        done_markers = self._work / "backfilled"
        pending_tables = (
            []
            if self._in_place
            else [
                table for table in self._tables if not (done_markers / table).exists()
            ]
        )
        if not pending_tables:
            job.catch_up(state_partitions)
            return
        with self._work.staging() as staging:
            map_concurrently(
                done_markers.spark,
                lambda table: (staging / table).write(self._cut(table), ["delivery"]),
                pending_tables,
            )
            for delivery_id in range(self._deliveries):
                for table in pending_tables:
                    (staging / table / f"delivery={delivery_id}").hand_over(
                        self.inbox(table) / f"backfill-{delivery_id}"
                    )
                job.catch_up(state_partitions)
        for table in pending_tables:
            (done_markers / table).create()

    def _cut(self, table: str) -> DataFrame:
        """Assign each row to a `delivery` batch by its row index within its file, so late data still arrives late."""
        df = read_table(self._work.spark, self._data_dir, table)
        row_index = col("_metadata.row_index")
        max_rows_per_file = (df.agg(F.max(row_index)).first()[0] or 0) + 1
        return df.withColumn(
            "delivery", floor(row_index * self._deliveries / max_rows_per_file)
        )
