"""Resumable multi-stage jobs that checkpoint their progress in the lake."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from civiclake import storage
from civiclake.sources.lake import Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single run of a job. Its id is also the idempotency key (``label``) for its writes."""

    lake: Lake
    run_id: str

    @classmethod
    def next_of(cls, lake: Lake, job_name: str) -> "Run":
        """Return the job's unfinished run if there is one, otherwise a new run."""
        finished_markers = storage.glob(
            lake.spark, lake.path("runs", f"{job_name}-*", "finished")
        )
        last_run_number = max(
            (int(path.split("/")[-2].rpartition("-")[2]) for path in finished_markers),
            default=0,
        )
        return cls(lake, f"{job_name}-{last_run_number + 1}")

    def load_time(self, default_time: datetime) -> datetime:
        """Return the run's load timestamp, persisting ``default_time`` on the first attempt."""
        spark = self.lake.spark
        path = self.lake.path("runs", self.run_id, "loaded_at")
        if storage.exists(spark, path) and (
            saved_time := storage.read_text(spark, path)
        ):
            return datetime.fromisoformat(saved_time)
        storage.write_text(spark, path, default_time.isoformat())
        return default_time

    def stage(self, name: str, stage_fn: Callable[[], object]) -> None:
        """Execute a stage, unless a previous attempt of this run has already completed it."""
        marker_path = self.lake.path("runs", self.run_id, f"{name}.done")
        if storage.exists(self.lake.spark, marker_path):
            logger.info("Run %s: %s was already done", self.run_id, name)
            return
        stage_fn()
        storage.write_text(self.lake.spark, marker_path, "")
        logger.info("Run %s: finished %s", self.run_id, name)

    def finish(self) -> None:
        storage.write_text(
            self.lake.spark, self.lake.path("runs", self.run_id, "finished"), ""
        )
