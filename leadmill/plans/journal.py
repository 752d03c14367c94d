"""Track the progress of multi-stage jobs so that an interrupted run can resume."""

import logging
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from leadmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FINISHED = "finished"
_ENTRY_SCHEMA = "run int, stage string, attempt int, outcome string, detail string"


class StageFailed(RuntimeError):
    """Raised when a stage fails. Tables written by earlier stages remain intact."""


class RunJournal:
    """Track one run of a job for one day, writing a small JSON file per stage attempt.

    An unfinished run is resumed, skipping its completed stages. After a finished run, or with
    `start_over`, a new run starts from the first stage.
    """

    def __init__(
        self, warehouse: Warehouse, job_name: str, day: date, start_over: bool = False
    ):
        self._runs = warehouse.folder / "runs" / job_name / day.isoformat()
        self.run_no = max(map(int, self._runs.names()), default=1)
        if start_over or self.is_done(_FINISHED):
            self.run_no += 1

    def is_done(self, stage: str) -> bool:
        return (self._runs / str(self.run_no) / stage).has("done.json")

    def stage(
        self, stage: str, action: Callable[[], Any], max_attempts: int = 1
    ) -> None:
        """Run a stage unless it has already completed, making up to `max_attempts` attempts."""
        if self.is_done(stage):
            return
        for attempts_left in reversed(range(max_attempts)):
            try:
                action()
            except Exception as error:
                self._record(stage, "failed", f"{type(error).__name__}: {error}")
                log.warning("stage %s failed: %s", stage, error)
                if not attempts_left:
                    raise StageFailed(f"stage {stage} failed: {error}") from error
            else:
                self._record(stage, "done")
                return

    def finish(self) -> None:
        self._record(_FINISHED, "done")

    def entries(self) -> DataFrame:
        """Return the outcome of every attempt across all of the day's runs."""
        reader = self._runs.spark.read.schema(_ENTRY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(self._runs.path)

    def _record(self, stage: str, outcome: str, detail: str | None = None) -> None:
        folder = self._runs / str(self.run_no) / stage
        attempt = sum(name.endswith(".json") for name in folder.names()) + 1
        entry = {
            "run": self.run_no,
            "stage": stage,
            "attempt": attempt,
            "outcome": outcome,
        }
        file_name = "done.json" if outcome == "done" else f"failed-{attempt}.json"
        folder.create_json(file_name, entry | {"detail": detail})
