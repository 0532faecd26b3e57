"""Write-ahead journal for atomic multi-file changes."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickpress import files


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal that stages changes under `folder`. A change is committed once its plan is written.

    `apply` executes the plan for a staging directory. It must be idempotent and safe to retry if interrupted.
    """

    spark: SparkSession
    folder: str
    apply: Callable[[str, dict], None]

    def stage(self, prepare: Callable[[str], dict]) -> tuple[str, dict]:
        """Stage a change and return its staging directory and plan.

        `prepare` must populate the new staging directory and return a non-empty plan.
        """
        staging_dir = f"{self.folder}/{time.time_ns()}"
        plan = prepare(staging_dir)
        files.write_record(self.spark, f"{staging_dir}/plan.json", plan)
        return staging_dir, plan

    def commit(self, prepare: Callable[[str], dict]) -> None:
        """Stage a change, apply it, and delete its staging directory."""
        staging_dir, plan = self.stage(prepare)
        self.apply(staging_dir, plan)
        fs, staging_path = files.resolve_path(self.spark, staging_dir)
        # Delete the plan first so a partially deleted staging directory is never mistaken for a pending change.
        for suffix in ("/plan.json.copy", "/plan.json", ""):
            fs.delete(staging_path.suffix(suffix), True)

    def unfinished(self) -> list[tuple[str, dict]]:
        """Return the staging directory and plan of each fully staged change that an interrupted run left unapplied."""
        staging_dirs = (
            f"{self.folder}/{name}"
            for name in files.list_children(self.spark, self.folder)
        )
        pending_dirs = (
            path
            for path in staging_dirs
            if not files.exists(self.spark, f"{path}/applied")
        )
        return [
            (path, plan)
            for path in pending_dirs
            if (plan := files.read_record(self.spark, f"{path}/plan.json"))
        ]

    def finish(self) -> None:
        """Replay pending changes and mark them as applied, leaving cleanup to the run that staged them."""
        for staging_dir, plan in self.unfinished():
            self.apply(staging_dir, plan)
            files.write_text(self.spark, f"{staging_dir}/applied", "")
