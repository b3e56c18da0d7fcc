"""Shared job helpers: step naming and the result type for model jobs."""

from dataclasses import dataclass
from datetime import datetime

from postlens.functions.times import to_utc
from postlens.sources.store import WriteResult


def step_name(stage: str, run_time: datetime, part: str | None = None) -> str:
    """Build a step name keyed by `run_time`, so a restart with the same time can detect completed stages."""
    return " ".join(filter(None, [stage, part, to_utc(run_time).isoformat()]))


@dataclass(frozen=True)
class ModelRun(WriteResult):
    """Result of a model job: the rows written and whether the model was refitted first."""

    refit: bool
