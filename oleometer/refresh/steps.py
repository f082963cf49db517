"""Run pipeline steps, capture their results and track build state so that up-to-date steps can be skipped."""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from oleometer.sinks.table import Table
from oleometer.sinks.versions import VersionedFolder
from oleometer.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """A step's row count, duration and error, if any."""

    stage: str
    name: str
    row_count: int = 0
    seconds: float = 0.0
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "error" if self.error else "ok" if self.row_count else "empty"

    @property
    def message(self) -> str | None:
        return (
            self.error and f"{type(self.error).__name__}: {self.error}".splitlines()[0]
        )


def run_step(stage: str, name: str, work: Callable[[], int]) -> StepResult:
    """Run and time `work`, which returns a row count. Exceptions are logged and stored in the result, not raised."""
    start_time = time.perf_counter()
    row_count = 0
    error = None
    try:
        row_count = work()
    except Exception as exc:
        log.exception("the %s step %s failed", stage, name)
        error = exc
    return StepResult(stage, name, row_count, time.perf_counter() - start_time, error)


class BuildState:
    """Tracks the settings hash and the input and output revisions of the last successful build.

    Input revisions are captured at construction, so an input that changes mid-build triggers a rebuild on the next
    run. No state is stored for a temporary warehouse, since it is never reused.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        input_names: Sequence[str],
        tables: Sequence[Table],
    ):
        self._tables, self._notes = tables, None
        if warehouse.settings.warehouse_dir:
            self._notes = VersionedFolder(
                warehouse.spark, f"{warehouse.root}/built/{name}"
            )
            settings_hash = hashlib.sha256(
                repr(warehouse.settings).encode()
            ).hexdigest()
            self._inputs = [settings_hash, *map(warehouse.revision, input_names)]

    def is_current(self) -> bool:
        """Return whether the settings and revisions are unchanged since the last call to `record`."""
        return (
            self._notes is not None
            and (self._notes.current() or {}).get("state") == self._state()
        )

    def record(self) -> None:
        if self._notes is not None:
            self._notes.commit(self._notes.current(), state=self._state())

    def _state(self) -> list[str | None]:
        return [*self._inputs, *(table.revision() for table in self._tables)]
