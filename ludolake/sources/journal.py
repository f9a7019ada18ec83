"""Persistent tracking of the load steps that a run has started and completed."""

from __future__ import annotations

from collections.abc import Callable

from ludolake.sources.storage import StoragePath

_STARTED = "started-"
_FINISHED = "finished"


class Journal:
    """A run log with one marker file per event, so state survives restarts without a database."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self.run_id = folder.uri.rpartition("/")[2]

    def steps(self) -> list[str]:
        """Return the names of the steps that have been started."""
        return self._folder.names()

    def attempts(self, step: str) -> int:
        return sum(name.startswith(_STARTED) for name in (self._folder / step).names())

    def is_finished(self, step: str) -> bool:
        return (self._folder / step / _FINISHED).exists()

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless the step has already completed. The action must be idempotent."""
        if self.is_finished(step):
            return
        (self._folder / step / f"{_STARTED}{self.attempts(step) + 1}").create_file()
        action()
        (self._folder / step / _FINISHED).create_file()
