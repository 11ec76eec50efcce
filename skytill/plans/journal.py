"""Track the completed stages of a run so that they can be skipped on restart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from skytill.session import run_concurrently
from skytill.sources.files import Files
from skytill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Journal:
    """Record each completed stage with a marker file. Stages must be safe to rerun after an interruption."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self._spark = warehouse.spark
        self._files = Files(warehouse.spark)
        self._folder = folder
        self.is_resumed = self._files.exists(folder)

    def run(self, **stages: Callable[[], object]) -> None:
        """Run independent stages concurrently, skipping completed ones. Raises if any stage fails."""
        run_concurrently(
            self._spark,
            *[partial(self._run_once, name, action) for name, action in stages.items()],
        )

    def skip(self, *names: str) -> None:
        """Mark stages as complete without running them, for when their output already exists."""
        for name in names:
            self._files.mark(f"{self._folder}/{name}")

    def _run_once(self, name: str, action: Callable[[], object]) -> None:
        marker_path = f"{self._folder}/{name}"
        if self._files.exists(marker_path):
            logger.info("Skipping %s, which finished before the restart", name)
            return
        action()
        self._files.mark(marker_path)
        logger.info("Finished %s", name)


@contextmanager
def resumable_run(warehouse: Warehouse, name: str) -> Iterator[Journal]:
    """Resume the latest run with this name if it is incomplete; otherwise start a new run."""
    files = Files(warehouse.spark)
    runs_dir = f"{warehouse.root}/_runs/{name}"
    run_number = files.last_number(runs_dir)
    if not run_number or files.exists(f"{runs_dir}/{run_number}/_COMPLETE"):
        run_number += 1
    yield Journal(warehouse, f"{runs_dir}/{run_number}")
    files.mark(f"{runs_dir}/{run_number}/_COMPLETE")
