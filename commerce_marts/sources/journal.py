"""Write-ahead journal that applies a change's file moves and recovers them after a job failure.

A pending entry is named after its change and the job that owns it. The owner updates the entry's
modification time every few seconds as a heartbeat. Another job claims a stale entry by renaming
it, which only one job can do successfully.
"""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError

from commerce_marts.sources.files import Folder

Seen = TypeVar("Seen")

RETIRED_DIR = "_retired"
PENDING_DIR = "_journal/pending"
APPLIED_DIR = "_journal/applied"

HEARTBEAT_SECONDS = 5
ABANDONED_AFTER_SECONDS = 60
POLL_INTERVAL_SECONDS = 0.5


class _Swap(NamedTuple):
    """One publish step: paths to retire, then staged paths to move to their targets."""

    retire: list[str]
    add: dict[str, str]


class Journal:
    """Commit log for one folder. Calls ``on_publish`` with a change's tables after its moves."""

    def __init__(self, folder: Folder, on_publish: Callable[[dict], None]):
        self._folder, self._announce = folder, on_publish

    def publish(self, change_id: str, entry_file: str) -> None:
        """Commit the change described by a staged journal entry and apply it."""
        claim_path = _new_claim_path(change_id)
        self._folder.create(PENDING_DIR)
        self._folder.move(entry_file, claim_path)
        self._carry_out(change_id, claim_path)

    def recover(self) -> None:
        """Wait for in-progress publishes and complete any that a stopped job left unfinished."""
        while pending := self._folder.names(PENDING_DIR):
            change_id = pending[0].partition("@")[0]
            claim_path = _new_claim_path(change_id)
            if self._take_over(f"{PENDING_DIR}/{pending[0]}", claim_path):
                self._carry_out(change_id, claim_path)
            else:
                time.sleep(POLL_INTERVAL_SECONDS)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this id has been applied."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", change_id):
            raise ValueError(
                f"{change_id!r} is not usable as a file name, so it cannot be an id."
            )
        self.recover()
        return self._folder.exists(f"{APPLIED_DIR}/{change_id}")

    def between_changes(self, read_fn: Callable[[], Seen]) -> Seen:
        """Run ``read_fn`` against a consistent state, retrying if a publish starts meanwhile."""
        while True:
            mtime_before = self._folder.changed_at(PENDING_DIR)
            self.recover()
            result = read_fn()
            if self._folder.changed_at(PENDING_DIR) == mtime_before:
                return result

    def retired_folders(self, min_age_seconds: float) -> list[str]:
        """Return the folders retired by applied changes at least ``min_age_seconds`` ago."""
        applied_ids = set(self._folder.names(APPLIED_DIR))
        candidates = (
            f"{RETIRED_DIR}/{name}"
            for name in self._folder.names(RETIRED_DIR)
            if name in applied_ids
        )
        cutoff = time.time() - min_age_seconds
        return [path for path in candidates if self._folder.changed_at(path) <= cutoff]

    def _take_over(self, entry_path: str, claim_path: str) -> bool:
        last_heartbeat = self._folder.changed_at(entry_path)
        if (
            last_heartbeat is None
            or time.time() - last_heartbeat < ABANDONED_AFTER_SECONDS
        ):
            return False
        try:
            self._folder.touch(entry_path)
            self._folder.move(entry_path, claim_path)
        except (OSError, Py4JJavaError):
            if self._folder.exists(entry_path):
                raise
            return False
        return True

    def _carry_out(self, change_id: str, claim_path: str) -> None:
        entry = json.loads(self._folder.read_text(claim_path))
        with self._heartbeat(claim_path):
            for swap in _plan_swaps(entry):
                # Fails if this job's heartbeat expired and another job has claimed the entry.
                self._folder.touch(claim_path)
                self._retire(change_id, swap.retire)
                self._add(swap.add)
            try:
                self._announce(entry["tables"])
            finally:
                # The files are already in place, so a catalog error must not block other jobs.
                self._folder.create(APPLIED_DIR)
                self._folder.move(claim_path, f"{APPLIED_DIR}/{change_id}")

    def _retire(self, change_id: str, paths: list[str]) -> None:
        targets = {path: f"{RETIRED_DIR}/{change_id}/{path}" for path in paths}
        already_retired = set(self._folder.existing(targets.values()))
        self._folder.move_all(
            {
                path: target
                for path, target in targets.items()
                if target not in already_retired
            }
        )

    def _add(self, targets: dict[str, str]) -> None:
        """Move each staged folder to its target, or its remaining contents if the target exists."""
        existing_targets = set(self._folder.existing(targets.values()))
        moves = {}
        for staged, path in targets.items():
            if path in existing_targets:
                moves |= {
                    f"{staged}/{name}": f"{path}/{name}"
                    for name in self._folder.names(staged)
                }
            else:
                moves[staged] = path
        self._folder.move_all(moves)

    @contextmanager
    def _heartbeat(self, claim_path: str) -> Iterator[None]:
        stop_event = threading.Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(HEARTBEAT_SECONDS):
                with suppress(Py4JJavaError):
                    self._folder.touch(claim_path)

        threading.Thread(target=send_heartbeats, daemon=True).start()
        try:
            yield
        finally:
            stop_event.set()


def _new_claim_path(change_id: str) -> str:
    return f"{PENDING_DIR}/{change_id}@{uuid.uuid4().hex}"


def _plan_swaps(entry: dict) -> list[_Swap]:
    """Return one swap per month partition with retired files, then one for all other paths.

    This way, engines that are unaware of the journal never see more than one month missing.
    """
    final_swap = _Swap([], {})
    swaps_by_month = {
        month: _Swap([], {})
        for month in map(_parse_month_partition, entry["retire"])
        if month
    }
    for path in entry["retire"]:
        swaps_by_month.get(_parse_month_partition(path), final_swap).retire.append(path)
    for staged, path in entry["add"].items():
        swaps_by_month.get(_parse_month_partition(path), final_swap).add[staged] = path
    return [*swaps_by_month.values(), final_swap]


def _parse_month_partition(path: str) -> tuple[str, str] | None:
    match = re.match(r"(.*/order_month=)0*(\d+)", path)
    return match and match.groups()
