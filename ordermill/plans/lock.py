"""A lease-based lock that gives one run at a time exclusive access to a folder."""

import logging
import threading
import time

from ordermill.sources.files import Folder

log = logging.getLogger(__name__)

_TAKEN, _RELEASED = "taken-", "released-"


class LeaseHeldError(RuntimeError):
    """Another run holds the lease."""


class Lease:
    """A context manager that holds the lease and renews it in the background.

    The lease is acquired by creating the next numbered lock file, which only one process can do on a file system
    with exclusive creation. If the holder is killed, its lease expires ``seconds`` after the last renewal.
    """

    def __init__(self, folder: Folder, holder: str, seconds: float = 300):
        self._folder = folder
        self._holder = holder
        self._seconds = seconds
        self._number = -1
        self._done = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)

    def __enter__(self) -> "Lease":
        latest_number = max(self._folder.numbers(_TAKEN), default=-1)
        if latest_number >= 0 and not self._is_free(latest_number):
            holder = self._folder.read_text(f"{_TAKEN}{latest_number}")
            raise LeaseHeldError(
                f"{self._folder.path} is held by {holder}; if that was killed, wait {self._seconds} s"
            )
        self._number = latest_number + 1
        try:
            self._folder.create(f"{_TAKEN}{self._number}", self._holder)
        except FileExistsError as error:
            raise LeaseHeldError(
                f"another run has just taken {self._folder.path}"
            ) from error
        self._renewer.start()
        return self

    def __exit__(self, *exc_info) -> None:
        self._done.set()
        self._renewer.join()
        self._folder.create(f"{_RELEASED}{self._number}")

    def require_held(self) -> None:
        """Raise :class:`LeaseHeldError` if the lease expired and another run has acquired it."""
        if self._folder.exists(f"{_TAKEN}{self._number + 1}"):
            raise LeaseHeldError(
                f"{self._holder} has lost {self._folder.path} to another run"
            )

    def _is_free(self, lease_number: int) -> bool:
        age_seconds = time.time() - self._folder.modified_at(f"{_TAKEN}{lease_number}")
        return age_seconds > self._seconds or self._folder.exists(
            f"{_RELEASED}{lease_number}"
        )

    def _renew(self) -> None:
        while not self._done.wait(self._seconds / 5):
            try:
                self._folder.create(
                    f"{_TAKEN}{self._number}", self._holder, overwrite=True
                )
            except Exception:
                log.warning(
                    "could not renew the lease on %s; trying again",
                    self._folder.path,
                    exc_info=True,
                )
