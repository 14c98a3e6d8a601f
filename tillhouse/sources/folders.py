"""Directory operations, marker files and locks on any Hadoop-compatible file system."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_RENEWALS_PER_LEASE = 5


class LockHeldError(RuntimeError):
    """Raised when another run holds the lock or this run's lease is no longer valid."""


class Folder:
    """A directory on a local disk, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def mark(self, name: str) -> None:
        """Create an empty marker file. Raises `FileExistsError` if it already exists."""
        try:
            self._files.create(self._child(name), False).close()
        except Py4JJavaError as error:
            if self.has(name):
                raise FileExistsError(name) from error
            raise

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory without overwriting. Atomic on HDFS and local disks."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"{self._child(name)} cannot be renamed to {new_name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory, which is deleted on exit."""
        temp_dir = self._child(f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    @contextmanager
    def lock(self, lease: timedelta) -> Iterator[Callable[[], None]]:
        """Acquire a lease-based lock on the directory, or raise `LockHeldError`.

        Each holder creates a numbered lock file, which a heartbeat thread renews until the context
        exits. A crashed holder's file expires after `lease` and is skipped rather than deleted, so
        two contenders still race to create the same file name. The yielded function renews the
        lease immediately and raises `LockHeldError` if it has expired.
        """
        lock_files = self.names()
        if lock_files and self._age(lock_files[-1]) < lease:
            raise LockHeldError(
                f"{self._child(lock_files[-1])} belongs to a run that has not ended"
            )
        lock_file = f"{int(lock_files[-1]) + 1 if lock_files else 1:08d}"
        try:
            self.mark(lock_file)
        except FileExistsError as error:
            raise LockHeldError(
                f"another run has just taken {self._child(lock_file)}"
            ) from error

        mutex = threading.Lock()
        released = threading.Event()

        def renew_lease() -> None:
            with mutex:
                if (
                    released.is_set()
                    or self.names()[-1:] != [lock_file]
                    or self._age(lock_file) >= lease
                ):
                    raise LockHeldError(
                        f"the lease on {self._child(lock_file)} has lapsed"
                    )
                self._files.create(self._child(lock_file), True).close()

        def keep_alive() -> None:
            while not released.wait(lease.total_seconds() / _RENEWALS_PER_LEASE):
                try:
                    renew_lease()
                except LockHeldError:
                    return
                except Py4JJavaError as error:
                    logger.warning(
                        "ticket %s was not renewed this time: %s", lock_file, error
                    )

        threading.Thread(target=keep_alive, daemon=True).start()
        try:
            yield renew_lease
        finally:
            with mutex:
                released.set()
                self._files.delete(self._child(lock_file), False)

    def _age(self, name: str) -> timedelta:
        modified_at = (
            self._files.getFileStatus(self._child(name)).getModificationTime() / 1000
        )
        return timedelta(seconds=time.time() - modified_at)

    def _child(self, name: str):
        return self._to_path(self._path, name)
