"""A lock that drivers on different machines share through the store they write to.

A lock is a folder of numbered tickets. Whoever creates the next number holds
the lock, which a store lets only one caller do. The next number may be
created once the newest ticket is released, or once its holder has given no
sign of life for a while, as when its driver was lost. No ticket is ever removed.
"""

from __future__ import annotations

import contextlib
import threading
import time
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from riskloom.session import file_system

#: Seconds without a sign of life after which a lock counts as left behind, and between two signs.
LEASE, BEAT = 120.0, 20.0

_THREAD_LOCKS: dict[str, threading.Lock] = {}
_THREAD_LOCKS_GUARD = threading.Lock()
_HELD = threading.local()


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it is there already. Of callers at the same time, one gets true."""
    p, fs = file_system(spark, path)
    if fs.getScheme() == "file":
        # Spark's local file system looks first and creates then, which lets two callers in.
        fs.mkdirs(p.getParent())
        try:
            open(p.toUri().getPath(), "x").close()
            return True
        except FileExistsError:
            return False
    try:
        fs.create(p, False).close()
        return True
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise


def _newest(spark: SparkSession, folder: str) -> tuple[int, bool, int]:
    """Number of the newest ticket (0: none), whether it is released, and when its holder last gave a sign of life."""
    p, fs = file_system(spark, folder)
    files = {f.getPath().getName(): f.getModificationTime() for f in fs.listStatus(p)} if fs.exists(p) else {}
    number = max((int(name) for name in files if name.isdigit()), default=0)
    return number, number == 0 or f"{number}.released" in files, files.get(f"{number}.alive", 0)


def _take(spark: SparkSession, folder: str, lease: float) -> int:
    seen, since = None, time.monotonic()
    while True:
        newest = _newest(spark, folder)
        if newest != seen:
            seen, since = newest, time.monotonic()
        # Only this driver's clock counts: the store's may differ.
        if (newest[1] or time.monotonic() - since > lease) and create_once(spark, f"{folder}/{newest[0] + 1}"):
            return newest[0] + 1
        if not newest[1]:
            time.sleep(min(1.0, lease / 4))


@contextlib.contextmanager
def store_lock(spark: SparkSession, folder: str, lease: float = LEASE, beat: float = BEAT) -> Iterator[None]:
    """Hold the lock of ``folder`` against all drivers that use the same store."""
    ticket = _take(spark, folder, lease)
    done = threading.Event()

    def give_signs() -> None:
        while not done.wait(beat):
            p, fs = file_system(spark, f"{folder}/{ticket}.alive")
            fs.create(p, True).close()

    signs = threading.Thread(target=give_signs, daemon=True)
    signs.start()
    try:
        yield
    finally:
        done.set()
        signs.join()
        create_once(spark, f"{folder}/{ticket}.released")


@contextlib.contextmanager
def artifact_lock(spark: SparkSession, home: str) -> Iterator[None]:
    """Let one job at a time write below ``home``, of all threads and drivers.

    Jobs on the same tables may start together; only one of them fits and
    writes each artifact, the others wait and then reuse it. Re-entering
    from the thread that already holds the lock does not lock again.
    """
    held = getattr(_HELD, "homes", None)
    if held is None:
        held = _HELD.homes = set()
    if home in held:
        yield
        return
    with _THREAD_LOCKS_GUARD:
        lock = _THREAD_LOCKS.setdefault(home, threading.Lock())
    with lock, store_lock(spark, f"{home}.tickets"):
        held.add(home)
        try:
            yield
        finally:
            held.discard(home)
