import time
from concurrent.futures import ThreadPoolExecutor

from riskloom.plans.store_lock import create_once, store_lock


def test_one_holder_at_a_time(spark, tmp_path):
    """Four holders that share nothing but the store, as drivers on four machines do."""
    inside, most = [], []

    def work(i: int) -> None:
        with store_lock(spark, str(tmp_path / "lock")):
            inside.append(i)
            most.append(len(inside))
            time.sleep(0.1)
            inside.remove(i)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(work, range(8)))
    assert most == [1] * 8


def test_lock_of_a_lost_driver_is_taken_over(spark, tmp_path):
    folder = str(tmp_path / "lock")
    assert create_once(spark, f"{folder}/1") and not create_once(spark, f"{folder}/1")
    start = time.monotonic()
    with store_lock(spark, folder, lease=1.0):
        assert time.monotonic() - start > 1


def test_lock_of_a_living_driver_is_kept(spark, tmp_path):
    folder = str(tmp_path / "lock")
    with ThreadPoolExecutor(1) as pool:
        with store_lock(spark, folder, beat=0.2):
            waiting = pool.submit(lambda: store_lock(spark, folder, lease=1.5).__enter__() or time.monotonic())
            time.sleep(3)
            assert not waiting.done()
            released = time.monotonic()
        assert waiting.result(timeout=10) >= released
