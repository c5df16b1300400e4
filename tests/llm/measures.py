"""Measure the cost of Spark jobs using the session's executor metrics."""

from contextlib import contextmanager


@contextmanager
def shuffled_bytes(spark, totals):
    """Append the shuffle bytes written by the jobs inside the ``with`` block to ``totals``."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    yield
    totals.append(get_total_shuffle_write() - bytes_before)
