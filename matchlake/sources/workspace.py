"""Working space on the storage that all executors share, named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchlake.sources.storage import Storage, allocate_unique_folder

# Maximum concurrent partition writers per task. Beyond this limit, the task falls back to sorting its remaining rows.
MAX_OPEN_WRITERS = 64

_MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Per session: the number of active `unsorted_writes` contexts and the original config value.
_writer_conf_overrides: dict[SparkSession, tuple[int, str]] = {}
_writer_conf_lock = Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared root directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="matchlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job_name: str) -> str:
    """Allocate a unique job directory under the shared root."""
    return allocate_unique_folder(f"{get_shared_root(spark)}/matchlake/{job_name}-")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage with a reliable checkpoint that survives executor loss.

    A checkpoint retains Spark's size estimate, which each self-join squares until query planning stalls.
    Loops that self-join their previous result must use `IterationState` instead.
    """
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike a checkpoint, the result supports pruning and has a known size.

    Spark broadcasts a staged join input only if that size is below the broadcast threshold. The files are
    deleted when the application exits.
    """
    return _materialize_to_parquet(rows, new_job_dir(rows.sparkSession, name))


@contextmanager
def staged(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `rows` like `stage`, but delete the files when the context exits."""
    staging_dir = new_job_dir(rows.sparkSession, name)
    try:
        yield _materialize_to_parquet(rows, staging_dir, partition_by)
    finally:
        Storage(rows.sparkSession, staging_dir).remove(staging_dir)


def _materialize_to_parquet(
    rows: DataFrame, staging_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with unsorted_writes(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
    Storage(rows.sparkSession, staging_dir).remove_at_exit(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and collect aggregate metrics in the same pass."""
    return _save_with_metrics(rows, metrics, checkpoint)


def stage_with_metrics(
    rows: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage `rows` and collect aggregate metrics in the same pass."""
    return _save_with_metrics(
        rows, metrics, lambda observed_df: stage(observed_df, name)
    )


class IterationState:
    """The intermediate result of an iterative job. Only the latest iteration is kept in shared storage."""

    def __init__(self, name: str):
        self._name = name
        self._folder = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Stage this iteration's result and delete the previous one, which becomes unreadable."""
        previous_dir, self._folder = self._folder, new_job_dir(
            rows.sparkSession, self._name
        )
        saved_df = _materialize_to_parquet(rows, self._folder)
        if previous_dir:
            Storage(rows.sparkSession, previous_dir).remove(previous_dir)
        return saved_df

    def save_measuring(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Save this iteration's result and collect aggregate metrics for loop control in the same pass."""
        return _save_with_metrics(rows, metrics, self.save)


def _save_with_metrics(
    rows: DataFrame, metrics: dict, save: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return saved_df, observation.get


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to skip the default per-task sort in partitioned writes.

    Contexts may overlap across threads; the last one to exit restores the original config value.
    """
    with _writer_conf_lock:
        ref_count, original_value = _writer_conf_overrides.get(spark) or (
            0,
            spark.conf.get(_MAX_OPEN_WRITERS_CONF),
        )
        _writer_conf_overrides[spark] = ref_count + 1, original_value
        spark.conf.set(
            _MAX_OPEN_WRITERS_CONF, max(int(original_value), MAX_OPEN_WRITERS)
        )
    try:
        yield
    finally:
        with _writer_conf_lock:
            ref_count, original_value = _writer_conf_overrides.pop(spark)
            if ref_count > 1:
                _writer_conf_overrides[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_MAX_OPEN_WRITERS_CONF, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent writes concurrently, waiting for all of them before returning or raising."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()
