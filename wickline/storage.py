"""Shared storage utilities: scratch directories, checkpointing and versioned outputs."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wickline.errors import MissingInputError, WicklineError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

_COMMIT_MARKER = "_FINISHED"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_JIT_METHOD_LIMIT_BYTES = 8000
_LISTING_TASKS_PER_CORE = 4
_OPEN_COST_BYTES = 128 * 2**10


def _get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _get_file_system(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that every process resolves it to the same location."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one small file, such as the state of a training run."""
    file_system, hadoop_path = _get_file_system(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read one small file."""
    file_system, hadoop_path = _get_file_system(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which is optional only in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise WicklineError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(
            checkpoint_dir
            or _create_temp_dir(spark, tempfile.mkdtemp(prefix="wickline-"))
        )
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _create_temp_dir(
        spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def _create_temp_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and register it for deletion on exit. `path` must be unique to this run."""
    file_system, hadoop_path = _get_file_system(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily restrict whole-stage codegen to JIT-compilable methods, unless the session sets its own limit.

    With dozens of columns, whole-stage codegen produces a method so large that the JVM interprets it for every row.
    """
    return _default_settings(spark, {METHOD_LIMIT_SETTING: _JIT_METHOD_LIMIT_BYTES})


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task list many directories and read up to 1,000 small files, unless configured otherwise.

    By default, Spark runs one listing task per directory, up to 10,000, and one read task per 32 files, however small.
    """
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return _default_settings(
        spark, {LISTING_TASKS_SETTING: n_tasks, OPEN_COST_SETTING: _OPEN_COST_BYTES}
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_checkpoint_dir(frame.sparkSession)
    with limit_codegen_method_size(frame.sparkSession):
        # `toDF` assigns new expression IDs, so the result can be joined to its source even with AQE disabled.
        return frame.toDF(*frame.columns).checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and evaluate SQL aggregates over it in the same job."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(F.expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def write_table(
    frame: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting `path`, and return a scan of the output."""
    with limit_codegen_method_size(frame.sparkSession):
        frame.write.mode("overwrite").options(**options or {}).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet. Prefer this to `checkpoint` when large data needs column pruning."""
    return write_table(frame, f"{scratch_folder(frame.sparkSession, prefix)}/rows")


@dataclass(frozen=True)
class VersionedStore:
    """Versioned outputs under a root directory. A version becomes visible only after it is committed.

    An interrupted write therefore leaves the previous version current. Versions are never deleted:
    the retention policy is up to the owner of the directory.
    """

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.root}/v{version:08d}"

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return exists(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}")

    def numbers(self) -> list[int]:
        """List the committed version numbers in ascending order."""
        return [_parse_version_number(marker) for marker in self._markers()]

    def newest(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        markers = self._markers()
        return _parse_version_number(markers[-1]) if markers else None

    def next_path(self) -> str:
        """Return the directory of the version after the latest committed one."""
        return self.path((self.newest() or 0) + 1)

    def current(self, description: str) -> int:
        """Return the latest committed version number, or raise `MissingInputError` with `description` in its message."""
        version = self.newest()
        if version is None:
            raise MissingInputError(f"No {description} at {self.root}.")
        return version

    def current_path(self, description: str) -> str:
        """Return the directory of the `current` version."""
        return self.path(self.current(description))

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the directory of a version, by default the next one, and commit it if the block succeeds."""
        path = self.next_path() if version is None else self.path(version)
        yield path
        write_bytes(self.spark, f"{path}/{_COMMIT_MARKER}", b"")

    def _markers(self) -> Sequence:
        """List the commit markers. Hadoop sorts them by path, which matches version order."""
        file_system, pattern = _get_file_system(
            self.spark, f"{self.root}/v[0-9]*/{_COMMIT_MARKER}"
        )
        return file_system.globStatus(pattern) or []


def _parse_version_number(marker) -> int:
    return int(marker.getPath().getParent().getName().removeprefix("v"))
