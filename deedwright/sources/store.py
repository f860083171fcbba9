"""Versioned output directories with atomic commits.

Each run or micro-batch writes its tables to a new subdirectory and then creates an empty commit
marker. Readers see only committed subdirectories, so an interrupted run leaves earlier results
intact and is safe to retry. Nothing is overwritten, renamed or deleted, so this also works on
object stores. A store expects one writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from deedwright.runtime import run_concurrently


class Store:
    """The numbered versions of a job's output under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files, self._markers = _resolve_hadoop_path(
            spark, f"{self.root}/_committed"
        )

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        return self._marked("*")

    def version(self, version_id: int) -> str | None:
        """Return a version's directory, or None if uncommitted, without listing other versions."""
        return self._marked(f"{version_id:010d}").get(version_id)

    @contextmanager
    def new_version(self, version_id: int | None = None) -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds."""
        if version_id is None:
            version_id = max(self.versions(), default=-1) + 1
        name = f"{version_id:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"
        self._files.create(
            self._markers.suffix(f"/{version_id:010d}/{name}"), False
        ).close()

    def publish(
        self, tables: Mapping[str, DataFrame], version_id: int | None = None
    ) -> None:
        """Write Parquet tables and commit them atomically as one version."""
        with self.new_version(version_id) as version_dir:

            def write_table(name: str) -> None:
                tables[name].write.parquet(f"{version_dir}/{name}")

            run_concurrently(self.spark, write_table, tables)

    def path(self, table: str) -> str:
        """Return the path of a table's latest version."""
        return self._paths(table)[-1]

    def latest(self, table: str) -> DataFrame:
        """Read the latest version of a table that each version fully replaces."""
        return self.spark.read.parquet(self.path(table))

    def at(self, table: str, version_id: int) -> DataFrame:
        """Read a table from a specific committed version."""
        return self.spark.read.parquet(f"{self.version(version_id)}/{table}")

    def appended(self, table: str, start_version: int = 0) -> DataFrame:
        """Read an append-only table from ``start_version`` onward."""
        return self.spark.read.parquet(*self._paths(table, start_version))

    def _marked(self, version_glob: str) -> dict[int, str]:
        markers = (
            self._files.globStatus(self._markers.suffix(f"/{version_glob}/*")) or ()
        )
        names = sorted(marker.getPath().getName() for marker in markers)
        return {int(name.partition("-")[0]): f"{self.root}/{name}" for name in names}

    def _paths(self, table: str, start_version: int = 0) -> list[str]:
        paths = [
            f"{version_dir}/{table}"
            for version_id, version_dir in self.versions().items()
            if version_id >= start_version
        ]
        if not paths:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return paths


@contextmanager
def replacing(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``<root>/<name>`` if the block succeeds.

    This supports readers that expect a fixed path and do not check commit markers. The previous
    output is moved under ``<root>/_earlier``, which Spark's readers skip.
    """
    fs, root_path = _resolve_hadoop_path(spark, root)
    run_id = uuid.uuid4().hex[:12]
    output_path = root_path.suffix(f"/{name}")
    staging_path = root_path.suffix(f"/_staged/{run_id}")
    yield staging_path.toString()
    renames = [(staging_path, output_path)]
    if fs.exists(output_path):
        fs.mkdirs(root_path.suffix("/_earlier"))
        renames.insert(0, (output_path, root_path.suffix(f"/_earlier/{name}-{run_id}")))
    for source, target in renames:
        if not fs.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
