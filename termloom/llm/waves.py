"""Run a large shuffle in sequential batches (*waves*), so that only part of it is on disk at any time."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from termloom.llm.corpus import releasing_shuffles
from termloom.session import new_scratch_path
from termloom.sinks.filesystem import Folder

# Maximum waves per step and minimum tasks per core in each wave. These affect performance only, not results.
MAX_WAVES, TASKS_PER_CORE = 8, 2


def wave_count(spark: SparkSession, n_tasks: int) -> int:
    """Return how many waves ``n_tasks`` can be split into without leaving cores idle."""
    return max(
        1,
        min(
            MAX_WAVES,
            n_tasks // (TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        ),
    )


class _TempFolder(Folder):
    """A randomly named scratch directory. It accepts no path, so it can only delete data written through it."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "waves"))
        self._spark = spark

    def fill(
        self, parts: Iterable[DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        for part in parts:
            with releasing_shuffles(self._spark):
                part.write.parquet(self.uri, mode="append", partitionBy=partition_by)
        return self._spark.read.schema(part.schema).parquet(self.uri)

    def remove_wave(self, wave: int) -> None:
        self._fs.delete(self._at(f"wave={wave:d}"), True)

    def remove(self) -> None:
        self._fs.delete(self._path_type(self.uri), True)


def materialize_waves(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more parts as one table, releasing each part's shuffle files before computing the next."""
    return _TempFolder(spark).fill(parts)


@contextmanager
def temporary_table(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> Iterator[DataFrame]:
    """Like ``materialize_waves``, but delete the table on exit. Materialize any derived results inside the block."""
    folder = _TempFolder(spark)
    try:
        yield folder.fill(parts)
    finally:
        folder.remove()


def iter_waves(
    spark: SparkSession, parts: Iterable[DataFrame], partition_key: Column, n_waves: int
) -> Iterator[DataFrame]:
    """Write ``parts`` partitioned by ``partition_key`` modulo ``n_waves``, then yield one DataFrame per wave.

    Each wave is deleted when the next is requested, so materialize any derived results before advancing.
    """
    folder = _TempFolder(spark)
    try:
        parts_with_wave = (
            part.withColumn("wave", pmod(partition_key, lit(n_waves))) for part in parts
        )
        schema = folder.fill(parts_with_wave, "wave").drop("wave").schema
        for wave in range(n_waves):
            folder.make(f"wave={wave}")
            yield spark.read.schema(schema).parquet(f"{folder.uri}/wave={wave}")
            folder.remove_wave(wave)
    finally:
        folder.remove()
