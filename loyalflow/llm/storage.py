"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loyalflow.session import work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once and read it back, so that later steps and lost executors reread
    files instead of running its plan again."""
    target = work_dir(table.sparkSession, name)
    table.write.parquet(target)
    return table.sparkSession.read.schema(table.schema).parquet(target)


class Scratch:
    """Stores tables like ``stored`` and deletes them once their results are stored elsewhere."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def __call__(self, table: DataFrame, name: str) -> DataFrame:
        target = work_dir(table.sparkSession, name)
        table.write.parquet(target)
        self._tables.append((table, target))
        return table.sparkSession.read.schema(table.schema).parquet(target)

    def delete(self) -> None:
        """Delete the folders that this object wrote, and nothing else."""
        for table, target in self._tables:
            jvm = table.sparkSession.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(target)
            path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._tables.clear()
