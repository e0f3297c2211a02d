"""Versions of a published table, and the removal of old ones from storage.

Every rewrite of a table leaves the files of the version before.  They cannot be
told from anything else in the warehouse by their looks, so a publication
remembers the folders that it wrote itself and removes no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.catalog import table_location, write_table


class Publication:
    """One table's versions as written by this object, numbered from 1."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folders: dict[int, str] = {}
        self.latest = 0

    def publish(self, rows: DataFrame) -> int:
        """Rewrite the table with `rows` as its next version, and return the version's number."""
        write_table(rows, self.name)
        self.latest += 1
        self.folders[self.latest] = table_location(self.spark, self.name)
        return self.latest

    def rows(self, version: int) -> DataFrame:
        """The rows of one version as they were published; a KeyError once it is removed."""
        return self.spark.read.parquet(self.folders[version])

    def expire(self, keep: int = 3) -> list[int]:
        """Remove the files of all versions but the `keep` latest, and return the numbers of those removed.

        The table reads the latest version, which always stays.
        """
        if keep < 1:
            raise ValueError("the latest version must stay")
        old = sorted(self.folders)[:-keep]
        for version in old:
            # Removed through Spark's own file system, as the folder may lie in any store.
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders[version])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del self.folders[version]
        return old
