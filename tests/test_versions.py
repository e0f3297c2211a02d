"""Old versions leave storage, later ones and other tables stay readable."""

import pytest
from pyspark.errors import AnalysisException

from orderlake.sources.catalog import write_table
from orderlake.sources.versions import Publication


def test_only_the_latest_versions_stay(spark):
    write_table(spark.range(9), "versions.other")
    write_table(spark.range(7), "versions.numbers")
    published = Publication(spark, "versions.numbers")
    for count in (1, 2, 3, 4):
        assert published.publish(spark.range(count)) == count
    folders = dict(published.folders)
    assert published.expire(2) == [1, 2] and published.expire(2) == []
    assert [published.rows(v).count() for v in (3, 4)] == [3, 4]
    assert spark.table("versions.numbers").count() == 4 and spark.table("versions.other").count() == 9
    for version in (1, 2):
        with pytest.raises(AnalysisException):
            spark.read.parquet(folders[version])
        with pytest.raises(KeyError):
            published.rows(version)
    with pytest.raises(ValueError):
        published.expire(0)
