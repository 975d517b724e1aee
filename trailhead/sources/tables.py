"""Loading source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhead.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the source tables below one folder.

    ``Tables(spark, root).session_pageview`` reads that table on first use and
    returns the same DataFrame afterwards, so one plan that uses a table twice
    scans the same relation (and can reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


class CatalogTables(Tables):
    """The same accessor over tables registered in a Spark catalog database.

    ``CatalogTables(spark, "clickstream")`` serves ``clickstream.session_pageview``
    and so on (``database`` may name a catalog too, ``"prod.clickstream"``),
    checked against the declared schema's column names and types.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.spark.table(f"{self.root}.{name}")
            self._cache[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                                            for f in SCHEMAS[name].fields])
        return self._cache[name]
