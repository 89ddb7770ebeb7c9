"""Read tables and queries from a relational database over parallel JDBC connections."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` such as `user` and `password` are passed to Spark unchanged.

    `relations` maps source table names to database tables or `SELECT` statements.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    identifier_quote: str = '"'

    def quoted(self, name: str) -> str:
        """Quote and escape a column name for the database's SQL dialect."""
        quote = self.identifier_quote
        return quote + name.replace(quote, quote * 2) + quote

    def read_table(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table or view, discovering its schema at runtime.

        The read is range-partitioned on the integer column `split_by`, with one connection per partition. The outer
        ranges are unbounded and the first includes nulls, so every row is read exactly once.
        """
        properties = {"fetchsize": "10000", **self.properties}
        column = self.quoted(split_by)
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) extremes"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower_bound is None:
            return spark.read.jdbc(self.url, table, properties=properties)
        return spark.read.jdbc(
            self.url,
            table,
            split_by,
            int(lower_bound),
            int(upper_bound),
            self.connections,
            properties=properties,
        )

    def read_query(self, spark: SparkSession, sql: str, split_by: str) -> DataFrame:
        """Read the result of a `SELECT` statement, partitioned as in `read_table`."""
        return self.read_table(spark, f"({sql}) extracted", split_by)

    def read_relation(self, spark: SparkSession, name: str, split_by: str) -> DataFrame:
        """Read the table or query configured for `name` in `relations`."""
        relation = self.relations[name]
        is_query = relation.split(maxsplit=1)[0].upper() == "SELECT"
        return (self.read_query if is_query else self.read_table)(
            spark, relation, split_by
        )
