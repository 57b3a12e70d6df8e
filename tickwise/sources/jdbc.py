"""Stored tables in a relational database over JDBC.

The dashboard reads the two stored tables from a database.  These helpers
append result rows (letting the database assign ``id`` and ``created_at``)
and read the tables back, optionally with the top-k pushed to the database
through Spark's JDBC catalog.  Connection settings come from the caller; no
default credentials are shipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import config


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                symbol_length: int = config.SYMBOL_MAX_LENGTH, batch_size: int = 1000) -> None:
    """Append ``df`` to ``table``; the symbol column is created as
    VARCHAR(symbol_length) when Spark creates the table."""
    (df.write.mode("append")
     .option("createTableColumnTypes", f"symbol VARCHAR({symbol_length})")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def add_staged(connection, staged: str, table: str, columns: list[str], key: str) -> None:
    """Moves the staged rows of the micro-batch ``key`` into ``table`` and notes the key in ``deliveries``, in one
    transaction.  Rows of a key that is noted already are dropped.

    ``deliveries`` needs a primary key over ``table_name`` and ``batch_key``, so that of two runs that deliver
    the same micro-batch at once one fails.
    """
    names = ", ".join(columns)
    connection.setAutoCommit(False)
    try:
        note = connection.prepareStatement(
            "INSERT INTO deliveries (table_name, batch_key) SELECT ?, ? WHERE NOT EXISTS (SELECT 1 FROM deliveries WHERE table_name = ? AND batch_key = ?)"
        )
        for place, value in enumerate((table, key, table, key), 1):
            note.setString(place, value)
        if note.executeUpdate():
            connection.createStatement().executeUpdate(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staged}")
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


class JdbcDatabase:
    """A database that takes each micro-batch once (see ``tickwise.sources.delivery``).

    Spark's tasks write in transactions of their own, so rows go to a staging table first, which
    every micro-batch overwrites.  ``tables`` maps ``alerts`` and ``summaries`` to the names of the tables.
    """

    def __init__(self, url: str, properties: dict[str, str], tables: dict[str, str]):
        self.url, self.properties, self.tables = url, properties, tables

    def deliver(self, rows: DataFrame, table: str, key: str) -> None:
        name = self.tables[table]
        columns = [c for c in rows.columns if c not in ("id", "created_at")]  # the database fills these
        rows.select(columns).write.mode("overwrite").jdbc(self.url, f"{name}_staged", properties=self.properties)
        connection = rows.sparkSession.sparkContext._jvm.java.sql.DriverManager.getConnection(
            self.url, self.properties.get("user"), self.properties.get("password"))
        try:
            add_staged(connection, f"{name}_staged", name, columns, key)
        finally:
            connection.close()

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        return read_rows(spark, self.url, self.tables[table], self.properties)


def read_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Read a stored table, split over ``partitions`` ranges of an integer
    column when one is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
