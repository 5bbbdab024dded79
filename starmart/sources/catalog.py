"""Warehouse tables: create, drop, read, replace and append.

Tables are Parquet tables registered in the session catalog under one database, each
stored in its own folder below a root.  Writes are positional (``insertInto``), so every
write first conforms the DataFrame to the stored table's schema by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.relational import conform_schema
from starmart.session import path_exists, remove_dir, scratch_dir


class MissingTable(RuntimeError):
    """A load needs a table that has not been created or loaded."""


class Warehouse:
    """A set of named tables in one catalog database with storage below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        # Whether the root was made for this object alone.
        self.own = False
        # Folders of tables that this object brought into use, oldest first.
        self.replaced: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_db'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in the session's shared scratch folder."""
        safe = "".join(ch if ch.isalnum() else "_" for ch in label)
        made = cls(spark, scratch_dir(spark, safe), f"starmart_{safe}_{uuid.uuid4().hex[:10]}")
        made.own = True
        return made

    @contextmanager
    def replacement(self, names: Iterable[str]) -> Iterator[Warehouse]:
        """A new, empty warehouse to load tables into, which then take the place of this one's.

        Readers see the old tables until the block ends without an error and all the named tables
        are there.  Then each name is switched to its new table in the catalog alone.  If anything
        fails, all names keep, or get back, their old tables, and what the block stored is removed.
        The tables replaced last stay on disk, so queries that read them can finish."""
        version = uuid.uuid4().hex[:12]
        new = Warehouse(self.spark, f"{self.root}/version-{version}", f"{self.database}_{version}")
        names = list(names)
        before = {name: self.stored_at(name) for name in names if self.exists(name)}
        try:
            yield new
            missing = [name for name in names if not new.exists(name)]
            if missing:
                raise MissingTable(f"the replacement lacks {', '.join(missing)}")
            for name in names:
                self.switch(name, new.schema(name), new.location(name))
        except BaseException:
            for name in names:
                if name in before and self.stored_at(name) != before[name]:
                    self.switch(name, new.schema(name), before[name])
                elif name not in before:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            remove_dir(self.spark, new.root)
            raise
        finally:
            self.spark.sql(f"DROP DATABASE `{new.database}` CASCADE")
        self.replaced.append(new.root)
        while len(self.replaced) > 2:
            remove_dir(self.spark, self.replaced.pop(0))

    def stored_at(self, name: str) -> str:
        """The folder that a table's rows are read from now."""
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def switch(self, name: str, schema: StructType, location: str) -> None:
        """Let a name stand for the table stored in another folder."""
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self.create_table(name, schema, location=location)

    def remove(self) -> None:
        """Drop the database with all its tables, and remove the rows of a warehouse made by
        :meth:`fresh`.  Those of any other stay in storage."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        if self.own:
            remove_dir(self.spark, self.root)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table is registered in this warehouse's catalog database."""
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def attach(self, name: str) -> bool:
        """Register a table that an earlier session stored below the root (its catalog entry
        is gone when the catalog lives in memory); False when no stored rows are found."""
        if self.exists(name):
            return True
        try:
            stored = self.spark.read.parquet(self.location(name)).schema
        except AnalysisException:
            return False
        self.create_table(name, stored)
        return True

    def create_table(self, name: str, schema: StructType, bucket_by: str | None = None, buckets: int = 0,
                     location: str | None = None, partition_by: str | None = None) -> None:
        """CREATE TABLE IF NOT EXISTS, as Parquet, with the declared columns.

        With ``bucket_by`` the rows are stored hash-bucketed (and sorted) by that column, so
        later joins and groupings on it read the table in place instead of shuffling it.
        With ``partition_by`` each value of that column has a folder of its own, and a write
        replaces only the values that it has rows of.
        """
        if self.exists(name):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        clustered = ""
        if bucket_by:
            clustered = f" CLUSTERED BY (`{bucket_by}`) SORTED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
        if partition_by:
            clustered += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (`{partition_by}`)"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) "
            f"USING parquet{clustered} LOCATION '{location or self.location(name)}'"
        )
        if partition_by and path_exists(self.spark, location or self.location(name)):
            # An earlier session may have stored rows, which this catalog doesn't know yet.
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def create_view(self, name: str, query: str) -> None:
        """Let a name stand for the result of a query over stored tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def create_tables(self, schemas: dict[str, StructType], names: Iterable[str] | None = None) -> None:
        for name in names or schemas:
            self.create_table(name, schemas[name])

    def drop_tables(self, names: Iterable[str]) -> None:
        """Empty and drop each table that exists, here or stored by an earlier session.

        Emptying it first removes the rows from storage, so a table that is attached again
        later is empty and no load can use it."""
        for name in names:
            if self.attach(name):
                self.write(self.spark.createDataFrame([], self.schema(name)), name)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTable(f"table {name} does not exist in {self.database}")
        return self.spark.table(self.qualified(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", schema: StructType | None = None) -> DataFrame:
        """Replace (default) or append the table's rows, creating it when absent.

        Returns the stored table.  The DataFrame is conformed to the stored schema by
        column name first, because inserts are positional.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode {mode}")
        if not self.exists(name):
            self.create_table(name, schema or df.schema)
        stored = self.schema(name)
        conformed = conform_schema(df, stored, name)
        conformed.write.insertInto(self.qualified(name), overwrite=(mode == "overwrite"))
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        return self.write(df, name, mode="append")

    def row_count(self, name: str) -> int:
        return self.read(name).count()
