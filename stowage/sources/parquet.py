"""Parquet source and sink with declared schemas.

Tables are read with the schema the inventory declares.  A file missing a
declared column, or holding it with another type, is rejected instead of
being read as nulls, so a broken export cannot pass as an empty fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.inventory import Inventory
from stowage.schema import ALL_SCHEMAS, SNAPSHOT_SCHEMAS

# Physical types accepted for a declared column: a narrower integer is widened.
_COMPATIBLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name.lower(): f.dataType for f in found.fields}
    for field in declared.fields:
        t = have.get(field.name.lower())
        if t is None:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if not isinstance(t, _COMPATIBLE[type(field.dataType)]):
            raise SchemaMismatch(f"{name}: column {field.name} is {t.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table, checked against and cast to its declared schema."""
    declared = schema if schema is not None else ALL_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def load_inventory(spark: SparkSession, folder: str) -> Inventory:
    """The five snapshot tables stored as ``<folder>/<table>.parquet``."""
    return Inventory.from_tables(
        {name: read_table(spark, f"{folder}/{name}.parquet", name) for name in SNAPSHOT_SCHEMAS})


def load_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One request log stored as ``<folder>/<name>.parquet``."""
    return read_table(spark, f"{folder}/{name}.parquet", name)


def write_inventory(inv: Inventory, folder: str) -> None:
    """Write the five tables as ``<folder>/<table>`` parquet folders.

    The target must not be a folder the inventory is being read from: Spark
    cannot overwrite a table it is reading.
    """
    for name, df in inv.tables().items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


def read_inventory(spark: SparkSession, folder: str) -> Inventory:
    """Read an inventory written by :func:`write_inventory`."""
    return Inventory.from_tables(
        {name: read_table(spark, f"{folder}/{name}", name) for name in SNAPSHOT_SCHEMAS})
