"""Path-based Parquet tables: read, replace in full, append, partitioned copy.

A :class:`TableStore` names tables under one root folder, one sub-folder per
table. Each replace writes a new version folder and then points the table at
it. Earlier versions stay, so frames that still read them keep working and a
plan may read the table it replaces.

An append may carry the id of its load. Its rows then lie in a folder of their own,
which the table lists under that id: a load that is repeated after a failure takes
the place of its first attempt, so its rows count once.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark import session


def read_source(spark: SparkSession, data_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` files.

    With ``schema`` the table is read with that fixed schema, columns by name.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames()) if schema is not None else df


class TableStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or session.warehouse_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointer(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_current")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        path, fs = self._pointer(name)
        return fs.exists(path)

    def _folders(self, name: str) -> dict[str, str]:
        """The table's folders: its current version under the key ``""``, and each load's under the load's id."""
        path, fs = self._pointer(name)
        stream = fs.open(path)
        try:
            text = bytes(self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
        finally:
            stream.close()
        return {load: folder for folder, _, load in (line.partition(" ") for line in text.split("\n"))}

    def version_path(self, name: str) -> str:
        """Folder of the table's current version."""
        return f"{self.path(name)}/{self._folders(name)['']}"

    def _point_to(self, name: str, folders: dict[str, str]) -> None:
        path, fs = self._pointer(name)
        out = fs.create(path, True)
        try:
            out.write(bytearray("\n".join(f"{folder} {load}".rstrip() for load, folder in folders.items()).encode()))
        finally:
            out.close()

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        with session.listing_parallelism(self.spark):
            df = reader.parquet(*[f"{self.path(name)}/{folder}" for folder in self._folders(name).values()])
        if schema is not None:
            # Partitioned tables put the partition column last; select by name.
            df = df.select(*schema.fieldNames())
        return df

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace the table ``name`` with ``df`` in full and return the table."""
        version = f"version-{uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.path(name)}/{version}")
        self._point_to(name, {"": version})
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None, load: str | None = None) -> None:
        """Append ``df`` to ``name``, creating it with ``schema`` if missing.

        Appending again with the same ``load``, an id without line breaks, replaces
        the rows of that load.
        """
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if not self.exists(name):
            self.replace(name, df if load is None else df.limit(0))
        elif load is None:
            df.write.mode("append").parquet(self.version_path(name))
        if load is not None:
            folder = f"load-{uuid4().hex}"
            df.write.parquet(f"{self.path(name)}/{folder}")
            self._point_to(name, self._folders(name) | {load: folder})
