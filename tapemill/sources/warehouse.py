"""Manage the tables stored at ``ROOT/NAMESPACE/TABLE`` and publish them to the SQL catalog."""

from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapemill.sources.files import FileSystem
from tapemill.sources.scratch import new_scratch_path
from tapemill.sources.tables import WRITE_VERSION_COLUMN, Progress, Table, TableSpec


class Warehouse:
    """The tables under ``root``. ``prefix`` avoids namespace collisions in a shared catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._outbox = f"{self.root}/_outbox"
        self._tables: dict[TableSpec, Table] = {}
        self._catalogued: dict[str, set[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse under the shared checkpoint directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}_"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return a table at its latest version. It reads as empty until it is first written."""
        if spec not in self._tables:
            path = f"{self.root}/{spec.namespace}/{spec.name}"
            self._tables[spec] = Table(self.spark, path, spec)
        self._tables[spec].catch_up()
        return self._tables[spec]

    def append_routed(
        self,
        df: DataFrame,
        route_column: str,
        specs: Mapping[str, TableSpec],
        progress: Progress,
    ) -> None:
        """Append each row to the table named in its ``route_column``, in a single pass.

        The target tables must have the same schema and partitioning.
        """
        staging_path = f"{self._outbox}/{uuid4().hex}"
        output_df = self.table(next(iter(specs.values()))).filed(df, route_column)
        output_df.write.partitionBy(route_column, "period").parquet(staging_path)
        for name, spec in specs.items():
            folder = f"{staging_path}/{route_column}={name}"
            if self._files.exists(folder):
                self.table(spec).adopt(folder, progress)

    def unused_folders(self, *specs: TableSpec) -> list[str]:
        """List the tables' unreferenced folders and the staging folders left by routed appends."""
        staging_names = (
            self._files.names_in(self._outbox)
            if self._files.exists(self._outbox)
            else []
        )
        table_folders = [
            folder for spec in specs for folder in self.table(spec).unused_folders()
        ]
        return [*table_folders, *[f"{self._outbox}/{name}" for name in staging_names]]

    def catalog_name(self, spec: TableSpec) -> str:
        """Return the qualified name under which ``publish`` registers a table."""
        return f"{self.prefix}{spec.namespace}.{spec.name}"

    def publish(self, *specs: TableSpec) -> None:
        """Register each table's current version in the catalog, creating namespaces as needed.

        Each table is switched atomically in one statement, so SQL readers see a complete snapshot.
        A ``rebuilt`` table is an external table that is repointed to its new folder. Any other is
        a view that selects the current folders from the external table ``NAME_files``.
        """
        self.create_namespaces(*sorted({spec.namespace for spec in specs}))
        for spec in specs:
            (self._publish_folder if spec.rebuilt else self._publish_selection)(
                self.table(spec)
            )

    def republish(self, *specs: TableSpec) -> None:
        """Republish the given tables, skipping any that this warehouse has not published before."""
        self.publish(*[spec for spec in specs if self._is_own(self.table(spec))])

    def create_namespaces(self, *namespaces: str) -> None:
        """Create this warehouse's namespaces in the catalog if they do not exist."""
        for name in namespaces:
            location = _quote_sql_string(f"{self.root}/{name}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{name} LOCATION {location}"
            )

    def define_view(self, name: str, query: str) -> None:
        """Create or alter a catalog view. ``CREATE OR REPLACE`` would briefly drop it."""
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {name} AS {query}")

    def _publish_folder(self, table: Table) -> None:
        (load,) = {folder.partition("/")[0] for folder in table.version.folders} or {
            "empty"
        }
        folder = f"{table.path}/{load}"
        self._files.make_folder(folder)
        storage_clause = f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(folder)}"
        self._create_own(table, f"({table.spec.schema}) {storage_clause}")
        self.spark.sql(
            f"ALTER TABLE {self._external_name(table)} SET LOCATION {_quote_sql_string(folder)}"
        )

    def _publish_selection(self, table: Table) -> None:
        spec = table.spec
        external_name = self._external_name(table)
        folders = table.version.folders
        self._create_own(
            table,
            f"""({spec.stored_schema}, load string, period string) USING parquet
            PARTITIONED BY (load, period) LOCATION {_quote_sql_string(table.path)}""",
        )
        if added_folders := set(folders) - self._catalogued.get(external_name, set()):
            self.spark.sql(
                f"ALTER TABLE {external_name} ADD IF NOT EXISTS {' '.join(_to_partition_clauses(added_folders))}"
            )
        self._catalogued[external_name] = set(folders)
        folder_literals = ", ".join(map(_quote_sql_string, folders)) or "NULL"
        source_sql = f"{external_name} WHERE concat('load=', load, '/period=', period) IN ({folder_literals})"
        if spec.layered:
            window_spec = f"PARTITION BY period, {', '.join(spec.key)} ORDER BY {WRITE_VERSION_COLUMN} DESC"
            source_sql = f"(SELECT *, row_number() OVER ({window_spec}) AS place FROM {source_sql}) WHERE place = 1"
        columns = ", ".join(StructType.fromDDL(spec.schema).names)
        self.define_view(
            self.catalog_name(spec), f"SELECT {columns}, period FROM {source_sql}"
        )

    def _external_name(self, table: Table) -> str:
        return self.catalog_name(table.spec) + ("" if table.spec.rebuilt else "_files")

    def _create_own(self, table: Table, definition: str) -> None:
        """Create the external table if missing; raise if this warehouse does not own the name."""
        name = self._external_name(table)
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE TABLE {name} {definition}")
            self._catalogued.pop(name, None)
        elif not self._is_own(table):
            raise ValueError(
                f"{name} does not belong to {self.root}; choose another prefix"
            )

    def _is_own(self, table: Table) -> bool:
        name = self._external_name(table)
        if not self.spark.catalog.tableExists(name):
            return False
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata["Type"] != "EXTERNAL":
            return False
        return f"{self._files.qualified(metadata['Location'])}/".startswith(
            f"{table.path}/"
        )


def _to_partition_clauses(folders: Collection[str]) -> list[str]:
    """Convert folder paths such as ``load=a/period=b`` to SQL partition clauses."""
    clauses = []
    for folder in sorted(folders):
        load, period = (part.partition("=")[2] for part in folder.split("/"))
        clauses.append(
            f"PARTITION (load = {_quote_sql_string(load)}, period = {_quote_sql_string(period)})"
        )
    return clauses


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
