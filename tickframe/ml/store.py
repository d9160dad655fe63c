"""Model registry backed by two plain Parquet tables: model versions and tree nodes.

Models are keyed by name and version, and each name is versioned independently. Jobs that don't specify a model load
the latest version of the active name. Saving under another name never changes the active name; only ``use`` does.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickframe.ml.trees import Ensemble, build_ensemble, is_whole
from tickframe.operators.columns import conform_to_schema
from tickframe.schemas import (
    MODEL_NODES_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    STRING,
    TREE_NODES_SCHEMA,
)
from tickframe.sources.folders import Folder, versioned_name
from tickframe.sources.tables import create_empty_df

log = logging.getLogger(__name__)

DEFAULT_MODEL_NAME = "next_day_direction_trees"
# Loaded models are sent to every task, so their size is capped. 300 trees of depth 4 have 9,300 nodes.
MAX_LOADED_NODES = 2_000_000

# Legacy nodes have no model name; they were written when versions were unique across all models.
_NAMED_NODES_SCHEMA = StructType(
    [*MODEL_NODES_SCHEMA, StructField("model_name", STRING)]
)


class SavedModel(NamedTuple):
    name: str
    version: int
    ensemble: Ensemble

    def version_column(self) -> Column:
        """Return the version as a literal ``model_version`` column."""
        return F.lit(self.version).cast("bigint").alias("model_version")

    def key_columns(self) -> tuple[Column, Column]:
        """Return literal ``model_name`` and ``model_version`` columns."""
        return F.lit(self.name).alias("model_name"), self.version_column()


class ModelStore:
    """Append-only model registry stored in one directory. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Activation log: one numbered file is written each time the active name is set.
        self._choices = Folder(spark, path) / "name_in_use"

    def versions(self, name: str | None = None) -> DataFrame:
        """Return one row per model version with its ordered input names, optionally filtered by ``name``."""
        versions = self._read("model_versions", MODEL_VERSIONS_SCHEMA)
        return versions if name is None else versions.where(F.col("model_name") == name)

    def nodes(self, name: str | None = None) -> DataFrame:
        """Return one row per tree node, optionally filtered by model ``name``."""
        nodes = self._read("model_nodes", _NAMED_NODES_SCHEMA)
        return nodes if name is None else nodes.where(F.col("model_name") == name)

    def report_path(self, version: int, name: str = DEFAULT_MODEL_NAME) -> str:
        """Return the directory for a model's reports: metrics, schemas and leakage checks."""
        return f"{self.path}/reports/{versioned_name(name, version)}"

    def describe(self, version: int | None = None, name: str | None = None) -> Row:
        """Return a model's metadata row, defaulting to the active name and the latest version.

        With no given or active name, only the version is used. The next save first activates the highest version's name.
        """
        name = self._chosen_name() if name is None else name
        versions = self.versions(name)
        if version is not None:
            versions = versions.where(F.col("model_version") == version)
        version_row = versions.orderBy(
            F.desc("model_version"), "registered_at", "model_name"
        ).first()
        if version_row is None:
            criteria = [
                "model",
                name is not None and f"named {name!r}",
                version is not None and f"of version {version}",
            ]
            raise LookupError(
                f"There is no {' '.join(filter(None, criteria))} in {self.path}"
            )
        return version_row

    def load(self, version: int | None = None, name: str | None = None) -> SavedModel:
        """Load the model resolved by ``describe``, including its trees."""
        version_row = self.describe(version, name)
        name = version_row.model_name
        version = version_row.model_version
        nodes = self._node_rows(version_row)
        if n_corrupt := sum(not is_whole(node) for node in nodes):
            log.warning(
                "Version %d of %s has %d damaged nodes; its scores are unreliable",
                version,
                name,
                n_corrupt,
            )
        return SavedModel(
            name,
            version,
            build_ensemble(version_row.feature_names, version_row.base_margin, nodes),
        )

    def save(self, model: Ensemble, name: str = DEFAULT_MODEL_NAME) -> int:
        """Save the model as the next version of ``name`` and return that version. The first name saved stays active.

        The version row is written last, so a partially saved model is never loaded, and its
        version number isn't reused.
        """
        return self._add(name, model.input_names, model.base_margin, model.node_rows())

    def adopt(self, source: "ModelStore", version_row: Row, name: str) -> int:
        """Like ``save``, but copy a model from this or another store, given its ``versions`` row. Nodes are copied as is."""
        return self._add(
            name,
            version_row.feature_names,
            version_row.base_margin,
            source._node_rows(version_row),
        )

    def use(self, name: str) -> None:
        """Set the active model name, which must have a saved version."""
        self._choose(self.describe(name=name).model_name)

    def copy_to(self, path: str) -> "ModelStore":
        """Copy all models to a new store, preserving their names, versions and the active name."""
        target = ModelStore(self.spark, path)
        fill_missing_model_names(self.nodes(), self.versions()).write.parquet(
            target._table_path("model_nodes")
        )
        self.versions().write.parquet(target._table_path("model_versions"))
        if (name := self._chosen_name()) is not None:
            target._choose(name)
        return target

    def _node_rows(self, version_row: Row) -> list[dict]:
        name = version_row.model_name
        version = version_row.model_version
        is_model_node = (F.col("model_version") == version) & (
            F.coalesce("model_name", F.lit(name)) == name
        )
        nodes = (
            self.nodes()
            .where(is_model_node)
            .limit(MAX_LOADED_NODES + 1)
            .toArrow()
            .to_pylist()
        )
        if len(nodes) > MAX_LOADED_NODES:
            raise ValueError(
                f"Version {version} of {name} has more than {MAX_LOADED_NODES} nodes"
            )
        return [node for node in nodes if node["model_name"] == name] or nodes

    def _add(
        self,
        name: str,
        input_names: Sequence[str],
        base_margin: float,
        node_rows: list[dict],
    ) -> int:
        if self._chosen_name() is None and not self.versions().isEmpty():
            self._choose(self.describe().model_name)
        existing = self.versions().unionByName(self.nodes(), allowMissingColumns=True)
        name_versions = F.when(F.col("model_name") == name, F.col("model_version"))
        version, first_id = (
            (max_id or 0) + 1
            for max_id in existing.agg(F.max(name_versions), F.max("node_id")).first()
        )
        id_offset = first_id - min((node["node_id"] for node in node_rows), default=0)
        id_columns = {
            key: F.col(key) + id_offset for key in ("node_id", "left_id", "right_id")
        }
        model_key = {"model_version": version, "model_name": name}
        nodes = self._frame(node_rows, TREE_NODES_SCHEMA).withColumns(id_columns)
        self._append(
            "model_nodes",
            nodes.withColumns({key: F.lit(value) for key, value in model_key.items()}),
        )
        metadata = {
            "feature_names": input_names,
            "base_margin": base_margin,
            "registered_at": datetime.now(timezone.utc),
        }
        self._append(
            "model_versions", self._frame([model_key | metadata], MODEL_VERSIONS_SCHEMA)
        )
        return version

    def _chosen_name(self) -> str | None:
        file_names = self._choices.names()
        return (
            (self._choices / max(file_names, key=int)).read_text()
            if file_names
            else None
        )

    def _choose(self, name: str) -> None:
        (self._choices / str(len(self._choices.names()) + 1)).write_text(name)

    def _table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self._table_path(name)
        if not Folder(self.spark, path).exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _frame(self, rows: list[dict], schema: StructType) -> DataFrame:
        return self.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    def _append(self, name: str, df: DataFrame) -> None:
        schema = _NAMED_NODES_SCHEMA if name == "model_nodes" else MODEL_VERSIONS_SCHEMA
        conform_to_schema(df, schema).hint("rebalance").write.mode("append").parquet(
            self._table_path(name)
        )


def use_model(spark: SparkSession, model_path: str, model_name: str) -> None:
    """Set the active model name. Jobs that don't specify a model will load its latest version."""
    ModelStore(spark, model_path).use(model_name)


def matches_model(name: str, version: int) -> Column:
    """Return a predicate matching rows with the given model name and version."""
    return (F.col("model_name") == name) & (F.col("model_version") == version)


def fill_missing_model_names(nodes: DataFrame, versions: DataFrame) -> DataFrame:
    """Backfill null model names in ``nodes`` from the earliest model registered with the same version."""
    earliest_name = F.min_by(
        "model_name", F.struct("registered_at", "model_name")
    ).alias("_first_name")
    joined = nodes.join(
        versions.groupBy("model_version").agg(earliest_name), "model_version", "left"
    )
    return joined.withColumn(
        "model_name", F.coalesce("model_name", "_first_name")
    ).drop("_first_name")
