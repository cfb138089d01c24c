"""Model persistence. A model is stored as a feature table and a tree node table, always saved together."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallygrove.model.forest import Leaves, gini_importances, sort_nodes
from tallygrove.session import run_concurrently
from tallygrove.sources.schemas import SCHEMAS
from tallygrove.sources.storage import exists
from tallygrove.sources.tables import (
    create_local_table,
    input_path,
    next_release_path,
    read_input,
    releases,
    stamp_table,
    read_commit_marker,
    write_table,
)

# The model is sent to every executor, so these limits cap its size regardless of the training data.
MAX_ROWS = {"model_features": 100, "forest_nodes": 500_000}
MODEL_TABLES = tuple(MAX_ROWS)
CANDIDATE_TABLES = ("candidate_features", "candidate_nodes")


@dataclass(frozen=True, eq=False)
class Model:
    """A random forest with its ordered features and their fill values for imputation.

    A record goes to a node's left child if its value is at most the threshold. Leaves use -1 for
    the feature and child indices. The weights are the training weight of each class at the node.
    """

    fill_values: dict[str, float]
    nodes: pa.Table
    display_labels: dict[str, str] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.fill_values)

    @cached_property
    def leaves(self) -> Leaves:
        return Leaves.of(sort_nodes(self.nodes), len(self.features))

    @property
    def expected_value(self) -> float:
        """The base value. Adding a record's feature contributions to it gives the predicted probability."""
        return self.leaves.expected_value

    @property
    def importances(self) -> dict[str, float]:
        """The Gini importance of each feature, normalized to sum to 1."""
        importances = gini_importances(sort_nodes(self.nodes), len(self.features))
        return dict(zip(self.features, importances.tolist(), strict=True))

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, SCHEMAS["forest_nodes"])

    def feature_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (feature, feature_no, fill_value, self.display_labels.get(feature))
            for feature_no, (feature, fill_value) in enumerate(self.fill_values.items())
        ]
        return create_local_table(spark, rows, SCHEMAS["model_features"])


def save_model(
    spark: SparkSession,
    model: Model,
    model_dir: str,
    run_id: str | None = None,
    check: Callable[[Model], None] | None = None,
) -> Model:
    """Publish `model` as the current release in `model_dir` and return it as read back from storage.

    The new release is committed only after it is fully written and passes `check`.
    Jobs that call `load_model` during the save, or after a failed one, still get the previous model.
    """
    release_path = next_release_path(spark, model_dir)
    tables = {
        "model_features": model.feature_table(spark),
        "forest_nodes": model.node_table(spark),
    }
    run_concurrently(
        spark,
        lambda name: write_table(
            tables[name].coalesce(1), input_path(release_path, name)
        ),
        tables,
    )
    saved_model = _read_release(spark, release_path)
    if check:
        check(saved_model)
    stamp_table(spark, release_path, run_id or "")
    return saved_model


def load_model(
    spark: SparkSession, model_dir: str, tables: Sequence[str] = MODEL_TABLES
) -> Model:
    """Load the latest committed release in `model_dir`, falling back to the two model tables directly under it."""
    return _read_release(spark, _current_release(spark, model_dir), tables)


def load_fill_values(spark: SparkSession, model_dir: str) -> dict[str, float]:
    """Load only the model's fill values, in feature order."""
    return _extract_fill_values(
        _collect_model_table(
            spark,
            _current_release(spark, model_dir),
            "model_features",
            MAX_ROWS["model_features"],
        )
    )


def is_saved_by_run(spark: SparkSession, model_dir: str, run_id: str | None) -> bool:
    """Return whether the current model in `model_dir` was saved by the given run."""
    return (
        bool(run_id)
        and read_commit_marker(spark, _current_release(spark, model_dir)) == run_id
    )


def _read_release(
    spark: SparkSession, release_path: str, tables: Sequence[str] = MODEL_TABLES
) -> Model:
    row_limits = dict(zip(tables, MAX_ROWS.values(), strict=True))
    features, nodes = run_concurrently(
        spark,
        lambda name: _collect_model_table(spark, release_path, name, row_limits[name]),
        tables,
    )
    labels = {
        row["feature"]: row["display_label"]
        for row in features.to_pylist()
        if row["display_label"] is not None
    }
    return Model(_extract_fill_values(features), nodes, labels)


def _collect_model_table(
    spark: SparkSession, release_path: str, name: str, max_rows: int
) -> pa.Table:
    """Collect a model table, raising if it is missing, empty or too large to send to every executor."""
    if not exists(spark, input_path(release_path, name)):
        raise FileNotFoundError(
            f"No model in {release_path}: {name} is missing. Train a model first"
        )
    table = (
        read_input(spark, release_path, name).coalesce(1).limit(max_rows + 1).toArrow()
    )
    if not 0 < len(table) <= max_rows:
        raise ValueError(
            f"{name} in {release_path} must have between 1 and {max_rows} rows"
        )
    return table


def _extract_fill_values(features: pa.Table) -> dict[str, float]:
    rows = features.sort_by("feature_no").to_pylist()
    if [row["feature_no"] for row in rows] != list(range(len(rows))):
        raise ValueError("The model's features are not numbered from 0 without gaps")
    return {row["feature"]: row["fill_value"] for row in rows}


def _current_release(spark: SparkSession, model_dir: str) -> str:
    return next(
        (
            path
            for path in releases(spark, model_dir)
            if read_commit_marker(spark, path) is not None
        ),
        model_dir,
    )
