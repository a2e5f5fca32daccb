"""A random forest whose trees are trained in parallel across the cluster.

Spark samples the training rows into one bootstrap bag per tree and shuffles each bag to the task that fits that tree.
A task holds one bag at a time, and no node statistics are exchanged. All sampling is determined by the seed and the
row values, so the forest is independent of both the input partitioning and the number of cores.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clicktrail.contract import SHOP_CONTRACT, Contract
from clicktrail.functions.literals import sql_literal
from clicktrail.functions.numeric import class_index
from clicktrail.models.base import SEED, Classifier, require_classes
from clicktrail.models.encoding import FeatureEncoding
from clicktrail.models.trees import Tree, fit_tree, average_tree_probabilities
from clicktrail.operators.counting import count_by
from clicktrail.operators.features import (
    CATEGORICAL_PREDICTORS,
    LABEL,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)
from clicktrail.session import run_concurrently
from clicktrail.sources.shipping import ship_package
from clicktrail.sources.storage import Location, materialize, short_lived_scratch

MAX_BROADCAST_BYTES = 1 << 30

# Use more tasks than cores, so that a straggler or failed task delays only a few trees.
TASKS_PER_CORE = 5

# Approximate number of rows a task scores each time it deserializes the trees. Their predictors take 25 MB.
SCORED_AT_ONCE = 1 << 19

_DRAW_BATCH_SIZE = 1 << 20
_BAG_SCHEMA = "tree int, examples binary"
_TREE_SCHEMA = f"tree int, {', '.join(f'{name} binary' for name in Tree._fields)}"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The minimum leaf size is one row, and `max_depth=None` means unlimited depth.

    Each tree has its own bag, sampled with replacement from all training rows. The expected bag size is the row
    count, capped at `max_rows`. A fully grown tree has about one node per two rows, so the cap bounds task memory
    and model size, while the forest as a whole still sees up to `trees * max_rows` distinct rows.
    """

    trees: int = 200
    max_depth: int | None = 20
    seed: int = SEED
    max_rows: int = 50_000


@dataclass(frozen=True)
class BootstrapSample:
    """The materialized distinct rows sampled into at least one bag, reusable for forests of any depth.

    This is a balanced bootstrap: each row's draw count is its expected count, stochastically rounded, and each draw is
    assigned to a random tree. Sampling takes a single pass, and unsampled rows need no further work.
    """

    classes: Sequence[int]
    encoding: FeatureEncoding
    settings: ForestSettings
    drawn: DataFrame

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        settings: ForestSettings,
        contract: Contract = SHOP_CONTRACT,
    ) -> BootstrapSample:
        encoding, class_counts = run_concurrently(
            train_df.sparkSession,
            lambda: FeatureEncoding.fit(train_df, numeric=()),
            lambda: dict(count_by(train_df, [LABEL], "copies").collect()),
        )
        require_classes(list(class_counts), contract.classes)
        draws_per_row = settings.trees * min(
            1.0, settings.max_rows / sum(class_counts.values())
        )
        hashed_df = count_by(train_df, [*PREDICTORS, LABEL], "copies").selectExpr(
            *(f"{expr} AS {name}" for name, expr in zip(PREDICTORS, _values(encoding))),
            f"{class_index(LABEL, contract.classes)} AS {LABEL}",
            f"xxhash64({sql_literal(settings.seed)}, {', '.join(PREDICTORS)}, {LABEL}) AS luck",
            "copies",
        )
        draws_expr = f"floor(copies * {sql_literal(draws_per_row)} + shiftrightunsigned(luck, 11) / {1 << 53}D) AS draws"
        sampled_df = materialize(
            hashed_df.selectExpr("*", draws_expr).where("draws > 0").drop("copies")
        )
        return cls(list(contract.classes), encoding, settings, sampled_df)

    @property
    def _example(self) -> np.dtype:
        """The record dtype of a shuffled row. A task packs its rows for each tree into a single binary value."""
        code_dtype = np.min_scalar_type(
            max(len(self.classes), *map(len, self.encoding.levels.values()))
        )
        return np.dtype(
            [
                (name, np.float32 if name in NUMERIC_PREDICTORS else code_dtype)
                for name in (*PREDICTORS, LABEL)
            ]
        )

    def bags(self, cores: int | None = None) -> DataFrame:
        """Return each tree's bag in chunks, partitioned by tree for `cores` (default: the cluster's parallelism)."""
        n_trees = self.settings.trees
        record_dtype = self._example

        def assign_to_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.rec.fromarrays(
                    [batch[name].to_numpy() for name in record_dtype.names],
                    record_dtype,
                )
                rows = np.asarray(rows).view(f"V{record_dtype.itemsize}")
                row_hashes = batch["luck"].to_numpy()
                draw_ends = np.cumsum(batch["draws"].to_numpy())
                for start in range(0, draw_ends[-1], _DRAW_BATCH_SIZE):
                    draw_ids = np.arange(
                        start, min(start + _DRAW_BATCH_SIZE, draw_ends[-1])
                    )
                    row_indices = np.searchsorted(draw_ends, draw_ids, "right")
                    tree_ids = (
                        _splitmix64_finalize(
                            row_hashes[row_indices]
                            + (draw_ends[row_indices] - draw_ids)
                        )
                        % n_trees
                    )
                    order = np.argsort(
                        tree_ids.astype(np.min_scalar_type(n_trees)), kind="stable"
                    )
                    chunk_sizes = np.bincount(tree_ids.view(np.int64))
                    chunks = np.split(
                        rows.take(row_indices[order]),
                        np.cumsum(chunk_sizes[chunk_sizes > 0])[:-1],
                    )
                    chunk_tree_ids = pa.array(np.flatnonzero(chunk_sizes), pa.int32())
                    yield pa.record_batch(
                        {
                            "tree": chunk_tree_ids,
                            "examples": [chunk.tobytes() for chunk in chunks],
                        }
                    )

        ship_package(self.drawn.sparkSession)
        n_partitions = min(
            n_trees,
            TASKS_PER_CORE
            * (cores or self.drawn.sparkSession.sparkContext.defaultParallelism),
        )
        return self.drawn.mapInArrow(assign_to_trees, _BAG_SCHEMA).repartitionById(
            n_partitions, "tree"
        )

    def grow(self, max_depth: int | None, cores: int | None = None) -> ForestModel:
        record_dtype = self._example
        seed = self.settings.seed
        n_classes = len(self.classes)
        n_levels = [len(self.encoding.levels[name]) for name in CATEGORICAL_PREDICTORS]

        def fit_tree_on_bag(bag: pa.Table) -> pa.Table:
            rows = np.frombuffer(b"".join(bag["examples"].to_pylist()), record_dtype)
            features = np.array([rows[name] for name in PREDICTORS], np.float32)
            rng = np.random.default_rng([seed % (1 << 64), bag["tree"][0].as_py()])
            tree = fit_tree(features, rows[LABEL], n_levels, n_classes, max_depth, rng)
            return pa.table(
                [bag["tree"][:1], *([field] for field in tree.packed())],
                ["tree", *Tree._fields],
            )

        tree_table = (
            self.bags(cores)
            .groupBy("tree")
            .applyInArrow(fit_tree_on_bag, _TREE_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )
        return ForestModel(
            self.classes,
            self.encoding,
            replace(self.settings, max_depth=max_depth),
            tree_table,
        )


@dataclass(frozen=True, eq=False)
class ForestModel(Classifier):
    """A fitted random forest with one serialized tree per row of `table`.

    Trees split on the categorical levels of `encoding` and on the unscaled numeric predictors.
    """

    family = "random_forest"

    classes: Sequence[int]
    encoding: FeatureEncoding
    settings: ForestSettings
    table: pa.Table

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: ForestSettings | None = None,
        contract: Contract = SHOP_CONTRACT,
    ) -> ForestModel:
        settings = settings or ForestSettings()
        with short_lived_scratch():
            return BootstrapSample.of(train_df, settings, contract).grow(
                settings.max_depth
            )

    @property
    def hyperparameters(self) -> dict[str, Any]:
        return asdict(self.settings)

    @property
    def trees(self) -> list[Tree]:
        return list(_unpack_trees(self.table))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        if self.table.nbytes > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a forest of {self.table.nbytes} bytes is too large to score with; lower max_rows"
            )
        ship_package(df.sparkSession)
        trees_broadcast = df.sparkSession.sparkContext.broadcast(self.table)

        @arrow_udf("array<double>")
        def predict_proba(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for matrices in _iter_feature_matrices(batches):
                probs = average_tree_probabilities(
                    _unpack_trees(trees_broadcast.value),
                    np.hstack(matrices),
                    len(CATEGORICAL_PREDICTORS),
                )
                for batch_probs in np.split(
                    probs, np.cumsum([matrix.shape[1] for matrix in matrices])[:-1]
                ):
                    yield pa.FixedSizeListArray.from_arrays(
                        batch_probs.ravel(), batch_probs.shape[1]
                    ).cast(pa.list_(pa.float64()))

        return df.withColumn(
            "probabilities", predict_proba(*map(F.expr, _values(self.encoding)))
        )

    def save(self, folder: Location) -> None:
        metadata = {
            "classes": self.classes,
            "encoding": asdict(self.encoding),
            "settings": asdict(self.settings),
        }
        (folder / "forest.json").write_json(metadata)
        buffer = io.BytesIO()
        pq.write_table(
            self.table,
            buffer,
            compression="none",
            use_dictionary=False,
            write_statistics=False,
        )
        (folder / "trees.parquet").write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, folder: Location) -> ForestModel:
        metadata = (folder / "forest.json").read_json()
        table = pq.ParquetFile(
            pa.BufferReader((folder / "trees.parquet").read_bytes())
        ).read()
        return cls(
            metadata["classes"],
            FeatureEncoding(**metadata["encoding"]),
            ForestSettings(**metadata["settings"]),
            table,
        )


def _values(encoding: FeatureEncoding) -> list[str]:
    """Return SQL expressions that encode the predictors as tree input features."""
    return [
        *(f"int({encoding.level_number(name)})" for name in CATEGORICAL_PREDICTORS),
        *(f"float({name})" for name in NUMERIC_PREDICTORS),
    ]


def _iter_feature_matrices(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[list[np.ndarray]]:
    """Convert each batch to a feature matrix and yield the matrices in groups of about `SCORED_AT_ONCE` rows."""
    matrices, n_rows = [], 0
    for predictors in batches:
        matrices.append(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in predictors],
                np.float32,
            )
        )
        n_rows += len(predictors[0])
        if n_rows >= SCORED_AT_ONCE:
            yield matrices
            matrices, n_rows = [], 0
    if matrices:
        yield matrices


def _unpack_trees(table: pa.Table) -> Iterator[Tree]:
    return (
        Tree.unpacked([field.as_py() for field in row])
        for row in zip(*table.select(Tree._fields).columns)
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which maps consecutive integers to uncorrelated hashes."""
    values = values.view(np.uint64)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values
