"""Convert features and models between Spark's Arrow representation and NumPy."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from surgecast.models.ensemble import Forest, Tree, TreeEnsemble, tree_from_fields

TREE_FIELDS = [
    ("split_feature", pa.list_(pa.int32())),
    ("threshold", pa.list_(pa.float32())),
    ("yes_child", pa.list_(pa.int32())),
    ("no_child", pa.list_(pa.int32())),
    ("leaf_value", pa.list_(pa.float64())),
    ("gain", pa.list_(pa.float64())),
    ("cover", pa.list_(pa.int64())),
]
MODEL_FIELDS = [
    ("features", pa.list_(pa.string())),
    ("base_score", pa.float64()),
    ("trees", pa.list_(pa.struct(TREE_FIELDS))),
]


def to_batch(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Build the model input matrix from one Arrow column per feature."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float32
    )


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert a matrix with one column per example to one Arrow list per example."""
    list_size, n_examples = values.shape
    offsets = np.arange(n_examples + 1, dtype=np.int32) * list_size
    return pa.ListArray.from_arrays(offsets, values.T.ravel())


def model_to_record(model: TreeEnsemble) -> dict:
    """Convert a model to a record matching :data:`MODEL_FIELDS`."""
    trees = [tree._asdict() for tree in model.trees]
    return {"features": model.features, "base_score": model.base_score, "trees": trees}


def model_from_record(record) -> TreeEnsemble:
    """Rebuild a model from a record produced by :func:`model_to_record`."""
    trees = tuple(tree_from_fields(tree) for tree in record["trees"])
    return TreeEnsemble(tuple(record["features"]), record["base_score"], trees)


def pack_forest(forest: Forest) -> bytes:
    """Serialize a forest as a compressed NumPy archive, for tables with one model per series."""
    fields = {
        name: values.astype(list_type.value_type.to_pandas_dtype())
        for (name, list_type), values in zip(TREE_FIELDS, forest.nodes)
    }
    buffer = io.BytesIO()
    # Use the fastest compression level (about 10% larger), which NumPy's writer does not expose.
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, values in ({"ends": forest.ends} | fields).items():
            with archive.open(f"{name}.npy", "w") as file:
                np.save(file, values)
    return buffer.getvalue()


def unpack_forest(packed: bytes) -> Forest:
    """Deserialize a forest written by :func:`pack_forest`."""
    archive = np.load(io.BytesIO(packed))
    return Forest(Tree(*[archive[name] for name in Tree._fields]), archive["ends"])


def pack_trees(trees: Sequence[Tree]) -> bytes:
    """Concatenate individual trees and serialize them with :func:`pack_forest`."""
    nodes = Tree(
        *[np.array(list(chain.from_iterable(values))) for values in zip(*trees)]
    )
    return pack_forest(Forest(nodes, np.cumsum([len(tree.cover) for tree in trees])))


def unpack_trees(packed: bytes) -> tuple[Tree, ...]:
    """Deserialize trees written by :func:`pack_trees`."""
    return unpack_forest(packed).trees()
