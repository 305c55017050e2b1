"""Persist a trained classifier so that later batches are scored consistently without labels."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession

from factorpanel.sinks.table import Table


def load_or_train[Model](
    spark: SparkSession,
    model_dir: str | None,
    model_class: type[Model],
    train: Callable[[], Model],
) -> Model:
    """Load the model from ``model_dir``, first training and saving it if none exists.

    ``model_class`` is a named tuple of numbers and NumPy arrays, which is saved as one Parquet row
    and round-trips exactly. An interrupted save is treated as a missing model. A directory with any
    other content raises an error and is left unchanged. If ``model_dir`` is None, the model is
    trained but not saved.
    """
    if model_dir is None:
        return train()
    table = Table(spark, model_dir)
    if not table.exists():
        row = pa.table({name: [value] for name, value in train()._asdict().items()})
        table.replace(spark.createDataFrame(row), tag=model_class.__name__)
    elif not table.has_tag(model_class.__name__):
        raise ValueError(f"{model_dir} holds no {model_class.__name__}")
    saved = table.read().toArrow()
    return model_class(
        *(_unpack_scalar(saved[name][0]) for name in model_class._fields)
    )


def _unpack_scalar(scalar: pa.Scalar) -> object:
    return (
        scalar.values.to_numpy()
        if isinstance(scalar, pa.ListScalar)
        else scalar.as_py()
    )
