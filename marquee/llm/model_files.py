"""Model persistence, so that a model can be trained once and score every incoming batch consistently.

``model.json`` stores the model's fields, with NumPy arrays serialized as dtype, shape and Base64 bytes. It is written
last and serves as the commit marker. DataFrame fields can be arbitrarily large, so they are stored alongside it as
Parquet. Loading a model never executes stored code.
"""

import json
from base64 import b64decode, b64encode
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import FileSystemClient

_MODEL_FILE = "model.json"


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a fully written model."""
    return FileSystemClient(spark, folder).exists(f"{folder}/{_MODEL_FILE}")


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Save a language identification, PII, quality or likelihood model to a new folder."""
    fs = FileSystemClient(spark, folder)
    if fs.matching(f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    payload = {"kind": type(model).__name__, "fields": _encode(model, folder)}
    fs.create_text(f"{folder}/{_MODEL_FILE}", json.dumps(payload))


def load_model[Model](
    spark: SparkSession, model_class: type[Model], folder: str
) -> Model:
    """Load a model written by ``save_model``, which must be a ``model_class``. Results match the original exactly."""
    payload = json.loads(
        FileSystemClient(spark, folder).read_text(f"{folder}/{_MODEL_FILE}")
    )
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{folder} holds a {payload['kind']}, not a {model_class.__name__}."
        )
    return _decode(spark, model_class, payload["fields"], folder)


def _encode(value: Any, path: str) -> Any:
    if is_dataclass(value):
        return {
            field.name: _encode(getattr(value, field.name), f"{path}/{field.name}")
            for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.str,
            "shape": value.shape,
            "bytes": b64encode(value.tobytes()).decode(),
        }
    if isinstance(value, pa.Array):
        return {"type": str(value.type), "values": value.to_pylist()}
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return None
    return value


def _decode(spark: SparkSession, cls: type, payload: Any, path: str) -> Any:
    if is_dataclass(cls):
        return cls(
            *(
                _decode(spark, field.type, payload[field.name], f"{path}/{field.name}")
                for field in fields(cls)
            )
        )
    if cls is np.ndarray:
        return np.frombuffer(b64decode(payload["bytes"]), payload["dtype"]).reshape(
            payload["shape"]
        )
    if cls is pa.Array:
        return pa.array(payload["values"], pa.type_for_alias(payload["type"]))
    return spark.read.parquet(path) if cls is DataFrame else payload
