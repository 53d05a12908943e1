"""Saving a fitted model or a built index, so that later jobs can apply it to other corpora.

The folder holds only Parquet: one row with the settings as JSON and the numpy arrays, and a table for an index's
entries. Nothing is pickled, so loading a folder from elsewhere runs no code of its choosing.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from motefield.llm.convnet import ConvNet, NetShape
from motefield.llm.language import FilterShape, LanguageFilters
from motefield.llm.markov import MarkovModel
from motefield.llm.neighbours import IndexShape, PermutationIndex
from motefield.llm.toxicity import ToxicityModel
from motefield.llm.urls import UrlModel

Model = TypeVar("Model", LanguageFilters, PermutationIndex, ToxicityModel, UrlModel)

_COMPONENT_CLASSES = (ConvNet, FilterShape, IndexShape, MarkovModel, NetShape)
_CLASSES_BY_NAME = {
    kind.__name__: kind for kind in (*Model.__constraints__, *_COMPONENT_CLASSES)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a folder that holds none. Its description is written last, so half a model cannot be loaded."""
    arrays: dict[str, np.ndarray] = {}

    def described(name: str, value: object) -> list:
        if isinstance(value, np.ndarray):
            arrays[name] = value
            return ["array", name]
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}")
            return ["table", name]
        if type(value) in _CLASSES_BY_NAME.values():
            return [
                type(value).__name__,
                {
                    key: described(f"{name}-{key}", part)
                    for key, part in vars(value).items()
                },
            ]
        return ["tuple" if isinstance(value, tuple) else "plain", value]

    description = json.dumps(described("model", model))
    packed = io.BytesIO()
    np.savez_compressed(packed, **arrays)
    row = pa.table({"description": [description], "arrays": [packed.getvalue()]})
    spark.createDataFrame(row).write.parquet(f"{path}/model")


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """The model that :func:`save_model` wrote. Raises ``ValueError`` if it is not of this ``kind``."""
    description, packed = spark.read.parquet(f"{path}/model").first()
    found, content = json.loads(description)
    if found != kind.__name__:
        raise ValueError(f"{path} holds a {found}, not a {kind.__name__}")
    arrays: Mapping[str, np.ndarray] = np.load(io.BytesIO(packed), allow_pickle=False)
    readers = {
        "array": lambda name: arrays[name],
        "table": lambda name: spark.read.parquet(f"{path}/{name}"),
        "tuple": tuple,
        "plain": lambda value: value,
    }

    def restored(form: str, value):
        if form in readers:
            return readers[form](value)
        instance = object.__new__(_CLASSES_BY_NAME[form])
        vars(instance).update({key: restored(*part) for key, part in value.items()})
        return instance

    return restored(found, content)
