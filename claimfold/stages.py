"""Base classes for ``pyspark.ml`` stages configured with dataclass fields instead of ``Param``s.

These stages work in a ``Pipeline`` and are saved and loaded like built-in stages, alone or with
their pipeline. A saved stage is a directory containing its tables, nested stages and a metadata
file for its fields. That file is written last, so a directory without it is incomplete.
"""

import dataclasses
from collections.abc import Mapping
from functools import reduce
from importlib import import_module
from itertools import count
from types import FunctionType
from typing import Any, Self

from pyspark import ml
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from claimfold.storage import join_path, read_metadata, write_metadata


class Stage(MLWritable, MLReadable):
    """Base class for pipeline stages declared as dataclasses."""

    def __post_init__(self) -> None:
        super().__init__()

    def stored_fields(self, spark: SparkSession) -> dict[str, Any]:
        """Return the fields to persist when the stage is saved."""
        return _fields(self)

    @classmethod
    def from_stored_fields(cls, **fields: Any) -> Self:
        """Reconstruct a stage from the output of :meth:`stored_fields`."""
        return cls(**fields)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class Estimator(Stage, ml.Estimator):
    """Base class for estimators declared as dataclasses."""


class Model(Stage, ml.Model):
    """Base class for dataclass models and for dataclass transformers that need no fitting."""


def describe(value: Any) -> Any:
    """Return the settings of a claimfold or Spark stage as plain data for comparison."""
    if isinstance(value, ml.param.Params) and not dataclasses.is_dataclass(value):
        # Exclude default output column names, which Spark derives from the stage's random uid.
        params = {param.name: item for param, item in value.extractParamMap().items()}
        stable_params = {
            name: item for name, item in params.items() if value.uid not in str(item)
        }
        return {"class": _get_qualified_name(type(value)), **describe(stable_params)}
    if dataclasses.is_dataclass(value):
        return {"class": _get_qualified_name(type(value)), **describe(_fields(value))}
    if isinstance(value, Mapping):
        return {str(key): describe(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [describe(item) for item in value]
    return _get_qualified_name(value) if isinstance(value, FunctionType) else str(value)


class _Writer(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self._stage = stage
        self._part_names = (f"part-{index}" for index in count())

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        write_metadata(self.sparkSession, path, self._stored(self._stage, path))

    def _stored(self, value: Any, path: str) -> Any:
        """Serialize a value to JSON data, saving DataFrames and Spark stages in subdirectories."""
        if dataclasses.is_dataclass(value):
            is_stage = isinstance(value, Stage)
            fields = (
                value.stored_fields(self.sparkSession) if is_stage else _fields(value)
            )
            serialized = {
                name: self._stored(item, path) for name, item in fields.items()
            }
            return {"class": _get_qualified_name(type(value)), "fields": serialized}
        if isinstance(value, DataFrame):
            value.write.parquet(join_path(path, part_name := next(self._part_names)))
            return {"table": part_name}
        if isinstance(value, MLWritable):
            value.save(join_path(path, part_name := next(self._part_names)))
            return {"class": _get_qualified_name(type(value)), "folder": part_name}
        if isinstance(value, FunctionType):
            return {"function": _get_qualified_name(value)}
        if isinstance(value, Mapping):
            return {
                "items": [
                    [key, self._stored(item, path)] for key, item in value.items()
                ]
            }
        if isinstance(value, list | tuple):
            return [self._stored(item, path) for item in value]
        return value


class _Reader(MLReader):
    def load(self, path: str) -> Stage:
        return self._restored(read_metadata(self.sparkSession, path), path)

    def _restored(self, serialized: Any, path: str) -> Any:
        match serialized:
            case {"class": name, "fields": fields}:
                cls = _import_by_name(name)
                if not dataclasses.is_dataclass(cls):
                    raise TypeError(
                        f"{path} names {name}, which is neither a stage nor settings."
                    )
                factory = cls.from_stored_fields if issubclass(cls, Stage) else cls
                return factory(
                    **{key: self._restored(item, path) for key, item in fields.items()}
                )
            case {"class": name, "folder": part_name}:
                return _import_by_name(name).load(join_path(path, part_name))
            case {"table": part_name}:
                return self.sparkSession.read.parquet(join_path(path, part_name))
            case {"function": name}:
                return _import_by_name(name)
            case {"items": items}:
                return {key: self._restored(item, path) for key, item in items}
            case list():
                return [self._restored(item, path) for item in serialized]
        return serialized


def _fields(value: Any) -> dict[str, Any]:
    return {
        field.name: getattr(value, field.name) for field in dataclasses.fields(value)
    }


def _get_qualified_name(obj: type | FunctionType) -> str:
    return f"{obj.__module__}:{obj.__qualname__}"


def _import_by_name(qualified_name: str) -> Any:
    module_name, _, attr_path = qualified_name.partition(":")
    return reduce(getattr, attr_path.split("."), import_module(module_name))
