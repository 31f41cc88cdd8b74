"""Save and load fitted models and neighbour graphs for reuse across applications.

Both are stored as plain Parquet on any file system Spark supports. Nothing is pickled, so
loading never executes stored code.
"""

import json
from dataclasses import fields
from io import BytesIO
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from yardbook.llm.language import LanguageFilters
from yardbook.llm.neighbour_graph import NeighbourGraph
from yardbook.llm.quality import Voters
from yardbook.llm.toxicity import Tagger
from yardbook.sources.editions import publish, read_published
from yardbook.storage import read_text_file, write_note

Model = TypeVar("Model", LanguageFilters, Tagger, Voters)

_GRAPH_TABLES = ("nodes", "members", "links")
_GRAPH_METADATA_FILE = "_GRAPH"


def _serialise(value: object) -> bytes:
    buffer = BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def _deserialise(payload: bytes, kind: type) -> object:
    array = np.load(BytesIO(payload), allow_pickle=False)
    return array if kind is np.ndarray else kind(array.tolist())


def save_model(spark: SparkSession, model: Model, root: str) -> None:
    """Save a model to ``root``, atomically replacing any existing one."""
    rows = [
        {"model": type(model).__name__, "field": name, "value": _serialise(value)}
        for name, value in vars(model).items()
    ]
    publish(spark.createDataFrame(pa.Table.from_pylist(rows)), root)


def load_model(spark: SparkSession, kind: type[Model], root: str) -> Model:
    """Load the latest model at ``root``, raising ``ValueError`` if its type is not ``kind``."""
    model_df = read_published(spark, root)
    values = dict(
        model_df.filter(model_df["model"] == kind.__name__)
        .select("field", "value")
        .collect()
    )
    if values.keys() != {field.name for field in fields(kind)}:
        raise ValueError(f"{root} holds no {kind.__name__}.")
    return kind(
        *(_deserialise(values[field.name], field.type) for field in fields(kind))
    )


def save_graph(graph: NeighbourGraph, folder: str) -> None:
    """Save a graph to a new directory. It is loadable only once all tables are fully written."""
    attributes = dict(vars(graph))
    for name in _GRAPH_TABLES:
        attributes.pop(name).write.parquet(f"{folder}/{name}")
    write_note(
        graph.nodes.sparkSession,
        f"{folder}/{_GRAPH_METADATA_FILE}",
        json.dumps(attributes),
    )


def load_graph(spark: SparkSession, folder: str) -> NeighbourGraph:
    """Load a saved graph. The result does not depend on the original source table."""
    metadata = read_text_file(spark, f"{folder}/{_GRAPH_METADATA_FILE}")
    if metadata is None:
        raise FileNotFoundError(f"No whole graph has been saved in {folder}")
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in _GRAPH_TABLES}
    return NeighbourGraph(**tables, **json.loads(metadata))
