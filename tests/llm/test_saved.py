"""Tests that models and graphs give the same results after a save/load round trip."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import Stopped, inject_failure
from tests.comparison import assert_rows
from tests.llm.corpus import evaluate_on_texts, generate_text
from yardbook.llm import saved
from yardbook.llm.language import LanguageFilters
from yardbook.llm.neighbour_graph import build_graph
from yardbook.llm.neighbour_search import nearest_neighbours
from yardbook.llm.quality import Voters
from yardbook.llm.toxicity import Tagger, fit_tagger, toxicity
from yardbook.storage import scratch_scope


def test_saved_model_overwrites_previous_and_round_trips(spark, tmp_path):
    rng = np.random.default_rng(0)
    model_path = str(tmp_path)
    for model in (
        LanguageFilters(("aa", "ää"), rng.integers(4, size=(1, 64), dtype=np.uint8)),
        LanguageFilters((), np.zeros((0, 64), np.uint8)),
        Voters(rng.normal(size=(9, 2)), rng.normal(size=(3, 2)), np.array([0, 1, 1])),
    ):
        saved.save_model(spark, model, model_path)
        loaded = saved.load_model(spark, type(model), model_path)
        for name, value in vars(model).items():
            assert type(getattr(loaded, name)) is type(value)
            np.testing.assert_array_equal(getattr(loaded, name), value, strict=True)
    with pytest.raises(ValueError, match="no Tagger"):
        saved.load_model(spark, Tagger, model_path)


def test_loaded_tagger_predicts_same_spans(spark, tmp_path):
    # The toxic word is made up for this test.
    tagger = fit_tagger(
        [(f"zorgle {generate_text(i, 20)}", [(0, 6)]) for i in range(20)]
    )
    saved.save_model(spark, tagger, str(tmp_path))
    loaded = saved.load_model(spark, Tagger, str(tmp_path))
    texts = [f"zorgle {generate_text(50, 9)}", generate_text(51)]
    before, after = (
        evaluate_on_texts(spark, texts, toxicity(F.col("text"), t))
        for t in (tagger, loaded)
    )
    assert after == before and after[0].spans


def test_graph_loads_after_scratch_cleanup_unless_partially_saved(
    spark, tmp_path, monkeypatch
):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, 4.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    complete_path = str(tmp_path / "whole")
    partial_path = str(tmp_path / "half")
    inject_failure(monkeypatch, saved, "write_note")
    with scratch_scope(spark):
        graph = build_graph(vectors)
        with pytest.raises(Stopped):
            saved.save_graph(graph, partial_path)
        saved.save_graph(graph, complete_path)
        with pytest.raises(AnalysisException, match="already exists"):
            saved.save_graph(graph, complete_path)

    neighbours = nearest_neighbours(
        saved.load_graph(spark, complete_path), vectors.filter("vec_id = 2")
    )
    assert_rows(neighbours, [(2, 1, 3, 1.0), (2, 2, 1, 0.6)])
    with pytest.raises(FileNotFoundError):
        saved.load_graph(spark, partial_path)
