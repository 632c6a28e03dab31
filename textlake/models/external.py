"""Score a table or stream with a user-supplied Python model.

The model is loaded once per Python worker (a loader function, cached by
name) and applied to Arrow batches with ``mapInPandas``.  A batch that fails
is retried row by row, and a row that still fails gets a null score and the
error message in ``error``, so one bad input never fails the job.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MODELS: dict = {}


def load_pickled(path: str):
    """A loader for a model pickled to a path every worker can read."""
    def load():
        with open(path, "rb") as f:
            return pickle.load(f)

    load.__name__ = f"pickled:{path}"
    return load


def loader_from_bytes(blob: bytes, name: str):
    """A loader for a model serialised with cloudpickle (shipped once with the tasks)."""
    def load():
        return cloudpickle.loads(blob)

    load.__name__ = f"bytes:{name}"
    return load


def score_with_model(df: DataFrame, loader: Callable, input_col: str = "text", output_col: str = "score",
                     output_type: str = "double") -> DataFrame:
    """Add ``output_col`` (the model's ``predict`` on ``input_col``) and ``error``."""
    key = getattr(loader, "__name__", repr(loader))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, " \
             f"`{output_col}` {output_type}, `error` string"

    def run(batches):
        model = _MODELS.get(key)
        if model is None:
            model = _MODELS[key] = loader()
        for pdf in batches:
            try:
                pdf[output_col] = list(model.predict(pdf[input_col]))
                pdf["error"] = None
            except Exception:
                scores, errors = [], []
                for value in pdf[input_col]:
                    try:
                        scores.append(list(model.predict(pd.Series([value])))[0])
                        errors.append(None)
                    except Exception as e:
                        scores.append(None)
                        errors.append(f"{type(e).__name__}: {e}")
                pdf[output_col] = scores
                pdf["error"] = errors
            yield pdf

    return df.mapInPandas(run, schema)


class PhraseModel:
    """A tiny keyword model: share of a text's phrase hits among known phrases.

    Stands for a model a user brings; it fails on non-text input, which
    exercises the error column.
    """

    def __init__(self, phrases: list[str]):
        self.phrases = [p.lower() for p in phrases]

    def predict(self, texts: pd.Series) -> pd.Series:
        def one(t):
            if not isinstance(t, str):
                raise TypeError("text expected")
            low = f" {t.lower()} "
            return float(sum(1 for p in self.phrases if f" {p} " in low)) / max(1, len(self.phrases))

        return texts.map(one)
