"""Batched application of a text corrector through Arrow (``mapInPandas``).

A corrector is any function from a pandas Series of input texts to a Series
of corrected texts (a neural model, a rule set, ...).  It is loaded once per
Python worker by the factory and called on batches of ``batch_size`` rows;
the key column travels with each row so outputs stay attached to their
inputs regardless of batching or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def apply_corrector(df: DataFrame, key_col: str, text_col: str,
                    corrector_factory: Callable[[], Callable[[pd.Series], pd.Series]],
                    batch_size: int = 16) -> DataFrame:
    """(key, input_text, prediction) for every row; null inputs are corrected as ''."""
    key_type = df.schema[key_col].dataType
    schema = T.StructType([T.StructField(key_col, key_type), T.StructField("input_text", T.StringType()),
                           T.StructField("prediction", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        correct = corrector_factory()
        for frame in batches:
            texts = frame[text_col].fillna("").astype(str)
            for start in range(0, len(frame), batch_size):
                part = texts.iloc[start:start + batch_size]
                out = correct(part.reset_index(drop=True))
                yield pd.DataFrame({key_col: frame[key_col].iloc[start:start + batch_size].to_numpy(),
                                    "input_text": part.to_numpy(), "prediction": list(out)})

    return df.select(key_col, text_col).mapInPandas(run, schema)
