"""Reading sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pd.DataFrame]:
    """The rows of each run of equal values in `columns` (never null), from batches sorted by them."""
    rest = None  # the last run, which may go on in the next batch
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        if len(rows):
            keys = rows[list(columns)].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            yield from (rows.iloc[i:j] for i, j in zip(starts, starts[1:]))
            rest = rows.iloc[starts[-1]:]
    if rest is not None:
        yield rest
