"""Executor-side logic for ``csv_exports`` that assembles an input split's lines into records."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_FRAGMENT_SCHEMA = (
    "file string, start long, home long, is_header boolean, record string"
)

# Split key -> (file path, split offset, carryover offset). The carryover offset is the offset of
# the earlier split where this split's first record starts, or None if it starts in this split.
Splits = Mapping[int, tuple[str, int, int | None]]
Batches = Iterator[pa.RecordBatch]


def _slice_batches_by_split(batches: Batches) -> Batches:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _joined(lines: pa.Array, record_ends: np.ndarray) -> pa.Array:
    lines_by_record = pa.ListArray.from_arrays(np.append(0, record_ends), lines)
    return pc.binary_join(lines_by_record, pa.scalar("\n", lines.type))


def _iter_split_fragments(
    split_batches: Batches, split_offset: int, carryover_offset: int | None
) -> Iterator[tuple[int | None, bool, pa.Array]]:
    """Yield ``(origin_offset, is_header, records)`` tuples for one input split.

    For a fragment of a record that spans splits, ``origin_offset`` is the offset of the split
    where the record starts. For complete records it is None.
    """
    in_quotes = carryover_offset is not None
    is_first = True
    pending_lines = []
    for batch in split_batches:
        quote_open = (
            np.logical_xor.accumulate(batch["toggles"].to_numpy(False)) ^ in_quotes
        )
        record_ends = np.flatnonzero(~quote_open) + 1
        lines = batch["line"]
        in_quotes = quote_open[-1]
        if len(record_ends):
            records = _joined(
                pa.concat_arrays([*pending_lines, lines]),
                record_ends + sum(map(len, pending_lines)),
            )
            if is_first:
                yield carryover_offset, split_offset == 0, records[:1]
            yield None, False, records[is_first:]
            is_first = False
            pending_lines = []
            lines = lines[record_ends[-1] :]
        pending_lines.append(lines)
    if in_quotes:
        trailing_lines = pa.concat_arrays(pending_lines)
        origin_offset = (
            carryover_offset
            if is_first and carryover_offset is not None
            else split_offset
        )
        yield origin_offset, is_first and split_offset == 0, _joined(
            trailing_lines, np.array([len(trailing_lines)])
        )


def pieces(batches: Batches, splits: Splits, crossing: bool) -> Batches:
    """Yield complete records or, if ``crossing`` is set, fragments of records that span splits."""
    for split_key, split_batches in groupby(
        _slice_batches_by_split(batches), lambda batch: batch["split"][0].as_py()
    ):
        if split_key not in splits:
            raise RuntimeError(
                "A CSV export changed or was split anew while it was being read"
            )
        file_path, split_offset, carryover_offset = splits[split_key]
        for origin_offset, is_header, records in _iter_split_fragments(
            split_batches, split_offset, carryover_offset
        ):
            if (origin_offset is not None) == crossing:
                metadata = {
                    "file": file_path,
                    "start": split_offset,
                    "home": origin_offset or 0,
                    "is_header": is_header,
                }
                columns = {
                    name: pa.repeat(value, len(records))
                    for name, value in metadata.items()
                }
                yield pa.record_batch(columns | {"record": records})
