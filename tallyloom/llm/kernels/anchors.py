"""Kernels for extracting candidate repeat segments and removing repeated spans from texts.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the minimum hash
of the shorter substrings it contains, so equal windows have equal anchors regardless of position.
"""

import numpy as np
import pyarrow as pa

from tallyloom.llm.kernels.arrays import (
    split_batches_by_bytes,
    get_byte_buffers,
    run_offsets,
)
from tallyloom.llm.kernels.hashing import RollingHash

# Windows hashed per chunk, sized so the hashes fit in the CPU cache.
STRIDE = 2**16
# Maximum number of windows per segment.
SEGMENT_WINDOWS = 4096
BLOCK_BYTES = 2**21

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_CUT_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()})


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchor_runs(
    hashes: np.ndarray, width: int, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each window run's start, stop and anchor, and whether the anchor recurs within it."""
    anchors = _sliding_minimum(hashes, width)
    offsets = np.union1d(run_offsets(anchors), boundaries[boundaries < len(anchors)])
    # In periodic text, an anchor exits the window and is replaced by another occurrence of itself.
    recurrence_positions = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
    recurs = np.zeros(len(offsets) - 1, bool)
    recurs[np.searchsorted(offsets, recurrence_positions, "right") - 1] = True
    return offsets[:-1], offsets[1:], anchors[offsets[:-1]], recurs


def anchor_runs(batches, window: int, anchor_bytes: int):
    """Group each text's consecutive windows into runs that share an anchor.

    Input batches have key, data and copies. Yields key, the `start` and `stop` of the run's window
    positions, anchor, and a `weight` that exceeds 1 if the run may contain a repeat even without
    matching another run.
    """
    rolling_hash = RollingHash(STRIDE + window)
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        data, offsets = get_byte_buffers(batch["data"])
        last_stops = offsets[1:] - window + 1
        boundaries = np.union1d(offsets, last_stops)
        for base in range(0, len(data) - window + 1, STRIDE):
            hashes = rolling_hash(data[base : base + STRIDE + window - 1], anchor_bytes)
            local_boundaries = (
                boundaries[slice(*np.searchsorted(boundaries, [base, base + STRIDE]))]
                - base
            )
            starts, stops, anchors, recurs = _find_anchor_runs(
                hashes, window - anchor_bytes + 1, local_boundaries
            )
            row_indices = np.searchsorted(offsets, base + starts, "right") - 1
            runs = {
                "key": batch["key"].take(row_indices),
                "start": (base + starts - offsets[row_indices]).astype(np.int32),
                "stop": (base + stops - offsets[row_indices]).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "weight": batch["copies"].to_numpy()[row_indices] + recurs,
            }
            yield pa.record_batch(runs).filter(base + starts < last_stops[row_indices])


def _merge_ranges(
    ranges: list[dict], group_key: str | None = None, gap: int = 0
) -> list[dict]:
    """Merge consecutive sorted ranges that are at most `gap` apart and match on `group_key`."""
    merged = []
    for current in ranges:
        prev = merged[-1] if merged else None
        if (
            prev
            and current["start"] <= prev["stop"] + gap
            and current.get(group_key) == prev.get(group_key)
        ):
            prev["stop"] = max(prev["stop"], current["stop"])
        else:
            merged.append(current)
    return merged


def cut_segments(batches, window: int, gap: int):
    """Extract the byte segments covered by window runs, merging adjacent runs with the same `home`.

    Input batches have key, data, copies and sorted `runs`. Yields key, copies, offset, home, the
    number of window `starts`, and data extending `window` bytes from the last start or to the end
    of the text. Runs up to `gap` windows apart are merged, as their bytes would otherwise overlap.
    """
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        segments = []
        for row_index, (data, runs) in enumerate(
            zip(batch["data"].to_pylist(), batch["runs"])
        ):
            for run in _merge_ranges(runs.as_py(), "home", gap):
                for start in range(run["start"], run["stop"], SEGMENT_WINDOWS):
                    num_windows = min(SEGMENT_WINDOWS, run["stop"] - start)
                    segment_data = data[start : start + num_windows + window - 1]
                    segments.append(
                        (row_index, start, run["home"], num_windows, segment_data)
                    )
        row_indices, *columns = map(pa.array, zip(*segments))
        passthrough = {
            name: batch[name].take(row_indices) for name in ("key", "copies")
        }
        yield pa.record_batch(
            passthrough | dict(zip(("offset", "home", "starts", "data"), columns))
        )


def remove_spans(
    texts: pa.Array, byte_ranges: pa.Array, drop_partial_chars: bool
) -> pa.Array:
    """Remove sorted byte ranges from each text, returning the merged `spans` and `kept` bytes."""

    def remove_ranges(data: bytes, ranges: list[dict]) -> dict:
        spans = _merge_ranges(ranges)
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(data),
        ]
        fragments = [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        if drop_partial_chars:
            fragments = [
                fragment.decode(errors="ignore").encode() for fragment in fragments
            ]
        return {"spans": spans, "kept": b"".join(fragments)}

    pairs = zip(texts.to_pylist(), byte_ranges.to_pylist())
    return pa.array(
        [remove_ranges(data, ranges) if ranges else None for data, ranges in pairs],
        _CUT_RESULT_TYPE,
    )
