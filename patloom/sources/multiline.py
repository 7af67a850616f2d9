"""Split delimited files into records in parallel, with support for line breaks inside quoted fields.

A task that starts mid-file cannot know whether it is inside quotes, so it tracks both entry states through its block
and merges lines that share a record under both states into *fragments*. Nearly all fragments are complete records.
Otherwise, one summary row per block determines the actual entry state, and only incomplete fragments are regrouped.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patloom.functions.delimited import ends_inside_quotes

# For each block entry state, a fragment stores the start line of its record (null if that precedes the block) and
# whether the fragment ends inside quotes.
_ENTRY_STATES = ("outside", "inside")
_FRAGMENT_SCHEMA = ", ".join(
    [
        "file string, block long, line long, text string",
        *(f"{state} struct<start: long, open: boolean>" for state in _ENTRY_STATES),
    ]
)

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _QuoteState:
    """Tracks the quote state across a block's lines for one entry state."""

    def __init__(self, inside_quotes: bool):
        self._inside, self._start = inside_quotes, -1

    def advance(
        self, line_nos: np.ndarray, from_outside: np.ndarray, from_inside: np.ndarray
    ):
        """Consume a batch of lines and return, for each, its record's start line and whether it ends inside quotes.

        A line either preserves the state, toggles it, or resets it to a fixed value. The state after any line is
        therefore determined by the most recent reset and the parity of the toggles since then.
        """
        parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(line_nos)), -1)
        )
        ends_inside = (
            np.where(last_reset >= 0, (from_outside ^ parity)[last_reset], self._inside)
            ^ parity
        )
        starts = np.maximum.accumulate(
            np.where(np.append(self._inside, ends_inside[:-1]), self._start, line_nos)
        )
        self._inside, self._start = ends_inside[-1], starts[-1]
        return starts, ends_inside


def _split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        file = batch["file"].dictionary_encode().indices.to_numpy()
        block = batch["block"].to_numpy()
        boundaries = [
            0,
            *np.flatnonzero(np.diff(file) | np.diff(block)) + 1,
            len(batch),
        ]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_block = None
    for lines in _split_by_block(batches):
        if (
            block := (lines["file"][0].as_py(), lines["block"][0].as_py())
        ) != current_block:
            # A file's first block always starts outside quotes.
            current_block, line_count, trackers = (
                block,
                0,
                [_QuoteState(False), _QuoteState(block[1] > 0)],
            )
        line_nos, line_count = np.arange(
            line_count, line_count + len(lines)
        ), line_count + len(lines)
        end_states = [
            lines[f"from_{state}"].to_numpy(zero_copy_only=False)
            for state in _ENTRY_STATES
        ]
        traces = [tracker.advance(line_nos, *end_states) for tracker in trackers]

        offsets = np.flatnonzero(
            (traces[0][0] == line_nos)
            | (traces[1][0] == line_nos)
            | (line_nos == line_nos[0])
        )
        bounds = np.append(offsets, len(lines)).astype(np.int32)
        text = pc.binary_join(
            pa.ListArray.from_arrays(bounds, lines["text"].cast(pa.string())), "\n"
        )
        fragments = {
            "file": lines["file"].take(offsets),
            "block": lines["block"].take(offsets),
            "line": line_nos[offsets],
        }
        fragments["text"] = text
        for state, (starts, ends_inside) in zip(_ENTRY_STATES, traces):
            start = pa.array(starts[offsets], mask=starts[offsets] < 0)
            fragments[state] = pa.StructArray.from_arrays(
                [start, ends_inside[bounds[1:] - 1]], ["start", "open"]
            )
        yield pa.record_batch(fragments)


def read_pieces(spark: SparkSession, path: str, delimiter: str) -> DataFrame:
    """Read fragments as ``file, block, line, text`` plus one struct per entry state, without a shuffle."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
        *(
            ends_inside_quotes("value", delimiter, state).alias(f"from_{state}")
            for state in _ENTRY_STATES
        ),
    )
    return lines.mapInArrow(_join_lines, _FRAGMENT_SCHEMA)


def _select_quote_state() -> Column:
    return F.when(F.col("entered_inside"), F.col("inside")).otherwise(F.col("outside"))


def _record_start() -> Column:
    start = _select_quote_state()["start"]
    return F.when(start.isNotNull(), F.struct("file", "block", start.alias("line")))


def resolve_block_states(fragments: DataFrame) -> DataFrame:
    """Resolve each block's entry state (``entered_inside``) and the last record start before it (``carried``).

    ``unclosed`` is set on a file's last block to the start of a record that is still inside quotes at end of file.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    outside = F.col("outside.open")
    inside = F.col("inside.open")
    reset_state = F.last(
        F.when(outside == inside, outside != F.col("odd")), ignorenulls=True
    ).over(preceding_blocks)
    unclosed_at_eof = (
        _select_quote_state()["open"] & F.lead("block").over(file_window).isNull()
    )
    return (
        fragments.groupBy("file", "block")
        .agg(*(F.max_by(state, "line").alias(state) for state in _ENTRY_STATES))
        .withColumn(
            "odd", F.count_if(outside & ~inside).over(preceding_blocks) % 2 == 1
        )
        .withColumn(
            "entered_inside", F.coalesce(reset_state, F.lit(False)) != F.col("odd")
        )
        .withColumn(
            "carried", F.last(_record_start(), ignorenulls=True).over(preceding_blocks)
        )
        .withColumn(
            "unclosed", F.when(unclosed_at_eof, F.coalesce(_record_start(), "carried"))
        )
        .drop("odd", *_ENTRY_STATES)
    )


def assign_fragments_to_records(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each fragment's record start position (``record``) and whether it is a complete record (``whole``)."""
    quote_state = _select_quote_state()
    joined = fragments.join(blocks.drop("unclosed"), ["file", "block"])
    is_complete = quote_state["start"].eqNullSafe(F.col("line")) & ~quote_state["open"]
    return joined.withColumns(
        {"record": F.coalesce(_record_start(), "carried"), "whole": is_complete}
    )
