"""Printing rows for inspection: batch previews and stream previews."""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame

from tidewater.streaming.runner import run_batches


def format_row(row, label: str | None = None) -> str:
    """One row as ``label> v1, v2, ...`` with nulls written as ``null``."""
    prefix = f"{label}> " if label else ""
    return prefix + ", ".join("null" if v is None else str(v) for v in row)


def preview(df: DataFrame, label: str | None = None, n: int = 20, out: TextIO | None = None) -> None:
    """Print at most ``n`` rows to ``out`` (standard output, or ``sys.stderr``
    for the error stream).  Only the previewed rows reach the Spark driver."""
    stream = out or sys.stdout
    for row in df.limit(n).collect():
        stream.write(format_row(row, label) + "\n")
    stream.flush()


def preview_stream(stream: DataFrame, checkpoint: str, label: str | None = None, n: int = 20, to_stderr: bool = False, available_now: bool = False):
    """Print a capped, labelled preview of every micro-batch of a stream."""

    def show(batch: DataFrame, batch_id: int) -> None:
        preview(batch, f"{label or 'batch'} {batch_id}", n, sys.stderr if to_stderr else sys.stdout)

    return run_batches(stream, show, checkpoint, "append", available_now)
