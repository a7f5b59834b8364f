"""User code inside Spark jobs: per-record functions, per-group functions, mergeable aggregates,
external commands and chained steps.

Python runs in Arrow batches (``mapInPandas`` / ``applyInPandas``), never row by row through the
JVM boundary. Group functions receive their group as an iterator of batches, so even a very large
group streams through bounded memory. When a function can be merged, ``combine_reduce`` runs it as a
combiner inside every task before the shuffle, so a hot key reaches its reducer as at most one
partial row per task.
"""

from __future__ import annotations

import shlex
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain as chain_iterables
from itertools import groupby
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

OUTPUT_ROWS = 10_000  # rows of small results that leave a task together


def map_records(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame | None],
    schema: StructType | str,
    setup: Callable[[], Any] | None = None,
    flush: Callable[[Any], pd.DataFrame | None] | None = None,
) -> DataFrame:
    """Runs ``fn(batch, state)`` over every batch of every task, emitting zero or more rows each.

    ``setup()`` runs once per task before the first batch and returns the task's state; ``flush(state)``
    runs once after the last batch and may emit final rows (a per-task top-k, a counter).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for batch in batches:
            out = fn(batch, state)
            if out is not None and len(out):
                yield out
        if flush is not None:
            out = flush(state)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def map_rows(
    df: DataFrame,
    fn: Callable[[Any, Any], Iterable[tuple]],
    schema: StructType | str,
    setup: Callable[[], Any] | None = None,
    flush: Callable[[Any], Iterable[tuple]] | None = None,
) -> DataFrame:
    """Per-record form of :func:`map_records`: ``fn(row, state)`` yields output tuples for one row."""
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def per_batch(batch: pd.DataFrame, state: Any) -> pd.DataFrame:
        rows = [t for r in batch.itertuples(index=False) for t in fn(r, state)]
        return pd.DataFrame.from_records(rows, columns=names)

    def at_end(state: Any) -> pd.DataFrame | None:
        return pd.DataFrame.from_records(list(flush(state)), columns=names) if flush else None

    return map_records(df, per_batch, out_schema, setup, at_end if flush else None)


def reduce_groups(
    df: DataFrame,
    key: str | Sequence[str],
    fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Runs ``fn(key, batches)`` once per key over all its rows, emitting any number of rows.

    The rows of one key arrive as an iterator of Arrow batches, so the function can stream a group
    of any size; a function that needs its whole group at once should say so by concatenating.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def run(group_key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(group_key, batches)

    return df.groupBy(*keys).applyInPandas(run, schema)


def reduce_groups_arrow(
    df: DataFrame,
    key: str | Sequence[str],
    fn: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """:func:`reduce_groups` with Arrow record batches instead of pandas frames, for plain (not nested) keys.

    Rows are dealt out and sorted by key, and one pass over a task's rows calls ``fn`` at every new key.
    Groups share the batches that come in and go out, so millions of small groups cost little more than ``fn``.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for _, pieces in groupby(_pieces(batches, keys), lambda piece: piece[0]):
            first = next(pieces)[1]
            own = chain_iterables([first], (piece for _, piece in pieces))
            for out in fn(tuple(first.column(k)[0] for k in keys), own):
                held.append(out)
                rows += out.num_rows
                if rows >= OUTPUT_ROWS:
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _pieces(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """``group, rows`` for rows sorted by ``keys``: a number for each key, and its rows in one batch."""
    group, last = -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        new[0] = last is None
        for k in keys:
            column = batch.column(k)
            if last is not None:
                new[0] |= _differs(last.column(k), column.slice(0, 1))[0]
            new[1:] |= _differs(column.slice(0, len(column) - 1), column.slice(1))
        starts = np.flatnonzero(new).tolist()
        if not new[0]:  # goes on from the batch before
            yield group, batch.slice(0, starts[0] if starts else batch.num_rows)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            group += 1
            yield group, batch.slice(start, end - start)
        last = batch.slice(batch.num_rows - 1)


def _differs(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Where two columns differ, as grouping sees it: NULL equals NULL and NaN equals NaN."""
    differs = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.xor(pc.is_null(a), pc.is_null(b)))
    if pa.types.is_floating(a.type):
        differs = pc.and_not(differs, pc.fill_null(pc.and_(pc.is_nan(a), pc.is_nan(b)), False))
    return differs.to_numpy(zero_copy_only=False)


def combine_reduce(
    df: DataFrame,
    key: str | Sequence[str],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
    finish: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    use_combiner: bool = True,
    recombine_rows: int = 200_000,
) -> DataFrame:
    """A mergeable aggregate: ``combine`` folds rows into partial rows of the same format.

    With ``use_combiner`` each task folds its batches into partial rows before the shuffle
    (re-folding whenever ``recombine_rows`` accumulate), so the shuffle carries few partial rows
    per key and task; what no longer shrinks is passed on, which bounds a task's memory. Per key, the reducer folds the arriving partial rows batch by batch and
    ``finish`` turns the final state into output rows. Because ``combine`` keeps its input format,
    skipping the combiner gives the same answer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    in_schema = df.schema

    def combiner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: list[pd.DataFrame] = []
        held = 0
        for batch in batches:
            acc.append(combine(batch))
            held += len(acc[-1])
            if held >= recombine_rows:
                acc = [combine(pd.concat(acc, ignore_index=True))]
                held = len(acc[0])
                if held > recombine_rows // 2:  # mostly different keys: folding again would not shrink them
                    yield acc[0]
                    acc, held = [], 0
        if acc:
            yield combine(pd.concat(acc, ignore_index=True))

    partial = df.mapInPandas(combiner, in_schema) if use_combiner else df

    def reducer(_key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            state = combine(batch if state is None else pd.concat([state, batch], ignore_index=True))
        if state is not None:
            yield finish(state)

    return partial.groupBy(*keys).applyInPandas(reducer, schema)


# Rows cross the process boundary as tab-separated lines, NULL written as \N.
_TAB_ROWS = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n'"


def _command(command: str | Sequence[str]) -> str:
    text = command if isinstance(command, str) else shlex.join(command)
    if not text.strip():
        raise ValueError("the command must not be empty")
    return text.replace("\\", "\\\\").replace("'", "\\'")


def pipe_map(df: DataFrame, command: str | Sequence[str], schema: str) -> DataFrame:
    """Streams every row as a tab-separated line through ``command`` on the executors and reads its
    output lines back as rows of ``schema`` (a DDL column list). One process per task.

    The command comes from the caller's code, never from data. Scripts it needs must already be on
    the executors (shipped with ``spark.files`` / ``SparkContext.addFile``).
    """
    cols = ", ".join(f"`{c}`" for c in df.columns)
    return df.sparkSession.sql(
        f"SELECT TRANSFORM({cols}) {_TAB_ROWS} USING '{_command(command)}' AS ({schema}) {_TAB_ROWS} FROM {{src}}",
        src=df,
    )


def pipe_reduce(
    df: DataFrame,
    key: str | Sequence[str],
    command: str | Sequence[str],
    schema: str,
    combiner: str | Sequence[str] | None = None,
) -> DataFrame:
    """Streams rows clustered by key through ``command``: each key's rows are adjacent, sorted by key,
    and all go to the same process.

    An optional ``combiner`` command (same input and output format as the reducer's input) runs over
    each task's rows sorted by key before the shuffle, like a combiner in a map-reduce job, so a hot
    key is shrunk before it is sent to one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_list = ", ".join(f"`{k}`" for k in keys)
    spark = df.sparkSession
    src = df
    if combiner is not None:
        cols = ", ".join(f"`{c}`" for c in df.columns)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        src = spark.sql(
            f"SELECT TRANSFORM({cols}) {_TAB_ROWS} USING '{_command(combiner)}' AS ({ddl}) {_TAB_ROWS} "
            f"FROM (SELECT * FROM {{src}} SORT BY {key_list})",
            src=df,
        )
    cols = ", ".join(f"`{c}`" for c in src.columns)
    return spark.sql(
        f"SELECT TRANSFORM({cols}) {_TAB_ROWS} USING '{_command(command)}' AS ({schema}) {_TAB_ROWS} "
        f"FROM (SELECT * FROM {{src}} CLUSTER BY {key_list})",
        src=src,
    )


def chain(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies steps in order as one plan: map steps, an aggregate, more map steps.

    Spark fuses consecutive row steps into one stage and plans the aggregate's shuffle once.
    """
    return reduce(lambda acc, step: acc.transform(step), steps, df)
