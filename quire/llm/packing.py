"""Packing tokenised documents into fixed-length sequences, certified by lower bounds.

Documents become pieces of at most ``capacity`` tokens. Pieces are dealt to groups, each packed by
best-fit decreasing. A bound from dual feasible functions says how few sequences a group needs at
least; groups that meet it are done. The others give up the documents of their unfilled sequences,
which are pooled, dealt anew and packed again for as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import saved
from quire.llm.word_pieces import default_tokenizer, word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, closed boolean"
GROUP_ROWS = 50_000  # pieces packed together in one task


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids, the last id of a document being 0.

    ``tokenizer`` is a file on every executor whose tokens never span a blank or a line end. A null text is empty
    and gives one piece of length 1.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer).of_text
        step = 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py() or "") + bytes(4)
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that ``lengths`` need, the best over a family of dual feasible functions.

    For each threshold k, lengths above ``capacity - k`` fill a sequence, those above half of it
    need one each, and those from k to half fill what these leave.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = count * np.arange(capacity + 1)
    n, s = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(total)])
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    whole = n[-1] - n[capacity - k + 1]
    large, large_sum = n[capacity - k + 1] - n[half + 1], s[capacity - k + 1] - s[half + 1]
    small_sum = s[half + 1] - s[k]
    spill = np.maximum(0, -(-(small_sum - (large * capacity - large_sum)) // capacity))
    return int((whole + large + spill).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, and the free room of each sequence."""
    bins, offsets, free = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = room - size
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins, offsets, np.array(free, "i8")


def _pack_round(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable").reset_index(drop=True)
        lengths = group["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        met = len(free) == fewest_sequences(lengths, capacity)
        first = (turn << 56) + (int(group["group"].iat[0]) << 28)
        return group.drop(columns="group").assign(sequence_id=first + bins, offset=offsets, closed=met | (free[bins] == 0))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, PACKED)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, using as few sequences as the bounds and exchanges reach.

    Repeated rows are packed one by one; an empty table gives no rows.
    """
    rest, done, turn = pieces, [], 0
    count, sequences = rest.count(), None
    while count:
        groups = -(-count // group_rows)
        packed = saved(_pack_round(rest, groups, turn, capacity), "packed")
        if sequences is not None:
            now = packed.select("sequence_id").distinct().count()
            if now >= sequences:  # pooling saved nothing: the earlier packing of these stays
                done.append(waiting)
                break
        waiting = packed.where("NOT closed")
        done.append(packed.where("closed"))
        count, sequences = waiting.agg(F.count(F.lit(1)), F.countDistinct("sequence_id")).first()
        if groups == 1:
            done.append(waiting)
            break
        rest, turn = waiting.select(pieces.columns), turn + 1
    out = done[0] if done else saved(_pack_round(rest, 1, 0, capacity), "packed")
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("closed")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenises whole documents and packs them into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. ``tokenizer``
    defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. Other columns of ``docs``
    are ignored.
    """
    path = tokenizer or default_tokenizer()
    return pack_pieces(saved(token_pieces(docs, path, capacity, id_col, text_col), "pieces"), capacity)
