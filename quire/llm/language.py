"""Language identification with string kernels.

Two texts are alike to the degree that the same short byte sequences (1 to 4 bytes, letters only)
occur in both, however often: a blended spectrum kernel over presence. The kernel against a few
landmark texts stands for the full kernel matrix (Nystroem); one ridge regression per language
works on these features. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 4096  # sequences are hashed to this many presence flags
LONGEST = 4
CHUNK = 512  # texts per matrix product
BUCKETS = 64  # tasks that choose the texts to learn a language from
UNKNOWN = "und"

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def presence(text: str) -> np.ndarray:
    """Flags of the byte sequences that occur in the letters of ``text``, case folded."""
    flags = np.zeros(WIDTH, "f4")
    data = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())
    codes = np.frombuffer(b" " + data + b" ", "u1").astype("u4")
    gram = codes
    for n in range(1, LONGEST + 1):
        if n > 1:
            if len(gram) < 2:
                break
            gram = (gram[:-1] << np.uint32(8)) | codes[n - 1 :]
        flags[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - int(math.log2(WIDTH)))] = 1
    return flags


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


class KernelClassifier:
    """Nystroem features against landmarks and one ridge regression per label."""

    def __init__(self, flags: np.ndarray, labels: list[str], landmarks: int, ridge: float):
        self.labels = sorted(set(labels))
        rows = _normalised(flags)
        self.landmarks = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype("f8"))
        used = values > 1e-6 * values[-1]
        features = rows @ self.landmarks.T @ (vectors[:, used] / np.sqrt(values[used]))
        features = np.hstack([features, np.ones((len(rows), 1))])
        wanted = np.array([[float(label == x) for x in self.labels] for label in labels])
        solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
        # Both linear steps fold into one matrix: flags -> one value per label.
        self.weights = (self.landmarks.T @ (vectors[:, used] / np.sqrt(values[used])) @ solved[:-1]).astype("f4")
        self.offset = solved[-1].astype("f4")

    def scores(self, flags: np.ndarray) -> np.ndarray:
        return _normalised(flags) @ self.weights + self.offset


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(
    labelled: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 0.1,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> KernelClassifier | None:
    """Learns from up to ``per_language`` texts of each language, picked by a hash of their id.

    Rows without label or letters teach nothing; without any usable row there is no model (None).
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    picked = rows.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("id", "lang", F.xxhash64("id").alias("turn"))
    picked = picked.withColumn("bucket", F.pmod("turn", F.lit(BUCKETS)))
    for keys in (["lang", "bucket"], ["lang"]):  # the first of each bucket, then the first of these, so no task sees all texts of a language
        order = Window.partitionBy(*keys).orderBy("turn", "id")
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    picked = picked.select("id", "lang").distinct()

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence(t.as_py()).astype(bool)).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "flags"])

    texts = rows.where(has_letters(F.col("text"))).join(F.broadcast(picked), ["id", "lang"]).select("lang", "text")
    found = sorted((r["lang"], bytes(r["flags"])) for r in texts.mapInArrow(flags, "lang string, flags binary").collect())
    if not found:
        return None
    # Interleave the languages so that evenly spaced landmarks cover all of them.
    by_language: dict[str, list[bytes]] = {}
    for lang, packed in found:
        by_language.setdefault(lang, []).append(packed)
    mixed = sorted((i / len(v), lang, p) for lang, v in by_language.items() for i, p in enumerate(v))
    matrix = np.array([np.unpackbits(np.frombuffer(p, "u1")) for _, _, p in mixed], "f4")
    return KernelClassifier(matrix, [lang for _, lang, _ in mixed], landmarks, ridge)


def identify_languages(docs: DataFrame, model: KernelClassifier | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs``, replacing columns of these names.

    Texts that are null or hold no letter, and all texts without a model, are ``und`` with score 0.
    The longest texts are read whole.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(rest).schema)
    place = rest.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known = "has letters"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                usable = np.array(batch.column(len(rest)).to_pylist(), bool)
                langs, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
                if model is not None and usable.any():
                    texts = batch.column(place)
                    values = model.scores(np.array([presence(texts[i].as_py()) for i in np.flatnonzero(usable)]))
                    best = values.argmax(1)
                    langs[usable] = np.array(model.labels, object)[best]
                    scores[usable] = np.clip(values[np.arange(len(best)), best], 0, 1)
                columns = [*batch.columns[: len(rest)], pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*rest, "lang_pred", "score"])

    return docs.select(*rest, has_letters(F.col(text_col)).alias(known)).mapInArrow(score, f"{fields}, lang_pred string, score double")
