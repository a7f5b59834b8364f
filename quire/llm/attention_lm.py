"""Scoring texts with a small causal self-attention model trained in numpy on subword ids.

The model reads the ids before a place and predicts the class of the next id: frequent ids are
classes of their own, the others are grouped by the ids they follow. The id within its class goes
by its count and by the class before it. All these counts come from all training texts. Texts are
read in overlapping windows, so that each id is scored once and, except at the start of a text, with
context before it.

The weights are first trained on one part of the training texts. Then tasks go on from there, each
with a part of its own, and the mean of their weights is kept. All training texts are dealt to parts,
whose number grows with them.

Beside it stands a plain word model: every word by its count in all training texts. Common words
are looked up in a table of fixed size; what remains is joined with the full counts.
"""

from __future__ import annotations

import copy
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import saved
from quire.llm.word_pieces import default_tokenizer, word_ids

WINDOW, CONTEXT = 64, 16  # ids read at once, of which the first ones were scored in the window before
WIDTH = 24
SINGLE_CLASSES, GROUPED_CLASSES = 128, 32
KNOWN_INPUTS = 2048
TOGETHER = 64  # windows scored at once, few enough for the processor's cache
STEPS, BATCH = 2500, 48
PRIOR = 10.0  # weight of an id's overall share against what followed a class
PIECE = 1024  # ids of a text that stay together when texts are dealt to parts
PART = 1 << 20  # ids in a part, about
MORE_STEPS, MORE_RATE = 500, 0.002  # training of each part after the first
CELLS = 1 << 20  # ids counted together
COMMON_WORDS = 1 << 17
COUNTED_WORDS = 400_000
END = ""  # no word is empty


def _words(text: str | None) -> list[str]:
    """Words between ASCII white space, A-Z lower-cased."""
    return [w.decode("utf-8", "replace") for w in (text or "").encode("utf-8", "replace").lower().split()]


def _rows(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _space(room: dict[str, np.ndarray], name: str, shape: tuple[int, ...]) -> np.ndarray:
    """An array to write to, cut from the one that ``room`` keeps under this name: new memory costs more than the sums in it."""
    size = math.prod(shape)
    if name not in room or room[name].size < size:
        room[name] = np.empty(size, "f4")
    return room[name][:size].reshape(shape)


class AttentionModel:
    """One causal attention layer over id embeddings, with its training and its scoring."""

    def __init__(self, counts: np.ndarray, class_of: np.ndarray, following: np.ndarray, stream: np.ndarray, steps: int = STEPS):
        """``following`` counts each id after each class; ``stream`` has the first part's texts, each with its end."""
        self.end = len(counts) - 1  # the last id marks the end of a text and starts the next
        self.class_of = class_of
        classes = int(class_of.max()) + 1
        smoothed = counts + 0.1
        self.within = self._within(smoothed / np.bincount(class_of, smoothed, classes)[class_of], following)
        order = np.argsort(-counts, kind="stable")
        self.input_of = KNOWN_INPUTS + self.class_of
        self.input_of[order[:KNOWN_INPUTS]] = np.arange(min(KNOWN_INPUTS, len(order)))
        rng = np.random.default_rng(5)
        shape = {"embed": (KNOWN_INPUTS + classes, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "out": (WIDTH, classes)}
        self.weights = {n: (rng.standard_normal(s) * (0.5 if n == "embed" else 0.2)).astype("f4") for n, s in shape.items()}
        self.weights |= {"near": np.zeros(WINDOW, "f4"), "bias": np.log(np.bincount(self.class_of, smoothed / smoothed.sum(), classes)).astype("f4")}
        self.train(stream, steps, rng)

    def _within(self, share: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Log probability of an id within its class after each class: the id's ``share`` overall, bent by what followed."""
        pairs = following.astype("f4")
        for row in pairs:
            total = np.bincount(self.class_of, row, len(pairs))
            row += PRIOR * share
            row /= total[self.class_of] + PRIOR
        return np.log(pairs, out=pairs)

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(flat.astype("f4"), ends[:-1])
        self.weights = {n: part.reshape(w.shape) for (n, w), part in zip(self.weights.items(), parts)}

    def _forward(self, ids: np.ndarray, room: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        """All steps up to the rows from which logits follow; ``room`` keeps large arrays for the next call of this shape."""
        w, (count, size) = self.weights, ids.shape
        hidden = w["embed"][self.input_of[ids]]
        q, k, v = (_rows(hidden) @ w[n] for n in "qkv")
        q *= np.float32(1 / math.sqrt(WIDTH))
        q, k, v = (x.reshape(hidden.shape) for x in (q, k, v))
        back = np.arange(size)[:, None] - np.arange(size)
        mask = np.where(back >= 0, w["near"][np.maximum(back, 0)], np.float32(-1e9))
        seen = np.matmul(q, k.transpose(0, 2, 1), out=_space(room, "seen", (count, size, size)))
        seen += mask
        np.exp(seen, out=seen)  # the scores stay small, so nothing overflows
        seen *= 1 / (_rows(seen) @ np.ones(size, "f4")).reshape(count, size, 1)
        return hidden, q, k, v, seen, hidden + seen @ v

    def _raised(self, mixed: np.ndarray, room: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """e to the power of every class's logit, for each row of ``mixed``, and their sums."""
        out = self.weights["out"]
        logits = np.matmul(mixed, out, out=_space(room, "logits", (len(mixed), out.shape[1])))
        logits += self.weights["bias"]
        np.exp(logits, out=logits)
        return logits, logits @ np.ones(out.shape[1], "f4")

    def train(self, stream: np.ndarray, steps: int, rng: np.random.Generator, top_rate: float = 0.01) -> None:
        """Adam on random windows of the stream."""
        w = self.weights
        first, second = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))
        size = min(WINDOW, len(stream) - 1)
        if size < 2:
            return
        back = np.maximum(np.arange(size)[:, None] - np.arange(size), 0)
        room, every, columns = {}, np.arange(BATCH * size), np.arange(WIDTH)
        share = np.float32(1 / len(every))
        for step in range(1, steps + 1):
            at = rng.integers(0, len(stream) - size, BATCH)[:, None] + np.arange(size)
            ids, wanted = stream[at], self.class_of[stream[at + 1]]
            hidden, q, k, v, seen, mixed = self._forward(ids, room)
            error, sums = self._raised(_rows(mixed), room)
            error *= (share / sums)[:, None]
            error[every, wanted.ravel()] -= share
            grad = {"out": _rows(mixed).T @ error, "bias": np.ones(len(error), "f4") @ error}
            to_mixed = (error @ w["out"].T).reshape(hidden.shape)
            to_seen = np.matmul(to_mixed, v.transpose(0, 2, 1), out=_space(room, "to_seen", seen.shape))
            to_seen -= np.einsum("bij,bij->bi", to_seen, seen)[..., None]
            to_seen *= seen
            grad["near"] = np.bincount(back.ravel(), to_seen.sum(0).ravel(), WINDOW).astype("f4")
            to_q = to_seen @ k
            to_q *= np.float32(1 / math.sqrt(WIDTH))
            to_k, to_v = to_seen.transpose(0, 2, 1) @ q, seen.transpose(0, 2, 1) @ to_mixed
            to_hidden = _rows(to_mixed).copy()
            for name, x in (("q", to_q), ("k", to_k), ("v", to_v)):
                grad[name] = _rows(hidden).T @ _rows(x)
                to_hidden += _rows(x) @ w[name].T
            places = self.input_of[ids].reshape(-1, 1) * WIDTH + columns
            grad["embed"] = np.bincount(places.ravel(), to_hidden.ravel(), w["embed"].size).reshape(-1, WIDTH).astype("f4")
            rate = top_rate * min(1, step / 50) * (1 - step / (steps + 1))
            for name, g in grad.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                w[name] -= (rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype("f4")

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        step, windows, owner, skip = WINDOW - CONTEXT, [], [], []
        for t, ids in enumerate(texts):
            line = np.concatenate([[self.end], ids, [self.end]])
            for at in range(0, len(line) - 1, step):
                begin = max(0, at - CONTEXT)
                windows.append(line[begin : at + step + 1])
                owner.append(t)
                skip.append(at - begin)
        room, total, order = {}, np.zeros(len(texts)), np.argsort([len(x) for x in windows], kind="stable")
        for at in range(0, len(order), TOGETHER):  # windows of similar length together; padding follows the text, where it can't be seen
            part = order[at : at + TOGETHER]
            sizes = np.array([len(windows[i]) for i in part])
            ids = np.full((len(part), sizes.max()), self.end)
            for row, i in enumerate(part):
                ids[row, : sizes[row]] = windows[i]
            before, wanted = ids[:, :-1], ids[:, 1:]
            place = np.arange(wanted.shape[1])
            row, column = np.nonzero((place >= np.array([skip[i] for i in part])[:, None]) & (place < sizes[:, None] - 1))
            mixed = self._forward(before, room)[-1][row, column]
            before, wanted = self.class_of[before[row, column]], wanted[row, column]
            raised, sums = self._raised(mixed, room)
            chosen = np.log(raised[np.arange(len(row)), self.class_of[wanted]] / sums) + self.within[before, wanted]
            total += np.bincount(np.array([owner[i] for i in part])[row], chosen, len(texts))
        return total / math.log(10)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word, times``: how often each word occurs in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*words], pa.string()), pa.array([*words.values()], pa.int64())], names=["word", "times"])

        words = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(_words(text.as_py()))
                words[END] += 1
                if len(words) > COUNTED_WORDS:
                    yield counted()
                    words = Counter()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _common_words(words: DataFrame) -> dict[str, int]:
    """The most frequent of ``words`` with their counts, COMMON_WORDS at most; equally frequent ones all or none."""
    levels = words.groupBy(F.floor(8 * F.log2("times")).alias("level")).agg(F.count(F.lit(1)).alias("n"), F.min("times").alias("least"))
    least, taken = None, 0
    for row in levels.orderBy(F.desc("level")).collect():  # a few hundred rows, whatever the counts
        taken += row["n"]
        if taken > COMMON_WORDS:
            break
        least = row["least"]
    found = words.where(F.col("times") >= F.lit(least)).toArrow()
    return dict(zip(found["word"].to_pylist(), found["times"].to_pylist()))


def _encoded(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``spot, ids``: a hash of each text's id, and its subword ids with the end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, last = word_ids(tokenizer), np.array([end], "<u4").tobytes()
        for batch in batches:
            ids = pa.array([pieces.of_text(t.as_py()) + last for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["spot", "ids"])

    return docs.select(F.xxhash64("doc_id").alias("spot"), "text").mapInArrow(encode, "spot long, ids binary")


def _following(encoded: DataFrame, class_of: np.ndarray) -> np.ndarray:
    """How often each id follows each class in all texts; the end of a text stands before the next."""
    shape = int(class_of.max()) + 1, len(class_of)
    shared = encoded.sparkSession.sparkContext.broadcast(class_of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, last = shared.value, shape[1] - 1
        for batch in batches:
            stream = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            for at in range(0, len(stream), CELLS):
                part = stream[at : at + CELLS].astype(int)
                before = class_of[np.concatenate([[last], part[:-1]])]
                last = part[-1]
                cells, times = np.unique(before * shape[1] + part, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times)], names=["cell", "times"])

    cells = encoded.select("ids").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    found = np.zeros(shape[0] * shape[1])
    found[cells["cell"].to_numpy()] = cells["times"].to_numpy()
    return found.reshape(shape)


def _single_classes(counts: np.ndarray) -> np.ndarray:
    """Frequent ids and the end in classes of their own, all others in one."""
    order, end = np.argsort(-counts, kind="stable"), len(counts) - 1
    class_of = np.full(len(counts), SINGLE_CLASSES)
    single = order[order != end][: SINGLE_CLASSES - 1]
    class_of[single] = np.arange(len(single))
    class_of[end] = SINGLE_CLASSES - 1
    return class_of


def _grouped_classes(counts: np.ndarray, class_of: np.ndarray, following: np.ndarray) -> np.ndarray:
    """``class_of`` with the ids that have no class of their own grouped by k-means over the classes before them."""
    ids = np.flatnonzero((class_of == SINGLE_CLASSES) & (counts > 0))
    class_of = np.where(class_of == SINGLE_CLASSES, SINGLE_CLASSES + GROUPED_CLASSES, class_of)
    if len(ids) > GROUPED_CLASSES:
        profile = following[:, ids].T.astype("f4")
        profile = np.sqrt(profile / profile.sum(1, keepdims=True))
        centres = profile[np.argsort(-counts[ids], kind="stable")[:GROUPED_CLASSES]]
        for _ in range(10):
            nearest = (profile @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, profile)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
        class_of[ids] = SINGLE_CLASSES + nearest
    return np.unique(class_of, return_inverse=True)[1]


def _parts(encoded: DataFrame, parts: int) -> DataFrame:
    """``part, pick, ids``: pieces of all texts, dealt to ``parts`` equal parts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for spot, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.as_py()
                for at in range(0, len(ids), 4 * PIECE):
                    piece = ids[at : at + 4 * PIECE]
                    pick = zlib.crc32(piece, (spot + at) % 2**32)
                    found.append((pick * parts >> 32, pick, piece))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "pick", "ids"])

    return encoded.mapInArrow(deal, "part long, pick long, ids binary")


def _stream(picks: list[int], pieces: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(p for _, p in sorted(zip(picks, pieces))), "<u4").astype(int)


def fit_attention(training: DataFrame, tokenizer: str, steps: int = STEPS) -> AttentionModel:
    """The attention model of all texts of ``training`` (``doc_id, text``)."""
    size = word_ids(tokenizer).tokenizer.get_vocab_size() + 1
    encoded = saved(_encoded(training, tokenizer, size - 1), "text-ids")
    counts = _following(encoded, np.zeros(size, int))[0]
    single = _single_classes(counts)
    class_of = _grouped_classes(counts, single, _following(encoded, single))
    parts = max(1, round(counts.sum() / PART))
    dealt = _parts(encoded, parts)
    first = dealt.where("part = 0").select("pick", "ids").toArrow()
    model = AttentionModel(counts, class_of, _following(encoded, class_of), _stream(first["pick"].to_pylist(), first["ids"].to_pylist()), steps)
    if parts == 1:
        return model
    shared = training.sparkSession.sparkContext.broadcast(model)

    def go_on(part: pa.Table) -> pa.Table:
        own = copy.copy(shared.value)
        own.set_weights(own.flat_weights())  # a copy, as the shared ones serve other parts too
        stream = _stream(part["pick"].to_pylist(), part["ids"].to_pylist())
        own.train(stream, min(steps, MORE_STEPS), np.random.default_rng(part["part"][0].as_py()), MORE_RATE)
        flat = own.flat_weights().astype("f8")
        return pa.table({"place": np.arange(len(flat)), "weight": flat})

    means = dealt.groupBy("part").applyInArrow(go_on, "place long, weight double").groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
    flat = np.zeros(len(means))
    flat[means["place"].to_numpy()] = means["weight"].to_numpy()
    model.set_weights(flat)
    return model


def score_texts(
    docs: DataFrame, training: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", steps: int = STEPS
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every text of ``docs``, learnt from ``training``.

    Scores are log10 probabilities of whole texts. ``base_score`` is that of the word model, in which
    every word and the end of a text count as tokens and unseen words as a tenth of one; ``score`` is
    that of the attention model. Null texts are empty and have only their end. Without training texts
    both models treat all tokens alike. Repeated rows stay; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs, training = pick(docs), pick(training)
    words = saved(_word_counts(training), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    common = _common_words(words)
    model = fit_attention(training, path, steps)
    shared = docs.sparkSession.sparkContext.broadcast((common, model))
    scale = math.log10(total + 0.1 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, model = shared.value
        pieces = word_ids(path)
        logs = {w: math.log10(c + 0.1) for w, c in common.items()}
        kind = pa.map_(pa.string(), pa.int64())
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                texts = batch.column(1).to_pylist()
                sizes, known, base, rare = [], [], [], []
                for text in texts:
                    found = [*_words(text), END]
                    values = [logs.get(w) for w in found]
                    others = Counter(w for w, v in zip(found, values) if v is None) if None in values else {}
                    sizes.append(len(found))
                    known.append(len(found) - sum(others.values()))
                    base.append(math.fsum(v for v in values if v is not None))
                    rare.append(list(others.items()))
                scores = model.scores([np.frombuffer(pieces.of_text(t), "<u4").astype(int) for t in texts])
                columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(rare, kind), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "known", "base", "rare", "score"])

    rows = docs.mapInArrow(score, "doc_id long, n_tokens long, known long, base double, rare map<string, long>, score double")
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    counted = rows.select("row", F.explode("rare").alias("word", "n")).join(words, "word", "left")
    others = counted.groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("n")).otherwise(0)).alias("more"),
        F.sum(F.col("n") * F.log10(F.coalesce("times", F.lit(0)) + 0.1)).alias("rest"),
    )
    return rows.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"), "score",
    )
