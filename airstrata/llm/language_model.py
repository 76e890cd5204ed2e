"""Language-model scores by logistic context mixing over bits.

A text is a sequence of words, each spelled byte by byte and closed by an end byte; an empty
word ends the text. Every bit is predicted from several hashed contexts: the one, two, three
and five bytes before it, which reach into the words before, and the whole word so far. Counts
of the bits seen in each context, over the whole training corpus, give one prediction per
context; weights chosen by how well the contexts are known (the gate) mix them, and a last
table refines the mixture by what happened when such a probability was given before.

Weights and refinement are learned online on words where they stand, with their own occurrence taken
out of the counts, so they also fit words that the training texts lack. Each partition of the training words
learns from all of its own; the weights are averaged and the tables added up. A word's spelling is blended with
its own frequency: of N training tokens with S words seen once, a word seen n times and spelled
with probability q gets (n + S * q) / (N + S).

Only a word's first four bytes (its head) have contexts that reach across its start; they are predicted
once for each distinct set of five bytes before them. All later bytes (its tail) depend on the word alone and are predicted
once for each distinct word: frequent words' tails are sent to all executors in a table of fixed size, the
others are joined. A score is the same either way.

Two readers then share a text equally. One takes these probabilities as they are. The other adapts
to the text's own words: after i words of which k were this one, a word of probability p gets
(k + CACHE * p) / (i + CACHE). So
repetitive texts gain by their repetition, and others lose at most log10(2) by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx
from airstrata.llm.graph import release_shuffles
from airstrata.llm.quality import held_out
from airstrata.session import checkpoint_root

#: Bytes before the current one that each context sees; one more context sees the whole word so far.
ORDERS = (1, 2, 3, 5)
CONTEXTS = len(ORDERS) + 1
#: So many first bytes of a word have contexts that reach beyond its start.
HEAD = 4
FIVE_BYTES = np.uint64((1 << 40) - 1)
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
#: Partial counts are added up in parts of so many numbers.
PART = 1 << 15
#: The more text is scored together, the more heads are alike.
SCORED_BYTES = 4 << 20
#: So many of the most frequent words are scored from a table on every executor.
FREQUENT_WORDS = 200_000
#: A text's own words so far count against so many words' worth of the corpus model.
CACHE = 300.0
KNOWN = (1, 4, 16)
GATES = (len(KNOWN) + 1) ** 2
STEPS = 32
#: The refinement table starts as if each of its steps had been right so many times.
PRIOR = 20.0


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _sums(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount(group, values, groups).astype(np.float64)


class Tokens(NamedTuple):
    """Words in `data`, where at least HEAD zeros follow the last one, and the five bytes before each, the nearest one lowest."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    before: np.ndarray


def _listed(words: list[bytes], before: np.ndarray | None = None) -> Tokens:
    """Words given one by one; without `before`, each begins a text."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(w + b"\0" for w in words) + bytes(HEAD), np.uint8)
    return Tokens(data, np.cumsum(size + 1) - size - 1, size, np.zeros(len(words), np.uint64) if before is None else before.astype(np.uint64))


def _heads(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words' first HEAD bytes, and the word of each.

    A place holds the five bytes before it, then its own byte, then how many bytes of its word come before it."""
    places, owners, code = [], [], t.before
    for done in range(HEAD):
        byte = np.where(t.size > done, t.data[t.start + done], 0).astype(np.uint64)
        some = np.flatnonzero(t.size >= done)
        places.append((code | byte << np.uint64(40) | np.uint64(done << 48))[some])
        owners.append(some)
        code = (code << np.uint64(8) | byte) & FIVE_BYTES
    return np.concatenate(places), np.concatenate(owners)


def _tails(t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the listed words' later bytes, the word of each, and a hash of the word up to there."""
    at, owner = tx.spans(t.start + HEAD, t.start + np.maximum(t.size + 1, HEAD))
    code = t.data[at].astype(np.uint64) << np.uint64(40) | np.uint64(HEAD << 48)
    for k in range(5):
        code |= t.data[at - k - 1].astype(np.uint64) << np.uint64(8 * k)
    return code, owner, tx.range_hash(tx.prefix_sums(t.data), t.start[owner], at)


def _bits(places: np.ndarray, so_far: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: the bit, and a slot per context. Heads need no hash of the word so far."""
    before, byte, done = places & FIVE_BYTES, places >> np.uint64(40) & np.uint64(255), places >> np.uint64(48)
    head = before & ((np.uint64(1) << np.uint64(8) * done) - np.uint64(1)) | done << np.uint64(40)
    word = head if so_far is None else np.where(done < HEAD, head, so_far)
    contexts = [tx.mix(x) for x in (*(before & np.uint64((1 << 8 * o) - 1) for o in ORDERS), word)]
    for turn in range(8):
        node = (np.uint64(1 << turn) | (byte >> np.uint64(8 - turn))) * np.uint64(0xD6E8FEB86659FD93)
        slots = np.stack([((c ^ node) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS) for c in contexts]).view(np.int64)
        yield (byte >> np.uint64(7 - turn) & np.uint64(1)).astype(np.int64), slots


class Mixer(NamedTuple):
    """Counts of either bit by context and slot, mixing weights by gate, and the refinement table."""

    ones: np.ndarray
    zeros: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def _inputs(self, slots: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretched predictions (context x place) and gates, with the occurrence of `bit` left out."""
        order = np.arange(CONTEXTS)[:, None]
        ones, zeros = self.ones[order, slots] - bit.astype(np.float64), self.zeros[order, slots] - (1.0 - bit)
        total = ones + zeros
        level = np.searchsorted(KNOWN, total[-3::2], "right")
        inputs = _stretch((ones + 0.02) / (total + 0.04))
        return np.concatenate([inputs, np.ones((1, inputs.shape[1]))]), level[1] * (len(KNOWN) + 1) + level[0]

    def _mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return (self.weights[gate].T * inputs).sum(0)

    def _place(self, mixed: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = (np.clip(mixed, -11.99, 11.99) + 12) * (STEPS / 24)
        low = x.astype(np.int64)
        return gate * (STEPS + 1) + low, x - low

    def learn(self, words: list[bytes], counts: np.ndarray, before: np.ndarray | None = None, rate: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
        """Fit the weights in one pass over words of the training texts; returns ones and bits by place of the refinement table."""
        before = np.zeros(len(words), np.int64) if before is None else before
        hits = np.full(len(self.refined), 0.0)
        seen = np.full(len(self.refined), 0.0)
        for chunk in np.array_split(np.arange(len(words)), max(1, len(words) // 500)):
            share = np.sqrt(counts[chunk])
            listed = _listed([words[i] for i in chunk], before[chunk])
            (heads, of_head), (tails, of_tail, so_far) = _heads(listed), _tails(listed)
            owner = np.r_[of_head, of_tail]
            for bit, slots in _bits(np.r_[heads, tails], np.r_[np.zeros(len(heads), np.uint64), so_far]):
                inputs, gate = self._inputs(slots, bit)
                mixed = self._mixed(inputs, gate)
                error = (bit - _squash(mixed)) * share[owner]
                mass = np.bincount(gate, share[owner], minlength=GATES) + 50
                for k, x in enumerate(inputs):
                    self.weights[:, k] += rate * np.bincount(gate, error * x, minlength=GATES) / mass
                place, part = self._place(mixed, gate)
                for at, portion in ((place, 1 - part), (place + 1, part)):
                    hits += np.bincount(at, portion * bit * share[owner], minlength=len(hits))
                    seen += np.bincount(at, portion * share[owner], minlength=len(hits))
        return hits, seen

    def scorer(self) -> Callable[..., np.ndarray]:
        """A function from places (and hashes of the words so far) to the log10 probability of each place's byte."""
        ones = self.ones.astype(np.float64)
        total = ones + self.zeros
        known = _stretch((ones + 0.02) / (total + 0.04)).astype(np.float32)
        level = np.searchsorted(KNOWN, total[-3::2], "right") * np.array([[1], [len(KNOWN) + 1]])
        weights = np.ascontiguousarray(self.weights.T)

        def run(places: np.ndarray, so_far: np.ndarray | None = None) -> np.ndarray:
            out = np.zeros(len(places))
            for start in range(0, len(places), 20_000):
                part = slice(start, start + 20_000)
                for bit, slots in _bits(places[part], None if so_far is None else so_far[part]):
                    gate = level[0][slots[-3]] + level[1][slots[-1]]
                    mixed = weights[-1][gate]
                    for k, slot in enumerate(slots):
                        mixed += weights[k][gate] * known[k][slot]
                    place, share = self._place(mixed, gate)
                    refined = (1 - share) * self.refined[place] + share * self.refined[place + 1]
                    p = np.clip((_squash(mixed) + refined) / 2, 1e-7, 1 - 1e-7)
                    out[part] += np.log10(np.where(bit == 1, p, 1 - p))
            return out

        return run

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability at the start of a text; the empty word is the end of text."""
        listed, run = _listed(words), self.scorer()
        (heads, of_head), (tails, of_tail, so_far) = _heads(listed), _tails(listed)
        return _sums(of_head, run(heads), len(words)) + _sums(of_tail, run(tails, so_far), len(words))


def _earlier(row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """How often each word stands earlier in its own row."""
    order = np.lexsort((word, row))
    new = np.r_[True, (np.diff(row[order]) != 0) | (np.diff(word[order]) != 0)][: len(row)]
    start = np.flatnonzero(new)
    out = np.empty(len(row), np.int64)
    out[order] = np.arange(len(row)) - np.repeat(start, np.diff(np.r_[start, len(row)]))
    return out


def _tokens(piece: tx.Piece) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """The words of each text and its end, an empty word; with their ids and rows."""
    data, w, n = tx.LOWER[piece.data], tx.words(piece), piece.rows()
    at = np.searchsorted(w.row, np.arange(n), "right")
    start, end, row = (np.insert(x, at, y) for x, y in zip(w, (piece.bounds[1:], piece.bounds[1:], np.arange(n))))
    ids = tx.range_hash(tx.prefix_sums(data), start, end).view(np.int64)
    data, size = np.r_[data, np.zeros(HEAD, np.uint8)], end - start
    own = np.zeros(len(size), np.uint64)
    for k in range(4):
        own |= np.where(size > k, data[end - k - 1], 0).astype(np.uint64) << np.uint64(8 * k + 8)
    # Every word but a text's end has a letter and an end byte, so the last three words hold five bytes.
    width = (8 * np.minimum(size, 4) + 8).astype(np.uint64)
    after, room = own.copy(), width.copy()
    for back in (1, 2):
        same = row[back:] == row[:-back]
        after[back:] |= np.where(same, own[:-back], 0) << np.minimum(room[back:], np.uint64(56))
        room[back:] += width[:-back] if back == 1 else np.uint64(0)
    before = np.zeros(len(size), np.uint64)
    before[1:] = np.where(row[1:] == row[:-1], after[:-1] & FIVE_BYTES, 0)
    return Tokens(data, start, size, before), ids, row


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each piece with their count in training rows and the bytes before one of these places."""
    for b in batches:
        train = b.column(1).to_numpy(False)
        for piece in tx.pieces(b.column(0)):
            t, ids, row = _tokens(piece)
            ids, first, where = np.unique(ids, return_index=True, return_inverse=True)
            learned = train[piece.first + row].astype(bool)
            count = np.bincount(where, learned, minlength=len(ids)).astype(np.int64)
            before = np.full(len(ids), -1)
            np.maximum.at(before, where[learned], t.before[learned].view(np.int64))
            at, _ = tx.spans(t.start[first], t.start[first] + t.size[first])
            offsets = np.r_[0, np.cumsum(t.size[first])].astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(t.data[at])])
            yield pa.RecordBatch.from_arrays([pa.array(ids), words, pa.array(count), pa.array(before)], names=["id", "word", "n", "before"])


def _count(seen: np.ndarray, n: np.ndarray, places: np.ndarray, so_far: np.ndarray | None = None) -> None:
    """Add places that occur `n` times to the counts of zeros and ones."""
    for start in range(0, len(places), 100_000):
        part = slice(start, start + 100_000)
        for bit, slots in _bits(places[part], None if so_far is None else so_far[part]):
            for k, s in enumerate(slots):
                np.add.at(seen[k], 2 * s + bit, n[part])


def _parts(seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    flat = seen.ravel()
    for part in range(len(flat) // PART):
        some = flat[part * PART : (part + 1) * PART]
        if some.any():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([some.tobytes()], pa.binary())], names=["part", "counts"])


def _word_counts(with_heads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bit counts of the words' tails; of their heads too where each word begins a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((CONTEXTS, 2 * SLOTS))
        for b in batches:
            listed, n = _listed(b.column(0).to_pylist()), b.column(1).to_numpy().astype(np.float64)
            places, owner, so_far = _tails(listed)
            _count(seen, n[owner], places, so_far)
            if with_heads:
                places, owner = _heads(listed)
                _count(seen, n[owner], places)
        yield from _parts(seen)

    return run


@tx.tidy
def _head_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit counts of the heads of all words, where they stand."""
    seen = np.zeros((CONTEXTS, 2 * SLOTS))
    for b in batches:
        for piece in tx.pieces(b.column(0), SCORED_BYTES):
            where, places = pd.factorize(_heads(_tokens(piece)[0])[0])
            _count(seen, np.bincount(where).astype(np.float64), places)
    yield from _parts(seen)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for b in batches:
        for part, counts in zip(b.column(0).to_pylist(), b.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.float64)
    for part, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.astype(np.float32).tobytes()], pa.binary())], names=["part", "counts"])


def train(vocabulary: DataFrame, texts: int = 0, corpus: DataFrame | None = None) -> Callable[[], Mixer]:
    """A mixer from the training words and their counts (word, n), and the training texts (text) they stand in.

    With `corpus`, the vocabulary also holds the texts' ends (empty words) and the bytes `before` one place
    of each word. Without it, `texts` ends are added and every word is taken to begin a text.
    The bit counts are broadcast once; the returned function puts the mixer together where it is called.
    """
    if corpus is None:
        ends = vocabulary.sparkSession.createDataFrame([(b"", texts)], "word binary, n long")
        vocabulary = vocabulary.select("word", "n").union(ends).withColumn("before", F.lit(0).cast("long"))
    some = vocabulary.where("n > 0").select("word", "n", "before")
    tables = some.select("word", "n").mapInArrow(_word_counts(corpus is None), "part long, counts binary")
    if corpus is not None:
        tables = tables.union(corpus.select("text").mapInArrow(_head_counts, "part long, counts binary"))
    # Single precision rounds large counts; kept apart, neither bit's count falls below zero when one occurrence is left out.
    flat = np.zeros(CONTEXTS * 2 * SLOTS, np.float32)
    for b in tables.repartition("part").mapInArrow(_added, "part long, counts binary").toArrow().to_batches():
        for part, counts in zip(b.column(0).to_pylist(), b.column(1)):
            flat[part * PART : (part + 1) * PART] = np.frombuffer(counts.as_buffer(), np.float32)
    zeros, ones = flat[::2].copy(), flat[1::2].copy()
    shape = (CONTEXTS, SLOTS)
    weights = np.full((GATES, CONTEXTS + 1), 1 / CONTEXTS)
    weights[:, -1] = 0
    refined = np.tile(_squash(np.linspace(-12, 12, STEPS + 1)), GATES)
    counts = vocabulary.sparkSession.sparkContext.broadcast((ones.reshape(shape), zeros.reshape(shape)))

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Mixer(*counts.value, weights.copy(), refined)
        hits, seen, words = np.zeros(len(own.refined)), np.zeros(len(own.refined)), 0
        for b in batches:
            new = own.learn(b.column(0).to_pylist(), b.column(1).to_numpy(), b.column(2).to_numpy())
            hits, seen, words = hits + new[0], seen + new[1], words + b.num_rows
        if words:
            up, down = np.r_[own.weights.ravel() * words, hits], np.r_[np.full(own.weights.size, float(words)), seen]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(up))), pa.array(up), pa.array(down)], names=["place", "up", "down"])

    # The counts' shuffled rows are of no more use.
    del tables
    release_shuffles(vocabulary.sparkSession)
    # Sorted, so that every run learns in the same order.
    parts = some.sortWithinPartitions("word").mapInArrow(learned, "place long, up double, down double")
    sums = parts.groupBy("place").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).orderBy("place").toPandas()
    fitted = weights, refined
    if len(sums):
        up, down, cut = sums.up.to_numpy(), sums.down.to_numpy(), weights.size
        fitted = (up[:cut] / down[:cut]).reshape(weights.shape), (up[cut:] + PRIOR * refined) / (down[cut:] + PRIOR)
    return lambda: Mixer(*counts.value, *fitted)


def score(documents: DataFrame, train_rows: str = "true") -> DataFrame:
    """Every row's doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    The model learns from the rows for which the expression `train_rows` holds. `score` is
    the text's log10 probability, `base_score` the same by smoothed word frequencies. Null
    and empty texts hold one token, the end of text. Rows with equal id and text get one row each.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.expr(train_rows), F.lit(False)).alias("train"))
    vocabulary = rows.select("text", "train").mapInArrow(_vocabulary, "id long, word binary, n long, before long")
    vocabulary = vocabulary.groupBy("id").agg(F.first("word").alias("word"), F.sum("n").alias("n"), F.max("before").alias("before")).checkpoint()
    tokens, distinct, single = vocabulary.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    single = max(1, single)
    release_shuffles(spark)
    mixer = train(vocabulary, corpus=rows.where("train"))
    release_shuffles(spark)
    room = tokens + 0.5 * (distinct + 1)

    def tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = mixer().scorer()
        for b in batches:
            places, owner, so_far = _tails(_listed(b.column(1).to_pylist()))
            tail = _sums(owner, run(places, so_far), b.num_rows)
            base = np.log10((b.column(2).to_numpy() + 0.5) / room)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(base), pa.array(tail)], names=["id", "n", "base", "tail"])

    table = vocabulary.select("id", "word", "n").mapInArrow(tails, "id long, n long, base double, tail double").checkpoint()
    head = table.orderBy(F.desc("n"), "id").limit(FREQUENT_WORDS).toPandas().sort_values("id")
    frequent = spark.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("id", "n", "base", "tail")))

    def log_sum(count: np.ndarray, weight: float, log: np.ndarray) -> np.ndarray:
        """log10(count + weight * 10**log), exact for logs too small to raise."""
        return np.where(count > 0, np.log10(np.maximum(count, 1) + weight * 10**log), np.log10(weight) + log)

    @tx.tidy
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, base, tail = frequent.value
        run = mixer().scorer()
        for b in batches:
            for piece in tx.pieces(b.column(1), SCORED_BYTES):
                t, word, row = _tokens(piece)
                n, count = piece.rows(), np.bincount(row, minlength=piece.rows())
                places, owner = _heads(t)
                where, places = pd.factorize(places)
                spelled = _sums(owner, run(places)[where], len(word))
                at = np.minimum(np.searchsorted(ids, word), max(0, len(ids) - 1))
                hit = ids[at] == word if len(ids) else np.zeros(len(word), bool)
                earlier, place = _earlier(row, word), np.arange(len(word)) - (np.cumsum(count) - count)[row]
                at, of = at[hit], row[hit]
                plain = spelled[hit] + tail[at]
                if tokens:
                    plain = log_sum(known[at], single, plain) - np.log10(tokens + single)
                adapted = _sums(of, log_sum(earlier[hit], CACHE, plain), n) - _sums(row, np.log10(place + CACHE), n)
                key = b.column(0).slice(piece.first, n)
                spread = tx.mix(key.to_numpy().view(np.uint64)).view(np.int64)
                whole = [key, spread, count, np.bincount(of, known[at] > 0, minlength=n).astype(np.int64), _sums(of, base[at], n), adapted, _sums(of, plain, n), np.diff(piece.bounds), np.full(n, -1), np.zeros(n)]
                rest = np.flatnonzero(~hit)
                none, nothing = np.zeros(len(rest), np.int64), np.zeros(len(rest))
                others = [key.take(pa.array(row[rest])), word[rest], none, none, nothing, nothing, nothing, none, earlier[rest], spelled[rest]]
                for columns in (whole, others):
                    yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=names)

    names = ["key", "id", "n_tokens", "n_known", "base_score", "adapted", "plain", "bytes", "earlier", "head"]
    keyed = rows.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    parts = keyed.select("key", "text").mapInArrow(sums, "key long, id long, n_tokens long, n_known long, base_score double, adapted double, plain double, bytes long, earlier long, head double")
    rare = table.select(F.col("id").alias("_id"), "n", "base", "tail")

    def log_sums(count: F.Column, weight: float, log: F.Column) -> F.Column:
        return F.when(count > 0, F.log10(count + F.lit(float(weight)) * F.pow(F.lit(10.0), log))).otherwise(log + F.lit(float(np.log10(weight))))

    # Rows with `earlier` are single words outside the table of frequent ones.
    own = F.col("head") + F.col("tail")
    own = log_sums(F.col("n"), single, own) - F.lit(float(np.log10(tokens + single))) if tokens else own
    word = F.col("earlier") >= 0
    joined = parts.join(rare, (F.col("id") == F.col("_id")) & word, "left").withColumn("own", F.when(word, own))
    totals = joined.groupBy("key").agg(
        F.count(F.when(~word, 1)).alias("rows"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(word & (F.col("n") > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.when(word, F.col("base")).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("adapted") + F.when(word, log_sums(F.col("earlier"), CACHE, F.col("own"))).otherwise(0.0)).alias("adapted"),
        F.sum(F.col("plain") + F.when(word, F.col("own")).otherwise(0.0)).alias("plain"),
        F.sum("bytes").alias("bytes"),
    )
    each = [(F.col(c) / F.col("rows")).cast(kind).alias(c) for c, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("adapted", "double"), ("plain", "double"), ("bytes", "long"))]
    better, worse = F.greatest("adapted", "plain"), F.least("adapted", "plain")
    return (
        keyed.select("key", "doc_id").join(totals.select("key", *each), "key")
        .withColumn("score", better + F.log10(F.lit(0.5) + F.lit(0.5) * F.pow(F.lit(10.0), worse - better)))
        .withColumn("train_tokens", F.lit(tokens).cast("long"))
        .withColumn("bits_per_byte", -F.col("score") / F.lit(float(np.log10(2))) / (F.col("bytes") + 1))
        .drop("key", "adapted", "plain", "bytes")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from the documents outside the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = score(documents, "crc32(cast(cast(doc_id as string) as binary)) % 5 != 1 or doc_id is null")
    return rows.select("doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
