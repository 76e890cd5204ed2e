"""SentencePiece encoding and decoding with forward states shared between words.

A text is normalised by its model and cut into marked words. The distinct words are
sorted, which walks the trie of their prefixes depth first: a word keeps the forward
states (best segmentation of every prefix) of the letters it shares with the word before
it and computes only the rest.

For unigram models a prefix's state is its best sum of piece scores. For byte-pair models
a prefix has one valid segmentation; its last piece is the one that byte-pair merging leaves
intact beside the piece before it, so the states are found in the same single pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airstrata.llm import text as tx

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Encoded words are kept until the task ends; once there are so many, only those that the latest texts use are.
KEPT_WORDS = 250_000
#: So many steps from one letter to the next are kept.
KEPT_STEPS = 150_000
#: States of so many letters are shared between words at most; few words have more in common.
SHARED_LETTERS = 64
#: Texts are encoded in pieces of about so many bytes: the more words are sorted together, the more letters they share.
CODED_BYTES = 2 << 20
#: So many rows are decoded and handed on at once.
DECODED_ROWS = 1000
#: What an unknown character costs below the worst piece, for unigram models.
UNKNOWN_PENALTY = 10.0


def shared_letters(words: list[str]) -> list[int]:
    """How many of its first letters each word shares with the word before it, up to SHARED_LETTERS."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(size) - size
    shared = np.zeros(len(words), np.int64)
    room = np.r_[0, np.minimum(size[1:], size[:-1])][: len(words)]
    same = np.flatnonzero(room)
    for n in range(1, SHARED_LETTERS + 1):
        same = same[letters[start[same] + n - 1] == letters[start[same - 1] + n - 1]]
        shared[same] = n
        same = same[room[same] > n]
    return shared.tolist()


class Pieces:
    """The pieces of a serialised SentencePiece model, ready to encode.

    `unigram` says how the model segments; byte-pair is the default.
    """

    def __init__(self, model: bytes, unigram: bool = False):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        names = [self.processor.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        self.packed = {names[i]: int(i).to_bytes(4, "little") for i in plain}
        if any(MARK in names[i].lstrip(MARK) for i in plain):
            raise ValueError("pieces that go across words are not supported")
        self.score = {names[i]: self.processor.get_score(i) for i in plain}
        #: Every beginning of a piece, with the pieces that it ends in, longest first; filled in when first met.
        self.endings: dict[str, tuple[str, ...] | None] = {piece[:n]: None for piece in self.packed for n in range(len(piece) + 1)}
        self.unigram = unigram
        self.unknown_score = min(self.score.values()) - UNKNOWN_PENALTY
        unknown = self.processor.unk_id()
        byte = {int(names[i][3:5], 16): i for i in ids if self.processor.is_byte(i)}
        self.packed_byte = [byte.get(x, unknown).to_bytes(4, "little") for x in range(256)]
        self.lines = not any("\n" in x for x in self.packed)
        self.known: dict[str, bytes] = {}
        #: By a beginning of a piece and the next letter: what `_step` found there.
        self.steps: dict[str, tuple[str, list[tuple[str, int, bytes]]]] = {}
        self.merges = lru_cache(40_000)(self._merges)
        self.stays = lru_cache(150_000)(self._stays)

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How the letters of `piece` merge, best pair first: each step's score, and the
        first and last part after it. None when they do not end as one piece."""
        parts = list(piece)
        steps = [(np.inf, parts[0], parts[-1])]
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((score, parts[0], parts[-1]))
        return [*steps, (-np.inf, "", "")]

    def _stays(self, left: str, right: str) -> bool:
        """Whether the letters of both pieces, merged together best pair first, end as just these two.

        Nothing merges across the start of a word or with an unknown letter."""
        if left not in self.score:
            return self.merges(right) is not None
        ours, theirs = self.merges(left), self.merges(right)
        if not ours or not theirs:
            return False
        i = j = 0
        while True:
            across = self.score.get(ours[i][2] + theirs[j][1])
            one, other = ours[i + 1][0], theirs[j + 1][0]
            if across is not None and across > one and across >= other:
                return False
            if one == other == -np.inf:
                return True
            if one >= other:  # of equal pairs the leftmost merges first
                i += 1
            else:
                j += 1

    def _after(self, tail: str, letter: str) -> str:
        """The longest end of `tail` and `letter` that begins a piece: all pieces that end there lie in it."""
        tail += letter
        while tail not in self.endings:
            tail = tail[1:]
        if self.endings[tail] is None:
            self.endings[tail] = tuple(tail[k:] for k in range(len(tail)) if tail[k:] in self.score)
        return tail

    def _code(self, piece: str) -> bytes:
        """The id of a piece, or those of an unknown letter's bytes."""
        return self.packed.get(piece) or b"".join(self.packed_byte[x] for x in piece.encode())

    def _step(self, letters: str) -> tuple[str, list[tuple[str, int, bytes]]]:
        """The longest end of `letters` that begins a piece, and the pieces that end there with their lengths and ids."""
        if len(self.steps) > KEPT_STEPS:
            self.steps.clear()
        tail = self._after(letters[:-1], letters[-1])
        self.steps[letters] = tail, [(x, len(x), self.packed[x]) for x in self.endings[tail]]
        return self.steps[letters]

    def _unigram_states(self, word: str, shared: int, states: list[tuple[float, str]]) -> None:
        """Append the state of every prefix longer than `shared`: its best score and its last piece."""
        tail = ""
        for end, letter in enumerate(word, 1):
            tail = self._after(tail, letter)
            if end > shared:
                options = [(states[end - len(x)][0] + self.score[x], x) for x in self.endings[tail]]
                states.append(max([(states[end - 1][0] + self.unknown_score, letter), *options]))

    def _unigram_ids(self, word: str, shared: int, states: list[tuple[float, str]]) -> bytes:
        """The ids of `word`, read backwards from the last pieces of its prefixes."""
        self._unigram_states(word, shared, states)
        parts, end = [], len(word)
        while end:
            parts.append(self._code(states[end][1]))
            end -= len(states[end][1])
        return b"".join(reversed(parts))

    def _pair_ids(self, word: str, shared: int, states: list[tuple]) -> bytes:
        """The ids of `word`.

        Appends the state of every prefix longer than `shared`: the end of it that begins a piece,
        its last piece with its id, and the state before that piece."""
        known, stays = self.steps.get, self.stays
        tail = states[shared][0]
        for end in range(shared, len(word)):
            tail += word[end]
            tail, pieces = known(tail) or self._step(tail)
            for piece, size, code in pieces:
                before = states[end + 1 - size]
                if stays(before[1], piece):
                    states.append((tail, piece, code, before))
                    break
            else:
                states.append((tail, word[end], self._code(word[end]), states[end]))
        parts, state = [], states[-1]
        while state[3]:
            parts.append(state[2])
            state = state[3]
        parts.reverse()
        return b"".join(parts)

    def learn(self, words: set[str]) -> None:
        """Encode distinct marked words, sorted, into `known`."""
        fresh = sorted(words - self.known.keys())
        if len(self.known) > KEPT_WORDS:
            self.known = {word: self.known[word] for word in words & self.known.keys()}
        states: list = [(0.0, "") if self.unigram else ("", "", b"", None)]
        ids = self._unigram_ids if self.unigram else self._pair_ids
        for word, shared in zip(fresh, shared_letters(fresh)):
            del states[shared + 1 :]
            self.known[word] = ids(word, shared, states)

    def forget(self) -> None:
        """Drop what was kept for further words."""
        self.known.clear()
        self.merges.cache_clear()
        self.stays.cache_clear()
        self.steps.clear()
        self.endings = dict.fromkeys(self.endings)

    def _cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The marked words of all texts in order, and how many of them come before the end of each text.

        A word starts where its marks do. Line ends stand alone, unless pieces have some inside."""
        parts = [x.encode() for x in texts]
        ends = np.cumsum([len(x) for x in parts])
        whole = b"".join(parts)
        data = np.frombuffer(whole, np.uint8)
        mark = np.zeros(len(data) + 3, bool)
        mark[3:-2] = (data[:-2] == MARK.encode()[0]) & (data[1:-1] == MARK.encode()[1]) & (data[2:] == MARK.encode()[2])
        starts = np.r_[mark[3:] & ~mark[:-3], True]
        if self.lines:
            line = data == ord("\n")
            starts[:-1] |= line
            starts[1:] |= line
        starts[0] = True
        starts[ends] = True
        bounds = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(whole)])
        return words.dictionary_encode(), np.searchsorted(bounds, ends)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in order, and where each text's ids end."""
        if not any(texts):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        words, ends = self._cut(self.processor.normalize(texts))
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(set(distinct))
        codes = [self.known[x] for x in distinct]
        last = np.cumsum([len(x) // 4 for x in codes])
        first = np.r_[0, last][:-1]
        word = words.indices.to_numpy()
        where, _ = tx.spans(first[word], last[word])
        return np.frombuffer(b"".join(codes), np.int32)[where], np.r_[0, np.cumsum((last - first)[word])][ends]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The piece ids of each text, as 32-bit integers."""
        ids, ends = self.ids(texts)
        return [ids[a:z].tobytes() for a, z in zip(np.r_[0, ends], ends)]


class Spellings:
    """What the piece ids of a serialised SentencePiece model stand for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        parts = [b"" if processor.is_control(i) else bytes([int(x[3:5], 16)]) if processor.is_byte(i) else x.replace(MARK, " ").encode() for i, x in enumerate(names)]
        parts[processor.unk_id()] = " ⁇ ".encode()
        self.ends = np.cumsum([len(x) for x in parts])
        self.starts = self.ends - [len(x) for x in parts]
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the blank that marks its first word."""
        where, _ = tx.spans(self.starts[ids], self.ends[ids])
        return self.data[where].tobytes().decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def pieces_of(model: bytes) -> Pieces:
    """The model's pieces, kept for the worker's next task."""
    return Pieces(model)


@lru_cache(1)
def spellings_of(model: bytes) -> Spellings:
    """The pieces' spellings, kept for the worker's next task."""
    return Spellings(model)


def encode(documents: DataFrame, model: bytes, name: str = "pieces") -> DataFrame:
    """The documents with their piece ids (array of int) in column `name`; a null text gives null."""
    kept = documents.drop(name)
    schema = kept.selectExpr("*", f"cast(null as array<int>) as `{name}`").schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for b in batches:
            column = b.column(b.schema.get_field_index("text"))
            for part in tx.pieces(column, CODED_BYTES):
                rows = b.slice(part.first, part.rows())
                text = column.slice(part.first, part.rows())
                done, ends = pieces.ids(text.fill_null("").to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32), mask=np.r_[text.is_null().to_numpy(False), False]), done)
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], names=[*b.schema.names, name])
        pieces.forget()

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes, name: str = "pieces", text: str = "text") -> DataFrame:
    """The rows with the text that the ids in column `name` stand for in column `text`; null gives null."""
    kept = encoded.drop(text)
    schema = kept.selectExpr("*", f"cast(null as string) as `{text}`").schema
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spellings = spellings_of(shared.value)
        for b in batches:
            for start in range(0, b.num_rows, DECODED_ROWS):
                rows = b.slice(start, DECODED_ROWS)
                ids = rows.column(b.schema.get_field_index(name))
                texts = [spellings.decode(x.values.to_numpy()) if x.is_valid else None for x in ids]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*b.schema.names, text])

    return kept.mapInArrow(run, schema)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; without a path, MODEL_FILE in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids and the text decoded from them."""
    model = read_model()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, model), model)
