"""SentencePiece encoding with distinct sampled segmentations, and decoding.

A text has many segmentations into pieces. For every row, ``n_samples`` distinct
ones are drawn without replacement by the Gumbel top-k method: a search over the
lattice of pieces keeps a queue of open subtrees by perturbed log probability. The
best subtree is followed down to a whole segmentation, and every branch left aside
on the way joins the queue with a perturbed score of its own, drawn below that of
its parent. Random numbers depend on the row's seed and the place in its text only,
so a row gives the same samples in any partition and after any retry.

Pieces never reach across the start of a word or a line, so the lattice of a word is
built once per task and shared by all texts that hold the word.

``log_inclusion`` is the logarithm of the probability that the segmentation would be
among the samples, given the best perturbed score left out: the weight for unbiased
estimates.

Defined cases: a null or empty text has one segmentation, without pieces; a text with
fewer segmentations than ``n_samples`` gives them all; characters without a piece
become byte pieces; equal rows give equal samples; extra columns are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
N_SAMPLES = 2
SLICE_CHARS = 300_000
MAX_EDGES = 2_000_000
SPACE = "▁"
PRIME = np.uint64(0x9E3779B97F4A7C15)
SAMPLE_SCHEMA = (
    "doc_id bigint, sample int, pieces array<int>, log_prob double, log_inclusion double, decoded boolean"
)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _uniform(numbers: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from 64-bit seeds."""
    return ((_mixed(numbers) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


class Lattices:
    """The piece lattices of all words seen so far, in arrays.

    A state is a position within a word; its edges are the pieces that start there,
    with their probabilities given that a segmentation passes the state.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        scores = np.array([self.processor.get_score(i) for i in range(size)])
        if (scores == np.round(scores)).all():
            # Merge order instead of log probabilities: pieces are taken to follow Zipf's law.
            scores = -np.log(2 - scores) - np.log(np.log(size))
        plain = [
            i for i in range(size)
            if not (self.processor.is_control(i) or self.processor.is_byte(i) or self.processor.is_unknown(i) or self.processor.is_unused(i))
        ]
        names = [self.processor.id_to_piece(i) for i in plain]
        self.longest = max(map(len, names))
        self.ids = np.array(plain)
        self.scores = scores[self.ids]
        self.index = pd.Index(np.array([self._hash(name) for name in names], dtype=np.uint64).view(np.int64))
        self.byte_score = scores.min()
        self.byte_ids = np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        crossing = [name for name in names if re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", name)]
        # A model with pieces across words has one lattice per text.
        self.words = re.compile(f"(?s:.+)" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.forget()

    @staticmethod
    def _hash(name: str) -> int:
        value = 0
        for letter in name:
            value = (value + ord(letter) + 1) * int(PRIME) % 2**64
        return value

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first = np.empty(0, np.int64)
        self.up_to, self.log_q = np.empty(0), np.empty(0)
        self.target, self.piece = np.empty(0, np.int64), np.empty(0, np.int32)

    def states(self, words: list[str]) -> np.ndarray:
        """The first state of each word."""
        if new := set(words).difference(self.known):
            self._add(sorted(new))
        return np.array(list(map(self.known.__getitem__, words)), np.int64)

    def _add(self, words: list[str]) -> None:
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(codes))  # characters up to the word's end
        found = np.full((len(codes), min(self.longest, int(lengths.max()))), -1, np.int32)
        hashes, at = np.zeros(len(codes), np.uint64), np.arange(len(codes))
        for size in range(1, found.shape[1] + 1):
            at = at[left[at] >= size]
            hashes[at] = (hashes[at] + codes[at + size - 1] + np.uint64(1)) * PRIME
            found[at, size - 1] = self.index.get_indexer(hashes[at].view(np.int64))
        unknown = found[:, 0] < 0
        source, size = np.nonzero((found >= 0) | (unknown[:, None] & (np.arange(found.shape[1]) == 0)))
        number = found[source, size]
        size += 1
        single = np.where(codes[source] < 128, 1, np.where(codes[source] < 2048, 2, np.where(codes[source] < 65536, 3, 4)))
        weight = np.where(number >= 0, self.scores[number], single * self.byte_score)
        # A character without a piece is a byte piece or, below zero, stands for several.
        as_bytes = np.where(single == 1, self.byte_ids[codes[source] % np.uint64(128)], -1 - codes[source].astype(np.int64))
        piece = np.where(number >= 0, self.ids[number], as_bytes).astype(np.int32)
        first = np.searchsorted(source, np.arange(len(codes) + 1))
        # Log of the total weight from a position to its word's end, last positions first.
        total = np.zeros(len(codes) + 1)
        ending = source + size == np.repeat(ends, lengths)[source]
        order = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max() + 2))
        for a, b in zip(bounds[:-1], bounds[1:]):
            rows = order[a:b]
            counts = first[rows + 1] - first[rows]
            starts = np.cumsum(counts) - counts
            edges = np.repeat(first[rows] - starts, counts) + np.arange(counts.sum())
            sums = weight[edges] + np.where(ending[edges], 0.0, total[source[edges] + size[edges]])
            most = np.maximum.reduceat(sums, starts)
            total[rows] = most + np.log(np.add.reduceat(np.exp(sums - np.repeat(most, counts)), starts))
        log_q = weight + np.where(ending, 0.0, total[source + size]) - total[source]
        sums = np.cumsum(np.exp(log_q))
        up_to = sums - np.concatenate([[0.0], sums])[first[source]]
        up_to[first[1:] - 1] = 2.0
        log_q[first[1:][np.diff(first) == 1] - 1] = 0.0
        base, edge_base = len(self.first), len(self.piece)
        self.known.update(zip(words, (ends - lengths + base).tolist()))
        self.first = np.concatenate([self.first, first[:-1] + edge_base])
        self.up_to = np.concatenate([self.up_to, up_to])
        self.log_q = np.concatenate([self.log_q, np.minimum(log_q, 0.0)])
        self.target = np.concatenate([self.target, np.where(ending, -1, source + size + base)])
        self.piece = np.concatenate([self.piece, piece])

    def walk(self, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each state to its word's end: all edges in order, and their number per path."""
        active = np.flatnonzero(states >= 0)
        at, steps = states[active], []
        counts = np.zeros(len(states), np.int64)
        while active.size:
            drawn = _uniform(seeds[active] + np.uint64(len(steps) * int(PRIME) % 2**64))
            edge = self.first[at]
            low = np.flatnonzero(drawn > self.up_to[edge])
            while low.size:
                edge[low] += 1
                low = low[drawn[low] > self.up_to[edge[low]]]
            steps.append((active, edge))
            counts[active] += 1
            at = self.target[edge]
            active, at = active[at >= 0], at[at >= 0]
        starts = np.cumsum(counts) - counts
        path = np.empty(int(counts.sum()), np.int64)
        for k, (rows, edge) in enumerate(steps):
            path[starts[rows] + k] = edge
        return path, counts

    def other_edge(self, edge: int, banned: frozenset, drawn: float) -> int:
        """An edge from the same state as ``edge`` that is not banned, by probability."""
        state = int(np.searchsorted(self.first, edge, side="right")) - 1
        last = self.first[state + 1] if state + 1 < len(self.first) else len(self.piece)
        free = [e for e in range(self.first[state], last) if e not in banned]
        odds = np.cumsum(np.exp(self.log_q[free]))
        return free[min(int(np.searchsorted(odds, drawn * odds[-1])), len(free) - 1)]

    def pieces(self, path: np.ndarray) -> np.ndarray:
        ids = self.piece[path]
        if (ids >= 0).all():
            return ids
        out: list[int] = []
        for i in ids.tolist():
            out += [i] if i >= 0 else [self.byte_ids[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass")]
        return np.array(out, np.int32)


class _Text:
    """One text's search: its queue of open subtrees and the samples found."""

    def __init__(self, seed: int, states: np.ndarray):
        self.seed, self.states = seed, states
        self.queue: list[tuple] = []
        self.samples: list[tuple[np.ndarray, float]] = []


def _branches(lattices: Lattices, text: _Text, path, words, start, banned, bound, wanted, sample) -> None:
    """Queue the branches that ``path`` left aside from step ``start`` on; only the ``wanted`` best can matter."""
    log_q = lattices.log_q[path]
    before = np.concatenate([[0.0], np.cumsum(log_q)])
    text.samples.append((path, float(before[-1])))
    taken = np.exp(log_q[start:])
    if banned:
        taken[0] += np.exp(lattices.log_q[list(banned)]).sum()
    with np.errstate(divide="ignore"):
        mass = before[start:-1] + np.log(np.where(taken < 1 - 1e-12, 1 - taken, 0.0))
    counter = np.arange(start, len(path), dtype=np.uint64) * PRIME + np.uint64((text.seed + 7919 * (sample + 1)) % 2**64)
    score = -np.logaddexp(-bound, np.log(-np.log(_uniform(counter))) - mass)
    best = np.argpartition(-score, wanted)[:wanted] if len(score) > wanted else np.arange(len(score))
    for k in best.tolist():
        if mass[k] > -np.inf:
            closed = (banned if k == 0 else frozenset()) | {int(path[start + k])}
            heapq.heappush(text.queue, (-float(score[k]), sample, start + k, closed, path, words))


def sample_segmentations(lattices: Lattices, texts: list[str], seeds: list[int], n_samples: int) -> list[list[tuple]]:
    """For each text its samples ``(pieces, log_prob, log_inclusion)``, best perturbed score first."""
    units = [lattices.words.findall(lattices.processor.normalize(text)) if text else [] for text in texts]
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    states = lattices.states([unit for text in units for unit in text])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = [_Text(seed, states[a:b]) for seed, a, b in zip(seeds, bounds[:-1], bounds[1:])]
    for sample in range(n_samples):
        opened = []  # text, path so far, words so far, start, banned, bound, states to walk from
        for text in found:
            if sample == 0:
                bound = -float(np.log(-np.log(_uniform(np.array([text.seed % 2**64], np.uint64))))[0])
                opened.append((text, np.empty(0, np.int64), np.empty(0, np.int64), 0, frozenset(), bound, text.states))
            elif text.queue:
                score, _, step, banned, path, words = heapq.heappop(text.queue)
                drawn = _uniform(np.array([(text.seed + 104729 * sample) % 2**64], np.uint64))[0]
                edge = lattices.other_edge(int(path[step]), banned, drawn)
                word = int(words[step])
                rest = np.concatenate([[lattices.target[edge]], text.states[word + 1 :]])
                so_far = np.concatenate([path[:step], [edge]])
                opened.append((text, so_far, words[: step + 1], step, banned, -score, rest))
        if not opened:
            break
        lengths = np.array([len(o[-1]) for o in opened])
        begin = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
        keys = np.array([(o[0].seed + 15485863 * (sample + 1)) % 2**64 for o in opened], np.uint64)
        keys = _mixed(np.repeat(keys, lengths) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        walked, counts = lattices.walk(np.concatenate([o[-1] for o in opened]), keys)
        steps = np.concatenate([[0], np.cumsum(counts)])
        for (text, path, words, start, banned, bound, rest), at, size in zip(opened, begin.tolist(), lengths.tolist()):
            new = walked[steps[at] : steps[at + size]]
            first_word = len(text.states) - len(rest)
            words = np.concatenate([words, np.repeat(np.arange(first_word, first_word + size), counts[at : at + size])])
            _branches(lattices, text, np.concatenate([path, new]), words, start, banned, bound, n_samples + 1 - sample, sample)
    out = []
    for text in found:
        best_left_out = -text.queue[0][0] if text.queue else -np.inf
        rows = []
        for path, log_prob in text.samples:
            # log(1 - exp(-exp(x))), which is x for very small probabilities
            x = log_prob - best_left_out
            rows.append((lattices.pieces(path), log_prob, x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0)))))))
        out.append(rows)
    return out


def _encoder(model: bytes, n_samples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(model)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, held = [], 0
                while start + len(texts) < batch.num_rows and held < SLICE_CHARS:
                    texts.append(batch.column(1)[start + len(texts)].as_py())
                    held += len(texts[-1])
                ids = batch.column(0).slice(start, len(texts))
                seeds = batch.column(2).slice(start, len(texts)).to_pylist()
                if len(lattices.piece) > MAX_EDGES:
                    lattices.forget()
                rows = sample_segmentations(lattices, texts, seeds, n_samples)
                yield _as_batch(lattices, ids, texts, rows)
                start += len(texts)

    return run


def _as_batch(lattices: Lattices, ids: pa.Array, texts: list[str], rows: list[list[tuple]]) -> pa.RecordBatch:
    counts = [len(samples) for samples in rows]
    flat = [sample for samples in rows for sample in samples]
    offsets = np.concatenate([[0], np.cumsum([len(s[0]) for s in flat])]).astype(np.int32)
    values = np.concatenate([s[0] for s in flat]).astype(np.int32) if flat else np.empty(0, np.int32)
    decode = lattices.processor.decode
    same = [decode(s[0].tolist()) == text for text, samples in zip(texts, rows) for s in samples]
    columns = [
        ids.take(pa.array(np.repeat(np.arange(len(counts)), counts))),
        pa.array([k for n in counts for k in range(n)], pa.int32()),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
        pa.array([s[1] for s in flat], pa.float64()),
        pa.array([s[2] for s in flat], pa.float64()),
        pa.array(same, pa.bool_()),
    ]
    return pa.record_batch(columns, names=["doc_id", "sample", "pieces", "log_prob", "log_inclusion", "decoded"])


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model: bytes, n_samples: int = N_SAMPLES, seed: int = 3) -> DataFrame:
    """``n_samples`` distinct segmentations per row: ``SAMPLE_SCHEMA``.

    ``decoded`` tells whether decoding the pieces gives back the text.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.lit(seed), "doc_id").alias("seed"))
    return rows.mapInArrow(_encoder(model, n_samples), SAMPLE_SCHEMA)


def decode_pieces(pieces: Column, model: bytes) -> Column:
    """The text of an array of pieces; null for null."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lists.map(lambda ids: None if ids is None else processor.decode([int(i) for i in ids]))

    return decode(pieces)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of all documents of a table folder."""
    return encode_documents(spark.read.parquet(table_path(folder, "documents")), read_model())
