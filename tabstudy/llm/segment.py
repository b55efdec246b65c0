"""SentencePiece encoding with sampled segmentations, and decoding.

A text can be cut into pieces in very many ways.  Every cut has a probability,
the product of its pieces' weights as a share of all cuts.  ``sample`` draws
distinct cuts without replacement by the Gumbel top-k trick: each cut has its log
probability plus Gumbel noise, and those with the highest sums are taken.  An
A* search finds them without listing the others.  It keeps sets of cuts, each
with the highest perturbed sum in it; the best set gives its best cut, and what
is left of the set is split at every piece of that cut.

Pieces never run over the start of a run of spaces, so the lattice is built once
for each distinct word of a slice of the data.  All noise comes from a hash of
the row's key, so a row's cuts don't depend on where it is processed.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.arrow import flat, slices
from tabstudy.llm.words import span_hashes

SPACE = "▁"
#: Log weight that a byte piece has less than others, so that it serves only characters without a piece.
BYTE_PENALTY = 20.0
#: Weights follow the pieces' order of merging: 1 / (rank + FLATTEN).
FLATTEN = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """What each piece stands for, in bytes; its log weight; and the piece of each single byte."""

    pieces: tuple[bytes, ...]
    weights: tuple[float, ...]
    single: tuple[int, ...]


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a SentencePiece model that has a piece for every byte, by default piece_bpe_32k.model in TOKENIZER_DIR.

    Control pieces and pieces with a space after another character take no part in encoding.
    """
    import sentencepiece

    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    single = {int(names[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
    if len(single) != 256:
        raise ValueError(f"{model_file} has no pieces for single bytes")
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
    usable = [not special[i] and not model.is_byte(i) and SPACE not in names[i].lstrip(SPACE) for i in range(n)]
    rank = np.cumsum(usable)
    weights = [-float(np.log(rank[i] + FLATTEN)) if usable[i] else -np.inf for i in range(n)]
    pieces = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in range(n)]
    for byte, i in single.items():
        pieces[i], weights[i] = bytes([byte]), -float(np.log(n + FLATTEN)) - BYTE_PENALTY
    return Vocabulary(tuple(pieces), tuple(weights), tuple(single[b] for b in range(256)))


@lru_cache(maxsize=2)
def _trie(v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Children of each node by byte (0: none), and the piece that ends at each node (-1: none).

    Nodes with children come first, as only they have a row in the table.
    """
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    byte_pieces = set(v.single)
    for i, piece in enumerate(v.pieces):
        if i in byte_pieces or not np.isfinite(v.weights[i]) or not piece:
            continue
        at = 0
        for b in piece:
            if b not in children[at]:
                children[at][b] = len(children)
                children.append({})
                ends.append(-1)
            at = children[at][b]
        ends[at] = i
    leaf = np.array([not c for c in children])
    leaf[0] = False
    order = np.argsort(leaf, kind="stable")
    number = np.argsort(order)
    table = np.zeros((np.count_nonzero(~leaf), 256), np.min_scalar_type(len(children)))
    for row, at in enumerate(order[: len(table)]):
        table[row, list(children[at])] = number[list(children[at].values())]
    return table, np.array(ends, np.int32)[order]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def uniform(seed: np.ndarray, use: int) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, that depend on seed and use only."""
    h = mix(np.atleast_1d(seed) + np.uint64((use + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


#: Text whose lattice a task holds at once.
SLICE_BYTES = 3 << 18

#: What noise is used for: steps of each draw, the first cut's noise, the noise of open sets, and the choice where a set is opened.
STEPS, FIRST, OPEN, CHOICE = 1 << 32, 1, 2, 1 << 20
#: Edges after which the sets of cuts that part later are one set at first.
AHEAD = 48


@lru_cache(maxsize=64)
def scattered(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64))


@dataclass
class Lattice:
    """All ways through the distinct words of a slice.

    A node is a place between bytes; the edges of node i are first[i] to
    first[i + 1].  ``log_p`` is an edge's log probability given its node,
    and ``below`` the sum of the probabilities of all edges before it.  ``beside``
    is the sum of a node's edges without a likely one.
    """

    first: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray
    below: np.ndarray
    beside: np.ndarray

    def log_rest(self, edges: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Log probability of the edges beside each edge; one minus a probability near one would be imprecise."""
        p = np.exp(self.log_p[edges])
        with np.errstate(divide="ignore"):
            return np.log(np.where(p > 0.5, self.beside[nodes], 1 - p))


def lattice(data: np.ndarray, sizes: np.ndarray, v: Vocabulary, theta: float) -> Lattice:
    """``data`` holds words of the given sizes one after the other; word w starts at node cumsum(sizes)[w - 1] + w."""
    table, ends = _trie(v)
    weights = np.array(v.weights) * theta
    stop = np.cumsum(sizes)
    limit = np.repeat(stop, sizes)
    node_of = (np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)).astype(np.int32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.zeros(len(data), np.int8)
    width[lead] = np.diff(np.append(lead, len(data)))
    known = np.zeros(len(data), bool)
    starts, lengths, pieces = [], [], []
    at, state, depth = lead, np.zeros(len(lead), np.int32), 0
    while len(at):
        state = table[state, data[at + depth]]
        depth += 1
        alive = np.flatnonzero(state)
        at, state = at[alive], state[alive]
        piece = ends[state]
        full = np.flatnonzero(piece >= 0)
        here = at[full]
        starts.append(node_of[here])
        lengths.append(np.full(len(here), depth, np.int32))
        pieces.append(piece[full])
        known[here[width[here] == depth]] = True
        more = np.flatnonzero((at + depth < limit[at]) & (state < len(table)))
        at, state = at[more], state[more]
    # Characters without a piece of their own are spelled in bytes.
    spelled = np.flatnonzero(np.repeat(~known[lead], width[lead]))
    starts.append(node_of[spelled])
    lengths.append(np.ones(len(spelled), np.int32))
    pieces.append(np.array(v.single, np.int32)[data[spelled]])
    start, piece = np.concatenate(starts), np.concatenate(pieces)
    order = np.argsort(start, kind="stable")
    start, piece = start[order], piece[order]
    to = start + np.concatenate(lengths)[order]
    del starts, lengths, pieces, order
    nodes = len(data) + len(sizes)
    first = np.concatenate([[0], np.cumsum(np.bincount(start, minlength=nodes))])
    # Sums over all ways from a node to its word's end, nearest nodes first.
    weight, rest = weights[piece], np.zeros(nodes)
    by_size = np.argsort(-sizes, kind="stable")
    last, longest = (stop + np.arange(len(sizes)))[by_size], sizes[by_size]
    for back in range(1, int(sizes.max(initial=0)) + 1):
        here = last[: np.searchsorted(-longest, -back, side="right")] - back
        degree = first[here + 1] - first[here]
        here, degree = here[degree > 0], degree[degree > 0]  # others lie within a character
        if not len(here):
            continue
        offset = np.cumsum(degree) - degree
        edge = np.arange(degree.sum()) + np.repeat(first[here] - offset, degree)
        value = weight[edge] + rest[to[edge]]
        high = np.maximum.reduceat(value, offset)
        rest[here] = high + np.log(np.add.reduceat(np.exp(value - np.repeat(high, degree)), offset))
    log_p = weight  # in place, as the edges are most of a task's memory
    log_p += rest[to]
    log_p -= rest[start]
    p = np.exp(log_p)
    filled, beside = np.flatnonzero(np.diff(first)), np.zeros(nodes)
    if len(filled):
        beside[filled] = np.add.reduceat(np.where(p > 0.5, 0.0, p), first[filled])
    return Lattice(first, to, piece, log_p, np.concatenate([[0.0], np.cumsum(p)]), beside)


def walk(g: Lattice, node: np.ndarray, seed: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
    """A random way to the end from each node: how many edges it has, and the edges, way by way."""
    steps, active, counts = [], np.argsort(node), np.zeros(len(node), np.int64)  # equal words together, to read memory in order
    active = active[g.first[node[active] + 1] > g.first[node[active]]]
    at, step = node[active], 0
    while len(active):
        edge = g.first[at]
        aim, last = g.below[edge] + uniform(seed[active], STEPS * (draw + 1) + step), g.first[at + 1] - 1
        on = np.flatnonzero((g.below[edge + 1] <= aim) & (edge < last))
        while len(on):
            edge[on] += 1
            on = on[(g.below[edge[on] + 1] <= aim[on]) & (edge[on] < last[on])]
        steps.append((active, edge))
        counts[active] += 1
        at = g.to[edge]
        more = g.first[at + 1] > g.first[at]
        active, at, step = active[more], at[more], step + 1
    out, begin = np.zeros(counts.sum(), np.int64), np.cumsum(counts) - counts
    for i, (who, edge) in enumerate(steps):
        out[begin[who] + i] = edge
    return counts, out


def below_bound(log_mass: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Gumbel noise added to log masses, given that each sum is at most ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return log_mass - np.log(np.exp(np.minimum(log_mass - bound, 700)) - np.log(u))


def _left(g: Lattice, taken: frozenset[int], node: int) -> float:
    """Log share of a node's ways that begin with none of the taken edges."""
    rest = [g.log_p[e] for e in range(g.first[node], g.first[node + 1]) if e not in taken]
    return float(np.logaddexp.reduce(rest)) if rest else -np.inf


class Search:
    """The A* search of one text: found cuts, and open sets of cuts by their highest perturbed sum.

    An open set holds the cuts that agree with a found one up to some edge and
    then take none of the ``used`` edges.  All that part from it only beyond the
    next ``AHEAD`` edges are one set (``used`` is None) until it is the best.
    """

    def __init__(self, seed: int):
        self.seed, self.found, self.open = np.array([seed], np.uint64), [], []
        self.drawn = self.pushed = 0

    def noise(self, n: int) -> np.ndarray:
        self.drawn += 1
        return uniform(self.seed ^ scattered(n), OPEN * self.drawn)

    def push(self, values: np.ndarray, want: int, sets: Callable[[int], tuple]) -> None:
        """Open the ``want`` best of some sets; no others can be among the best overall."""
        best = np.argpartition(-values, want)[:want] if len(values) > want else range(len(values))
        for i in best:
            if values[i] > -np.inf:
                self.pushed += 1
                heapq.heappush(self.open, (-float(values[i]), self.pushed, *sets(int(i))))

    def add(self, g: Lattice, source: np.ndarray, path: np.ndarray, value: float, fixed: int, taken: frozenset[int], want: int) -> None:
        """A cut that agrees with an earlier one in its first ``fixed`` edges; there, the ``taken`` edges are used up."""
        total = np.concatenate([[0.0], np.cumsum(g.log_p[path])])
        self.found.append((path, total))
        if not len(path):
            return
        near, parent = min(len(path), fixed + AHEAD), len(self.found) - 1
        mass = total[fixed : near + 1].copy()
        mass[:-1] += g.log_rest(path[fixed:near], source[path[fixed:near]])
        if taken:
            mass[0] = total[fixed] + _left(g, taken | {int(path[fixed])}, int(source[path[fixed]]))
        with np.errstate(divide="ignore"):
            mass[-1] += np.log(-np.expm1(total[-1] - total[near])) if near < len(path) else -np.inf
        used = lambda i: None if i == near - fixed else (taken if i == 0 else frozenset()) | {int(path[fixed + i])}
        self.push(below_bound(mass, value, self.noise(len(mass))), want, lambda i: (parent, fixed + i, used(i)))

    def pop(self, g: Lattice, source: np.ndarray, want: int) -> tuple[float, int, int, frozenset[int]]:
        """The best open set: its value, the found cut it parts from, where, and the edges used there."""
        value, _, parent, at, used = heapq.heappop(self.open)
        if used is None:
            path, total = self.found[parent]
            mass = total[at:-1] + g.log_rest(path[at:], source[path[at:]])
            odds = np.cumsum(np.exp(mass - mass.max()))
            here = min(int(np.searchsorted(odds, self.noise(1)[0] * odds[-1], side="right")), len(mass) - 1)
            others = below_bound(mass, -value, self.noise(len(mass)))
            others[here] = -np.inf
            self.push(others, want, lambda i, at=at: (parent, at + i, frozenset({int(path[at + i])})))
            at, used = at + here, frozenset({int(path[at + here])})
        return -value, parent, at, used


def sample_slice(texts: pa.Array, seeds: np.ndarray, v: Vocabulary, k: int, theta: float) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` cuts: pieces, log probability, and log probability of being among the ``k``."""
    filled = pc.fill_null(texts, "")
    empty = pc.equal(filled, "").to_numpy(zero_copy_only=False)
    data, rows = flat(pc.if_else(pa.array(empty), "", pc.binary_join_element_wise("", filled, " ")))
    blank = np.zeros(len(data) + 1, bool)
    blank[1:] = data == 32
    heads = (data == 32) & ~blank[:-1]
    heads[rows[:-1][rows[:-1] < len(data)]] = True
    start = np.flatnonzero(heads)
    end = np.append(start[1:], len(data))[: len(start)]
    _, sample_of, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    sizes = (end - start)[sample_of]
    shift = np.repeat(start[sample_of] - (np.cumsum(sizes) - sizes), sizes)
    g = lattice(data[np.arange(sizes.sum()) + shift], sizes, v, theta)
    root = (np.cumsum(sizes) - sizes + np.arange(len(sizes)))[word]
    first = np.searchsorted(start, rows)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(len(start)) - first[text]
    source = np.repeat(np.arange(len(g.first) - 1, dtype=np.int32), np.diff(g.first))

    own = mix(seeds[text] + mix(place.astype(np.uint64)))

    counts, edges = walk(g, root, own, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])[first]
    top = -np.log(-np.log(uniform(seeds, FIRST)))
    searches = [Search(int(s)) for s in seeds]
    for i, s in enumerate(searches):
        path = edges[bounds[i] : bounds[i + 1]]
        s.add(g, source, path, float(top[i]), 0, frozenset(), k)
    for draw in range(1, k):
        chosen, begins, whose, spots = [], [], [], []
        for i, s in enumerate(searches):
            if not s.open or len(s.found) < draw:
                continue
            value, parent, at, used = s.pop(g, source, k)
            path = s.found[parent][0]
            node = int(source[path[at]])
            choices = [e for e in range(g.first[node], g.first[node + 1]) if e not in used]
            odds = np.cumsum(np.exp(g.log_p[choices] - g.log_p[choices].max()))
            pick = int(np.searchsorted(odds, uniform(s.seed, CHOICE * draw + at)[0] * odds[-1], side="right"))
            edge = choices[min(pick, len(choices) - 1)]
            ends = g.to[path[:at]]
            done = first[i] + int(np.count_nonzero(g.first[ends + 1] == g.first[ends]))  # the word that is cut anew
            chosen.append((i, value, path[:at], edge, used, at))
            begins.append(np.concatenate([[g.to[edge]], root[done + 1 : first[i + 1]]]))
            whose.append(np.full(len(begins[-1]), i))
            spots.append(own[done : first[i + 1]])
        if not chosen:
            break
        counts, edges = walk(g, np.concatenate(begins), np.concatenate(spots), draw)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate(whose), counts, len(texts)).astype(np.int64))])
        for i, value, before, edge, used, at in chosen:
            path = np.concatenate([before, [edge], edges[cuts[i] : cuts[i + 1]]])
            searches[i].add(g, source, path, value, at, used, k)
    out = []
    for s in searches:
        bound = -s.open[0][0] if s.open else -np.inf
        out.append([(g.piece[path], float(total[-1]), _log_inclusion(float(total[-1]), bound)) for path, total in s.found])
    return out


def _log_inclusion(log_p: float, bound: float) -> float:
    """Log of the probability that a cut's perturbed sum is above the bound, which the first cut left out sets."""
    x = log_p - bound
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0)))))


def encode(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, key_col: str = "doc_id", text_col: str = "text", theta: float = 1.0, with_text: bool = False) -> DataFrame:
    """(row, sample, pieces, log_probability, log_inclusion): up to ``k`` distinct cuts of each text, drawn without replacement.

    ``row`` holds all columns but the text.  Null and empty texts have one cut,
    without pieces.  Texts with fewer than ``k`` cuts return them all.
    ``log_inclusion`` is the logarithm of a cut's chance to be among the ``k``:
    dividing by it corrects estimates for sampling without replacement.  Higher
    ``theta`` favours likely cuts.  Rows with the same key and text get the same cuts.
    ``with_text`` adds the text that each cut decodes to.
    """
    row = F.struct(*(F.col(c) for c in docs.columns if c != text_col))
    rows = docs.select(row.alias("row"), F.col(text_col).cast("string").alias("text"), F.xxhash64(F.col(key_col)).alias("seed"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value.pieces, pa.binary())
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                cuts = sample_slice(part.column("text"), part.column("seed").to_numpy().view(np.uint64), shared.value, k, theta)
                sizes = [len(c) for c in cuts]
                each = [c for cut in cuts for c in cut]
                offsets = np.concatenate([[0], np.cumsum([len(p) for p, _, _ in each])]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(offsets, np.concatenate([p for p, _, _ in each]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row").take(pa.array(np.repeat(np.arange(len(part)), sizes))),
                        pa.array(np.concatenate([np.arange(n) for n in sizes]), pa.int32()),
                        pieces,
                        pa.array([p for _, p, _ in each], pa.float64()),
                        pa.array([q for _, _, q in each], pa.float64()),
                        *([joined(pieces, known)] if with_text else []),
                    ],
                    schema.names,
                )

    schema = rows.select(
        "row", F.lit(0).alias("sample"), F.array().cast("array<int>").alias("pieces"), F.lit(0.0).alias("log_probability"), F.lit(0.0).alias("log_inclusion"),
        *([F.lit(None).cast("string").alias("text")] if with_text else []),
    ).schema
    return rows.mapInArrow(run, schema)


#: Rows that a task decodes at once.
DECODED_ROWS = 500


def decode(encoded: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces") -> DataFrame:
    """(row, text): every row as a struct and the text that its pieces stand for; null pieces give a null text."""
    rows = encoded.select(F.struct("*").alias("row"))
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value.pieces, pa.binary())
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                pieces = pc.struct_field(part.column("row"), [pieces_col])
                yield pa.RecordBatch.from_arrays([part.column("row"), joined(pieces, known)], ["row", "text"])

    return rows.mapInArrow(run, rows.select("row", F.lit(None).cast("string").alias("text")).schema)


def joined(pieces: pa.ListArray, known: pa.Array) -> pa.Array:
    """The text of each list of pieces, without the space that every first word begins with."""
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    found = pc.binary_replace_slice(pc.binary_join(pa.ListArray.from_arrays(offsets, known.take(pieces.flatten())), b""), 0, 1, b"")
    found = pc.if_else(pieces.is_valid(), found, pa.scalar(None, pa.binary()))
    try:
        return found.cast(pa.string())
    except pa.ArrowInvalid:  # single bytes that don't make up characters
        return pa.array([t if t is None else t.decode(errors="replace") for t in found.to_pylist()], pa.string())
