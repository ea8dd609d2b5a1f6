"""Histogram-based gradient boosting over shards of binned cells.

Each model requests gradient histograms for a set of nodes. Every shard computes partial histograms
and Spark aggregates them, in one pass per level of each tree. Gradients are quantised to a common
step, so their sums are exact and the trees don't depend on how the cells are sharded or ordered.
"""

import heapq
import math
import pickle
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.batches import (
    rebatch,
    downcast_counts,
    group_row_indices,
    choose_task_count,
)
from tillwatch.functions.local_copies import local_copies, aggregate_partitions
from tillwatch.models.trees import NODE, Tree, reached, add_tree_predictions
from tillwatch.sources.workspace import configure_checkpoint_dir

N_BINS = 255

# Minimum and maximum cells per shard. Smaller shards don't justify a separate task; the maximum is about 16 MB.
SHARD_CELLS = (2**15, 2**20)

# Launching a task costs as much as aggregating a shard, so each task processes up to this many shards.
SHARDS_PER_TASK = 8

# Maximum cells per chunk, the unit of storage and aggregation. Sized to fit in the CPU cache.
CHUNK_CELLS = 2**16

# Scratch values per cell. A task's chunks share one buffer, since allocating costs as much as aggregating.
_SCRATCH_PER_CELL = 6

# Minimum number of passes between updates that apply finished trees to the shards' local copies.
PASSES_PER_UPDATE = 8

# Apply the finished trees to the shards and write a new checkpoint after this many passes.
PASSES_PER_CHECKPOINT = 240


class GrowthParams(NamedTuple):
    """Hyperparameters for tree growth and early stopping."""

    max_depth: int
    learning_rate: float
    max_rounds: int
    l2_penalty: float
    max_leaves: int | None
    min_leaf_rows: int
    patience: int


class ModelSpec(NamedTuple):
    """A model to train: its hyperparameters, and the ID, size and total weights of its cell set."""

    limits: GrowthParams
    cell_set: int
    n_cells: int
    weight: float
    held_out_weight: float


class BoostingResult(NamedTuple):
    """Each round's tree, with bin indices as thresholds, and its validation loss if any rows are held out."""

    trees: list[Tree]
    losses: list[float]

    @property
    def n_kept(self) -> int:
        """The number of rounds up to the first minimum of the validation loss, or all rounds without validation."""
        return int(np.argmin(self.losses)) + 1 if self.losses else len(self.trees)


class _HistogramRequest(NamedTuple):
    """A request for histograms of some leaves of the current tree, with the finished trees to apply first."""

    finished: list[Tree]
    tree: Tree
    nodes: list[int]
    step: float
    count_rows: bool = True


# Gradient, hessian and row-count sums by node, feature and bin, plus the validation loss for root requests.
_HistogramResult = tuple[np.ndarray, float]


class _CellChunk(NamedTuple):
    """A chunk of cells with the same label, held-out flag and per-row weight (`each`)."""

    label: bool
    held_out: bool
    each: float
    bins: np.ndarray
    n_rows: np.ndarray
    log_odds: np.ndarray

    def after(self, trees: Sequence[Tree]) -> Self:
        """Add the trees' predictions to the log-odds. Zero-weight rows are only counted, so they have none."""
        return (
            self._replace(
                log_odds=add_tree_predictions(self.log_odds, trees, self.bins)
            )
            if self.each and trees
            else self
        )


# A stored chunk: its model index, the number of a request's finished trees already applied, and its fields.
_ChunkState = tuple[int, int, tuple]


class _HistogramAccumulator:
    """Accumulates the histograms for one request chunk by chunk, in units of the quantisation step."""

    def __init__(
        self, request: _HistogramRequest, n_features: int, scratch: np.ndarray
    ) -> None:
        self.question, self.loss = request, 0.0
        # Pack the gradient and hessian into a complex number so that one scatter-add sums both.
        self.sums = np.zeros((n_features, len(request.nodes) * N_BINS), complex)
        self.n_rows = np.zeros(self.sums.shape)
        slot_by_node = {node: slot for slot, node in enumerate(request.nodes)}
        self.slots = [
            slot_by_node.get(node, len(slot_by_node))
            for node in request.tree["node"].tolist()
        ]
        self.scratch = scratch

    def add(self, chunk: _CellChunk) -> None:
        request, offsets = self.question, None
        if len(request.tree) > 1:
            if chunk.held_out:
                return
            slot = reached(request.tree, chunk.bins, self.slots)
            indices = np.flatnonzero(slot < len(request.nodes))
            log_odds = chunk.log_odds.take(indices) if chunk.each else chunk.log_odds
            chunk = chunk._replace(
                bins=chunk.bins.take(indices, axis=1),
                n_rows=chunk.n_rows.take(indices),
                log_odds=log_odds,
            )
            offsets = slot.take(indices).astype(np.intp) * N_BINS

        if not chunk.each:
            if request.count_rows and not chunk.held_out:
                _scatter(chunk.bins, offsets, (self.n_rows, chunk.n_rows.astype(float)))
            return
        log_odds = chunk.after(request.finished).log_odds
        size = len(chunk.n_rows)
        terms = self.scratch[: 2 * size].view(complex)
        n_rows, weight, probability, buffer = self.scratch[
            2 * size : _SCRATCH_PER_CELL * size
        ].reshape(4, size)
        n_rows[:] = chunk.n_rows
        np.multiply(n_rows, chunk.each / request.step, out=weight)
        if chunk.held_out:
            self.loss += float(
                np.rint(
                    weight * (np.logaddexp(0, log_odds) - chunk.label * log_odds)
                ).sum()
            )
            return

        np.tanh(np.multiply(log_odds, 0.5, out=buffer), out=probability)
        probability += 1
        probability *= 0.5
        gradients = np.subtract(float(chunk.label), probability, out=buffer)
        gradients *= weight
        terms.real = np.rint(gradients, out=gradients)
        hessians = np.multiply(weight, probability, out=weight)
        hessians *= np.subtract(1, probability, out=buffer)
        np.rint(hessians, out=hessians)
        if request.count_rows and (row_unit := _row_count_unit(hessians, n_rows)):
            hessians += np.multiply(n_rows, row_unit, out=buffer)
            terms.imag, sums = hessians, np.zeros_like(self.sums)
            _scatter(chunk.bins, offsets, (sums, terms))
            counts = np.floor(sums.imag / row_unit)
            sums.imag -= counts * row_unit
            self.sums += sums
            self.n_rows += counts
        else:
            terms.imag, count_additions = hessians, (
                [(self.n_rows, n_rows)] if request.count_rows else []
            )
            _scatter(chunk.bins, offsets, (self.sums, terms), *count_additions)

    def answer(self) -> _HistogramResult:
        step = self.question.step
        sums = np.stack([self.sums.real * step, self.sums.imag * step, self.n_rows])
        return (
            sums.reshape(*sums.shape[:2], -1, N_BINS).transpose(2, 0, 1, 3).copy(),
            self.loss * step,
        )


def _scatter(
    bins: np.ndarray,
    first_place: np.ndarray | None,
    *additions: tuple[np.ndarray, np.ndarray],
) -> None:
    """Scatter-add each (totals, values) pair by feature and bin, offset by `first_place` if given."""
    for feature, feature_bins in enumerate(bins):
        indices = (
            feature_bins.astype(np.intp)
            if first_place is None
            else first_place + feature_bins
        )
        for totals, values in additions:
            np.add.at(totals[feature], indices, values)


def _row_count_unit(hessians: np.ndarray, n_rows: np.ndarray) -> float | None:
    """Return a power of two above the hessian total, used to pack row counts into the unused high bits.

    Return None if the packed sums would not be exact, or if there are too few cells to justify unpacking them.
    """
    if len(hessians) < CHUNK_CELLS // 16:
        return None
    unit = 2.0 ** math.frexp(hessians.sum() + 1)[1]
    return unit if (n_rows.sum() + 1) * unit <= 2**53 else None


def grow(cells: DataFrame, orders: Sequence[ModelSpec]) -> list[BoostingResult]:
    """Train all models on stored cells with `cell_set`, `bins`, `label`, `held_out`, `n_rows` and `each` (row weight).

    Each model's cells are split into enough shards to use the available cores and stay within `SHARD_CELLS`.
    A single-shard model, typical of a hyperparameter search on a small dataset, needs no aggregation across
    tasks and is trained inside the task that holds its shard. Both paths produce the same trees.
    """
    min_cells, max_cells = SHARD_CELLS
    cores = cells.sparkSession.sparkContext.defaultParallelism
    n_shards = [
        max(
            math.ceil(spec.n_cells / max_cells),
            min(cores // len(orders), spec.n_cells // min_cells),
        )
        for spec in orders
    ]

    def estimate_cost(model: int) -> int:
        return (
            orders[model].n_cells
            * orders[model].limits.max_rounds
            * orders[model].limits.max_depth
        )

    longest_first, results = (
        sorted(range(len(orders)), key=estimate_cost, reverse=True),
        {},
    )
    if single_shard := {model: 1 for model in longest_first if n_shards[model] == 1}:
        results |= _grow_models_in_tasks(
            _shard_cells(cells, orders, single_shard, len(single_shard)), orders
        )
    if multi_shard := {
        model: n_shards[model] for model in longest_first if n_shards[model] > 1
    }:
        shards = _shard_cells(
            cells,
            orders,
            multi_shard,
            choose_task_count(sum(multi_shard.values()), cores, SHARDS_PER_TASK),
        )
        results |= _grow_together(
            shards, {model: orders[model] for model in multi_shard}
        )
    return [results[model] for model in range(len(orders))]


def _shard_cells(
    cells: DataFrame,
    orders: Sequence[ModelSpec],
    n_shards: Mapping[int, int],
    n_tasks: int,
) -> DataFrame:
    """Shard the cells of each model in `n_shards` and assign the shards to partitions round-robin.

    Cells are serialised in blocks before the shuffle, so each is converted once however many models share it.
    """
    tasks_by_cell_set, next_task = defaultdict(dict), 0
    for model, n in n_shards.items():
        tasks_by_cell_set[orders[model].cell_set][model] = [
            task % n_tasks for task in range(next_task, next_task + min(n, n_tasks))
        ]
        next_task += min(n, n_tasks)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, SHARD_CELLS[1]):
            bins = (
                batch["bins"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .T.astype(np.uint8, "C")
            )
            n_rows, hashes = (
                downcast_counts(batch["n_rows"].to_numpy()),
                batch["hash"].to_numpy(),
            )
            for (cell_set, *chunk_key), group in group_row_indices(
                batch, ["cell_set", "label", "held_out", "each"]
            ):
                for model, tasks in tasks_by_cell_set[cell_set].items():
                    task_groups = group_row_indices(
                        pa.table({"task": np.take(tasks, hashes[group] % len(tasks))}),
                        ["task"],
                    )
                    blocks = {
                        task: pickle.dumps(
                            (
                                (model, *chunk_key),
                                bins.take(group[indices], 1),
                                n_rows[group[indices]],
                            )
                        )
                        for (task,), indices in task_groups
                    }
                    yield pa.record_batch(
                        {
                            "task": pa.array(list(blocks), pa.int32()),
                            "piece": list(blocks.values()),
                        }
                    )

    selected_cells = cells.filter(
        col("cell_set").isin(list(tasks_by_cell_set))
    ).withColumn("hash", F.hash("bins"))
    return selected_cells.mapInArrow(
        split_batches, "task int, piece binary"
    ).repartitionById(n_tasks, col("task"))


def _build_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _CellChunk]]:
    """Combine a task's serialised blocks into chunks and yield (model, chunk) pairs."""

    def to_chunk(
        key: tuple, bins: np.ndarray, n_rows: np.ndarray
    ) -> tuple[int, _CellChunk]:
        model, label, held_out, row_weight = key
        return model, _CellChunk(
            label,
            held_out,
            row_weight,
            bins.copy(),
            downcast_counts(n_rows),
            np.zeros(len(n_rows) if row_weight else 0),
        )

    pending = {}
    for key, *arrays in (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["piece"]
    ):
        if key in pending:
            arrays = [
                np.concatenate(pair, axis=-1)
                for pair in zip(pending[key], arrays, strict=True)
            ]
        *full_chunks, pending[key] = (
            [array[..., start : start + CHUNK_CELLS] for array in arrays]
            for start in range(0, len(arrays[1]), CHUNK_CELLS)
        )
        yield from (to_chunk(key, *chunk_arrays) for chunk_arrays in full_chunks)
    yield from (to_chunk(key, *chunk_arrays) for key, chunk_arrays in pending.items())


def _compute_histograms(
    lots: Iterable[_ChunkState], questions: Mapping[int, _HistogramRequest]
) -> dict[int, _HistogramResult]:
    """Compute one task's partial histograms per model. All chunks of a model must have the same trees applied."""
    accumulators = {}
    scratch = np.empty(_SCRATCH_PER_CELL * CHUNK_CELLS)
    for model, n_trees, chunk in (
        (model, n_trees, _CellChunk(*chunk))
        for model, n_trees, chunk in lots
        if model in questions
    ):
        if model not in accumulators:
            request = questions[model]
            accumulators[model] = _HistogramAccumulator(
                request._replace(finished=request.finished[n_trees:]),
                len(chunk.bins),
                scratch,
            )
        accumulators[model].add(chunk)
    return {model: accumulator.answer() for model, accumulator in accumulators.items()}


def _grow_models_in_tasks(
    shards: DataFrame, orders: Sequence[ModelSpec]
) -> dict[int, BoostingResult]:
    def train_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := list(_build_chunks(batches)):
            model = chunks[0][0]
            result = BoostingResult([], [])
            booster = _run_boosting(orders[model], result)
            request = next(booster)
            while request:
                chunks = [
                    (model, 0, chunk.after(request.finished)) for *_, chunk in chunks
                ]
                request = booster.send(
                    _compute_histograms(chunks, {model: request._replace(finished=[])})[
                        model
                    ]
                )
            yield pa.record_batch(
                {"model": [model], "value": [pickle.dumps(tuple(result))]}
            )

    results = shards.mapInArrow(train_model, "model bigint, value binary").collect()
    return {row.model: BoostingResult(*pickle.loads(row.value)) for row in results}


def _grow_together(
    cells: DataFrame, orders: Mapping[int, ModelSpec]
) -> dict[int, BoostingResult]:
    """Train all models in shared passes, using an RDD to avoid query planning for hundreds of short jobs."""

    def serialise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, chunk in _build_chunks(batches):
            yield pa.record_batch({"value": [pickle.dumps((model, 0, tuple(chunk)))]})

    configure_checkpoint_dir(cells.sparkSession)
    results = {model: BoostingResult([], []) for model in orders}
    boosters = {
        model: _run_boosting(spec, results[model]) for model, spec in orders.items()
    }
    requests = {model: next(booster) for model, booster in boosters.items()}
    shards = cells.mapInArrow(serialise_chunks, "value binary").rdd.map(
        lambda row: pickle.loads(row.value)
    )

    while True:
        with local_copies(_checkpoint_shards(shards)) as copies:
            last_update_pass = 0
            for n_passes in range(1, PASSES_PER_CHECKPOINT + 1):
                at_root = any(request.nodes == [1] for request in requests.values())
                if at_root and n_passes - last_update_pass >= PASSES_PER_UPDATE:
                    last_update_pass = n_passes
                responses = _aggregate_histograms(
                    shards, copies, requests, update=last_update_pass == n_passes
                )
                requests = {
                    model: request._replace(
                        finished=requests[model].finished + request.finished
                    )
                    for model, response in responses.items()
                    if (request := boosters[model].send(response))
                }
                if not requests:
                    return results
        shards = shards.mapPartitions(partial(_update_chunks, requests)).map(
            lambda state: (state[0], 0, state[2])
        )
        requests = {
            model: request._replace(finished=[]) for model, request in requests.items()
        }


def _checkpoint_shards(shards: RDD) -> RDD:
    """Checkpoint eagerly, then unpersist so that cache locality doesn't skew later tasks across executors."""
    shards.persist(StorageLevel.DISK_ONLY).checkpoint()
    shards.count()
    return shards.unpersist(blocking=True)


def _aggregate_histograms(
    shards: RDD, copies: RDD, questions: Mapping[int, _HistogramRequest], update: bool
) -> dict[int, _HistogramResult]:
    """Aggregate histograms in one pass over all cells. Requests list every tree finished since the checkpoint."""
    update_fn = partial(_update_chunks, questions) if update else None
    return aggregate_partitions(
        shards,
        copies,
        partial(_compute_histograms, questions=questions),
        _merge_histograms,
        update_fn,
    )


def _update_chunks(
    questions: Mapping[int, _HistogramRequest], lots: Iterable[_ChunkState]
) -> Iterator[_ChunkState]:
    """Apply any outstanding finished trees to the chunks, dropping those of models that have stopped training."""
    for model, n_trees, chunk in lots:
        if model in questions:
            finished = questions[model].finished
            yield model, len(finished), tuple(
                _CellChunk(*chunk).after(finished[n_trees:])
            )


def _merge_histograms(
    ours: dict[int, _HistogramResult], theirs: dict[int, _HistogramResult]
) -> dict[int, _HistogramResult]:
    return (
        ours
        | theirs
        | {
            model: tuple(map(np.add, ours[model], theirs[model]))
            for model in ours.keys() & theirs
        }
    )


def _run_boosting(
    spec: ModelSpec, result: BoostingResult
) -> Generator[_HistogramRequest | None, _HistogramResult, None]:
    """Fill in `result` by yielding histogram requests, then yield None at `max_rounds` or on early stopping."""
    params = spec.limits
    step = 2.0 ** (math.ceil(math.log2(spec.weight)) - 48)
    root_tree = _build_tree({1: np.zeros(3)}, {}, params)
    root_histogram, _ = yield _HistogramRequest([], root_tree, [1], step)
    n_rows = root_histogram[:, 2]
    while len(result.trees) < min(params.max_rounds, result.n_kept + params.patience):
        result.trees.append((yield from _grow_tree(root_histogram, params, step)))
        root_histogram, loss = yield _HistogramRequest(
            result.trees[-1:], root_tree, [1], step, count_rows=False
        )
        root_histogram[:, 2] = n_rows
        if spec.held_out_weight:
            result.losses.append(float(loss / spec.held_out_weight))
    yield None


def _grow_tree(
    histograms: np.ndarray, params: GrowthParams, step: float
) -> Generator[_HistogramRequest, _HistogramResult, Tree]:
    """Grow one tree best-first. Request only each split's smaller child and get its sibling by histogram subtraction."""
    nodes, totals, splits = [1], {1: histograms[0, :, 0].sum(axis=1)}, {}
    for depth in range(1, params.max_depth + 1):
        for node, (gain, feature, last_bin, left) in zip(
            nodes, _best_splits(histograms, params), strict=True
        ):
            if gain > 0:
                splits[node] = (gain, feature, last_bin)
                totals[2 * node], totals[2 * node + 1] = left, totals[node] - left
        selected = _select_splits_best_first(splits, params.max_leaves or math.inf)
        tree, parents = _build_tree(totals, selected, params), [
            i for i, node in enumerate(nodes) if node in selected
        ]
        if depth == params.max_depth or not parents:
            return tree
        smaller_children = [
            min(2 * nodes[i], 2 * nodes[i] + 1, key=lambda child: totals[child][2])
            for i in parents
        ]
        child_histograms, _ = yield _HistogramRequest([], tree, smaller_children, step)
        nodes, histograms = smaller_children + [
            node ^ 1 for node in smaller_children
        ], np.concatenate([child_histograms, histograms[parents] - child_histograms])


def _best_splits(
    histograms: np.ndarray, params: GrowthParams
) -> Iterator[tuple[float, int, int, np.ndarray]]:
    """Yield each node's best split under the regularised loss as (gain, feature, last left bin, left sums)."""

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[:, 0] ** 2 / (sums[:, 1] + params.l2_penalty)

    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left
    is_allowed = np.minimum(left[:, 2], right[:, 2]) >= params.min_leaf_rows
    gains = ((score(left) + score(right) - score(parent)) * is_allowed).reshape(
        len(histograms), -1
    )
    for node, best in enumerate(gains.argmax(axis=1).tolist()):
        feature, last_bin = divmod(best, N_BINS)
        yield gains[node, best], feature, last_bin, left[node, :, feature, last_bin]


def _select_splits_best_first(
    splits: dict[int, tuple], max_leaves: float
) -> dict[int, tuple]:
    """Select splits by repeatedly expanding the leaf with the highest gain, up to `max_leaves` leaves."""
    selected, heap = {}, [(0.0, 1)] if splits else []
    while heap and len(selected) + 1 < max_leaves:
        _, node = heapq.heappop(heap)
        selected[node] = splits[node]
        for child in splits.keys() & (2 * node, 2 * node + 1):
            heapq.heappush(heap, (-splits[child][0], child))
    return selected


def _build_tree(
    totals: dict[int, np.ndarray], splits: dict[int, tuple], params: GrowthParams
) -> Tree:
    index = {
        node: i
        for i, node in enumerate(
            sorted([1, *(2 * node + side for node in splits for side in (0, 1))])
        )
    }

    def to_record(node: int) -> tuple:
        gradient, hessian, n_rows = totals[node].tolist()
        if node in splits:
            return node, *splits[node][1:], index[2 * node], n_rows, 0.0
        return (
            node,
            0,
            math.nan,
            index[node],
            n_rows,
            params.learning_rate * gradient / (hessian + params.l2_penalty),
        )

    return np.array([to_record(node) for node in index], NODE)
