"""Small dense neural networks with data-parallel training.

In each epoch, every shard runs mini-batch Adam from the same initial weights, and Spark averages the
results weighted by shard size (local SGD; Stich, 2019). An epoch is a single pass with no Spark shuffle
of the rows, and a failed task just recomputes its shard. MLlib's multilayer perceptron is not used because
it supports neither sample weights, a reconstruction loss, nor access to the model between epochs.
"""

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, count, groupby, pairwise, takewhile
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
)

from tillwatch.functions.batches import group_row_indices, choose_task_count
from tillwatch.functions.chance import shuffle_key
from tillwatch.policy import SEED
from tillwatch.sources.workspace import configure_checkpoint_dir

MIN_SHARDS = 8
ROWS_PER_SHARD = 2**18

# NumPy call overhead dominates a step on a small batch, so each step is vectorised across up to this many shards.
SHARDS_PER_STEP = 32

# Stack batches for only this many steps at a time, so a task does not hold a second full copy of each shard.
STACKED_STEPS = 64

# Score this many rows at a time to keep the hidden activations in the CPU cache.
SCORING_BATCH_SIZE = 256

# When a few rows have very large sample weights, most batches contain none of them, and Adam scales those biased
# gradients up to full steps. Such rows are split into lower-weight copies, which leaves the loss unchanged.
WEIGHT_PER_COPY = 2.0
MAX_COPIES = 1000

# Negative slope of the leaky ReLU. Prevents dead units in narrow layers.
LEAKY_RELU_SLOPE = 0.01

# Adam's beta1 and beta2 (first and second moment decay rates) and epsilon (prevents division by zero).
_ADAM_HYPERPARAMS = (0.9, 0.999, 1e-8)

# Batch normalisation: the epsilon added to the variance, and the minimum weight of a batch in the running statistics.
_BATCH_NORM_EPSILON = 1e-5
_MOMENTUM = 0.1

# SIMD instructions are fastest on arrays aligned to this many bytes.
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Network:
    """A dense network stored as layer widths and a flat weight vector.

    Hidden layers use leaky ReLU and the output layer is linear. With `batch_norm`, the first hidden layer's
    activations are batch-normalised. Without it, training may stack the weight vectors of several shards.
    """

    widths: Sequence[int]
    weights: np.ndarray
    batch_norm: bool = False

    @classmethod
    def random(
        cls, widths: Sequence[int], seed: int = SEED, batch_norm: bool = False
    ) -> Self:
        """Initialise a network with small random weights, scaled by each layer's fan-in."""
        rng = np.random.default_rng(seed)
        layer_weights = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) / np.sqrt(n_in)
            for n_in, n_out in pairwise(widths)
        ]
        initial_norm = np.repeat([1, 0, 0, 1], widths[1] * batch_norm)
        return cls(
            tuple(widths),
            np.concatenate([*layer_weights, initial_norm]).astype(np.float32),
            batch_norm,
        )

    @classmethod
    def from_values(cls, values: dict) -> Self:
        """Deserialise a network from the output of `to_values`."""
        return cls(
            values["widths"],
            np.array(values["weights"], np.float32),
            values.get("batch_norm", False),
        )

    def to_values(self) -> dict:
        """Return the network as a JSON-serialisable dict."""
        return {
            "widths": self.widths,
            "weights": self.weights.tolist(),
            "batch_norm": self.batch_norm,
        }

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Views of the weights, one matrix per layer with the biases as its last row."""
        shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(self.widths)]
        *parts, _ = np.split(
            self.weights,
            np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes]),
            axis=-1,
        )
        return [
            part.reshape(*part.shape[:-1], *shape)
            for part, shape in zip(parts, shapes, strict=True)
        ]

    @cached_property
    def norm(self) -> np.ndarray:
        """A view of the batch norm scales, shifts, running means and running variances, one row each."""
        return self.weights[sum(layer.size for layer in self.layers) :].reshape(4, -1)

    @property
    def n_parameters(self) -> int:
        """The number of trainable parameters. They precede the running statistics in the weight vector."""
        return len(self.weights) - self.norm[2:].size

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass over the input matrix and return the output layer's values."""
        *hidden_layers, output_layer = (
            layer.astype(np.result_type(layer, inputs)) for layer in self.layers
        )
        buffers = _BufferPool()

        def forward(x: np.ndarray) -> np.ndarray:
            for depth, layer in enumerate(hidden_layers):
                x = _linear_forward(
                    x, layer, buffers.after(("signal", depth), x, layer)
                )
                np.maximum(
                    x,
                    np.multiply(x, LEAKY_RELU_SLOPE, out=buffers.like("leaked", x)),
                    out=x,
                )
                if self.batch_norm and depth == 0:
                    scale, shift, mean, variance = self.norm
                    x -= mean.astype(x.dtype)
                    x /= np.sqrt(variance + _BATCH_NORM_EPSILON).astype(x.dtype)
                    x *= scale.astype(x.dtype)
                    x += shift.astype(x.dtype)
            return _linear_forward(x, output_layer)

        return np.vstack(
            [
                forward(batch)
                for batch in np.split(
                    inputs, range(SCORING_BATCH_SIZE, len(inputs), SCORING_BATCH_SIZE)
                )
            ]
        )


class _BufferPool(dict):
    """Named, aligned buffers that are reused across batches so they stay in the CPU cache."""

    def __missing__(self, key: tuple) -> np.ndarray:
        _, shape, dtype = key
        n_bytes = math.prod(shape) * dtype.itemsize
        raw = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
        self[key] = (
            raw[-raw.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
            .view(dtype)
            .reshape(shape)
        )
        return self[key]

    def like(self, name: Hashable, template: np.ndarray) -> np.ndarray:
        return self[name, template.shape, template.dtype]

    def after(self, name: Hashable, x: np.ndarray, layer: np.ndarray) -> np.ndarray:
        """Return a buffer for the output of applying `layer` to `x`."""
        return self[
            name,
            (*x.shape[:-1], layer.shape[-1]),
            np.promote_types(x.dtype, layer.dtype),
        ]


def _linear_forward(
    x: np.ndarray, layer: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    result = np.matmul(x, layer[..., :-1, :], out=out)
    result += layer[..., -1:, :]
    return result


class EpochResult(NamedTuple):
    """The network after an epoch, with totals across all shards. Each copy of a high-weight row counts as an example."""

    network: Network
    n_rows: int
    n_examples: int
    n_batches: int


def apply_networks(networks: Sequence[Network], input_cols: Sequence[str]) -> Column:
    """Return an array column with the concatenated outputs of all networks for each row."""

    @arrow_udf("array<double>")
    def apply(*columns: pa.Array) -> pa.Array:
        matrix = np.column_stack(columns)
        outputs = np.hstack([network.outputs(matrix) for network in networks])
        return pa.ListArray.from_arrays(
            np.arange(0, outputs.size + 1, outputs.shape[1]), outputs.ravel()
        )

    return apply(*input_cols)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and training loop for a network. `batch_size` is per shard."""

    batch_size: int
    learning_rate: float = 1e-3
    weight_decay: float = 0.0
    dropout: float = 0.0
    seed: int = SEED

    def epochs(
        self,
        network: Network,
        df: DataFrame,
        n_rows: int,
        input_cols: Sequence[str],
        weight: Column | None = None,
    ) -> Iterator[EpochResult]:
        """Train indefinitely, yielding the result of each epoch on demand.

        With a sample `weight`, the network learns the log-odds of `is_fraud`. Without one, it is trained
        as an autoencoder with a squared error loss.
        """
        value_cols = list(map(col, input_cols))
        if weight is None:
            df = df.withColumn("_copy", lit(1))
        else:
            n_copies = least(ceil(weight / WEIGHT_PER_COPY), lit(MAX_COPIES))
            df = df.filter(weight > 0).withColumn(
                "_copy", explode(sequence(lit(1), n_copies))
            )
            value_cols += [col("is_fraud"), weight / n_copies]
        float_cols = (
            column.cast("float").alias(f"_{i}") for i, column in enumerate(value_cols)
        )
        example_id = shuffle_key("shards", self.seed, "txn_id", "_copy").alias("_id")
        examples_df = df.select(
            example_id, (col("_copy") == 1).alias("_is_first"), *float_cols
        )
        shards_df = _pack_shards(
            examples_df,
            max(MIN_SHARDS, n_rows // ROWS_PER_SHARD),
            SHARDS_PER_STEP if self._stacks(network) else 1,
        )
        for epoch in count():
            result = self._epoch(network, shards_df, epoch)
            network = result.network
            yield result

    def _epoch(self, network: Network, shards_df: DataFrame, epoch: int) -> EpochResult:
        def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_counts, examples, rngs = [], [], []
            for shard in (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                matrix = np.frombuffer(shard["examples"], np.float32).reshape(
                    shard["n_examples"], -1
                )
                rngs.append(
                    np.random.default_rng([self.seed, epoch, shard["first_id"] % 2**63])
                )
                examples.append(matrix.take(rngs[-1].permutation(len(matrix)), axis=0))
                row_counts.append(shard["n_rows"])
            for i, (trained, n_steps) in enumerate(
                self.descend_all(network, examples, rngs)
            ):
                counts = {
                    "n_rows": [row_counts[i]],
                    "n_examples": [len(examples[i])],
                    "n_batches": [n_steps],
                }
                yield pa.record_batch({"weights": [trained.weights], **counts})

        results_df = shards_df.mapInArrow(
            train_shards,
            "weights array<float>, n_rows long, n_examples long, n_batches long",
        )
        weighted_mean = Summarizer.mean(
            array_to_vector("weights"), col("n_examples").cast("double")
        )
        mean_weights, *totals = results_df.agg(
            weighted_mean, *map(F.sum, EpochResult._fields[1:])
        ).collect()[0]
        return EpochResult(
            replace(network, weights=mean_weights.toArray().astype(np.float32)), *totals
        )

    def descend(
        self, network: Network, shard: np.ndarray, rng: np.random.Generator
    ) -> tuple[Network, int]:
        """Run one pass of Adam over a shard's rows in order, returning the trained network and the step count."""
        return self.descend_all(network, [shard], [rng])[0]

    def descend_all(
        self,
        network: Network,
        shards: Sequence[np.ndarray],
        rngs: Sequence[np.random.Generator],
    ) -> list[tuple[Network, int]]:
        """Apply `descend` to each shard, vectorising steps across shards for as long as their batch sizes match."""
        # Per-shard optimiser state: the weights and Adam's first and second moment estimates.
        state = np.zeros((3, len(shards), len(network.weights)), network.weights.dtype)
        state[0] = network.weights
        shard_bounds, n_shared_steps = [
            self._batch_bounds(len(shard)) for shard in shards
        ], 0
        if len(shards) > 1 and self._stacks(network):
            shared_bounds = [
                ends[0]
                for ends in takewhile(
                    lambda ends: len(set(ends)) == 1, zip(*shard_bounds, strict=False)
                )
            ]
            n_shared_steps = len(shared_bounds) - 1
            self._steps(
                network, state, _stacked_batches(shards, shared_bounds), 1, None
            )
        for i, (shard, bounds, rng) in enumerate(
            zip(shards, shard_bounds, rngs, strict=True)
        ):
            self._steps(
                network,
                state[:, i],
                (shard[a:b] for a, b in pairwise(bounds[n_shared_steps:])),
                n_shared_steps + 1,
                rng,
            )
        return [
            (replace(network, weights=weights), len(bounds) - 1)
            for weights, bounds in zip(state[0], shard_bounds, strict=True)
        ]

    def _stacks(self, network: Network) -> bool:
        return not (self.dropout or network.batch_norm)

    def _batch_bounds(self, n_rows: int) -> list[int]:
        """Return offsets that split the rows evenly into the fewest possible batches, larger batches first."""
        indices = np.arange(math.ceil(n_rows / self.batch_size) + 1)
        base_size, remainder = divmod(n_rows, indices[-1])
        return (indices * base_size + np.minimum(indices, remainder)).tolist()

    def _steps(
        self,
        template: Network,
        state: np.ndarray,
        batches: Iterator,
        first_step: int,
        rng: np.random.Generator | None,
    ) -> None:
        beta1, beta2, epsilon = _ADAM_HYPERPARAMS
        network = replace(template, weights=state[0])
        grads = replace(template, weights=np.zeros_like(state[0]))
        weights, exp_avg, exp_avg_sq, gradient = (
            part[..., : template.n_parameters] for part in (*state, grads.weights)
        )
        buffers = _BufferPool()
        for step, batch in enumerate(batches, first_step):
            self._backpropagate(network, batch, rng, grads, buffers)
            if self.weight_decay:
                gradient += self.weight_decay * weights
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
            step_size = (
                self.learning_rate * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            )
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + epsilon)
            if network.batch_norm:
                network.norm[2:] += max(1 / step, _MOMENTUM) * (
                    grads.norm[2:] - network.norm[2:]
                )

    def backpropagate(
        self,
        network: Network,
        batch: np.ndarray,
        rng: np.random.Generator | None,
        into: Network,
    ) -> None:
        """Write the gradient of the batch's mean loss to `into`, with batch statistics in place of the running ones.

        Each batch row holds the inputs, optionally followed by a label and a sample weight. Only dropout uses `rng`.
        """
        self._backpropagate(network, batch, rng, into, _BufferPool())

    def _backpropagate(
        self,
        network: Network,
        batch: np.ndarray,
        rng: np.random.Generator | None,
        into: Network,
        buffers: _BufferPool,
    ) -> None:
        layers = network.layers
        n_inputs = network.widths[0]
        n_rows = batch.shape[-2]
        activations = [batch[..., :n_inputs]]
        relu_grads = []
        masks = []
        for depth, layer in enumerate(layers[:-1]):
            x = _linear_forward(
                activations[-1],
                layer,
                buffers.after(("signal", depth), activations[-1], layer),
            )
            relu_grads.append(buffers.like(("gate", depth), x))
            relu_grads[-1][...] = (x > 0).view(np.uint8)
            relu_grads[-1] *= 1 - LEAKY_RELU_SLOPE
            relu_grads[-1] += LEAKY_RELU_SLOPE
            x *= relu_grads[-1]
            if network.batch_norm and depth == 0:
                into.norm[2] = _product_column_sums(x) / n_rows
                normalised = np.subtract(x, into.norm[2], out=x)
                into.norm[3] = _product_column_sums(normalised, normalised) / n_rows
                std = np.sqrt(into.norm[3] + _BATCH_NORM_EPSILON)
                normalised /= std
                x = np.multiply(
                    normalised, network.norm[0], out=buffers.like("scaled", x)
                )
                x += network.norm[1]
            if self.dropout:
                masks.append(buffers[("mask", depth), x.shape, np.dtype(np.float32)])
                masks[-1][...] = _dropout_mask(rng, x.shape, self.dropout).view(
                    np.uint8
                )
                masks[-1] *= 1 / np.float32(1 - self.dropout)
                x *= masks[-1]
            activations.append(x)

        output = _linear_forward(activations[-1], layers[-1])
        if batch.shape[-1] == n_inputs:
            delta = 2 * (output - batch) / (n_rows * n_inputs)
        else:
            probability = (1 + np.tanh(output / 2)) / 2
            delta = batch[..., -1:] * (probability - batch[..., -2:-1]) / n_rows

        for depth in reversed(range(len(layers))):
            x = activations.pop()
            into.layers[depth][..., :-1, :] = x.mT @ delta
            into.layers[depth][..., -1, :] = (
                _product_column_sums(delta)
                if delta.shape[-1] > 1
                else delta.sum(axis=-2)
            )
            if not depth:
                break
            # np.matmul is slow for outer products, so use a broadcast multiply in that case.
            product_fn = np.multiply if delta.shape[-1] == 1 else np.matmul
            delta = product_fn(delta, layers[depth][..., :-1, :].mT, out=x)
            if self.dropout:
                delta *= masks.pop()
            if network.batch_norm and depth == 1:
                into.norm[:2] = _product_column_sums(
                    delta, normalised
                ), _product_column_sums(delta)
                normalised *= into.norm[0]
                normalised += into.norm[1]
                normalised /= n_rows
                delta -= normalised
                delta *= network.norm[0] / std
            delta *= relu_grads.pop()


def _dropout_mask(
    rng: np.random.Generator, shape: tuple[int, ...], dropout: float
) -> np.ndarray:
    """Return a mask that is true where a uniform float32 draw is at least `dropout`.

    Each draw uses half of a 64-bit random word, so the fast path compares the raw words' halves in bulk.
    """
    size = math.prod(shape)
    bit_generator = rng.bit_generator
    if size % 2 or not size or not isinstance(bit_generator, np.random.PCG64):
        return rng.random(shape, np.float32) >= dropout
    # If an earlier draw left 32 bits buffered, consume them first and leave another 32 bits buffered at the end.
    mask = np.empty(size, bool)
    n_buffered = bit_generator.state["has_uint32"]
    mask[:n_buffered] = rng.random(n_buffered, np.float32) >= dropout
    raw_draws = (
        bit_generator.random_raw(size // 2 - n_buffered)
        .astype("<u8", copy=False)
        .view("<u4")
    )
    np.greater_equal(
        raw_draws,
        math.ceil(float(np.float32(dropout)) * 2**24) << 8,
        out=mask[n_buffered : size - n_buffered],
    )
    mask[size - n_buffered :] = rng.random(n_buffered, np.float32) >= dropout
    return mask.reshape(shape)


def _stacked_batches(
    shards: Sequence[np.ndarray], bounds: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one batch per consecutive pair of `bounds`, stacked across all shards."""
    for spans in batched(pairwise(bounds), STACKED_STEPS):
        start, stop = spans[0][0], spans[-1][1]
        stacked = np.stack([shard[start:stop] for shard in shards])
        yield from (stacked[:, a - start : b - start] for a, b in spans)


def _product_column_sums(*factors: np.ndarray) -> np.ndarray:
    """Return the column sums of the factors' element-wise product without allocating the product."""
    return np.einsum(",".join(["...ij"] * len(factors)) + "->...j", *factors)


def _pack_shards(
    examples_df: DataFrame, n_shards: int, max_shards_per_task: int
) -> DataFrame:
    """Pack each shard into one matrix and checkpoint it, so epochs need no per-row conversion.

    Shard assignment and row order depend only on `_id`, which makes training reproducible.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (pa.table(batch) for batch in batches)
        chunks = (
            (shard, table.take(indices))
            for table in tables
            for shard, indices in group_row_indices(table, ["_shard"])
        )
        for _, shard_chunks in groupby(chunks, lambda chunk: chunk[0]):
            ids, is_first, *value_cols, _ = pa.concat_tables(
                table for _, table in shard_chunks
            ).columns
            counts = {"n_rows": [np.count_nonzero(is_first)], "n_examples": [len(ids)]}
            matrix_bytes = np.column_stack(value_cols).tobytes()
            yield pa.record_batch(
                {"first_id": [ids[0].as_py()], **counts, "examples": [matrix_bytes]}
            )

    configure_checkpoint_dir(examples_df.sparkSession)
    n_tasks = choose_task_count(
        n_shards,
        examples_df.sparkSession.sparkContext.defaultParallelism,
        max_shards_per_task,
    )
    sharded_df = examples_df.withColumn("_shard", pmod(F.hash("_id"), lit(n_shards)))
    # Spark's fast prefix sort covers only the first key, so pack the shard and as many leading id bits as fit into it.
    shard_bits = n_shards.bit_length() + 1
    sort_key = shiftleft(col("_shard").cast("long"), 64 - shard_bits) + shiftright(
        "_id", shard_bits
    )
    partitioned_df = sharded_df.repartitionById(
        n_tasks, col("_shard") % n_tasks
    ).sortWithinPartitions(sort_key, "_id")
    return partitioned_df.mapInArrow(
        pack, "first_id long, n_rows long, n_examples long, examples binary"
    ).checkpoint()
