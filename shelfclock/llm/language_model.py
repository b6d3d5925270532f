"""Train a causal self-attention model on a corpus and score documents with it.

Training runs for one epoch, split into rounds of doubling size. In each round, every task starts
from the same weights and runs gradient descent on its own partition, and Spark averages the deltas
per weight row. Only the model, whose size is fixed by the vocabulary, is collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from shelfclock.llm.arrays import from_binary, slice_batches, to_binary
from shelfclock.llm.attention import Architecture, Network, split_into_windows
from shelfclock.llm.selection import DOCUMENT_KEYS, content_key
from shelfclock.llm.subwords import Subwords
from shelfclock.llm.text import valid_utf8_text
from shelfclock.sources.parquet import create_scratch_folder, write_table

HELD_OUT = -1

_MAX_BATCH_TEXT_BYTES = 8 << 20
_MAX_BATCH_ID_BYTES = 1 << 21
_WINDOWS_PER_BATCH = 2048
_MAX_STEP_SIZE = 512


@dataclass(frozen=True)
class SubwordCorpus:
    """Materialized documents with their token ``ids`` (ending in ``end_id``) and training ``round``."""

    table: DataFrame
    rounds: int
    end_id: int

    @classmethod
    def tokenize(
        cls,
        docs: DataFrame,
        held_out: Column,
        rounds: int = 4,
        vocabulary: str | None = None,
    ) -> "SubwordCorpus":
        """Tokenize each full text once. Rows matching ``held_out`` are scored but not trained on."""
        subwords = Subwords.load(docs.sparkSession, vocabulary)
        bucket = pmod(xxhash64("doc_id", "text"), lit(2**rounds - 1)) + 1
        round_no = (
            when(held_out, HELD_OUT).otherwise(length(F.bin(bucket)) - 1).alias("round")
        )
        texts = docs.select(
            col("doc_id").cast("long"), content_key(), round_no, valid_utf8_text()
        )
        tokenized = texts.mapInArrow(
            partial(_tokenize, subwords),
            "doc_id long, content_key long, round int, ids binary",
        )
        path = f"{create_scratch_folder(docs.sparkSession)}/subwords"
        return cls(
            write_table(tokenized, path, partition_by=["round"]), rounds, subwords.size
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the mapping from subword ids to its frequency-ranked token indices.

    Ids not seen in training all map to the last token and share its probability equally.
    """

    network: Network
    token_of_id: np.ndarray

    @classmethod
    def train(
        cls,
        corpus: SubwordCorpus,
        arch: Architecture = Architecture(),
        rate: float = 0.3,
        windows_per_step: int = 64,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on every token of every document that is not held out, including duplicates.

        The batch size starts at ``windows_per_step`` and grows during training. An empty training
        set yields a uniform distribution over subwords. Training is deterministic for the same
        files and seed; a different partitioning yields a model of similar quality.
        """
        counts = _count_token_ids(corpus)
        ids_by_frequency = np.argsort(-counts, kind="stable")
        token_of_id = np.minimum(np.argsort(ids_by_frequency), np.count_nonzero(counts))
        token_counts = np.maximum(np.bincount(token_of_id, counts), 1)
        model = cls(Network.untrained(token_counts, arch, seed), token_of_id)
        n_tokens = col("tokens")
        weighted_means = [
            F.sum(col("change")[i] * n_tokens) / F.sum(n_tokens)
            for i in range(arch.width + 1)
        ]
        for round_no in range(corpus.rounds):
            broadcast_model = model._share(corpus)
            round_docs = corpus.table.filter(col("round") == round_no).select("ids")
            deltas = round_docs.mapInArrow(
                partial(
                    _train_partition,
                    broadcast_model,
                    rate,
                    windows_per_step << round_no,
                    seed,
                ),
                "row long, change array<float>, tokens double",
            )
            rows, *weight_deltas, squared_grads = (
                deltas.groupBy("row").agg(*weighted_means).toArrow().columns
            )
            model.network.weights[rows.to_numpy()] += np.column_stack(weight_deltas)
            model.network.squares[rows.to_numpy()] += squared_grads.to_numpy()
            broadcast_model.destroy()
        return model

    def score(self, corpus: SubwordCorpus, overlap: int = 4) -> DataFrame:
        """Return ``doc_id``, ``content_key``, ``n_subwords`` and log10 probability ``score`` per row.

        Sliding windows score each subword exactly once, regardless of text length, with at least
        ``overlap`` subwords of context where available. The end token counts as a subword and is
        the only one in a null or empty text. Null and duplicate ids pass through, other columns
        are ignored, and empty input produces empty output.
        """
        if not 0 <= overlap < self.network.context:
            raise ValueError("the overlap must be shorter than the model's context")
        return corpus.table.select(*DOCUMENT_KEYS, "ids").mapInArrow(
            partial(_score_partition, self._share(corpus), overlap),
            "doc_id long, content_key long, n_subwords long, score double",
        )

    def _share(self, corpus: SubwordCorpus) -> Broadcast:
        network_state = (
            self.network.weights,
            self.network.squares,
            self.network.class_bounds,
        )
        return corpus.table.sparkSession.sparkContext.broadcast(
            (self.token_of_id, network_state)
        )


def _token_id_dtype(end_id: int) -> str:
    return "<u2" if end_id < 1 << 16 else "<u4"


def _tokenize(
    subwords: Subwords, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_MAX_BATCH_TEXT_BYTES):
        ids = to_binary(
            *subwords.encode(
                batch["text"], subwords.size, _token_id_dtype(subwords.size)
            )
        )
        yield batch.drop_columns("text").append_column("ids", ids)


def _count_token_ids(corpus: SubwordCorpus) -> np.ndarray:
    """Count the occurrences of each token id in the training documents."""
    end_id = corpus.end_id

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], _token_id_dtype(end_id))[0],
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    training_docs = corpus.table.filter(col("round") != HELD_OUT).select("ids")
    partial_counts = training_docs.mapInArrow(count_partition, "id long, seen long")
    ids, totals = partial_counts.groupBy("id").sum("seen").toArrow().columns
    return np.bincount(ids.to_numpy(), totals.to_numpy(), minlength=end_id + 1)


def _unpack_tokens(
    batch: pa.RecordBatch, token_of_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = from_binary(batch["ids"], _token_id_dtype(len(token_of_id) - 1))
    return token_of_id.astype(ids.dtype).take(ids), bounds


def _train_partition(
    shared: Broadcast,
    rate: float,
    step: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the broadcast model on one partition and yield the deltas of updated rows."""
    token_of_id, (weights, squared_grads, class_bounds) = shared.value
    network = Network(weights.copy(), squared_grads.copy(), class_bounds)
    rng, n_tokens = np.random.default_rng(seed), 0.0
    for batch in slice_batches(batches, "ids", _MAX_BATCH_ID_BYTES):
        tokens, bounds = _unpack_tokens(batch, token_of_id)
        windows = split_into_windows(tokens, bounds, network.context, overlap=0)
        shuffled_idx = rng.permutation(len(windows.inputs))
        while len(shuffled_idx):
            step = min(step + 1, _MAX_STEP_SIZE)
            minibatch_idx, shuffled_idx = np.split(shuffled_idx, [step])
            network.learn(windows.take(minibatch_idx), rate)
        n_tokens += len(tokens)
    deltas = np.column_stack(
        [network.weights - weights, network.squares - squared_grads]
    )
    rows = np.flatnonzero(deltas.any(axis=1))
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * deltas.shape[1]
    row_deltas = pa.ListArray.from_arrays(offsets, deltas[rows].ravel())
    yield pa.record_batch(
        {"row": rows, "change": row_deltas, "tokens": np.full(len(rows), n_tokens)}
    )


def _score_partition(
    shared: Broadcast, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_of_id, network_state = shared.value
    network = Network(*network_state)
    log_ids_per_token = np.log(np.bincount(token_of_id))
    for batch in slice_batches(batches, "ids", _MAX_BATCH_ID_BYTES):
        tokens, bounds = _unpack_tokens(batch, token_of_id)
        windows = split_into_windows(tokens, bounds, network.context, overlap)
        log_probs = [
            network.log_probabilities(
                windows.take(slice(start, start + _WINDOWS_PER_BATCH))
            )
            for start in range(0, len(windows.inputs), _WINDOWS_PER_BATCH)
        ]
        scores = np.add.reduceat(
            np.hstack(log_probs) - log_ids_per_token.take(tokens), bounds[:-1]
        )
        scores /= np.log(10)
        with_counts = batch.drop_columns("ids").append_column(
            "n_subwords", pa.array(np.diff(bounds))
        )
        yield with_counts.append_column("score", pa.array(scores))
