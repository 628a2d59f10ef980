"""A bitwise language model using online logistic context mixing (Mahoney, 2005).

Each predictor looks up one context, such as the last three bytes, in a table of how often a 0 or
a 1 followed it in the training texts. A mixer combines the predictors' logits using one of several
weight sets, selected by a gate, and an adaptive map refines the result. The mixer and map are
updated online within a text and reset for the next one. Each score is therefore a true probability
of that text alone, independent of the other texts in its task.

The table grows with the corpus, so blocks of texts are processed in two passes. The first emits
lookup requests for pairs missing from the broadcast table. The second consumes the responses in
the same order.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from podtally.llm import context_counts
from podtally.llm.batches import Batches, map_batches
from podtally.llm.context_counts import LOGIT_UNIT, Arrays, CommonPairs, ContextModel
from podtally.llm.corpus import DOC_KEY, doc_key_columns, text_bytes
from podtally.sources.scratch import stage_to_parquet, create_work_folder
from podtally.sources.tables import write_table

# Context length of each predictor in bytes. One more uses up to the current word's last eight.
ORDERS = (2, 3, 5)
_PREDICTORS = len(ORDERS) + 1
_HISTORY = 8
_END_OF_TEXT = b"\n"
_NORMALISATION_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_COUNT_BYTES = 1 << 20
_BLOCK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int32(), "text": pa.large_binary()}
)
# Sentinel shard ids for a block's texts and response indices, so they sort before the real shards.
_TEXTS, _PLACES = -2, -1
# Blocks are scored in sequential rounds, each of which frees its shuffle files before the next.
_TURNS = 2

# Text offset -> step length. The mixer is updated after each step, and steps grow as it converges.
_STEP_BYTES = {0: 128, 1_024: 256, 4_096: 512, 16_384: 1_024}
# Texts are processed in batches sized to keep each per-step array to about a megabyte.
_BATCH_BYTES = 32_768
# The mixer processes a step's lanes in groups whose working set fits in one core's cache.
_CACHE_BLOCK_BYTES = 8_192
_MIXER_LEARNING_RATE = 0.003
_MAP_LEARNING_RATE = 0.001
# The adaptive map learns a separate slope for logits up to this magnitude.
_MAP_BEND = 2
# Final logits are quantised to a grid with this many points per unit, up to this magnitude. The
# grid is symmetric, so the probabilities of a 0 and a 1 still sum to one.
_GRID_POINTS, _LARGEST_LOGIT = 256, 20
_LOGIT_GRID = np.linspace(
    -_LARGEST_LOGIT, _LARGEST_LOGIT, 2 * _LARGEST_LOGIT * _GRID_POINTS + 1
)
_LOG_LOSS_TABLE = np.logaddexp(0, -_LOGIT_GRID).astype(np.float32)
_ERROR_TABLE = (1 / (1 + np.exp(_LOGIT_GRID))).astype(np.float32)


def train_context_model(
    docs: DataFrame, table_bits: int = 18, shard_pairs: int = 1 << 21
) -> ContextModel:
    """Count next bytes per context over the full texts, in shards of about ``shard_pairs`` pairs.

    ``table_bits`` (8 to 22) limits the broadcast to ``256 << table_bits`` bytes. Neither parameter
    affects the scores. Every row is counted, including duplicates. A model trained on empty input
    scores 8 bits per byte.
    """
    if not 8 <= table_bits <= 22:
        raise ValueError(
            "The broadcast table takes 8 to 22 bits, which keeps it within 1 GiB."
        )
    counts_df = map_batches(
        docs.select(text_bytes()), _count, context_counts.PAIR_COUNTS_SCHEMA
    )
    return context_counts.build_model(counts_df, 16 << table_bits, shard_pairs)


def score_by_mixing(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``DOC_KEY``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte`` for each row.

    Texts are normalised first: split on ASCII whitespace, lowercased (A to Z only), joined with
    single spaces and terminated with an end-of-text byte. A null or empty text is just that byte.
    """
    common = docs.sparkSession.sparkContext.broadcast(
        context_counts.PackedPairs(model.common)
    )
    blocks_df = map_batches(
        docs.select(*doc_key_columns(), text_bytes()),
        partial(_emit_lookup_requests, common=common, shards=model.shards),
        "block long, shard int, content binary",
    )
    with create_work_folder(docs.sparkSession, "text-blocks") as folder:
        blocks_df = write_table(blocks_df, folder.path)
        responses_df = stage_to_parquet(
            context_counts.lookup_logits(blocks_df.filter("shard >= 0"), model),
            "answers",
        )
        combined_df = blocks_df.filter("shard < 0").union(responses_df)
        round_dfs = [
            combined_df.filter(f"pmod(xxhash64(block), {_TURNS}) = {i}")
            for i in range(_TURNS)
        ]
        return reduce(DataFrame.union, [_score_blocks(df, common) for df in round_dfs])


def _score_blocks(blocks_df: DataFrame, common: Broadcast) -> DataFrame:
    scores_df = map_batches(
        blocks_df.repartition("block").sortWithinPartitions("block", "shard"),
        partial(_score_batches, common=common),
        "doc_id long, text_hash int, n_bytes long, log10_probability double, bits_per_byte double",
    )
    return stage_to_parquet(scores_df, "mixed-scores")


def _normalise_text(text: bytes) -> bytes:
    text = text.translate(_NORMALISATION_TABLE).strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text + _END_OF_TEXT


def _encode_histories(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes preceding each byte as a uint64, with the latest in the low byte.

    The first eight bytes have no complete history and produce no output.
    """
    shape = (*data.shape[:-1], data.shape[-1] - _HISTORY)
    return np.ndarray(shape, "<u8", data, 0, data.strides).copy().byteswap(inplace=True)


def _pairs(data: np.ndarray) -> Iterator[Arrays]:
    """Yield each predictor's contexts and symbols. The first ``_HISTORY`` bytes are context only."""
    history = _encode_histories(data)
    spaces = _encode_histories((data <= 32).view(np.uint8) << 7)
    word_mask = spaces ^ (spaces - 1)
    for predictor, mask in enumerate(
        (*(256**order - 1 for order in ORDERS), word_mask)
    ):
        yield [history & mask, data[..., _HISTORY:] + np.uint16(256 * predictor)]


def _count(batches: Batches) -> Iterator[list]:
    return context_counts.aggregate_pair_counts(
        part for batch in batches for part in _count_pairs(batch)
    )


def _count_pairs(batch: pa.RecordBatch) -> Iterator[Arrays]:
    """Yield partial (contexts, symbols, counts) sorted by context. Pairs may be repeated."""
    texts = [
        _END_OF_TEXT * _HISTORY + _normalise_text(text)
        for text in batch["text"].to_pylist()
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))
    is_text = np.ones(len(data), bool)
    is_text[(np.cumsum(lengths) - lengths)[:, None] + np.arange(_HISTORY)] = False
    for start in range(_HISTORY, len(data), _COUNT_BYTES):
        text_mask = is_text[start : start + _COUNT_BYTES]
        for contexts, symbols in _pairs(data[start - _HISTORY : start + _COUNT_BYTES]):
            # A context of up to seven bytes fits in a uint64 with the next byte, which sorts fast.
            is_short = contexts < 1 << 56
            symbol_offset = symbols[0] & 0xFF00
            packed_keys = (contexts << 8 | symbols & 255)[text_mask & is_short]
            keys, counts = np.unique(packed_keys, return_counts=True)
            yield [keys >> 8, keys.astype(np.uint8) + symbol_offset, counts]
            long_indices = np.flatnonzero(text_mask & ~is_short)
            long_indices = long_indices[np.argsort(contexts[long_indices])]
            yield [
                contexts[long_indices],
                symbols[long_indices],
                np.ones(len(long_indices), np.int64),
            ]


def _batch_by_length(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield batches of text indices in descending order of text length."""
    lengths = np.array(list(map(len, texts)))
    longest_first = np.argsort(-lengths, kind="stable")
    while len(longest_first):
        step = max(
            x for start, x in _STEP_BYTES.items() if start <= lengths[longest_first[0]]
        )
        indices, longest_first = np.split(longest_first, [_BATCH_BYTES // step])
        yield indices


def _iter_steps(
    texts: Sequence[bytes], common: CommonPairs
) -> Iterator[tuple[np.ndarray, list]]:
    """Iterate over texts in lockstep, one lane per text. Texts must be sorted longest first.

    Each step yields the bytes left in each lane and, per predictor, the contexts, symbols and
    logits with shape (lane, byte), plus the flat indices of the pairs missing from ``common``.
    """
    lengths = np.array(list(map(len, texts)))
    padded_texts = [_END_OF_TEXT * _HISTORY + text for text in texts]
    offset, step = 0, 0
    while n_lanes := np.count_nonzero(lengths > offset):
        step = _STEP_BYTES.get(offset, step)
        chunks = [
            text[offset : offset + _HISTORY + step] for text in padded_texts[:n_lanes]
        ]
        data = (
            np.array(chunks, f"S{_HISTORY + step}").view(np.uint8).reshape(n_lanes, -1)
        )
        bytes_left = lengths[:n_lanes] - offset
        lookups = []
        is_text = np.arange(step) < bytes_left[:, None]
        for contexts, symbols in _pairs(data):
            logits, is_missing = common.look_up(contexts, symbols)
            lookups.append(
                (contexts, symbols, logits, np.flatnonzero(is_missing & is_text))
            )
        yield bytes_left, lookups
        offset += step


def _find_missing_pairs(texts: Sequence[bytes], common: CommonPairs) -> Arrays:
    """Return the contexts and symbols missing from ``common``, in processing order."""
    parts = [
        (contexts.take(missing_indices), symbols.take(missing_indices))
        for indices in _batch_by_length(texts)
        for _, lookups in _iter_steps([texts[i] for i in indices], common)
        for contexts, symbols, _, missing_indices in lookups
    ]
    return list(map(np.concatenate, zip(*parts)))


def _emit_lookup_requests(
    batches: Batches, common: Broadcast, shards: int
) -> Iterator[list]:
    for block_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        texts = list(map(_normalise_text, batch["text"].to_pylist()))
        payloads, response_indices = context_counts.build_lookup_requests(
            *_find_missing_pairs(texts, common.value), shards
        )
        block = pa.record_batch([*batch.select(DOC_KEY).columns, texts], _BLOCK_SCHEMA)
        payloads[_TEXTS] = zstandard.compress(block.serialize(), 1)
        payloads[_PLACES] = context_counts.pack([response_indices])
        yield [[block_id] * len(payloads), list(payloads), list(payloads.values())]


def _score_batches(batches: Batches, common: Broadcast) -> Iterator[list]:
    for _, rows in context_counts.group_rows_by(batches, "block"):
        packed_texts, packed_indices, *responses = (row["content"] for row in rows)
        block = pa.ipc.read_record_batch(
            zstandard.decompress(packed_texts), _BLOCK_SCHEMA
        )
        (response_indices,) = context_counts.unpack(packed_indices, ("i8",))
        texts = block["text"].to_pylist()
        nats = _compute_code_lengths(
            texts,
            common.value,
            context_counts.unpack_logits(responses)[response_indices],
        )
        lengths = np.array(list(map(len, texts)))
        bits_per_byte = nats / math.log(2) / lengths
        yield [
            *block.select(DOC_KEY).columns,
            lengths,
            -nats / math.log(10),
            bits_per_byte,
        ]


def _compute_code_lengths(
    texts: Sequence[bytes], common: CommonPairs, fetched_logits: np.ndarray
) -> np.ndarray:
    """Return each text's code length in nats, given the logits for :func:`_find_missing_pairs`."""
    nats = np.zeros(len(texts))
    for indices in _batch_by_length(texts):
        mixer = _Mixer(len(indices))
        for bytes_left, lookups in _iter_steps([texts[i] for i in indices], common):
            packed_logits = np.stack([logits for _, _, logits, _ in lookups])
            for predictor_logits, (*_, missing_indices) in zip(packed_logits, lookups):
                predictor_logits.put(
                    missing_indices, fetched_logits[: len(missing_indices)]
                )
                fetched_logits = fetched_logits[len(missing_indices) :]
            logits = packed_logits.view(np.int8).reshape(*packed_logits.shape, 8)
            nats[indices[: len(bytes_left)]] += mixer.predict_and_learn(
                logits, bytes_left
            )
    return nats


class _Mixer:
    """Online logistic mixer with gated weights and an adaptive map for each lane.

    The gate selects weights by bit position and by the number of predictors with a prediction for
    that byte. All logits are in favour of the observed bit, so the error is simply one minus its
    probability.
    """

    _GATES = np.arange(_PREDICTORS + 1, dtype=np.uint8)

    def __init__(self, n_lanes: int):
        # Among the predictors likely to be active, longer contexts get higher initial weights.
        priors = 2.0 ** np.arange(_PREDICTORS)[:, None]
        initial_weights = priors / np.maximum(2.0**self._GATES - 1, priors) * LOGIT_UNIT
        self._weights = np.tile(
            initial_weights[:, None, :, None].astype(np.float32), (1, n_lanes, 1, 8)
        )
        self._slopes = np.zeros((n_lanes, 1), np.float32)

    def predict_and_learn(
        self, logits: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        """Score one step, update the mixer and return each active lane's log loss in nats.

        ``logits`` has shape (predictor, lane, byte, bit) and covers the leading, active lanes.
        """
        _, n_lanes, step, _ = logits.shape
        group_size = _CACHE_BLOCK_BYTES // step
        groups = (
            slice(i, min(i + group_size, n_lanes))
            for i in range(0, n_lanes, group_size)
        )
        return np.concatenate(
            [self._step(group, logits[:, group], bytes_left[group]) for group in groups]
        )

    def _step(
        self, group: slice, logits: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        _, n_lanes, step, _ = logits.shape
        group_weights = self._weights[:, group]
        slopes = self._slopes[group]
        # Zero the logits past a text's end. Each padding bit then costs one bit, subtracted below.
        for lane in np.flatnonzero(bytes_left < step):
            logits[:, lane, bytes_left[lane] :] = 0
        gates = (logits[..., 0] != 0).sum(axis=0, dtype=np.uint8)
        weight_indices = gates + len(self._GATES) * np.arange(n_lanes)[:, None]
        logits = logits.astype(np.float32)
        mixed = np.zeros((n_lanes, step, 8), np.float32)
        for weights, predictor_logits in zip(
            group_weights.reshape(_PREDICTORS, -1, 8), logits
        ):
            terms = weights.take(weight_indices, axis=0)
            terms *= predictor_logits
            mixed += terms
        mixed = mixed.reshape(n_lanes, -1)
        clipped = mixed.clip(-_MAP_BEND, _MAP_BEND)
        mixed += slopes * clipped
        mixed *= _GRID_POINTS
        np.rint(mixed, out=mixed)
        mixed += len(_LOGIT_GRID) // 2
        grid_indices = mixed.astype(np.intp)

        # Scale each byte's update inversely to step length, so learning slows as the mixer converges.
        lr_scale = _STEP_BYTES[0] / step
        errors = _ERROR_TABLE.take(grid_indices, mode="clip")
        slopes[:, 0] += lr_scale * _MAP_LEARNING_RATE * np.vecdot(errors, clipped)
        gate_mask = (gates[:, None] == self._GATES[:, None]).astype(np.float32)
        errors = (lr_scale * _MIXER_LEARNING_RATE * LOGIT_UNIT**2 * errors).reshape(
            n_lanes, step, 8
        )
        for weights, predictor_logits in zip(group_weights, logits):
            predictor_logits *= errors
            weights += gate_mask @ predictor_logits

        nats = _LOG_LOSS_TABLE.take(grid_indices, mode="clip").sum(axis=1)
        return nats - 8 * math.log(2) * np.maximum(step - bytes_left, 0)
