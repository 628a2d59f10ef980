"""SentencePiece encoding and decoding with ``tokenizers``, checked against the reference library.

Each worker encodes a distinct word once and caches the result. That makes it cheap enough to also
encode every word with ``sentencepiece``, so parity is verified on all text rather than a sample.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from podtally.errors import PodtallyError
from podtally.llm.batches import Batches, flatten_bytes, map_batches
from podtally.llm.corpus import doc_id, sanitised_text
from podtally.llm.piece_model import CONTROL, MARKER, UNUSED, PieceModel

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_REMEMBERED_BYTES = 12 * 1024 * 1024
_WORDS_PER_LINE = 64
_TEXTS_PER_CALL = 128


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file from a URI or local path, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise PodtallyError(
                "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()


def encode(docs: DataFrame, model: bytes, num_threads: int = 2) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    Null or empty text produces no ids, and control piece names are treated as ordinary text.
    ``parity`` is true if both libraries agree; otherwise the ``sentencepiece`` ids are used.
    ``round_trip`` is true if decoding reproduces the text, which a literal ``▁`` or a lossy
    normaliser prevents. Each task uses ``num_threads`` threads.
    """
    schema = (
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    return _map_with_codec(
        docs.select(doc_id(), sanitised_text()), model, num_threads, _encode, schema
    )


def decode(encoded: DataFrame, model: bytes, num_threads: int = 2) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null, control and out-of-range ids are skipped.
    """
    ids = coalesce(array_compact("ids"), array()).alias("ids")
    schema = "doc_id long, text string"
    return _map_with_codec(
        encoded.select(doc_id(), ids), model, num_threads, _decode, schema
    )


class PieceCodec:
    """A tokenizer converted from a SentencePiece model, with a cache of encoded words."""

    def __init__(self, model_proto: bytes):
        model = PieceModel.parse(model_proto)
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_proto)
        self._splits_at_words = model.splits_at_words
        self._plain_word = "^[!-~]+$" if model.character_map else f"^[^ {MARKER}]+$"
        self._starts_word = np.array(
            [piece.startswith(MARKER) for piece in model.pieces]
        )
        self._is_text = ~np.isin(model.types, (CONTROL, UNUSED))
        self._words = pa.array([], pa.large_string())
        self._encodings = self._learn(self._words)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether both libraries agree on them."""
        words, offsets = _split_words(texts, self._splits_at_words)
        dict_encoded = words.dictionary_encode()
        encodings = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = encodings["ids"].combine_chunks()
        parity = np.logical_and.reduceat(encodings["parity"].to_numpy(), offsets[:-1])
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values), parity

    def decode(self, sequences: pa.ListArray) -> Iterator[str]:
        """Yield the decoded text for each sequence of token ids."""
        for start in range(0, len(sequences), _TEXTS_PER_CALL):
            arrays = (
                ids.values.to_numpy()
                for ids in sequences[start : start + _TEXTS_PER_CALL]
            )
            in_range = (ids[(ids >= 0) & (ids < len(self._is_text))] for ids in arrays)
            id_lists = [ids[self._is_text[ids]].tolist() for ids in in_range]
            yield from self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)

    def _look_up(self, words: pa.Array) -> pa.Table:
        """Return ``ids`` and ``parity`` for distinct words, encoding only the cache misses."""
        indices = pc.index_in(self._words, words)
        is_new = np.ones(len(words), bool)
        is_new[hit_indices := indices.drop_null().to_numpy()] = False
        new_encodings = self._learn(new_words := words.filter(is_new))
        encodings = pa.concat_tables(
            [self._encodings.filter(indices.is_valid()), new_encodings]
        )
        # No eviction once the cache is full: the words seen first tend to be the frequent ones.
        if self._words.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._encodings = pa.concat_tables(
                [self._encodings, new_encodings]
            ).combine_chunks()
        return encodings.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        """Encode words, packing those with a single marker into lines to reduce call overhead."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, self._plain_word), self._splits_at_words
        )
        encoded = [
            self._encode_lines(
                subset[start : start + per_line * _TEXTS_PER_CALL], per_line
            )
            for mask, per_line in (
                (pc.invert(is_plain), 1),
                (is_plain, _WORDS_PER_LINE),
            )
            for subset in [words.filter(mask)]
            for start in range(0, len(subset) + 1, per_line * _TEXTS_PER_CALL)
        ]
        return pa.concat_tables(encoded).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _encode_lines(self, words: pa.Array, per_line: int) -> pa.Table:
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), per_line), len(words)], words
        )
        texts = pc.binary_join(lines, pa.scalar(" ", words.type)).to_pylist()
        normalised = list(map(self._normalizer.normalize_str, texts))
        encodings = self._tokenizer.encode_batch_fast(
            normalised, add_special_tokens=False
        )
        reference_ids = self._original.encode(texts, num_threads=1)
        ids = [encoding.ids for encoding in encodings]
        parity = np.array(list(map(list.__eq__, ids, reference_ids)), bool)
        if per_line == 1:
            resolved_ids = pa.array(
                ids if parity.all() else reference_ids, pa.list_(pa.int32())
            )
            return pa.table({"ids": resolved_ids, "parity": parity})
        if not parity.all():
            return self._encode_lines(words, 1)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        offsets = np.append(np.flatnonzero(self._starts_word[flat_ids]), len(flat_ids))
        ids_by_word = pa.ListArray.from_arrays(offsets, flat_ids)
        return pa.table({"ids": ids_by_word, "parity": np.ones(len(words), bool)})


def _split_words(texts: pa.Array, split_on_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset in it. Every text has at least one word.

    A word ends at the first space after it, which is dropped because the model prepends one to any
    text. Additional spaces stay with the next word, and a trailing space stays with the last word.
    """
    data, text_offsets = flatten_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        after_word = (data[:-1] != ord(" ")) & (data[:-1] != MARKER.encode()[-1])
        is_split[1:-1] = (data[1:] == ord(" ")) & after_word
        is_split[text_offsets] = is_split[text_offsets - 1] = False
    splits = np.flatnonzero(is_split)
    prior_splits = np.searchsorted(splits, text_offsets)
    offsets = np.insert(
        splits - np.arange(len(splits)), prior_splits, text_offsets - prior_splits
    )
    buffers = map(pa.py_buffer, (offsets, data[~is_split[:-1]]))
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return words, prior_splits + np.arange(len(text_offsets))


def _map_with_codec(
    df: DataFrame, model: bytes, num_threads: int, batch_fn: Callable, schema: str
) -> DataFrame:
    PieceModel.parse(model)
    # Workers reuse a broadcast value across tasks, so the codec and its word cache persist too.
    broadcast = df.sparkSession.sparkContext.broadcast({"model": model})

    def process_batches(batches: Batches) -> Iterator[list]:
        os.environ.update(
            RAYON_NUM_THREADS=str(num_threads),
            TOKENIZERS_PARALLELISM=str(num_threads > 1),
        )
        for batch in batches:
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = PieceCodec(broadcast.value["model"])
            yield batch_fn(broadcast.value["codec"], batch)

    return map_batches(df, process_batches, schema)


def _encode(codec: PieceCodec, batch: pa.RecordBatch) -> list:
    ids, parity = codec.encode(batch["text"])
    round_trip = list(map(str.__eq__, codec.decode(ids), batch["text"].to_pylist()))
    return [batch["doc_id"], ids, ids.value_lengths(), parity, round_trip]


def _decode(codec: PieceCodec, batch: pa.RecordBatch) -> list:
    return [batch["doc_id"], list(codec.decode(batch["ids"]))]
