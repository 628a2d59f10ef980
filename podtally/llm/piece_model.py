"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

# The metaspace marker, which represents a space inside pieces.
MARKER = "▁"

# Piece type and model type enum values from the published SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. A piece's id is its index."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialised ``ModelProto`` using the schema's field numbers and defaults."""
        fields = list(_fields(model_proto))
        pieces = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        marker_is_prefix = normaliser.get(5, True) and not trainer.get(24, False)
        if (
            not pieces
            or trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or not marker_is_prefix
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts can be rebuilt."
            )
        return cls(
            pieces=tuple(piece[1].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
            ),
            types=tuple(piece.get(3, NORMAL) for piece in pieces),
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            character_map=normaliser.get(2, b""),
            dummy_prefix=bool(normaliser.get(3, True)),
            squeeze_spaces=bool(normaliser.get(4, True)),
        )

    @property
    def splits_at_words(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the whole text."""
        has_multiword_pieces = any(
            MARKER in piece.lstrip(MARKER) for piece in self.pieces
        )
        may_add_spaces = bool(self.character_map) and not self.squeeze_spaces
        marks_first_word = self.dummy_prefix and MARKER in self.pieces
        return marks_first_word and not (has_multiword_pieces or may_add_spaces)

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normaliser that prepares text for encoding and inserts metaspace markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"(?<![^ ]) +"), ""))
            steps.append(normalizers.Replace(Regex(rf"[ {MARKER}]+\z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes normalised text to ids and decodes ids back to text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._merges()
        )
        tokenizer.add_tokens(list(self._scores_of(USER_DEFINED)))
        metaspace = decoders.Metaspace(MARKER, prepend_scheme="never")
        steps = [decoders.ByteFallback(), decoders.Fuse(), metaspace]
        if self.dummy_prefix:
            steps.append(decoders.Strip(" ", 1, 0))
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer

    def _scores_of(self, piece_type: int) -> dict[str, float]:
        entries = zip(self.pieces, self.scores, self.types)
        return {piece: score for piece, score, kind in entries if kind == piece_type}

    def _names(self) -> list[str]:
        """Return the piece names, padding reserved ones with spaces.

        Normalised text contains no spaces, so it can never match a padded name.
        """
        reserved = (UNKNOWN, CONTROL, UNUSED)
        return [
            f" {x} " if kind in reserved else x
            for x, kind in zip(self.pieces, self.types)
        ]

    def _unigram(self) -> models.Model:
        # A byte piece's name has six characters. If it appears literally in the text, encoding
        # it character by character must always score higher than matching the byte piece.
        byte_score = 7 * min(self._scores_of(NORMAL).values(), default=-1.0)
        scores = [
            byte_score if kind == BYTE else x
            for x, kind in zip(self.scores, self.types)
        ]
        vocabulary = list(zip(self._names(), scores))
        return models.Unigram(vocabulary, self.types.index(UNKNOWN), self.byte_fallback)

    def _merges(self) -> models.Model:
        """Build a BPE model, deriving the merge list from the piece scores.

        SentencePiece stores no merge list: any two pieces can merge, ranked by the score of the
        result. Ties go to the leftmost pair, so merges with a longer left piece are ranked first.
        """
        scores = self._scores_of(NORMAL)
        names = self._names()
        merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in scores and piece[split:] in scores
        )
        return models.BPE(
            {name: piece_id for piece_id, name in enumerate(names)},
            [(left, right) for _, _, left, right in merges],
            unk_token=names[self.types.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("This is no SentencePiece model, or it is cut off.")
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, start + i + 1
    raise ValueError("This is no SentencePiece model, or it is cut off.")
