"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalized here using the model's precompiled character map, recording the source offset of every normalized
byte. The sentencepiece library then only segments the normalized text, and piece boundaries are mapped back through
that alignment. This lets annotations on the source text, such as PII spans, be transferred to tokens.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_join, col, sha2
from sentencepiece import SentencePieceProcessor

from counterfoil.llm.arrays import to_list_array, map_batches, sizes_to_offsets
from counterfoil.llm.corpus import doc_id, text_or_empty
from counterfoil.llm.normalizer import CharacterMap, Normalizer

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_USER_DEFINED_PIECE, _BYTE_PIECE = 4, 6
_BPE_MODEL_TYPE = 2

# A normalizer spec with an empty character map and all flags off. Appending it to a model overrides the model's spec.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[start : start + size]
            position = start + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, parsed once on the driver and shipped with tasks so executors don't need the file."""

    content: bytes
    normalizer: Normalizer
    piece_bytes: np.ndarray
    is_bpe: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        content = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(content))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(b"".join(v for n, v in fields if n == spec_field))
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED_PIECE
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            protected=(
                re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None
            ),
            add_dummy_space=bool(normalizer_spec.get(_ADD_DUMMY_SPACE, True)),
            remove_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
        )
        piece_sizes = [
            1 if piece.get(_PIECE_TYPE) == _BYTE_PIECE else len(piece[_PIECE_TEXT])
            for piece in pieces
        ]
        return cls(
            content,
            normalizer,
            np.array(piece_sizes, np.int32),
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        )


class PieceEncoder:
    """A per-task encoder for a ``PieceModel``."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = SentencePieceProcessor(
            model_proto=model.content + _IDENTITY_NORMALIZER_SPEC
        )

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their source offsets: the start of each token, then the end of the last."""
        ids, boundaries, alignment = self.segment(source)
        return ids, alignment[boundaries]

    def segment(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, their boundaries in the normalized text, and that text's alignment to the source."""
        normalized, alignment = self._model.normalizer(source)
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        boundaries = sizes_to_offsets(self._model.piece_bytes[ids])
        if self._segmenter.unk_id() in ids:
            # The unknown token can cover text of any length, so measure the piece strings instead.
            boundaries = sizes_to_offsets(
                [
                    len(piece.encode())
                    for piece in self._segmenter.encode(
                        normalized.decode(), out_type=str
                    )
                ]
            )
        return ids, boundaries, alignment


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``ids``, and each piece's UTF-8 byte span in ``begins`` and ``ends``.

    The ids match the sentencepiece library's, without BOS or EOS. When one character produces several pieces, the
    last gets its span and the others get empty spans. ``decode`` adds a ``decoded`` column in the same pass.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text has no pieces,
    and long text is not truncated. Other columns are ignored, and empty input returns no rows. Does not shuffle.
    """
    model = PieceModel.load(model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = PieceEncoder(model)
        decoder = SentencePieceProcessor(model_proto=model.content) if decode else None
        for batch in batches:
            ids, offsets = zip(*map(encoder.encode, batch["text"].to_pylist()))
            spans = to_list_array(
                [row_offsets[:-1] for row_offsets in offsets]
            ), to_list_array([row_offsets[1:] for row_offsets in offsets])
            decoded = (
                [[decoder.decode(row_ids.tolist()) for row_ids in ids]]
                if decode
                else []
            )
            yield [batch["doc_id"], to_list_array(ids), *spans, *decoded]

    schema = (
        "doc_id bigint, ids array<int>, begins array<int>, ends array<int>"
        + ", decoded string" * decode
    )
    return map_batches(
        docs.select(doc_id(), text_or_empty().cast("binary").alias("text")),
        encode_partition,
        schema,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null token ids are skipped; a null array gives empty text."""
    model_proto = Path(model_path).read_bytes()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        decoder = SentencePieceProcessor(model_proto=model_proto)
        for batch in batches:
            yield batch["doc_id"], [
                decoder.decode(ids.as_py() or []) for ids in batch["ids"]
            ]

    compacted = encoded.select(doc_id(), array_compact("ids").alias("ids"))
    return map_batches(compacted, decode_partition, "doc_id bigint, text string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of ``ids`` and ``decoded`` for comparing runs, then drop ``decoded``."""
    digests = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")
