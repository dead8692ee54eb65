"""SentencePiece models on the ``tokenizers`` library: encoding, decoding, parity.

The model file is a protobuf message.  It is read here field by field and
rebuilt as a ``tokenizers`` tokenizer: its normaliser, the marker for spaces,
scores or merges, and byte fallback for characters without a piece.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers

from clicktide.llm.arrow import map_texts, whole_text
from clicktide.llm.units import PieceEncoder

SPACE_MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

# Texts are encoded and compared in slices of this size: ids as Python numbers take some 20 times as much.
ENCODED_BYTES = 1 << 19
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>, round_trip boolean, parity boolean"


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[tuple[str, float, int], ...]  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    unknown_surface: str = " ⁇ "
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(message):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(wire) or varint()
        yield number, message[at : at + size]
        at += size


def parse_model(message: bytes) -> PieceModel:
    """Read a serialised SentencePiece model; absent fields keep the format's defaults."""
    pieces, options = [], {}
    for number, value in _fields(message):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            options |= {"kind": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0))}
            if 44 in trainer:
                options["unknown_surface"] = trainer[44].decode()
        elif number == 3:
            rules = dict(_fields(value))
            options |= {"charsmap": rules.get(2, b""), "dummy_prefix": bool(rules.get(3, 1)), "squeeze_spaces": bool(rules.get(4, 1))}
    return PieceModel(tuple(pieces), **options)


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    scores = {text: score for text, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    order = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    pairs = [(text[:i], text[i:]) for text in scores for i in range(1, len(text)) if text[:i] in scores and text[i:] in scores]
    return sorted(pairs, key=lambda p: (-scores[p[0] + p[1]], order[p[0] + p[1]], order[p[0]], order[p[1]]))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The tokenizer for text that is already normalised (see ``build_normalizer``)."""
    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == BPE:
        vocabulary = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        core = models.BPE(vocabulary, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        # Text never matches control and byte pieces, so their scores rule them out.
        scores = [(text, score if kind in (NORMAL, USER_DEFINED) else -1e9) for text, score, kind in model.pieces]
        core = models.Unigram(scores, unknown, model.byte_fallback)
    else:
        raise ValueError(f"SentencePiece model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARK)
    return tokenizer


def build_normalizer(model: PieceModel) -> normalizers.Normalizer | None:
    """Character rules and white-space rules of the model; None if it has none."""
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    return normalizers.Sequence(steps) if steps else None


class PieceCodec:
    """Encodes and decodes text columns with one model."""

    def __init__(self, message: bytes):
        self.model = parse_model(message)
        self._normalizer = build_normalizer(self.model)
        tokenizer = build_tokenizer(self.model)
        texts = [text for text, _, kind in self.model.pieces if kind in (NORMAL, USER_DEFINED)]
        # Texts may be cut before a space or a mark only if no piece spans such a place.
        whole = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", text) for text in texts)
        apart = not whole and not any(re.search(r"[A-Za-z][!-/:-@\[-`{-~]", text) for text in texts)
        self._encoder = PieceEncoder(
            lambda pieces: [e.ids for e in tokenizer.encode_batch(pieces, add_special_tokens=False)], () if whole else (0x20,), apart
        )
        surfaces = [self._surface(*piece) for piece in self.model.pieces]
        self._bytes = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self._first = np.concatenate([[0], np.cumsum([len(s) for s in surfaces])])

    def _surface(self, text: str, _: float, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(text[1:-1], 16)])
        return {CONTROL: "", UNKNOWN: self.model.unknown_surface}.get(kind, text.replace(SPACE_MARK, " ")).encode()

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Texts as the model sees them, NULL as empty, without the leading marker."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._normalizer:
            texts = pa.array([self._normalizer.normalize_str(t) for t in texts.to_pylist()], pa.large_string())
        return texts

    def encode(self, normal: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised texts in one array, and each text's offsets."""
        if self.model.dummy_prefix:
            prefix = pc.if_else(pc.equal(pc.binary_length(normal), 0), "", " ").cast(pa.large_string())
            normal = pc.binary_join_element_wise(prefix, normal, pa.scalar("", pa.large_string()))
        return self._encoder.ids(normal)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts (as UTF-8) of the ids between each two offsets, without the leading marker."""
        length = np.diff(self._first)[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        data = self._bytes[np.repeat(self._first[ids] - total[:-1], length) + np.arange(total[-1])]
        ends = total[bounds].astype(np.int64)
        if self.model.dummy_prefix:
            first = ends[:-1][np.diff(ends) > 0]
            marks = first[data[first] == ord(" ")]
            data, ends = np.delete(data, marks), ends - np.searchsorted(marks, ends)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of the model file at ``path``, one per Python worker."""
    with open(path, "rb") as file:
        return PieceCodec(file.read())


@lru_cache(maxsize=2)
def _library(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def _parity(path: str, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> list[bool]:
    """Whether the SentencePiece library gives the same ids for each text."""
    library, ends = _library(path), bounds.tolist()
    return [library.encode(t or "") == ids[a:b].tolist() for t, a, b in zip(texts.to_pylist(), ends, ends[1:])]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text with the SentencePiece model and decode it again.

    Takes ``doc_id`` and ``text`` (NULL: empty, which has no ids); other
    columns are ignored.  Returns one row per row: ``n_tokens``, ``ids``,
    ``round_trip`` (decoding gives back the normalised text) and ``parity``
    (the SentencePiece library gives the same ids for the whole text).
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces, texts = codec(model_path), batch.column("text")
        normal = pieces.normalize(texts)
        ids, bounds = pieces.encode(normal)
        same = pc.equal(pieces.decode(ids, bounds), normal.cast(pa.large_binary()))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
        columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), lists, same, pa.array(_parity(model_path, texts, ids, bounds), pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "round_trip", "parity"])

    return map_texts(docs.select("doc_id", whole_text()), encode, ENCODED_SCHEMA, size=ENCODED_BYTES)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Texts of ``doc_id`` and ``ids`` rows; NULL ids give an empty text, as do empty ones."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            texts = codec(model_path).decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts.cast(pa.large_string()).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
