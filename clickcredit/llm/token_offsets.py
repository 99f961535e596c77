"""SentencePiece encoding that keeps, for every piece, its byte span in the source text.

The text is normalised here, by the longest-prefix rules of the character map
compiled into the model, and the source position of every normalised byte is
recorded on the way. The SentencePiece library then cuts the normalised text
into pieces, so ids are exactly the library's own, and each piece is projected
back to the bytes of the original text that it came from.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The visible mark that SentencePiece models use for a space.
SPACE = "▁"

#: Bytes of text that are encoded before their results leave the task.
SLICE_BYTES = 1 << 20

ENCODED = "ids array<int>, starts array<int>, ends array<int>"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string"


class CharacterMap:
    """Longest-prefix replacement rules stored as a double-array trie inside a model."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.results = compiled[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """(source bytes consumed, replacement) of the longest rule matching at ``start``."""
        if not self.units:
            return None
        found, at = None, self._child(self.units[0])
        for i in range(start, len(data)):
            at ^= data[i]
            unit = self.units[at] if at < len(self.units) else 0
            if unit & 0x800000FF != data[i]:
                break
            at ^= self._child(unit)
            if unit >> 8 & 1:
                result = self.units[at] & 0x7FFFFFFF
                found = (i + 1 - start, self.results[result : self.results.index(b"\0", result)])
        return found

    @staticmethod
    def _child(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class OffsetEncoder:
    """Encodes and decodes texts with one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        self.rules = ModelProto.FromString(model).normalizer_spec
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = ModelProto.SentencePiece
        self.kept = sorted((p.piece.encode() for p in proto.pieces if p.type == kinds.USER_DEFINED), key=len, reverse=True)
        # The second processor takes normalised text as it is.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())

        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        marks = np.array([p.piece.count(SPACE) for p in proto.pieces])
        self.source_lengths = self.lengths - 2 * marks
        rules = self.rules
        self.direct = (
            proto.trainer_spec.byte_fallback and not self.kept and not self.map.units and not self.suffix
            and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends): ids with begin and end ids, and byte spans in ``text``."""
        if self.direct and SPACE not in text:
            # The only rules mark each space and put a mark before the text, which has no source byte.
            ids = np.array(self.library.encode(text), np.int32)
            ends = np.cumsum(self.source_lengths[ids]) - 1
        else:
            ids, ends = self._encode_mapped(text)
        return (
            np.concatenate([[self.library.bos_id()], ids, [self.library.eos_id()]], dtype=np.int32),
            np.concatenate([[0, 0], ends], dtype=np.int32),
            np.concatenate([[0], ends, ends[-1:] if len(ends) else [0]], dtype=np.int32),
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())

    def _encode_mapped(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        normal, source = self.normalise(text)
        pieces = self.plain.encode(normal.decode(), out_type=str)
        ids = np.array(self.plain.encode(normal.decode()), np.int64)
        unknown = self.plain.unk_id()
        lengths = [len(p.encode()) if i == unknown else self.lengths[i] for i, p in zip(ids, pieces, strict=True)]
        return ids, source[np.cumsum(lengths, dtype=np.int64)] if len(ids) else ids

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each boundary between them the source byte offset."""
        data, trim = text.encode(), self.rules.remove_extra_whitespaces
        mark = SPACE.encode() if self.rules.escape_whitespaces else b" "
        parts: list[tuple[bytes, int, int]] = []
        at = 0
        while at < len(data):
            kept = next((k for k in self.kept if data.startswith(k, at)), None)
            size, result = (len(kept), kept) if kept else self.map.longest(data, at) or (0, b"")
            if not size:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                result = data[at : at + size]
            parts.append((result, at, at + size))
            at += size
        out, source = bytearray(), [0]

        def add(piece: bytes, end: int) -> None:
            out.extend(piece)
            source.extend([source[-1]] * (len(piece) - 1) + [end])

        if trim:
            while parts and not parts[0][0].strip(b" "):
                source = [parts.pop(0)[2]]
            while parts and not parts[-1][0].strip(b" "):
                parts.pop()
        prefix = self.rules.add_dummy_prefix and bool(parts)
        if prefix and not self.suffix:
            add(mark, source[-1])
        spaced = trim
        for result, start, end in parts:
            if trim and spaced:
                result = result.lstrip(b" ")
            whole = end - start == len(result)
            for i in range(len(result)):
                add(mark if result[i] == 32 else result[i : i + 1], start + i + 1 if whole else end)
            if result:
                spaced = result.endswith(b" ")
        if trim:
            while out.endswith(mark) and len(out) > len(mark):
                del out[-len(mark) :], source[-len(mark) :]
        if prefix and self.suffix:
            add(mark, source[-1])
        return bytes(out), np.array(source, np.int64)


_encoders: dict[bytes, OffsetEncoder] = {}


def encoder_of(model: bytes) -> OffsetEncoder:
    """The worker's encoder of ``model``, built at its first use."""
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders[key] = OffsetEncoder(model)
    return _encoders[key]


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def model_bytes(folder: str | None = None, file: str = MODEL_FILE) -> bytes:
    """A tokenizer file's bytes, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_bytes()


def slices(batch: pa.RecordBatch, texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of rows with about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, length in enumerate(lengths.tolist()):
        if held and held + length > size:
            yield start, i - start
            start, held = i, 0
        held += length
    if start < batch.num_rows:
        yield start, batch.num_rows - start


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with a column ``encoding``: struct(ids, starts, ends).

    ``ids`` hold begin and end ids; ``starts`` and ``ends`` are byte offsets
    (UTF-8, end exclusive) of each piece in the text. Null and empty texts give
    the begin and end ids alone, repeated rows are encoded alike, and a column
    named ``encoding`` is replaced. Results leave a task in slices, so its
    memory does not depend on how many documents Spark hands it at once.
    """
    kept = docs.drop("encoding")
    schema = T.StructType([*kept.schema.fields, T.StructField("encoding", T.StructType.fromDDL(ENCODED))])
    at = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = encoder_of(model), pa.list_(pa.int32())
        for batch in batches:
            for start, length in slices(batch, batch.column(at)):
                part = batch.slice(start, length)
                rows = [encoder.encode(t.as_py() or "") for t in part.column(at)]
                encoding = pa.StructArray.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i in range(3)], names=["ids", "starts", "ends"]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, encoding], names=schema.names)

    return kept.mapInArrow(encode, schema)


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids, decoded text and byte spans of every document."""
    model = model_bytes(tokenizers)

    @F.arrow_udf(DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        encoder, rows = encoder_of(model), []
        for text in texts:
            ids, starts, ends = encoder.encode(text.as_py() or "")
            spans = np.stack([starts, ends], 1).astype("<u4").tobytes()
            decoded = encoder.decode(ids).encode()
            rows.append((len(ids), _sha256(ids.astype("<u4").tobytes()), _sha256(decoded), _sha256(spans)))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]
        names = ["n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", digests("text").alias("encoding")).select("doc_id", "encoding.*")
