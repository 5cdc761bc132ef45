"""SentencePiece encoding that keeps track of the original text.

A text is normalised by the character map compiled into the model: at every
place the longest known prefix is replaced.  Where each normalised byte came
from is recorded on the way, and every piece is projected back onto the bytes
of the original text.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import prepare
from tidewater.tables import read_table

MODEL = "piece_bpe_32k.model"

#: What stands for a space in pieces.
SPACE = "▁".encode()


class CharacterMap:
    """A compiled character map: a double-array trie of byte prefixes, then the
    replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).tolist() if size else []
        self.replacements = compiled[4 + size:]
        self.longest = functools.lru_cache(1 << 16)(self._longest)

    def _longest(self, ahead: bytes) -> tuple[int, bytes] | None:
        """Length and replacement of the longest prefix of ``ahead`` in the map."""
        def children(unit: int) -> int:
            return unit >> 10 << (unit >> 6 & 8)

        found, node = None, children(self.units[0])
        for n, byte in enumerate(ahead):
            unit = self.units[node ^ byte]
            if unit & 0x800000FF != byte:
                break
            node ^= byte ^ children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = n + 1, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The mapped bytes and, for each and for the end, its place in ``text``."""
        if not self.units:
            return np.frombuffer(text, dtype=np.uint8), np.arange(len(text) + 1)
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            # no key of a character map is longer than a few characters
            used, new = self.longest(text[at:at + 24]) or (size, text[at:at + size])
            out += new
            source += [at] * len(new) if used != len(new) else range(at, at + used)
            at += used
        return np.frombuffer(bytes(out), dtype=np.uint8), np.array([*source, len(text)])


class Encoder:
    """A SentencePiece model together with the alignment of its pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        self.model = SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("only models with byte pieces cover every text: " + path)
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        byte = proto.SentencePiece.BYTE
        self.sizes = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])

    def normalised(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that pieces are cut from and where each came from."""
        codes, source = self.map.apply(text)
        if self.spec.remove_extra_whitespaces:
            # at the end, what stands for a space goes like a space
            end = len(codes)
            while bytes(codes[:end][-len(SPACE):]) == SPACE or bytes(codes[:end][-1:]) == b" ":
                end -= 1 if codes[end - 1] == 32 else len(SPACE)
            codes, source = codes[:end], np.append(source[:end], source[-1])
        space = codes == 32
        if self.spec.remove_extra_whitespaces:
            keep = ~space | np.append(~space[1:], False)
            keep &= np.cumsum(~space) + ~space > 0
            if not space.all():
                keep[:int(np.argmin(space))] = False
            codes, source, space = codes[keep], source[np.append(keep, True)], space[keep]
        if not len(codes):
            return codes, source
        times = np.where(space, len(SPACE), 1)
        source = np.append(np.repeat(source[:-1], times), source[-1])
        out = np.repeat(codes, times)
        for n, byte in enumerate(SPACE):
            out[(np.cumsum(times) - times)[space] + n] = byte
        if self.spec.add_dummy_prefix:
            out = np.append(np.frombuffer(SPACE, dtype=np.uint8), out)
            source = np.append([source[0]] * len(SPACE), source)
        return out, source

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each piece in the UTF-8 form of ``text``."""
        codes, source = self.normalised(text.encode())
        ends = np.cumsum(self.sizes[ids], dtype=np.int64) if ids else np.zeros(0, dtype=np.int64)
        if len(ends) and ends[-1] != len(codes):
            raise ValueError("pieces do not cover the normalised text")
        return source[np.append(0, ends[:-1])[:len(ends)]], source[ends]


def lists(values: list, kind: pa.DataType) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(v) for v in values]))
    flat = np.concatenate([np.asarray(v, dtype=np.int64) for v in values])
    return pa.LargeListArray.from_arrays(offsets, pa.array(flat).cast(kind)).cast(pa.list_(kind))


def piece_encoder(path: str, text: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Encoder(path)
        for batch in batches:
            # a few texts at a time, so that long ones do not pile up
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100)
                texts = [t or "" for t in rows.column(text).to_pylist()]
                ids = tool.model.encode(texts, num_threads=1)
                spans = [tool.spans(t, i) for t, i in zip(texts, ids, strict=True)]
                new = [lists(ids, pa.int32()), lists([s for s, _ in spans], pa.int64()),
                       lists([e for _, e in spans], pa.int64()), pa.array(tool.model.decode(ids, num_threads=1))]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *new], [*rows.schema.names, "piece_ids", "piece_starts", "piece_ends", "decoded"])

    return encode


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with the SentencePiece ids of each text and what they stand for.

    ``model`` is the path of a model file with byte pieces, the same on all
    executors.  Adds ``piece_ids`` (ints), ``piece_starts`` and ``piece_ends``
    (longs: byte spans of the original UTF-8 text, which follow each other) and
    ``decoded``, the text that the ids give back; input columns of these names
    are replaced.  Bytes of a character that has no piece get one piece each.
    A null or empty text has no pieces and decodes to an empty one.
    """
    docs = docs.drop("piece_ids", "piece_starts", "piece_ends", "decoded")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(piece_encoder(model, text), fields + (
        ", piece_ids array<int>, piece_starts array<bigint>, piece_ends array<bigint>, decoded string"))


def document_pieces(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per document, its number of SentencePiece ids, a checksum of them and one
    of the decoded text.  ``folder`` holds the model; the environment variable
    TOKENIZER_DIR names it by default."""
    prepare(spark)
    model = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)
    out = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return out.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
