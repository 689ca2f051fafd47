"""SentencePiece encoding and decoding of whole texts, with each piece's place in the original text."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripzone.llm.common import KnownWords, text_slices, texts_of

SPACE = "▁"    # stands for a space inside pieces


def character_map(compiled: bytes) -> dict[str, str]:
    """Every entry of a model's compiled character map.

    The map is a double-array trie over UTF-8 bytes, preceded by its size in
    bytes and followed by the replacements, each closed by a zero byte.  A unit
    of the trie holds its label in bits 0-7 and 31, a mark for a complete key in
    bit 8, and the offset of its children in bits 10-30, times 256 if bit 9 is set.
    """
    if not compiled:
        return {}
    size, = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts, labels = compiled[4 + size:], np.arange(1, 256)

    def children(at: int) -> int:
        unit = int(units[at])
        return at ^ ((unit >> 10 & 0x1FFFFF) << (8 if unit & 0x200 else 0))

    found, todo = {}, [(children(0), b"")]
    while todo:
        base, prefix = todo.pop()
        places = base ^ labels
        inside = places < len(units)
        places, known = places[inside], labels[inside]
        for at, label in zip(places[(units[places] & 0x800000FF) == known].tolist(),
                             known[(units[places] & 0x800000FF) == known].tolist()):
            key, below = prefix + bytes([label]), children(at)
            if units[at] & 0x100:
                start = int(units[below]) & 0x7FFFFFFF
                found[key.decode()] = texts[start:texts.index(b"\0", start)].decode()
            todo.append((below, key))
    return found


class Normalizer:
    """A model's text normalisation that keeps, for each character, where it came from."""

    def __init__(self, spec):
        self.map = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        if self.map:
            # An entry starts at a character that is one by itself, or before another entry's second character.
            alone = "".join(re.escape(k) for k in self.map if len(k) == 1)
            second = "".join(re.escape(c) for c in {k[1] for k in self.map if len(k) > 1})
            self.starts = re.compile("|".join([f"[{alone}]"] * bool(alone) + [f".(?=[{second}])"] * bool(second)), re.S)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normal text, and the source position of each of its characters and of its end."""
        normal, origin = self._mapped(text) if self.map else (text, np.arange(len(text) + 1))
        if self.squeeze and normal:
            end = len(normal.rstrip(" " + SPACE))   # at the end, both count as spaces
            space = np.frombuffer(normal[:end].encode("utf-32-le"), "<u4") == 32
            kept = ~space | ~np.append(True, space[:-1])
            normal = re.sub("  +", " ", normal[:end].lstrip(" "))
            origin = np.append(origin[:end][kept], origin[end])
        if self.prefix and normal:
            normal, origin = " " + normal, np.concatenate([origin[:1], origin])
        return normal, origin

    def _mapped(self, text: str) -> tuple[str, np.ndarray]:
        """The text with the longest entry at each place replaced, from left to right."""
        parts, places, at, done = [], [], 0, 0
        while place := self.starts.search(text, at):
            i = place.start()
            n = next((n for n in range(self.longest, 0, -1) if text[i:i + n] in self.map and i + n <= len(text)), 0)
            at = i + max(n, 1)
            if n:
                new = self.map[text[i:i + n]]
                parts += [text[done:i], new]
                places += [np.arange(done, i), np.full(len(new), i)]
                done = at
        return "".join([*parts, text[done:]]), np.concatenate([*places, np.arange(done, len(text) + 1)])


class Pieces:
    """A model file's encoding with begin and end ids, and the bytes of the source behind each piece.

    Texts are normalised here, so that every piece can be traced back; the
    library's merges then run on normal text.  No piece holds a space after
    another character, so each word is encoded once and its ids are remembered.
    """

    def __init__(self, model: bytes):
        spec = ModelProto.FromString(model)
        kinds = np.array([p.type for p in spec.pieces])
        piece = ModelProto.SentencePiece
        if (spec.trainer_spec.model_type != TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or spec.trainer_spec.treat_whitespace_as_suffix or (kinds == piece.USER_DEFINED).any()
                or any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces)):
            raise ValueError("the model must be BPE with byte fallback, leading spaces and no symbols of its user's own")
        self.library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = [self.library.bos_id()], [self.library.eos_id()]
        self.normalizer = Normalizer(spec.normalizer_spec)
        self.sizes = np.where(kinds == piece.NORMAL, [len(p.piece) for p in spec.pieces], 0)
        # The value of a piece that stands for one byte, else -1.
        self.bytes = np.array([int(p.piece[1:-1], 16) if p.type == piece.BYTE else -1 for p in spec.pieces])
        spec.normalizer_spec.precompiled_charsmap = b""
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = False
        merges = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.known = KnownWords(lambda words: merges.encode([w[1:] if w[:1] == " " else SPACE + w for w in words], num_threads=1))

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, first byte and end byte of each text's pieces; the begin and end ids cover no byte."""
        normal = [self.normalizer(t) for t in texts]
        ids = self.known.ids([self._words(n) for n, _ in normal])
        return [self._placed(t, np.frombuffer(x, "<u4"), origin) for t, x, (_, origin) in zip(texts, ids, normal)]

    def _words(self, normal: str) -> list[str]:
        """The words to encode; one that doesn't follow a single space is marked by a leading space."""
        if normal[:1] == " " and "  " not in normal and SPACE not in normal:
            return normal[1:].split(" ")
        units = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normal.replace(" ", SPACE))
        return [u[1:] if u[0] == SPACE and u[1:2] != SPACE else " " + u for u in units]

    def _placed(self, text: str, ids: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, value = self.sizes[ids], self.bytes[ids]
        if (value >= 0).any():      # a character's last byte stands for all of it
            following = np.append(value[1:], -1)
            sizes = sizes + ((value >= 0) & ~((following >= 0x80) & (following < 0xC0)))
        edges = origin[np.append(0, np.cumsum(sizes))]
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            edges = np.append(0, np.cumsum(width))[edges]
        end = len(text) if text.isascii() else len(text.encode())
        return (np.concatenate([self.begin, ids, self.end]).astype("<u4"),
                np.concatenate([[0], edges[:-1], [end]]).astype("<u4"), np.concatenate([[0], edges[1:], [end]]).astype("<u4"))


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    """The model of a file, loaded once per Python process."""
    with open(path, "rb") as f:
        return Pieces(f.read())


def encode(docs: DataFrame, model: str, keys: list[str], decoded: bool = False) -> DataFrame:
    """``keys`` of every row with its token ids and the span of UTF-8 bytes behind each.

    ``ids``, ``starts`` and ``ends`` hold little-endian unsigned 32-bit integers,
    one per token; ``n_tokens`` counts them, begin and end ids included.  With
    ``decoded``, the text that the ids decode to comes along.  A null or empty
    text has the begin and end ids only.  Rows keep their repeats.  ``model`` is
    a path that every executor can read.
    """
    schema = docs.select(*keys).schema.add("ids", "binary").add("starts", "binary").add("ends", "binary").add("n_tokens", "long")
    if decoded:
        schema = schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in text_slices(batches, limit=1 << 20):
            found = pieces.encode_all(texts_of(batch))
            columns = [*batch.columns[1:], *(pa.array([x.tobytes() for x in column], pa.binary()) for column in zip(*found)),
                       pa.array([len(ids) for ids, _, _ in found], pa.int64())]
            if decoded:
                columns.append(pa.array(pieces.library.decode([ids.tolist() for ids, _, _ in found], num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("text", *keys).mapInArrow(run, schema)
