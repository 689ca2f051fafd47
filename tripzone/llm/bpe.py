"""BPE encoding and decoding of whole texts, with long unsplit text encoded as a tree of halves."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripzone.llm.common import KnownWords, text_slices, texts_of

LEAF_CHARS = 2048      # longest unsplit text that is encoded in one go
AT_ONCE = 2048         # texts or words given to the library at once; its results take much more memory than their ids


class TreeBpe:
    """A tokenizer file's BPE, exact on text of any length without a split.

    Ordinary text goes through the tokenizers library as it is.  If the
    tokenizer drops white space, no token spans it, so each word goes there
    once and its ids are remembered.  In a text with a run of more than
    ``leaf`` characters without white space, each unsplit piece is cut into
    leaves.  The leaves are encoded side by side, and neighbours are joined pair
    by pair up a tree (see ``join``).
    """

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.leaf = leaf
        self.whole = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        self.path = path
        self.suffix = len(spec["model"].get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words_alone = self._drops_white_space()
        self.known = KnownWords(self._encode_texts)
        self.tokens = None if spec.get("decoder") else {i: t for t, i in self.whole.get_vocab().items()}
        self._long = re.compile(r"\S{%d}" % (leaf + 1))
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _bare(self, **model: object) -> Tokenizer:
        """The file's merges alone; only long unsplit text needs them."""
        with open(self.path, encoding="utf-8") as f:
            spec = json.load(f)
        return Tokenizer.from_str(json.dumps(spec | {
            "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "pre_tokenizer": None,
            "post_processor": None, "decoder": None, "model": spec["model"] | model}))

    @cached_property
    def last(self) -> Tokenizer:
        return self._bare()

    @cached_property
    def inner(self) -> Tokenizer:
        """For text that goes on after the cut, which carries no word end."""
        return self._bare(end_of_word_suffix=None)

    def _drops_white_space(self) -> bool:
        """Whether pieces end at white space and hold none, whatever stands around it."""
        if not self.whole.pre_tokenizer:
            return False

        def pieces(text: str) -> list[str]:
            normal = self.whole.normalizer.normalize_str(text) if self.whole.normalizer else text
            return [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(normal)]

        words = ["a", "B", "1", "2", ".", "-", "'s", "é", "\u0301", "a"]
        apart = [p for w in words for p in pieces(w)]
        return all(pieces(gap + gap.join(words) + gap) == apart for gap in (" ", "  ", "\n", "\t", "\r\n", " \n "))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library's ``encode`` gives them without special tokens added."""
        if not self.words_alone:
            return [np.array(x, dtype=np.uint32) for x in self._encode_texts(texts)]
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        return [np.frombuffer(x, "<u4") for x in self.known.ids(split)]

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        plain = [i for i, t in enumerate(texts) if len(t) <= self.leaf or not self._long.search(t)]
        ids: list[list[int] | None] = [None] * len(texts)
        for a in range(0, len(plain), AT_ONCE):
            some = plain[a:a + AT_ONCE]
            for i, e in zip(some, self.whole.encode_batch_fast([texts[i] for i in some], add_special_tokens=False)):
                ids[i] = e.ids
        return [self._encode_long(t) if x is None else x for t, x in zip(texts, ids)]

    def _encode_long(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normal = self.whole.normalizer.normalize_str(part) if self.whole.normalizer else part
                for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.encode_piece(piece)
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one unsplit piece, written in the model's byte alphabet."""
        cuts = range(0, len(piece), self.leaf)
        leaves = [piece[a:a + self.leaf] for a in cuts]
        runs = [e.ids for e in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        runs.append(self._ids(leaves[-1], True))
        while len(runs) > 1:
            pairs = [self.join(runs[i], runs[i + 1], i + 2 == len(runs)) for i in range(0, len(runs) - 1, 2)]
            runs = pairs + runs[len(runs) & ~1:]
        return runs[0]

    def _ids(self, text: str, ends: bool) -> list[int]:
        return (self.last if ends else self.inner).encode(text, add_special_tokens=False).ids

    def _text(self, ids: list[int], ends: bool) -> str:
        joined = "".join(map(self.inner.id_to_token, ids))
        return joined[:-self.suffix] if ends and self.suffix else joined

    def join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """The ids of two neighbouring runs' whole text; ``ends`` if the second one ends the piece.

        A window around the join is encoded anew and grows on each side until
        that side's outermost token comes out as it was, or the side is used up.
        Tokens are an encoding if each neighbouring pair is one, so what lies
        outside the window then stays as it is.
        """
        i, j = min(4, len(left)), min(4, len(right))
        while True:
            at_end = ends and j == len(right)
            window = self._ids(self._text(left[-i:] + right[:j], at_end), at_end)
            ok_left = i == len(left) or window[0] == left[-i]
            ok_right = j == len(right) or window[-1] == right[j - 1]
            if ok_left and ok_right:
                return left[:-i] + window + right[j:]
            i = i if ok_left else min(2 * i, len(left))
            j = j if ok_right else min(2 * j, len(right))

    def decode(self, ids: np.ndarray) -> str:
        """The library's text of the ids, special tokens included."""
        if self.tokens:      # without a decoder, the tokens are joined by spaces
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.whole.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def load(path: str, leaf: int = LEAF_CHARS) -> TreeBpe:
    """The tokenizer of a file, loaded once per Python process."""
    return TreeBpe(path, leaf)


def encode(docs: DataFrame, tokenizer: str, keys: list[str], decoded: bool = False,
           pack: Callable[[bytes], bytes] | None = None) -> DataFrame:
    """``keys`` of every row, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    With ``decoded``, the text that the ids decode to comes along.  With ``pack``,
    ``ids`` holds what it makes of them in the same Python process.  A null or
    empty text has no ids and decodes to an empty text.  Rows keep their
    repeats.  ``tokenizer`` is a path that every executor can read.
    """
    schema = docs.select(*keys).schema.add("ids", "binary").add("n_tokens", "long")
    if decoded:
        schema = schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in text_slices(batches, limit=1 << 20):
            ids = bpe.encode_all(texts_of(batch))
            raw = (x.astype("<u4").tobytes() for x in ids)
            columns = [*batch.columns[1:], pa.array(map(pack, raw) if pack else raw, pa.binary()),
                       pa.array([len(x) for x in ids], pa.int64())]
            if decoded:
                columns.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("text", *keys).mapInArrow(run, schema)
