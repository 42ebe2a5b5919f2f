"""Exact byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding has a useful property: for every prefix of a piece of text,
exactly one token can be the last one, and two tokens may stand side by side only
if no merge would have joined them across their border. So one pass is enough: an
automaton lists the vocabulary entries ending at each position, the first one that
is compatible with the token before it is kept, and the kept tokens are followed
back from the end. The work grows with the length of the text only.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from panelforge.llm.batches import with_text_columns
from panelforge.llm.staging import read_table

_END = "\n"  # stands for the end of a piece; the byte alphabet has no line feed
_CACHED_CHUNKS = 400_000
_CACHED_IDS = 200_000


class PrefixBpe:
    """Encodes and decodes with a tokenizer file's vocabulary and merges.

    `definition` is the JSON text of a `tokenizers` file with a byte-level BPE model
    whose pieces never contain white space. The library only normalizes and splits
    the text; the merges are worked out here.
    """

    def __init__(self, definition: str):
        self._definition = definition
        parsed = json.loads(definition)
        model = parsed["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._ids: dict[str, int] = model["vocab"]
        self._names = {i: name for name, i in [*self._ids.items(), *self._special.items()]}
        names = "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        self._special_pattern = re.compile(f"({names})") if names else None
        library = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        # Plain words, if the library only lower-cases them and cuts off punctuation.
        letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
        self._plain = re.compile(f"([{letters}]+)([,.]?)") if self._splits("Plain,") == ["plain", ","] else None
        self._bytes = {ord(c): "".join(self._splits(c)) for c in letters}

        self._ranks: dict[tuple[int, int], int] = {}
        self._made_from: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(self._pairs(model["merges"])):
            pair = self._ids[left], self._ids[right]
            self._ranks.setdefault(pair, rank)
            self._made_from.setdefault(self._ids[left + right], (*pair, rank))
        self._edges: tuple[dict, dict] = ({}, {})
        self._compatible: dict[int, bool] = {}
        self._lengths = [0] * (max(self._names) + 1)
        self._matches = ahocorasick.Automaton()
        for name, token in self._ids.items():
            if self._is_reachable(token):
                entry = self._entry(name)
                self._lengths[token] = len(entry)
                self._matches.add_word(entry, token)
        self._matches.make_automaton()
        self._pieces: dict[str, tuple[str, str]] = {}
        self._chunks: dict[str, tuple[str, str]] = {"": ("", "")}
        self._packed: dict[str, bytes] = {"": b""}

    def __reduce__(self):
        # Sent as its definition: a worker builds it once and keeps what it caches.
        return PrefixBpe, (self._definition,)

    @staticmethod
    def _pairs(merges: list) -> list[tuple[str, str]]:
        return [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]

    def _entry(self, name: str) -> str:
        if self._suffix and name.endswith(self._suffix) and name != self._suffix:
            return name[: -len(self._suffix)] + _END
        return name

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of `token` while it is being merged,
        outermost last formed first, each with the rank of the merge that ends it."""
        edge = self._edges[side].get(token)
        if edge is None:
            edge, until, part = [], math.inf, token
            while True:
                edge.append((part, until))
                if part not in self._made_from:
                    break
                *halves, until = self._made_from[part]
                part = halves[side]
            self._edges[side][token] = edge
        return edge

    def _stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge of a rank below `before` joins two neighbours across
        their border. Equal ranks merge from left to right."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self._ranks.get((a, b))
                if rank is not None and rank < before and rank < a_until and rank <= b_until:
                    return False
        return True

    def _is_reachable(self, token: int) -> bool:
        """Whether encoding a token's own text gives that token."""
        if token not in self._made_from:
            return True
        left, right, rank = self._made_from[token]
        return self._is_reachable(left) and self._is_reachable(right) and self._stay_apart(left, right, rank)

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one pre-split piece, written in the byte alphabet."""
        text = piece + _END if self._suffix else piece
        last = [-1] * (len(text) + 1)
        compatible, lengths = self._compatible, self._lengths
        for end, token in self._matches.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - lengths[token]
            if start:
                previous = last[start]
                if previous < 0:
                    continue
                pair = previous << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._stay_apart(previous, token)
                if not fits:
                    continue
            last[end] = token
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= lengths[last[end]]
        return ids[::-1]

    def _splits(self, text: str) -> list[str]:
        clean = self._normalizer.normalize_str(text) if self._normalizer else text
        return [piece for piece, _ in self._splitter.pre_tokenize_str(clean)]

    def _write(self, ids: list[int]) -> tuple[str, str]:
        return "".join([f"{i} " for i in ids]), "".join([f"{self._names[i]} " for i in ids])

    def _write_part(self, text: str) -> tuple[str, str]:
        """The ids and token texts of a part without special tokens."""
        plain = self._plain and self._plain.fullmatch(text.lower())
        if plain:
            word, mark = plain.groups()
            pieces = [word if word.isascii() else word.translate(self._bytes)]
            if mark:
                pieces.append(mark)
        else:
            pieces = self._splits(text)
        written = []
        for piece in pieces:
            known = self._pieces.get(piece)
            if known is None:
                known = self._pieces[piece] = self._write(self.encode_piece(piece))
            written.append(known)
        if len(written) == 1:
            return written[0]
        return "".join([w[0] for w in written]), "".join([w[1] for w in written])

    def _write_chunk(self, chunk: str) -> tuple[str, str]:
        if not self._special_pattern or not self._special_pattern.search(chunk):
            return self._write_part(chunk)
        written = [
            self._write([self._special[part]]) if part in self._special else self._write_part(part)
            for part in self._special_pattern.split(chunk)
        ]
        return "".join([w[0] for w in written]), "".join([w[1] for w in written])

    def written(self, text: str | None) -> tuple[str, str]:
        """The text's ids as decimals and its decoded form, both joined by spaces."""
        chunks = (text or "").replace("\n", " ").split(" ")
        known = self._chunks
        if len(known) > _CACHED_CHUNKS:
            known.clear()
            self._pieces.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = self._write_chunk(chunk)
        found = [known[c] for c in chunks]
        return "".join([f[0] for f in found])[:-1], "".join([f[1] for f in found])[:-1]

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; none for NULL."""
        return [int(i) for i in self.written(text)[0].split()]

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by spaces, special tokens included."""
        return " ".join([self._names[i] for i in ids])


    def packed(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers. Keeps less per word
        than `written`, for texts that are not decoded."""
        chunks = (text or "").replace("\n", " ").split(" ")
        known = self._packed
        if len(known) > _CACHED_IDS:
            known.clear()
            known[""] = b""
            self._pieces.clear()
            self._compatible.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = np.array(self._write_chunk(chunk)[0].split(), "<i4").tobytes()
        return b"".join([known[c] for c in chunks])


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """`docs` plus `ids`, the token ids of each whole `text`; empty for NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(PrefixBpe(definition))

    def start():
        codec = shared.value
        return lambda texts: [[np.frombuffer(codec.packed(t), "<i4") for t in texts]]

    return with_text_columns(docs, [T.StructField("ids", T.ArrayType(T.IntegerType()))], start)


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """`docs` plus `n_tokens`, `ids_sha256` (of the decimal ids joined by spaces) and
    `decoded_sha256` (of the decoded text), without moving the ids out of the task."""
    shared = docs.sparkSession.sparkContext.broadcast(PrefixBpe(definition))

    def start():
        codec = shared.value

        def convert(texts):
            rows = []
            for text in texts:
                ids, decoded = codec.written(text)
                count = ids.count(" ") + 1 if ids else 0
                rows.append((count, *[hashlib.sha256(x.encode()).hexdigest() for x in (ids, decoded)]))
            return list(zip(*rows))

        return convert

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
    return with_text_columns(docs, fields, start)


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every encoded and decoded text of `documents`."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encoding_digests(docs, tokenizer_definition("word_bpe_49k.json")).drop("text")
