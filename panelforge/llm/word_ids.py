"""Token ids of whole texts, looked up word by word.

A tokenizer that drops white space encodes every word on its own, so each different word
is encoded once and a text is put together from what is known. Plain lower-case words
need no cleaning and only the merges of the tokenizer file; `tiktoken` does these faster.
All other words go through the `tokenizers` library.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_KNOWN_WORDS = 1_000_000
_END = b"\n"  # stands for the end of a word, which never holds a line feed
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class WordIds(dict):
    """The ids of words as little-endian 32-bit numbers, under the text of the word.

    `definition` is the JSON text of a `tokenizers` file with a byte-level BPE model with
    word ends that lower-cases its input, drops white space and cuts letters off from
    other characters.
    """

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(definition)["model"]
        self._merges, self._ids = self._plain_merges(model["vocab"], model["merges"], model["end_of_word_suffix"])

    def __reduce__(self):
        return WordIds, (self._definition,)

    @staticmethod
    def _plain_merges(vocab: dict, merges: list, suffix: str) -> tuple[tiktoken.Encoding, list[bytes]]:
        """The merges in order, and the id that each merged text has in the file."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}

        def raw(name: str) -> bytes:
            stem, end = (name[: -len(suffix)], _END) if name.endswith(suffix) else (name, b"")
            return bytes([byte[c] for c in stem]) + end

        ids = {raw(name): i for name, i in vocab.items() if name == suffix or all(c in byte for c in name.removesuffix(suffix))}
        ranks = {bytes([b]): b for b in range(256)}
        for b in range(256):  # a word's last byte holds its end from the start
            ranks[bytes([b]) + _END] = len(ranks)
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks.setdefault(raw(left + right), len(ranks))
        table = [ids.get(text, 0).to_bytes(4, "little") for text in ranks]
        return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}), table

    def __missing__(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1] in ",." else (word, "")
        if stem and not stem.strip(_LETTERS):
            ids = b"".join([self._ids[rank] for rank in self._merges.encode_ordinary(stem + "\n")])
            ids += self[mark] if mark else b""
        elif "A" <= stem[:1] <= "Z" and not stem[1:].strip(_LETTERS):
            ids = self[stem[0].lower() + word[1:]]
        else:
            found = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for NULL."""
        if len(self) > _KNOWN_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
