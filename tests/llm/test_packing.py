"""Packing against its own rules and a plain best fit. The texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from panelforge.llm.packing import match_sorted, pack, partners, tokenized_pieces
from panelforge.llm.prefix_bpe import tokenizer_definition
from panelforge.llm.word_ids import WordIds

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _check(found, capacity):
    """Every sequence is full from 0 on and within its capacity; returns their number."""
    sequences = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, rows in sequences:
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= capacity
    return len(sequences)


def _plain_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - length)
        else:
            gaps.append(capacity - length)
    return len(gaps)


def test_pieces_hold_the_ids_of_whole_texts(spark):
    rng = random.Random(8)
    parts = ["Hello", "wörld,", "İ.", "don't", "x.y", "<|endoftext|>", "Ångström", "42", "...", "é", "\n", "  ", " ", "ΣΑΣ", "a" * 40]
    texts = [None, "", " ", *[" ".join(rng.choices(parts, k=k)) for k in range(1, 60)]]
    definition = tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    found = {(r.doc_id, r.piece): r for r in tokenized_pieces(docs, definition, capacity=16).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 16)):
            part = np.array(ids[at : at + 16], "<u4")
            assert tuple(found.pop((i, piece))) == (i, piece, at, len(part), zlib.crc32(part.tobytes()))
    assert not found


def test_plain_words_are_merged_like_the_library_does():
    words = WordIds(tokenizer_definition("word_bpe_49k.json"))
    library, rng = Tokenizer.from_str(words._definition), random.Random(9)
    for _ in range(5000):
        word = "".join(rng.choices("etaoinshrdlucmfwypéüßç", k=rng.randint(1, 14)))
        assert np.frombuffer(words.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_packing_needs_about_as_few_sequences_as_best_fit(spark):
    rng = np.random.default_rng(10)
    lengths = [int(x) for x in np.clip(rng.lognormal(3, 1.3, 3000), 1, 256)] + [100] * 500 + [256] * 20
    rows = [(i // 2, 0, 0, length, 1) for i, length in enumerate(lengths)]  # every doc_id twice
    found = pack(spark.createDataFrame(rows, PIECES), capacity=256).toPandas()
    assert sorted(found["length"]) == sorted(lengths)
    assert _check(found, 256) <= _plain_best_fit(lengths, 256) * 1.01 + 1
    tiny = spark.createDataFrame([(i, 0, 0, 1, 1) for i in range(1000)], PIECES)
    assert _check(pack(tiny, capacity=256).toPandas(), 256) == 4
    assert pack(tiny.limit(0)).count() == 0


def test_pieces_take_the_last_free_gap_within_and_across_parts():
    rng = np.random.default_rng(11)
    is_piece = rng.random(400) < 0.5
    free, expected = [], {}
    for i, piece in enumerate(is_piece):
        if not piece:
            free.append(i)
        elif free:
            expected[i] = free.pop()
    gaps, pieces = match_sorted(is_piece)
    assert dict(zip(pieces.tolist(), gaps.tolist())) == expected
    assert partners({0: 3, 2: 1}, {1: 1, 2: 1, 3: 4}) == [(1, 0, 0, 0, 2), (2, 0, 0, 0, 1), (3, 0, 0, 2, 0), (3, 1, 1, 0, 0)]
