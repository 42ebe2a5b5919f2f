"""Write whole texts as compressed token ids, and read them back.

Texts are ordered by id, encoded with a `tokenizers` file and appended to records, each
text followed by an end id. A record closes once it holds enough ids, never inside a
text, and lists the texts in it with their lengths. Its ids are compressed in blocks
that are checked and can be decoded on their own, so records can be read in any order
on any machine. Records are rows of Parquet files, written by Spark.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.llm.batches import text_parts
from panelforge.llm.prefix_bpe import tokenizer_definition
from panelforge.llm.range_coder import BLOCK_IDS, decode_ids, encode_ids
from panelforge.llm.staging import StagedTable, read_table
from panelforge.session import default_partitions

END_ID = 0
_TEXTS_AT_ONCE = 256
_CACHED_CHUNKS = 1_000_000
_LEARNED_AT_ONCE = 512
# Texts of these characters hold no special token, and all libraries cut them into the same pieces.
_PLAIN = re.compile(r"[\t-\r -;=-~\xa1-\xff]*")
_PIECES = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_RECORD = "part int, offset long, doc_ids array<long>, lengths array<long>, ids binary"


def _plain_merges(vocab: dict[str, int], merges: list) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The merges of a byte-level model in order, and the id that each merged text has in the file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes([b]): b for b in range(256)}
    ids = np.zeros(256 + len(merges), "<u4")
    ids[list(byte.values())] = [vocab.get(name, 0) for name in byte]
    for merge in merges:
        name = "".join(merge.split(" ") if isinstance(merge, str) else merge)
        ids[ranks.setdefault(bytes([byte[c] for c in name]), len(ranks))] = vocab[name]
    return tiktoken.Encoding("bytes", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}), ids


class ByteBpeEncoder:
    """The ids of a byte-level tokenizer file, as little-endian 32-bit numbers.

    Plain texts need only the merges of the file; `tiktoken` does these faster. All others
    go through the `tokenizers` library. Such a tokenizer cuts a text before every single
    space, so the ids of a word never depend on its neighbours: each different word is
    encoded once. Texts where white space meets white space are encoded as a whole.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        names = self._tokenizer.get_vocab(with_added_tokens=True)
        self._begins = np.zeros(max(names.values()) + 1, bool)
        self._begins[[i for name, i in names.items() if name.startswith("Ġ")]] = True
        self._known: dict[str, bytes | None] = {}
        model = json.loads(definition)["model"]
        self._merges, self._ids = _plain_merges(model["vocab"], model["merges"])

    def __reduce__(self):
        return ByteBpeEncoder, (self._definition,)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        # The fast call leaves out where each token stands in the text.
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4") for one in found]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new words together; each starts with the only id that has a space."""
        self._known.update(dict.fromkeys(chunks))
        chunks = [c for c in chunks if c and not c[0].isspace() and not c[-1].isspace()]
        groups = [chunks[at : at + _LEARNED_AT_ONCE] for at in range(0, len(chunks), _LEARNED_AT_ONCE)]
        for group, ids in zip(groups, self._encoded([" " + " ".join(group) for group in groups])):
            starts = np.flatnonzero(self._begins[ids])
            if len(starts) == len(group):
                cuts, data = [*(4 * starts).tolist(), 4 * len(ids)], ids.tobytes()
                self._known.update({c: data[a:b] for c, a, b in zip(group, cuts, cuts[1:])})
            else:
                single = self._encoded([" " + c for c in group])
                self._known.update({c: ids.tobytes() for c, ids in zip(group, single)})

    def _words(self, words: list[str]) -> pa.Array:
        """The ids of each word with a space before it; NULL where it has white space at an end."""
        if len(self._known) > _CACHED_CHUNKS:
            self._known.clear()
        new = [word for word in words if word not in self._known]
        if new:
            self._learn(new)
        return pa.array(map(self._known.__getitem__, words), pa.large_binary(), size=len(words))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text of a string array; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        listed = texts.to_pylist()
        plain = [bool(_PLAIN.fullmatch(text)) for text in listed]
        others = iter(() if all(plain) else self._encode_words(texts.filter(pc.invert(pa.array(plain)))))
        return [
            self._ids[self._merges.encode_to_numpy(text, disallowed_special=())].tobytes() if fast else next(others)
            for text, fast in zip(listed, plain)
        ]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, put together from those of its different words."""
        split = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary.to_pylist()).take(words.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset :]
        data = ids.buffers()[2] or pa.py_buffer(b"")
        odd = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        # The first word has no space before it, so it is encoded anew.
        firsts = words.dictionary.take(words.indices.take(pa.array(starts))).to_pylist()
        joined = (odd[ends] == odd[starts + 1]) & np.array([first != "" and not first[-1].isspace() for first in firsts], bool)
        beginnings = iter(self._encoded([first for first, join in zip(firsts, joined) if join]))
        whole = iter(self._encoded(texts.filter(pa.array(~joined)).to_pylist()))
        return [
            next(beginnings).tobytes() + data[places[start + 1] : places[end]].to_pybytes() if join else next(whole).tobytes()
            for start, end, join in zip(starts.tolist(), ends.tolist(), joined.tolist())
        ]


def token_records(docs: DataFrame, definition: str, record_ids: int = BLOCK_IDS) -> DataFrame:
    """Records for all rows of `docs` (`doc_id`, `text`) in ascending `doc_id` order.

    `part` and `offset` give a record's place: parts follow each other, and `offset`
    counts the ids before it in its part. NULL texts count as empty, NULL ids come
    first, and rows with equal ids follow each other in the order of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpeEncoder(definition))
    end = np.array([END_ID], "<u4").tobytes()

    def write(batches):
        part, offset = TaskContext.get().partitionId(), 0
        doc_ids, encoded, held = [], [], 0

        def record():
            values = [[part], [offset], [doc_ids], [[len(e) // 4 for e in encoded]]]
            data = encode_ids(np.frombuffer(b"".join(encoded), "<u4"))
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(v, t) for v, t in zip(values, types)] + [pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "offset", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for texts_part in text_parts(batch, "text"):
                ids, texts = texts_part.columns
                for doc_id, data in zip(ids.to_pylist(), shared.value.encode(texts)):
                    doc_ids.append(doc_id)
                    encoded.append(data + end)
                    held += len(encoded[-1]) // 4
                    if held >= record_ids:
                        yield record()
                        offset += held
                        doc_ids, encoded, held = [], [], 0
        if encoded:
            yield record()

    parts = default_partitions(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text"))
    return ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(write, _RECORD)


def read_records(records: DataFrame) -> DataFrame:
    """`doc_id`, `start` (ids of all texts before it) and `ids` as little-endian 32-bit
    numbers, for every text in `records`."""

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, first, data = (batch.column(i)[row].as_py() for i in range(4))
                ends = np.cumsum(lengths)
                ids = decode_ids(data).astype("<u4")
                starts = ends - lengths
                own = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                for at in range(0, len(own), _TEXTS_AT_ONCE):
                    part = slice(at, at + _TEXTS_AT_ONCE)
                    columns = [pa.array(doc_ids[part], pa.int64()), pa.array(first + starts[part]), pa.array(own[part], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = records.groupBy("part").agg(F.sum(size).alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    rows = records.join(F.broadcast(parts), "part")
    return rows.select("doc_ids", "lengths", F.col("before") + F.col("offset"), "ids").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text of `documents` stands in the written ids, how many it has with its
    end id, and their CRC-32, all taken from the written files."""
    written = StagedTable(token_records(read_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json")))
    length = (F.octet_length("ids") / 4).cast("long")
    return read_records(written.rows).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
