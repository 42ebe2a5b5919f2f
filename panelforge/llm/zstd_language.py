"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each known language
gets a raw-content zstandard dictionary of sample texts; a text is compressed once
with each, and the smallest result names the language. If the two best results are
nearly the same size, the text is rejected: it is mixed, garbled or too short.

Long texts are compressed piece by piece, because a compressor soon learns more from
the text itself than from the dictionary: as a whole, they would look like mixed ones.
"""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.batches import with_text_columns
from panelforge.llm.staging import read_table

UNDETERMINED = "und"
SAMPLE_TEXTS = 256  # per language, the bound of what is learned from
SAMPLE_CHARS = 1000  # taken from each sample text, at a place chosen by hash
MIN_MARGIN = 0.005
LEVEL = 5
CLOSE_MARGIN = 0.02  # below it, a text is compressed again at the higher level
CLOSE_LEVEL = 12
PIECE_BYTES = 1 << 16


def learn_dictionaries(
    labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """Sample content per language from rows with `text` and `lang`.

    Uses up to `sample_texts` different texts of each language, chosen by hash. Excerpts
    start anywhere in a text, as many texts may open with the same header.
    Rows without a text or language are ignored.
    """
    places = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", F.lit("start")), places).cast("int") + 1
    excerpt = F.substring("text", start, F.lit(sample_chars))
    rows = labelled.where("lang is not null and trim(text) != ''").select(
        "lang", excerpt.alias("text"), F.xxhash64("text").alias("_order")
    )
    best = Window.partitionBy("lang").orderBy("_order", "text")
    chosen = rows.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= sample_texts)
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "_n").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {
        lang: "\n".join(dict.fromkeys(texts)).lower().encode("utf-8", "replace")
        for lang, texts in samples.items()
    }


class CompressionClassifier:
    """Names the language whose dictionary makes a text smallest."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._usual = self._compressors(dictionaries, LEVEL)
        self._thorough = self._compressors(dictionaries, CLOSE_LEVEL)

    @staticmethod
    def _compressors(dictionaries: dict[str, bytes], level: int) -> list:
        compressors = []
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            compressors.append((lang, zstandard.ZstdCompressor(level=level, dict_data=known)))
        return compressors

    @staticmethod
    def _best(data: bytes, compressors: list) -> tuple[str, float]:
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors)
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller its result is than the next, from 0 to 1.

        NULL and texts without a letter are undetermined, with score 0. Case is ignored.
        """
        if not self._usual or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode("utf-8", "replace")
        found = self._best(data, self._usual)
        return self._best(data, self._thorough) if found[1] < CLOSE_MARGIN else found


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """`docs` plus `lang_pred`, `score` and `rejected`.

    `rejected` marks undetermined texts and those whose margin is below `min_margin`.
    """

    def start():
        classifier = CompressionClassifier(dictionaries)

        def convert(texts):
            found = [classifier.classify(t) for t in texts]
            langs = [lang for lang, _ in found]
            scores = [score for _, score in found]
            return langs, scores, [x == UNDETERMINED or s < min_margin for x, s in found]

        return convert

    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
    return with_text_columns(docs, fields, start)


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text falls into a fold."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every text of the `documents` table.

    A quarter of the documents, chosen by the CRC-32 of their id, is `held_out`: the
    dictionaries are learned from the others.
    """
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    dictionaries = learn_dictionaries(docs.where("not held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
