"""Toxicity scores from a convolutional text classifier in numpy.

Every word is the sum of embeddings of its hash and the hashes of its first letters,
so endings do not hide a known stem. Filters over one, two and three words slide over
the whole text, the strongest response of each is kept, and a logistic output weighs
them. Only the words behind the strongest responses receive gradients, which keeps
training short. Tasks learn from their own texts, and their models are averaged.
Thresholds are calibrated by language; the language is guessed from the letters of the
text.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.batches import text_parts, with_text_columns
from panelforge.llm.staging import StagedTable, read_table
from panelforge.llm.word_hashes import letter_hashes
from panelforge.llm.zstd_language import in_fold

THRESHOLD = 0.7
_PREFIXES = (4, 6)
_ROW_BITS = 16
_SIZE = 8
_WIDTHS = (1, 2, 3)
_FILTERS = 8  # of each width
_EPOCHS = 6
_MIN_POSITIVES = 15  # to calibrate a language on its own
_PAD = max(_WIDTHS) - 1
_TEXTS_AT_ONCE = 128
_TABLE_ROWS = 1 + ((1 + len(_PREFIXES)) << _ROW_BITS)
_STEPS = 100  # of a score, when scores are counted
# A task trains on so much at once, several times, before it goes on.
_TEXTS_TO_LEARN = 8192
_BYTES_TO_LEARN = 1 << 24


def _rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words, and where each text's words start. Texts are padded
    with row 0, so no filter sees two texts."""
    hashes, starts = letter_hashes(pa.array(texts, pa.string()), _PREFIXES)
    kinds = np.arange(hashes.shape[1]) << _ROW_BITS
    rows = (hashes >> np.uint64(64 - _ROW_BITS)).astype(np.int32) + kinds.astype(np.int32) + 1
    pads = np.arange(len(starts)) * _PAD
    padded = np.zeros((len(rows) + pads[-1], rows.shape[1]), np.int32)
    padded[np.arange(len(rows)) + np.repeat(pads[:-1], np.diff(starts))] = rows
    return padded, starts + pads


def _letters(texts: list[str | None]) -> np.ndarray:
    """Shares of the byte values in each text."""
    counts = [np.bincount(np.frombuffer((t or " ").encode("utf-8", "replace"), np.uint8), minlength=256) for t in texts]
    counts = np.array(counts, np.float32).reshape(-1, 256)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _logit(p: np.ndarray | float) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _move(target: np.ndarray, step: np.ndarray, gradient: np.ndarray) -> None:
    """Follow a gradient, in smaller steps the more a number has moved before."""
    step += gradient**2
    target -= 0.03 * gradient / np.sqrt(step)


class ToxicityModel:
    """Learns from texts, 0/1 labels and languages; scores texts.

    Every step of learning is a method of its own, so that `learn_toxicity` can spread it
    over tasks: count words, start from the counts, train, and calibrate.
    """

    def __init__(
        self,
        texts: Sequence[str] = (),
        labels: Sequence[int] = (),
        languages: Sequence[str | None] = (),
        seed: int = 5,
    ):
        rng = np.random.default_rng(seed)
        self._weights = np.zeros(len(_WIDTHS) * _FILTERS, np.float32)
        self._bias = np.zeros(_SIZE, np.float32)  # the first number is used
        self._filters = [rng.normal(0, 0.3, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        self._table = rng.normal(0, 0.05, (_TABLE_ROWS, _SIZE)).astype(np.float32)
        self._table[0] = 0
        self._toxic_share = 0.0
        self._names: list[str] = []
        self._shifts = np.zeros(1, np.float32)
        self._typical = np.zeros((1, 256), np.float32)
        labels = np.asarray(labels, np.float32)
        if not len(texts):
            return
        tested = rng.random(len(texts)) < 0.2
        used = np.flatnonzero(~tested)
        counts = self.word_counts([texts[i] for i in used], labels[used])
        if not self.start_from_counts(*counts):
            return
        self.train([([texts[i] for i in used], labels[used])])
        tests = pd.DataFrame({"lang": languages, "step": self.steps(texts), "toxic": labels})[tested]
        self.calibrate(tests.assign(texts=1), self.letter_counts(texts, languages))

    @staticmethod
    def word_counts(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many texts, and how many toxic ones, have each embedding row. Row 0 pads
        every text, so it counts them all."""
        rows, starts = _rows(texts)
        seen, toxic = np.zeros((2, _TABLE_ROWS))
        for i, label in enumerate(labels):
            own = np.unique(rows[starts[i] : starts[i + 1]])
            seen[own] += 1
            toxic[own] += label
        return seen, toxic

    @staticmethod
    def letter_counts(texts: list[str], languages: Sequence[str | None]) -> dict[str, np.ndarray]:
        """The summed letter shares of the texts of each named language."""
        letters, named = _letters(texts), np.array([x or "" for x in languages], object)
        return {x: letters[named == x].sum(axis=0, dtype=float) for x in sorted(set(named) - {""})}

    def start_from_counts(self, seen: np.ndarray, toxic: np.ndarray) -> bool:
        """Let the first number of an embedding say how much its word marks a label.
        False if all texts have the same label, so that there is nothing to learn."""
        self._bias[0] = _logit((toxic[0] + 0.5) / (seen[0] + 1))
        if not 0 < toxic[0] < seen[0]:
            return False
        self._toxic_share = toxic[0] / seen[0]
        expected = seen * self._toxic_share
        excess = (toxic - expected) / np.sqrt(expected + 1)
        self._table[:, 0] = np.sign(excess) * np.log1p(excess**2) / 2
        self._table[0] = 0
        self._filters[0][0, 0, 0] = 1.0
        self._weights[:] = 0.1
        self._weights[0] = 1.0
        return True

    def _parameters(self) -> list[np.ndarray]:
        """Everything that training moves, as views with `_SIZE` columns."""
        return [x.reshape(-1, _SIZE) for x in (self._table, *self._filters, self._weights, self._bias)]

    def parameters(self) -> np.ndarray:
        return np.concatenate(self._parameters())

    def replace_parameters(self, at: np.ndarray, values: np.ndarray) -> None:
        """Set the rows `at` of `parameters()`."""
        every = self.parameters()
        every[at] = values
        first = 0
        for own in self._parameters():
            own[:] = every[first : first + len(own)]
            first += len(own)

    def _respond(self, words: np.ndarray) -> np.ndarray:
        """Responses of all filters where their window starts; ends see padding."""
        responses = []
        for filters in self._filters:
            response = words @ filters[0]
            for k in range(1, len(filters)):
                response[:-k] += words[k:] @ filters[k]
            responses.append(response)
        return np.concatenate(responses, axis=1)

    def train(self, parts: Iterable[tuple[list[str], np.ndarray]], seed: int = 5) -> None:
        """Follow the gradient through each part of texts and labels several times."""
        rng = np.random.default_rng(seed)
        steps = [np.full_like(x, 1e-2) for x in (self._table, self._weights, *self._filters)]
        bias_step = 1e-2

        for texts, labels in parts:
            rows, starts = _rows(texts)
            rare = np.where(labels == 1, 0.5 / self._toxic_share, 0.5 / (1 - self._toxic_share))
            for i in np.concatenate([rng.permutation(len(texts)) for _ in range(_EPOCHS)]):
                own = rows[starts[i] : starts[i + 1]]
                if len(own) <= _PAD:
                    continue
                words = self._table[own].sum(axis=1)
                responses = self._respond(words)[: len(own) - _PAD]
                best = responses.argmax(axis=0)
                strongest = np.maximum(responses[best, np.arange(len(best))], 0)
                error = rare[i] * (_sigmoid(strongest @ self._weights + self._bias[0]) - labels[i])
                back = error * self._weights * (strongest > 0)
                _move(self._weights, steps[1], error * strongest)
                bias_step += error**2
                self._bias[0] -= 0.03 * error / np.sqrt(bias_step)
                places, to_words = [], []
                for n, filters in enumerate(self._filters):
                    mine = slice(n * _FILTERS, (n + 1) * _FILTERS)
                    for k in range(len(filters)):
                        places.append(best[mine] + k)
                        to_words.append(back[mine, None] * filters[k].T)
                        _move(filters[k], steps[2 + n][k], words[places[-1]].T * back[mine])
                found, gradient = own[np.concatenate(places)], np.concatenate(to_words)
                text_at, kind = np.nonzero((found > 0) & gradient.any(axis=1)[:, None])
                table_at, gradient = found[text_at, kind], gradient[text_at]
                np.add.at(steps[0], table_at, gradient**2)
                np.add.at(self._table, table_at, -0.03 * gradient / np.sqrt(steps[0][table_at]))

    def calibrate(self, tests: pd.DataFrame, letters: dict[str, np.ndarray]) -> None:
        """Find, per language, how far scores must move for `THRESHOLD` to divide best.

        `tests` counts `texts` that were not trained on by `lang`, `step` (of their score)
        and `toxic`. `letters` has the summed letter shares of each language.
        """
        self._names = sorted(letters)
        self._shifts = np.full(max(1, len(self._names)), self._best_shift(tests), np.float32)
        if self._names:
            self._typical = np.stack([letters[x] / letters[x].sum() for x in self._names]).astype(np.float32)
        for n, name in enumerate(self._names):
            own = tests[tests["lang"] == name]
            if (own["texts"] * own["toxic"]).sum() >= _MIN_POSITIVES:
                self._shifts[n] = self._best_shift(own)

    @staticmethod
    def _best_shift(tests: pd.DataFrame) -> float:
        counts = tests.assign(right=tests["texts"] * tests["toxic"]).groupby("step")[["texts", "right"]].sum()
        counts = counts.sort_index(ascending=False)
        taken, right = counts["texts"].cumsum().to_numpy(), counts["right"].cumsum().to_numpy()
        if not len(right) or not right[-1]:
            return 0.0
        cut = int((2 * right / (taken + right[-1])).argmax())
        scores = counts.index.to_numpy() / _STEPS
        middle = (scores[cut] + scores[min(cut + 1, len(scores) - 1)]) / 2
        return float(_logit(THRESHOLD) - middle)

    def steps(self, texts: list[str | None]) -> np.ndarray:
        """Scores before calibration, in whole steps, so that they can be counted."""
        return np.rint(self._raw(texts) * _STEPS).astype(np.int32)

    def _raw(self, texts: list[str | None]) -> np.ndarray:
        parts = [self._raw_part(texts[at : at + _TEXTS_AT_ONCE]) for at in range(0, len(texts), _TEXTS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def _raw_part(self, texts: list[str | None]) -> np.ndarray:
        rows, starts = _rows(texts)
        strongest = np.zeros((len(texts), len(self._weights)), np.float32)
        full = np.flatnonzero(np.diff(starts) > _PAD)
        if len(full):
            words = self._table[rows[:, 0]]
            for kind in range(1, rows.shape[1]):
                words += self._table[rows[:, kind]]
            ends = np.stack([starts[full], starts[full + 1] - _PAD], axis=1).ravel()
            strongest[full] = np.maximum(np.maximum.reduceat(self._respond(words), ends)[::2], 0)
        return strongest @ self._weights + self._bias[0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1; at `THRESHOLD` or above a text counts as toxic."""
        nearest = ((_letters(texts)[:, None, :] - self._typical[None]) ** 2).sum(axis=2).argmin(axis=1)
        return _sigmoid(self._raw(texts) + self._shifts[nearest]).astype(np.float64)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`text`, `lang` and `toxic` of all texts of `docs` (`doc_id`, `text`, `lang`) that
    `labels` (`doc_id`, `toxic`) marks with 0 or 1, and `tested`, true for a fifth of them.

    Copies of one text count once per label. Rows without an id, text or label are ignored.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text", "lang")
    texts = texts.withColumn("_order", F.xxhash64("text"))
    marked = texts.select("doc_id", "_order").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    different = marked.groupBy("_order", "toxic").agg(F.min("doc_id").alias("doc_id"))
    found = texts.join(different, ["doc_id", "_order"]).dropDuplicates(["doc_id", "_order", "toxic"])
    return found.select("text", "lang", F.col("toxic").cast("int"), (F.pmod("_order", F.lit(5)) == 0).alias("tested"))


def _labelled_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, list[str | None]]]:
    for batch in batches:
        for part in text_parts(batch, "text", _TEXTS_TO_LEARN, _BYTES_TO_LEARN):
            text, toxic, lang = (part.column(part.schema.get_field_index(c)) for c in ("text", "toxic", "lang"))
            yield text.to_pylist(), toxic.to_numpy(zero_copy_only=False).astype(np.float32), lang.to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts (without `lang`) and letter counts (with it) of one task's texts."""
    seen, toxic = np.zeros((2, _TABLE_ROWS))
    letters: dict[str, np.ndarray] = {}
    for texts, labels, languages in _labelled_parts(batches):
        for total, more in zip((seen, toxic), ToxicityModel.word_counts(texts, labels), strict=True):
            total += more
        for name, shares in ToxicityModel.letter_counts(texts, languages).items():
            letters[name] = letters.get(name, 0) + shares
    for name, first, second in [(None, seen, toxic), *[(name, x, np.zeros(256)) for name, x in letters.items()]]:
        at = np.flatnonzero(first)
        names = pa.array([name] * len(at), pa.string())
        yield pa.RecordBatch.from_arrays([names, pa.array(at), pa.array(first[at]), pa.array(second[at])], ["lang", "at", "seen", "toxic"])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from all `labelled_texts`.

    Words are counted over all texts. From these counts every task trains on its own texts,
    and each parameter becomes the mean of the tasks that moved it. Thresholds follow from
    the scores of all texts kept for tests. Only counts and parameters leave the tasks.
    """
    model = ToxicityModel()
    examples = StagedTable(labelled_texts(docs, labels))
    used = examples.rows.where("not tested")
    counted = used.mapInArrow(_count, "lang string, at long, seen double, toxic double")
    counts = counted.groupBy("lang", "at").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toPandas()
    words = counts[counts["lang"].isna()]
    seen, toxic = np.zeros((2, _TABLE_ROWS))
    seen[words["at"]], toxic[words["at"]] = words["seen"], words["toxic"]
    if model.start_from_counts(seen, toxic):
        letters = {name: np.bincount(x["at"], x["seen"], 256) for name, x in counts.dropna(subset=["lang"]).groupby("lang")}
        _train_in_tasks(model, used)
        shared = docs.sparkSession.sparkContext.broadcast(model)
        step = T.StructField("step", T.IntegerType())
        scored = with_text_columns(examples.rows.where("tested"), [step], lambda: lambda texts: [shared.value.steps(texts)])
        model.calibrate(scored.groupBy("lang", "step", "toxic").agg(F.count("*").alias("texts")).toPandas(), letters)
    examples.drop()
    return model


def _train_in_tasks(model: ToxicityModel, examples: DataFrame) -> None:
    shared = examples.sparkSession.sparkContext.broadcast(model)
    columns = [f"v{k}" for k in range(_SIZE)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        own.train((texts, labels) for texts, labels, _ in _labelled_parts(batches))
        after = own.parameters()
        at = np.flatnonzero((after != shared.value.parameters()).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *[pa.array(v) for v in after[at].T.copy()]], ["at", *columns])

    moved = examples.mapInArrow(train, ", ".join(["at long", *[f"{c} float" for c in columns]]))
    means = moved.groupBy("at").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toPandas()
    model.replace_parameters(means["at"].to_numpy(), means[columns].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` plus `score` and `predicted` (1 from `THRESHOLD` on), from whole texts.
    NULL and empty texts get the score of a text without any known word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def convert(texts):
            scores = shared.value.score(texts)
            return scores, (scores >= THRESHOLD).astype(np.int32)

        return convert

    return with_text_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], start)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every row of the `documents` table.

    A third of the documents, chosen by the CRC-32 of their id, is `held_out`: labels
    are learned from the others.
    """
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 3, 1))
    model = learn_toxicity(docs.where("not held_out"), read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).drop("text")
