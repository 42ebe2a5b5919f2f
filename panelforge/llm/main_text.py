"""Extract the main text of web pages with a recurrent block labeller.

A page is read as a sequence of text blocks. Each block becomes a vector of the
elements around it, its words and its length. A bidirectional LSTM in numpy reads the
sequence forwards and backwards, so every block is judged with the whole page in view.
It learns from example pages whose main text is known by construction.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelforge.llm.batches import with_text_columns
from panelforge.llm.html_blocks import example_page, text_blocks
from panelforge.llm.staging import read_table
from panelforge.llm.word_hashes import letter_hashes

EXAMPLES = 1500
_EPOCHS = 8
_ROWS = 1 << 13
_SIZE = 16
_HIDDEN = 16
_PAGES_AT_ONCE = 64
_STEPS_AT_ONCE = 1 << 14  # padded blocks of several pages


@lru_cache(maxsize=50_000)
def _path_rows(path: tuple[str, ...]) -> np.ndarray:
    """Embedding rows of the words of all surrounding elements and of neighbouring tags."""
    tags = [name.split()[0] for name in path]
    words = [word for name in path for word in name.split()]
    steps = [f"{outer}>{inner}" for outer, inner in zip(tags, tags[1:])]
    return np.array([zlib.crc32(w.encode()) % _ROWS for w in dict.fromkeys(["", *words, *steps])])


class _Sequences:
    """The blocks of several pages as one padded batch, longest page first."""

    def __init__(self, pages: list[list[tuple[tuple[str, ...], str]]]):
        blocks = [block for page in pages for block in page]
        paths = [_path_rows(path) for path, _ in blocks]
        hashes, starts = letter_hashes(pa.array([text for _, text in blocks], pa.string()), ())
        self.path_rows = np.concatenate(paths)
        self.path_owner = np.repeat(np.arange(len(blocks)), [len(p) for p in paths])
        self.word_rows = (hashes[:, 0] % np.uint64(_ROWS)).astype(np.int64) + _ROWS
        self.word_owner = np.repeat(np.arange(len(blocks)), np.diff(starts))
        self.word_share = 1 / np.maximum(np.diff(starts), 1)[:, None]
        length = np.array([len(text) for _, text in blocks])
        self.shape = np.stack([np.log1p(length) / 5, np.minimum(np.diff(starts), 20) / 20], axis=1)
        lengths = np.array([len(page) for page in pages])
        self.row = np.repeat(np.arange(len(pages)), lengths)
        self.column = np.arange(len(blocks)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.backwards = np.repeat(lengths, lengths) - 1 - self.column
        self.size = (len(pages), int(lengths.max()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM that gives every block of a page a score for main text."""

    def __init__(self, examples: int = EXAMPLES, seed: int = 3):
        rng = np.random.default_rng(seed)
        inputs = 2 * _SIZE + 2
        gates = lambda: np.concatenate([  # noise for the inputs and the state, then the biases
            rng.normal(0, 0.2, (inputs + _HIDDEN, 4 * _HIDDEN)), np.repeat([[0.0, 1.0, 0.0, 0.0]], _HIDDEN, 1)
        ])
        self._values = {
            "table": rng.normal(0, 0.1, (2 * _ROWS, _SIZE)),
            "forwards": gates(),
            "backwards": gates(),
            "out": rng.normal(0, 0.2, 2 * _HIDDEN + 1),
        }
        self._fit(examples, random.Random(seed))

    def _inputs(self, pages: _Sequences) -> np.ndarray:
        table = self._values["table"]
        vectors = np.zeros((len(pages.row), 2 * _SIZE + 2))
        for side, (rows, owner) in enumerate(
            [(pages.path_rows, pages.path_owner), (pages.word_rows, pages.word_owner)]
        ):
            for k in range(_SIZE):
                vectors[:, side * _SIZE + k] = np.bincount(owner, table[rows, k], len(vectors))
        vectors[:, _SIZE : 2 * _SIZE] *= pages.word_share
        vectors[:, 2 * _SIZE :] = pages.shape
        return vectors

    def _run(self, name: str, inputs: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """States after every step for inputs of shape (pages, steps, numbers), and what
        learning needs of every step."""
        weights = self._values[name]
        state = memory = np.zeros((len(inputs), _HIDDEN))
        states, steps = np.zeros((*inputs.shape[:2], _HIDDEN)), []
        for t in range(inputs.shape[1]):
            seen = np.concatenate([inputs[:, t], state, np.ones((len(inputs), 1))], axis=1)
            i, f, o, g = np.split(seen @ weights, 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            before, memory = memory, f * memory + i * g
            state = o * np.tanh(memory)
            states[:, t] = state
            if learning:
                steps.append((seen, i, f, o, g, before, memory))
        return states, steps

    def _run_back(self, name: str, steps: list, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights and inputs from those of the states."""
        weights = self._values[name]
        to_weights, to_inputs = np.zeros_like(weights), []
        to_state = to_memory = np.zeros((len(change), _HIDDEN))
        for t in range(len(steps) - 1, -1, -1):
            seen, i, f, o, g, before, memory = steps[t]
            to_state = to_state + change[:, t]
            bent = np.tanh(memory)
            to_memory = to_memory + to_state * o * (1 - bent**2)
            parts = (to_memory * g * i * (1 - i), to_memory * before * f * (1 - f), to_state * bent * o * (1 - o))
            gates = np.concatenate([*parts, to_memory * i * (1 - g**2)], axis=1)
            to_weights += seen.T @ gates
            to_seen = gates @ weights.T
            to_inputs.append(to_seen[:, : -_HIDDEN - 1])
            to_state, to_memory = to_seen[:, -_HIDDEN - 1 : -1], to_memory * f
        return to_weights, np.stack(to_inputs[::-1], axis=1)

    def _read(self, pages: _Sequences, learning: bool = False) -> tuple[np.ndarray, dict]:
        vectors, both, steps = self._inputs(pages), [], {}
        for name, column in (("forwards", pages.column), ("backwards", pages.backwards)):
            inputs = np.zeros((*pages.size, vectors.shape[1]))
            inputs[pages.row, column] = vectors
            states, steps[name] = self._run(name, inputs, learning)
            both.append(states[pages.row, column])
        states = np.concatenate([*both, np.ones((len(vectors), 1))], axis=1)
        return states, steps

    def _fit(self, examples: int, rng: random.Random) -> None:
        made = [example_page(rng) for _ in range(examples)]
        pages = [(text_blocks(html), main) for html, main in made]
        pages.sort(key=lambda p: len(p[0]))
        batches = []
        for at in range(0, len(pages), 32):
            part = pages[at : at + 32]
            labels = np.array([text in main for blocks, main in part for _, text in blocks], float)
            batches.append((_Sequences([blocks for blocks, _ in part]), labels))
        average = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self._values.items()}
        turn = 0
        for _ in range(_EPOCHS):
            for sequences, labels in rng.sample(batches, len(batches)):
                turn += 1
                for name, gradient in self._gradients(sequences, labels).items():
                    mean, square = average[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    scale = np.sqrt(square / (1 - 0.99**turn)) + 1e-8
                    pace = 0.012 * (1 - turn / (_EPOCHS * len(batches) + 1))
                    self._values[name] -= pace * mean / (1 - 0.9**turn) / scale

    def _gradients(self, pages: _Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        states, steps = self._read(pages, learning=True)
        error = (_sigmoid(states @ self._values["out"]) - labels) / len(labels)
        found = {"out": states.T @ error}
        to_vectors = np.zeros((len(labels), 2 * _SIZE + 2))
        for n, (name, column) in enumerate((("forwards", pages.column), ("backwards", pages.backwards))):
            change = np.zeros((*pages.size, _HIDDEN))
            change[pages.row, column] = error[:, None] * self._values["out"][n * _HIDDEN : (n + 1) * _HIDDEN]
            found[name], to_inputs = self._run_back(name, steps[name], change)
            to_vectors += to_inputs[pages.row, column]
        to_words = to_vectors[:, _SIZE : 2 * _SIZE] * pages.word_share
        rows = np.concatenate([pages.path_rows, pages.word_rows])
        to_rows = np.concatenate([to_vectors[pages.path_owner, :_SIZE], to_words[pages.word_owner]])
        found["table"] = np.stack([np.bincount(rows, to_rows[:, k], 2 * _ROWS) for k in range(_SIZE)], axis=1)
        return found

    def main_texts(self, htmls: list[str | None]) -> list[str]:
        """The main blocks of each page, joined by an empty line; "" if there are none."""
        pages = [text_blocks(html) for html in htmls]
        texts = [""] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:  # longest pages first; few of them at once
            count = min(_PAGES_AT_ONCE, max(1, _STEPS_AT_ONCE // len(pages[order[-1]])))
            own, order = order[-count:], order[:-count]
            states, _ = self._read(_Sequences([pages[i] for i in own]))
            is_main = iter((states @ self._values["out"] > 0).tolist())
            for i in own:
                texts[i] = "\n\n".join([text for _, text in pages[i] if next(is_main)])
        return texts


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html") -> DataFrame:
    """`pages` plus `text`, the main text of each whole page, and `n_chars`, its length
    in code points. NULL, empty and textless pages have an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def start():
        def convert(htmls):
            texts = shared.value.main_texts(htmls)
            return texts, [len(t) for t in texts]

        return convert

    return with_text_columns(pages, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], start, html)


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the `pages` table."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, BlockLabeller()).drop("html")
