"""Document operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.llm import fair_mix, ngram_join, prefix_bpe, range_coder, repeated_lines, token_store, winnowing, zstd_language
from panelforge.llm.html_blocks import example_page, text_blocks
from panelforge.llm.main_text import BlockLabeller
from panelforge.llm import toxicity
from panelforge.llm.toxicity import THRESHOLD, ToxicityModel

SCHEMA = "doc_id long, text string, source string, extra string"


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and odd texts."""
    rng = random.Random(1)
    base, passage = _words(rng, 120), _words(rng, 60)
    found = [base, base, base.upper(), base.replace(" ", "\n", 1), base + " new", None, "", " \n ", "one", "one", "two words"]
    for _ in range(12):
        copy = base.split()
        for at in rng.sample(range(120), 3):
            copy[at] = "changed"
        found.append(" ".join(copy))
    found += [f"{_words(rng, 70)}\n{passage}\n{_words(rng, 5)}" for _ in range(5)]
    return found + [_words(rng, 30000), "é ü ß 漢字 😀  <|endoftext|>  Don't\tstop\r\n\n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(texts):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return found


@pytest.mark.parametrize("few", [512, 1])  # pair by pair, and in blocks
def test_similar_groups_match_brute_force(docs, texts, monkeypatch, few):
    monkeypatch.setattr(ngram_join, "FEW_TEXTS", few)
    sets, group = _sets(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_shingles_spread_over_many_tasks_count_as_frequent(spark):
    texts = [(f"start{i} one two three four five {i}end",) for i in range(64)]
    classes = ngram_join.frequency_classes(spark.createDataFrame(texts, "text string").repartition(16))
    assert (classes > 0).sum() == 1


def test_shingle_counts_stay_exact_and_small_when_packed():
    counts = np.random.default_rng(1).poisson(1, ngram_join._BUCKETS_PER_ROW).astype(np.int32)
    counts[:3] = 255, 256, 2**31 - 1
    packed = ngram_join._pack_counts(counts)
    assert (ngram_join._unpack_counts(packed) == counts).all()
    assert len(packed) < counts.nbytes / 8


def test_texts_are_not_compared_for_a_shingle_late_in_both(spark):
    rows = [(7, 1, 100, 15, 1), (7, 2, 100, 15, 2), (8, 3, 100, 5, 3), (8, 4, 100, 11, 4), (8, 5, 100, 12, 5)]
    listed = spark.createDataFrame(rows, "token long, id long, size long, place long, group long").withColumn("texts", F.lit(3))
    assert [tuple(r) for r in ngram_join._remaining_pairs(listed, 80).collect()] == [(3, 4)]


def test_later_passages_are_cut(spark, docs, texts):
    found = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    shared = [i for i, t in enumerate(texts) if t and t.count("\n") == 2 and len(t.split()) == 135]
    assert [found[i].removed_lines for i in shared] == [0, 1, 1, 1, 1]
    assert found[0].text == texts[0] and found[1].text == "" and found[5].text is None
    assert found[shared[1]].text == "\n".join(texts[shared[1]].split("\n")[::2])
    assert found[0].extra == "x" and len(found) == len(texts)


def test_repeated_runs_are_cut_to_their_last_line(spark):
    rng = random.Random(3)
    sizes = [[4, 60, 3, 2], [30, 30, 5], [9] * 12, [70, 1], [2, 49, 1, 49, 2], [20, 29]]
    runs = [[_words(rng, n) for n in own] for own in sizes]
    around = [[_words(rng, 8), *run, _words(rng, 8)] for run in runs]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate([*runs, *runs, *around])]
    found = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, run in enumerate(runs):
        long = sum(sizes[i]) >= repeated_lines.MIN_WORDS
        assert found[i] == "\n".join(run)
        assert found[len(runs) + i] == ("" if long else "\n".join(run))
        assert found[2 * len(runs) + i] == "\n".join(around[i][:: len(run) + 1] if long else around[i])


def test_columns_may_have_any_name_when_passages_are_cut(spark):
    passage = _words(random.Random(9), 60)
    rows = [(i, passage, 7, 8, 9) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated int, found int, `a.b` int")
    found = sorted(repeated_lines.without_repeated_lines(docs).collect())
    assert [tuple(r) for r in found] == [(0, 7, 8, 9, passage, 0), (1, 7, 8, 9, "", 1)]


def test_fingerprints_see_shared_passages(spark, texts):
    passage = _words(random.Random(5), winnowing.GRAM_WORDS + winnowing.WINDOW - 1)
    rows = [(k, f"{_words(random.Random(k), 40 * k)} {passage} {_words(random.Random(-k), 30)}") for k in range(1, 4)]
    found = winnowing.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hashes = [{m.hash for m in r.marks} for r in found]
    assert hashes[0] & hashes[1] & hashes[2]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, rng.randint(0, 40)), rng.choice(["a", "b", "b", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = docs.select("doc_id", "source", fair_mix.word_count("text").alias("size"))
    plan = fair_mix.FairMix(sizes).schedule(sizes).toPandas()
    taken = (plan["copies"] * plan["size"]).groupby(plan["target"]).sum()
    assert np.allclose(taken.to_numpy(), taken.index.to_numpy(), rtol=0.02)
    assert plan["copies"].max() <= 2


def _nearest_in_turns(sizes, order, target):
    """The words taken if whole texts in this order, round after round, come nearest to the target."""
    totals = list(itertools.accumulate(sizes[i] for i in [*order, *order] if sizes[i]))
    return min([0, *totals], key=lambda total: abs(total - target))


def test_every_source_ends_at_the_text_nearest_to_its_target(spark):
    rng = random.Random(12)
    rows = [(i, rng.choice("abc"), rng.choice([0, 3, 40, 900])) for i in range(60)] + [(None, "d", 0), (90, "d", 0), (91, None, 7)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = fair_mix.FairMix(sizes).schedule(sizes).toPandas()
    assert len(plan) == len(rows) and (plan[plan["source"] == "d"]["copies"] == 0).all()
    for _, own in plan[plan["size"] > 0].groupby("source", dropna=False):
        own = own.sort_values("finish").reset_index()
        wanted = _nearest_in_turns(own["size"], range(len(own)), own["target"][0])
        assert abs((own["copies"] * own["size"]).sum() - own["target"][0]) == pytest.approx(abs(wanted - own["target"][0]))


def test_a_source_without_words_is_left_out_of_the_mix(spark):
    rows = [(1, "one two", "a", "x"), (2, "", "b", "x"), (3, None, "b", "x"), (None, " ", None, "x")]
    assert {r.doc_id for r in fair_mix.mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
    assert fair_mix.mixed_documents(spark.createDataFrame(rows[1:], SCHEMA)).count() == 0


def test_prefix_encoding_equals_the_library(texts):
    definition = prefix_bpe.tokenizer_definition("word_bpe_49k.json")
    library, own = Tokenizer.from_str(definition), prefix_bpe.PrefixBpe(definition)
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_token_store_returns_what_was_written(docs, texts):
    definition = prefix_bpe.tokenizer_definition("byte_bpe_50k.json")
    library, start = Tokenizer.from_str(definition), 0
    found = {r.doc_id: r for r in token_store.read_records(token_store.token_records(docs, definition, 500)).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_blocks_of_texts_are_compared_in_little_memory():
    rng = np.random.default_rng(5)
    originals = [rng.integers(0, 1 << 63, 200).astype(np.uint64) for _ in range(400)]
    copies = [np.unique(np.concatenate([own[k % 9 :], [np.uint64(k)]])) for k, own in enumerate(originals * 5)]
    tracemalloc.start()
    groups = ngram_join._groups_of_sets(copies, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert groups.tolist() == list(range(400)) * 5
    assert peak < 90_000_000


def test_prefixes_are_kept_as_six_bytes_a_shingle(docs):
    classes = np.zeros(ngram_join._BUCKETS, np.uint8)
    rows = ngram_join.shingle_prefixes(docs, classes).where("n_shingles > 0").select("n_shingles", "prefix").collect()
    assert rows and all(len(r.prefix) == 6 * ngram_join._prefix_length(r.n_shingles, 80) for r in rows)


def test_plain_texts_need_only_the_merges():
    definition = prefix_bpe.tokenizer_definition("byte_bpe_50k.json")
    encoder, library, rng = token_store.ByteBpeEncoder(definition), Tokenizer.from_str(definition), random.Random(4)
    # Made up for the test: characters that meet in unusual ways.
    plain = ["".join(rng.choices("ab 'stre\n\t1²½>.,é×ª\xad ", k=rng.randrange(30))) for _ in range(2000)]
    other = ["a <|endoftext|> b", "naïve “quotes” — ж", "a\u2003 b", "x\x1c\x85y"]
    expected = [ids.ids for ids in library.encode_batch(plain + other, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(plain + other))] == expected
    encoder._tokenizer = None
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(plain))] == expected[: len(plain)]


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [0] * 1000, rng.integers(0, 50000, 30000), rng.zipf(1.4, 200000) % 50000):
        ids = np.array(ids, np.uint32)
        assert (range_coder.decode_ids(range_coder.encode_ids(ids)) == ids).all()
    data = bytearray(range_coder.encode_ids(ids))
    data[len(data) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_ids(bytes(data))


def test_main_text_of_unseen_pages():
    labeller, rng = BlockLabeller(), random.Random(77)
    pages = [example_page(rng) for _ in range(200)]
    found = labeller.main_texts([html for html, _ in pages])
    wanted = ["\n\n".join(t for _, t in text_blocks(html) if t in main) for html, main in pages]
    assert np.mean([a == b for a, b in zip(found, wanted)]) > 0.9
    assert labeller.main_texts([None, "", "<script>x</script>"]) == ["", "", ""]
    page = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three</b></article>"
    assert labeller.main_texts([page]) == ["A & B\n\nOne two three"]


def test_blocks_of_pages_without_optional_tags():
    texts = lambda html: [text for _, text in text_blocks(html)]
    assert texts("<html><head><title>T</title><meta charset=x><p>One<p>Two") == ["One", "Two"]
    assert texts("<head><style>s</style>Plain<article>Two</article>") == ["Plain", "Two"]
    assert texts("<title>T</title><body><p>One</body>") == ["One"]
    formula = "<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p><svg><text>A</text><text>B</text></svg>"
    assert texts(f"<article>{formula}<object>Other</object></article>") == ["If x=2 holds", "A BOther"]


def test_long_and_deep_pages_are_read_whole():
    labeller = BlockLabeller(examples=50)
    page = "".join(f"<p>Paragraph {i}.</p>" for i in range(20000))
    labeller._values["out"][:] = [0.0] * (len(labeller._values["out"]) - 1) + [1.0]  # everything is main text
    assert labeller.main_texts([page, "<p>Short"]) == ["\n\n".join(f"Paragraph {i}." for i in range(20000)), "Short"]
    assert len(text_blocks("<div>x" * 20000)) == 20000


def test_toxicity_on_unseen_texts():
    rng = random.Random(4)
    labels = np.array([i % 5 == 0 for i in range(900)], int)
    texts = [_words(rng, 60) + (f" zzinsult{_words(rng, 1)[:2]} " if y else " ") + _words(rng, 60) for y in labels]
    model = ToxicityModel(texts[:600], labels[:600], ["en"] * 600)
    assert ((model.score(texts[600:]) >= THRESHOLD) == labels[600:]).mean() > 0.97
    assert np.isfinite(model.score([None, "", "a"])).all()
    assert np.isfinite(ToxicityModel([], np.array([]), []).score(["a"])).all()


def test_language_on_unseen_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "mo", "ti"], "bb": ["schl", "eur", "ung"]}
    say = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))
    rows = [(i, say(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    learned = zstd_language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    classifier = zstd_language.CompressionClassifier(learned)
    assert all(classifier.classify(say(lang))[0] == lang for lang in ["aa", "bb"] * 10)
    assert classifier.classify(None) == classifier.classify("12 !") == ("und", 0.0)


def test_language_is_not_learned_from_a_shared_header(spark):
    rng = random.Random(8)
    say = lambda sounds, count: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(count))
    sounds = {"aa": ["ka", "mo", "ti"], "bb": ["schl", "eur", "ung"]}
    header = say(["the", "or", "in"], 200)
    rows = [(f"{header}\n{say(sounds[lang], 600)}", lang) for lang in ["aa", "bb"] * 20]
    learned = zstd_language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert b"schl" in learned["bb"] and b"kamo" in learned["aa"]


def test_language_of_a_very_long_text():
    rng = random.Random(7)
    known = {lang: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)] for lang in ("aa", "bb")}
    say = lambda lang, count: " ".join(rng.choices(known[lang], k=count))
    classifier = zstd_language.CompressionClassifier({lang: say(lang, 30000).encode() for lang in known})
    lang, score = classifier.classify(say("bb", 1_500_000))
    assert lang == "bb" and score > 10 * zstd_language.MIN_MARGIN


def test_empty_tables(none):
    definition = prefix_bpe.tokenizer_definition("word_bpe_49k.json")
    assert ngram_join.similar_groups(none).count() == 0
    assert repeated_lines.without_repeated_lines(none).count() == 0
    assert fair_mix.mixed_documents(none).count() == 0
    assert prefix_bpe.encode_documents(none, definition).count() == 0
    assert token_store.read_records(token_store.token_records(none, prefix_bpe.tokenizer_definition("byte_bpe_50k.json"))).count() == 0
    assert zstd_language.learn_dictionaries(none.withColumnRenamed("extra", "lang")) == {}


def test_copies_of_a_text_are_learned_once(spark):
    # Made-up texts; one of them has 300 copies.
    rows = [(i, "same", "en") for i in range(300)] + [(300 + i, f"text {i}", None) for i in range(40)]
    rows += [(None, "no id", "en"), (900, None, "en"), (901, "no label", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300, 341)] + [(7, 1), (8, 1), (901, None)], "doc_id long, toxic int")
    learned = [(r["text"], r["toxic"]) for r in toxicity.labelled_texts(docs, labels).collect()]
    assert sorted(learned) == sorted([("same", 1)] + [(f"text {i}", i % 2) for i in range(40)])


def test_toxicity_is_learned_from_every_text(spark, monkeypatch):
    # Made-up texts and labels.
    trained, tested = [], []
    monkeypatch.setattr(toxicity, "_train_in_tasks", lambda model, examples: trained.extend(examples.collect()))
    monkeypatch.setattr(ToxicityModel, "calibrate", lambda self, tests, letters: tested.append(tests["texts"].sum()))
    docs = spark.range(12000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang")
    toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic"))
    assert len({r["text"] for r in trained}) + tested[0] == 12000 and 2000 < tested[0] < 2800


def test_toxicity_learned_in_several_tasks(spark):
    rng = random.Random(4)
    say = lambda toxic: f"{_words(rng, 30)} {'zzinsult' + _words(rng, 1)[:2] if toxic else ''} {_words(rng, 30)}"
    rows = [(i, say(i % 5 == 0), "en", int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.ToxicityModel()
    examples = table.select("text", "lang", "toxic")
    counts = toxicity.ToxicityModel.word_counts([r[1] for r in rows], np.array([r[3] for r in rows]))
    assert model.start_from_counts(*counts)
    before = model.parameters()
    toxicity._train_in_tasks(model, examples.repartition(3))
    assert (model.parameters() != before).any()
    margins = model.steps([say(i % 2 == 0) for i in range(200)])
    assert margins[::2].min() > margins[1::2].max()


def test_toxicity_of_texts_with_one_label(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(9)], "doc_id long, text string, lang string")
    model = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "0 as toxic"))
    assert (model.score(["text 1", None]) < THRESHOLD).all()
