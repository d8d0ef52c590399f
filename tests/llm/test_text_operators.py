"""Quality counts, packing, decontamination, languages and toxicity against plain-Python versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forumlens.llm import jobs
from forumlens.llm.decontamination import decontaminate
from forumlens.llm.language import BLOCK_CHARS, BUCKETS, LanguageModel, predict_language, train_language_model
from forumlens.llm.packing import pack_documents
from forumlens.llm.quality import quality_verdicts
from forumlens.llm.toxicity import FactorizationMachine, score_toxicity, term_hashes, train_toxicity

from conftest import data_root

ODD_TEXTS = [None, "", " \t\n", "x", "a b c a b c", "Été À la PLAGE.\x0b\x0cIt's 12,5% don't", "same line\nsame line\n\n \n\n other", "| # $ * < > % &",
             "the cat sat. " * 30_000, "İstanbul ΣΑΣ ẞ é. é.), <|x|> naïve…. 中文。 😀.😀", "\x1c a\x85b c \xa0 d", "the the the the", "GİRİ, SERVİSİ. (İ)"]


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.read.parquet(str(data_root() / "sf0.001" / "documents.parquet"))
    return [(r.doc_id, r.text) for r in docs.collect()] + [(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(10_000, None), (10_004, "a b c a b c")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)


def test_quality_counts(docs, texts):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed

    rows = quality_verdicts(docs).collect()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
    assert got == sorted((i, *counts(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_keeps_clean_documents(spark):
    folder = str(data_root() / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    clean = jobs.quality_rules(spark, folder).join(labels, "doc_id").where("not base_failed")
    assert clean.where("not kept").count() <= 0.005 * clean.count()


def test_special_tokens_keep_their_case(spark):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    texts = ["<|ENDOFTEXT|>", "a <|endoftext|> B", "x<|EndOfText|>y Z<|startoftext|>", "<|STARTOFTEXT|> <|endoftext|>", "< | endoftext | >"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), jobs.tokenizer_file()).collect()
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_segment_and_loss_limits_bind(spark):
    """Short documents fill the segments of a sequence before its tokens; prompts leave room for few trained tokens."""
    short = spark.createDataFrame([(i, "a") for i in range(2_000)], "doc_id long, text string").coalesce(1)
    segments = Counter(r.sequence_id for r in pack_documents(short, jobs.tokenizer_file()).collect())
    assert max(segments.values()) == 256
    asked = spark.createDataFrame([(i, "why " * 50, "so " * 49) for i in range(400)], "doc_id long, prompt string, text string").coalesce(1)
    loss = Counter()
    for r in pack_documents(asked, jobs.tokenizer_file(), max_loss=1_000).collect():
        loss[r.sequence_id] += r.n_loss
    assert max(loss.values()) == 1_000 and sum(loss.values()) == 400 * 50


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    rows = pack_documents(docs, jobs.tokenizer_file(), max_segments=20).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 > 0
    for i, text in dict(texts).items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        copies = sum(1 for j, _ in texts if j == i)
        assert sorted(t for start, part in parts[i] for t in part) == sorted(ids * copies)
        if copies == 1:
            assert [t for _, part in sorted(parts[i]) for t in part] == ids
    padding = total = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096 and len(pieces) <= 20
        total, padding = total + at, padding + (4096 - at if at & (at - 1) else 0)
    assert padding < 0.01 * total


def test_packing_keeps_all_limits_with_prompts(spark):
    rng = random.Random(2)
    rows = [(i, "the " * rng.randint(0, 300), "of " * rng.randint(0, 90)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, prompt string, text string")
    pieces = pack_documents(docs, jobs.tokenizer_file(), max_tokens=256, max_segments=3, max_loss=100).collect()
    use = defaultdict(lambda: [0, 0, 0])
    for p in pieces:
        use[p.sequence_id] = [a + b for a, b in zip(use[p.sequence_id], (p.length, 1, p.n_loss))]
    assert all(a <= 256 and b <= 3 and c <= 100 for a, b, c in use.values())
    assert sum(p.length for p in pieces) == sum(len(a.split()) + len(b.split()) + 1 for _, a, b in rows)
    assert sum(p.n_loss for p in pieces) == sum(len(b.split()) + 1 for *_, b in rows)


def slow_search(text, items, window):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = find(text), set(), set()
    for name, item in items:
        item = find(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at] == item[k] and words[at:at + size] == item[k:k + size]:
                    hit |= set(range(at, at + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("max_block_chars", [1_000_000, 900])
def test_decontamination_matches_plain_search(spark, max_block_chars):
    """Items and texts over few words, so that windows overlap, repeat and share parts."""
    rng = random.Random(9)
    word = lambda: rng.choice(["a", "B", "c", "é", "7"])
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 14) if i % 3 else 12))) for i in range(3, 60) if i % 7]
    items = [(i, t) for i, t in items if len(t.split()) > 5] + [(100, None), (101, ""), (102, "--"), (103, items[0][1]), (None, "only a null id x y z")]
    texts = [(i, "".join(word() + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, 80)))) for i in range(120)]
    texts += [(500, None), (501, ""), (502, "x " * 5_000 + (items[0][1] + " ") * 2), (503, "only A null-id x y z")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in texts], "doc_id bigint, text string, n_hit string, text_1 bigint")
    found = {r.doc_id: r for r in decontaminate(docs, benchmark, window=8, max_coverage=1, max_block_chars=max_block_chars).collect()}
    named = [(i, t) for i, t in items if i is not None]
    for i, text in texts:
        if i == 503:
            assert (found[i].n_hit, found[i].items) == (7, ["None"])
        else:
            assert (found[i].n_words, found[i].n_hit, found[i].items) == slow_search(text, named, 8)
        assert found[i].text == text if not found[i].n_hit else len(found[i].text) < len(text)
        assert found[i].text_1 == i


def test_decontamination_cuts_only_the_passage(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "Before it. One two, three four five six seven eight nine ten! After it, all the other words of the text stay as they are.")],
                                 "doc_id bigint, text string")
    row = decontaminate(docs, benchmark).first()
    assert row.text == "Before it. \n! After it, all the other words of the text stay as they are."
    assert decontaminate(docs, benchmark.limit(0)).first().n_hit == 0
    assert decontaminate(docs.limit(0), benchmark).count() == 0


def test_language_of_held_out_documents(spark):
    folder = str(data_root() / "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.language_id(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = train_language_model(train)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 ."), (4, "und der"), (5, "the and " * 200_000), (5, "the")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.lang_pred) for r in predict_language(docs, model, ["doc_id"]).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "en"), (5, "en")]
    untrained = train_language_model(train.limit(0))
    assert {r.lang_pred for r in predict_language(docs, untrained, ["doc_id"]).collect()} == {"und"}


def test_copies_are_sampled_like_other_texts(spark):
    """Half of the rows hold one text; about half of the sample must, too."""
    rows = [(i, "the same", "en") if i % 2 else (i, f"der Text {i}", "de") for i in range(4_000)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), max_rows=1_000)
    assert model.languages == ["de", "en"] and np.allclose(np.exp(model.prior), 0.5, atol=0.1)


@pytest.mark.parametrize("beyond", [-1, 0, 1])
def test_language_of_texts_that_just_fill_a_block(beyond):
    """Texts scored together get the scores that each gets alone, whether or not the last still fits the block.

    They begin with line feeds, as these also follow a text that is scored alone.
    """
    model = LanguageModel(["a", "b"], np.zeros(2), np.random.default_rng(3).normal(0, 0.01, (BUCKETS, 2)))
    texts = ["\n\nfirst text", "\n\n" + "ab c" * (BLOCK_CHARS // 8), "\n\nlast one"]
    texts[1] += "x" * (BLOCK_CHARS + beyond - sum(len(t) + 2 for t in texts))
    assert np.allclose(model.score(texts), np.concatenate([model.score([t]) for t in texts]))


def test_toxicity_of_held_out_documents(spark):
    folder = str(data_root() / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.98
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.9


def test_toxicity_score_is_the_sum_over_terms_and_pairs():
    texts = [b"", b"one word", b"One two three one", "vier fünf sechs".encode() * 50, b"unknown"]
    terms = np.unique(term_hashes(texts[:4])[1])
    rng = np.random.default_rng(2)
    model = FactorizationMachine(terms, -0.3, rng.normal(0, 1, len(terms)), rng.normal(0, 0.5, (len(terms), 3)))
    for text, score in zip(texts, model.score(texts)):
        present = [i for i, t in enumerate(terms.tolist()) if t in set(term_hashes([text])[1].tolist())]
        pairs = sum(model.factors[i] @ model.factors[j] for i in present for j in present if i < j)
        logit = -0.3 + sum(model.weights[i] for i in present) + pairs
        assert np.isclose(score, 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        assert np.isclose(model.logit(term_hashes([text])[1]), logit)


def test_toxicity_learns_a_combination(spark):
    """Made-up texts: two marked words are toxic with exactly one of them, which no sum of weights can tell."""
    rng = random.Random(4)
    fill = lambda: " ".join(rng.choices(["river", "stone", "cloud", "table", "green", "seven"], k=8))
    text = lambda a, b: f"{fill()} {'zorgle' if a else ''} {fill()} {'blimps' if b else ''}"
    cases = [(0, 0), (0, 1), (1, 0), (1, 1)]
    model = train_toxicity(spark.createDataFrame([(text(*c), int(c[0] != c[1])) for c in cases * 300], "text string, toxic int"), epochs=60)
    rows = [(i, text(*c)) for i, c in enumerate(cases * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert all((r.score >= 0.5) == (r.doc_id % 4 in (1, 2)) for r in score_toxicity(docs, model, ["doc_id"]).collect())


def test_toxicity_reads_words_to_their_end_and_scripts_without_spaces(spark):
    """Made-up texts: the marked part stands within a clause, in quotation marks or at the end of a long word."""
    rng = random.Random(5)
    clause = lambda: "".join(rng.choices("山水火木金土日月天地人口手足耳目", k=12))
    forms = [lambda bad: clause() + ("坏蛋" if bad else "朋友") + clause(), lambda bad: f"le «\xa0{'zorgle' if bad else 'pomme'}\xa0» ici",
             lambda bad: f"eine donaudampfschiff{'zorgel' if bad else 'kapitän'} hier"]
    rows = [(i, forms[i % 3](i % 2), i % 2) for i in range(1_800)]
    train, docs = (spark.createDataFrame(part, "doc_id bigint, text string, toxic int") for part in (rows[:1_500], rows[1_500:]))
    assert all((r.score >= 0.5) == r.toxic for r in score_toxicity(docs, train_toxicity(train), ["toxic"]).collect())


def test_toxicity_learns_many_rare_words(spark):
    """Made-up texts: each of 800 words marks three toxic texts, and all of them count."""
    rng = random.Random(6)
    fill = lambda: " ".join(rng.choices(["river", "stone", "cloud", "table", "green", "seven"], k=6))
    marked = ["".join(rng.choices("bdfgklmnprtvwz", k=8)) for _ in range(800)]
    rows = [(f"{fill()} {word}", 1) for word in marked * 3] + [(fill(), 0) for _ in range(2_400)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert np.mean(model.score([f"{fill()} {word}".encode() for word in marked]) >= 0.5) > 0.95
    assert np.mean(model.score([fill().encode() for _ in range(800)]) >= 0.5) < 0.05


def test_toxicity_without_text_or_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id bigint, text string")
    model = train_toxicity(spark.createDataFrame([("fine", 0), (None, 1), ("fine", None)], "text string, toxic int"))
    assert [r.score < 0.5 for r in score_toxicity(docs, model, ["doc_id"]).collect()] == [True] * 3
    assert score_toxicity(docs.limit(0), model, ["doc_id"]).count() == 0
