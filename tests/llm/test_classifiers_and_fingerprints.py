from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import language, quality, queries, simhash, toxicity


def accuracy(rows, truth, column):
    held = [(getattr(r, column), truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 50
    return sum(a == b for a, b in held) / len(held)


def test_held_out_accuracy(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").collect()
    langs = dict(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang").collect())
    assert accuracy(queries.document_quality(spark, tables_dir).collect(), {r.doc_id: r.quality for r in labels}, "predicted") > 0.95
    assert accuracy(queries.document_toxicity(spark, tables_dir).collect(), {r.doc_id: r.toxic for r in labels}, "predicted") > 0.93
    assert accuracy(queries.document_languages(spark, tables_dir).collect(), langs, "lang_pred") > 0.95


def test_classifiers_take_odd_texts_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (7, 0, 1), (5, 1, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for docs, marks in ((odd_docs, labels), (no_docs, labels.filter("false"))):
        good, bad, langs = quality.fit_quality(docs, marks), toxicity.fit_toxicity(docs, marks), language.fit_languages(docs)
        rows = odd_docs.select("text", good.score("text").alias("good"), bad.score("text").alias("bad"), langs.identify("text").alias("found")).collect()
        assert all(0 <= x <= 1 for r in rows for x in (r.good, r.bad, r.found.score))
        assert all(r.found.lang == "und" for r in rows if not any(c.isalpha() for c in r.text or ""))


def test_toxic_words_are_found_in_disguise():
    """The insults are made up for the test."""
    model = toxicity.ToxicityModel({toxicity.fold(" blorky ").join("  "): 5.0, " " + toxicity.fold("zwurgl"): 5.0}, frozenset([" dear " + toxicity.fold("blorky") + " "]))
    texts = ["you BL0RKY!", "a bl\u043erky", "zwurglish", "blorkyish", "dear blorky", "", None]
    assert (model.statistics(pa.array(texts))[:, 0] > 0).tolist() == [True, True, True, False, False, False, False]


def test_styled_letters_marks_and_invisible_characters_hide_no_words():
    """The insult and its disguises are made up for the test."""
    model = toxicity.ToxicityModel({f" {toxicity.fold('blorky')} ": 5.0})
    styled = ["".join(chr(first + ord(c) - 97) for c in "blorky") for first in (0x1D41A, 0x1D4EA, 0x1D5BA, 0x1D68A)]
    cut = [between.join("blorky") for between in ("\u0301", "\u200b", "\u200d", "\u2060", "\u00ad", "\ufeff", "\u3164")]
    texts = [f"you {word}!" for word in styled + cut] + ["\u0301\u200b", "b l o r k y", "\U0001f600 blor\U0001f600ky"]
    assert (model.statistics(pa.array(texts))[:, 0] > 0).tolist() == [True] * 11 + [False] * 3
    assert toxicity.fold("cafe\u0301 \u200b caf\u00e9") == "cafe cafe"


def test_discriminant_matches_gaussian_densities():
    make = np.random.default_rng(1)
    x = np.vstack([make.normal(0, 1, (4000, quality.N_STATISTICS)), make.normal(1, 2, (4000, quality.N_STATISTICS))])
    model = quality.discriminant(x, np.repeat([0, 1], 4000), 0.0, 0.0)
    at = make.normal(0.5, 1, (50, quality.N_STATISTICS))
    log_density = lambda m, s: -0.5 * (((at - m) / s) ** 2).sum(axis=1) - quality.N_STATISTICS * np.log(s)
    assert np.corrcoef(model.log_odds(at), log_density(1, 2) - log_density(0, 1))[0, 1] > 0.995


def plain_edits(rows):
    """Each document with its edited text and the next one, in descending order of the ids."""
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, cut = text or "", len(text or "") // 3
        yield i, len(text), hashlib.sha256((text[: len(text) - cut] + (after or "")[:cut]).encode()).hexdigest()


def test_edited_texts_and_likeness(spark, tables_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = queries.document_fingerprints(spark, tables_dir).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(plain_edits([tuple(r) for r in docs.collect()]))
    assert np.mean([r.near_edited for r in found]) > np.mean([r.near_next for r in found]) + 0.2
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for rows_in_batch in ("1", "3", "10000"):
        before = spark.conf.get(setting)
        spark.conf.set(setting, rows_in_batch)
        odd = sorted(map(str, ((r.doc_id, r.n_chars, r.edited_sha256) for r in simhash.compare_with_edits(odd_docs).collect())))
        spark.conf.set(setting, before)
        assert odd == sorted(map(str, plain_edits([(r.doc_id, r.text) for r in odd_docs.collect()])))
    assert simhash.compare_with_edits(no_docs).count() == 0
    one = simhash.compare_with_edits(odd_docs.filter("doc_id = 1")).first()
    assert one.near_next == 1.0


def test_search_finds_all_fingerprints_within_the_radius(spark):
    make = np.random.default_rng(4)
    marks = make.integers(0, 256, (300, simhash.BITS // 8), dtype=np.uint8)
    marks[100:200] = marks[:100]
    for i in range(100, 200):
        for bit in make.choice(simhash.BITS, i % 6, replace=False):
            marks[i, bit // 8] ^= 1 << (bit % 8)
    names = [m.tobytes().hex() for m in marks]
    table = spark.createDataFrame([(n,) for n in names], "fingerprint string")
    found = {(r.fingerprint, r.near): (r.distance, r.n) for r in simhash.within_radius(table, table).collect()}
    distance = np.unpackbits(marks[:, None] ^ marks[None], axis=2).sum(axis=2)
    assert found == {(names[i], names[j]): (distance[i, j], names.count(names[j])) for i, j in np.argwhere(distance <= 3)}


def test_edited_copies_count_as_near_documents(spark, tmp_path, monkeypatch):
    """The texts are made up for the test: four copies with one to four changed words each, and unrelated ones."""
    make = np.random.default_rng(5)
    text = lambda: [f"w{i}" for i in make.integers(0, 5000, 300)]
    first = text()
    rows = [(0, " ".join(first))]
    for i in range(1, 5):
        edited = list(first)
        for place in make.choice(300, i, replace=False):
            edited[place] = "changed"
        rows.append((i, " ".join(edited)))
    rows += [(i, " ".join(text())) for i in range(5, 101)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(simhash, "SEARCHED_ROWS", 30)
    monkeypatch.setattr(simhash, "ASKED_ROWS", 40)
    found = {r.doc_id: r.near_documents for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    assert {i: n for i, n in found.items() if n is not None} == {0: 5, 50: 1, 100: 1}


def test_lookups_find_every_neighbour_at_any_radius():
    make = np.random.default_rng(6)
    marks = np.repeat(make.integers(0, 256, (20, simhash.BITS // 8), dtype=np.uint8), 40, axis=0)
    flips = make.random((len(marks), simhash.BITS)) < make.uniform(0, 0.3, (len(marks), 1))
    marks ^= np.packbits(flips, axis=1)
    distance = np.unpackbits(marks[:, None] ^ marks[None], axis=2).sum(axis=2)
    for radius in (0, 3, 7, 20, queries.NEAR_BITS, 30):
        for own, (places, bits) in zip(distance, simhash.neighbours(marks, marks, radius), strict=True):
            assert places.tolist() == np.flatnonzero(own <= radius).tolist()
            assert bits.tolist() == own[places].tolist()


def test_letters_of_all_planes_count():
    """Styled Latin, Gothic and rare Chinese letters; an emoji and a styled digit are none."""
    texts = ["\U0001d41a\U0001d41b \U0001d41c", "\U00010330\U00010331", "\U00020000", "\U0001f600 \U0001d7ce", "ab\U0001d41a"]
    vectors, letters = language.text_vectors(pa.array(texts))
    assert letters.tolist() == [3, 2, 1, 0, 3]
    names, scores = language.LanguageModel(["xx"], vectors[:1], vectors[:1]).predict(pa.array(texts))
    assert names == ["xx", "xx", "xx", "und", "xx"]
    assert (scores > 0).tolist() == [True, True, True, False, True]


def test_texts_in_other_languages_are_left_out(spark, tables_dir):
    """The added texts are in languages that the tables don't hold; the last is made-up letter junk."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    letters = np.random.default_rng(8).choice(list("abcdefghijklmnopqrstuvwxyz"), (60, 6))
    others = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        " ".join(map("".join, letters)),
    ]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(others)], "doc_id long, text string, lang string")
    kept = [r.doc_id for r in corpus_pipeline.known_language(spark, docs.unionByName(added), tables_dir).select("doc_id").collect()]
    assert min(kept) >= 0
    assert len(kept) >= 0.98 * docs.count()


def test_language_and_quality_are_learned_from_all_rows(spark):
    """Made-up words; every text counts, however many there are."""
    word = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), word.alias("text"), F.when(F.col("id") % 3 == 0, "aa").otherwise("bb").alias("lang"))
    rows = docs.orderBy("doc_id").toPandas()
    vectors, _ = language.text_vectors(pa.array(rows["text"]))
    sums = np.array([vectors[rows["lang"] == l].sum(axis=0, dtype=float) for l in ("aa", "bb")])
    model = language.fit_known_languages(docs).model
    assert model.languages == ["aa", "bb"]
    assert np.allclose(model.bundles, sums / np.linalg.norm(sums, axis=1, keepdims=True), atol=1e-6)
    marks = docs.select("doc_id", (F.col("lang") == "aa").cast("int").alias("quality"))
    statistics = quality.text_statistics(pa.array(rows["text"]))
    means = [statistics[rows["lang"] == l].mean(axis=0) for l in ("bb", "aa")]
    assert np.allclose(quality.fit_quality(docs, marks).means, means, atol=1e-9)


def test_texts_are_compared_with_languages_without_holding_all_vectors():
    """Working memory is that of one run of texts, however many texts a batch holds."""
    text = " ".join(f"some{chr(97 + i % 26)} words{chr(97 + i % 7)}" for i in range(150))
    model = language.LanguageModel(["xx"], *[language.text_vectors(pa.array([text]))[0]] * 2)

    def peak(texts):
        tracemalloc.start()
        best, _, _ = model.likeness(pa.array([text] * texts))
        assert len(best) == texts and not best.any()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1000)
    assert peak(9000) - peak(1000) < 8000 * language.DIMENSIONS * 4 / 2


def test_quality_fit_has_one_python_step_in_a_task(spark):
    docs = spark.createDataFrame([(1, "A text."), (2, "Another text!")], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    rows = quality._labelled_statistics(docs, marks)
    assert "EvalPython" not in rows._jdf.queryExecution().toString()
    assert sorted(r["good"] for r in rows.collect()) == [False, True]


def test_language_fit_measures_each_text_once(spark):
    docs = spark.createDataFrame([("some words", "aa"), ("123", "aa")], "text string, lang string")
    rows = language._own_likeness(docs, language.fit_languages(docs))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1
    assert [r["best"] for r in rows.collect()] == [0]
