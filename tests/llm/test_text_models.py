"""Language, toxicity and personal data, on small texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwatch.llm import language, personal_data, toxicity
from panelwatch.llm.personal_data import CARD, EMAIL, IP, PHONE, base_spans, find_personal_data

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ção", "em", "os", "do"]}


def prose(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang, 0.5) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    trees = language.fit_context_trees(docs.where("doc_id < 200"))
    got = {r["doc_id"]: r for r in language.identify_language(docs, trees).collect()}
    held_out = [row for row in rows if row[0] >= 200]
    assert sum(got[i]["lang_pred"] == lang for i, _, lang, _ in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 and r["bits_per_byte"] > 0 for r in got.values())


@pytest.mark.parametrize("texts", [[b"abracadabra", b"abba babbled", b"cab"], [random.Random(8).randbytes(30_000)]], ids=["few contexts", "30,000 contexts"])
def test_code_length_matches_the_context_tree(texts):
    """One byte after another through nested dictionaries gives the same code length as the tables."""
    counts = [{} for _ in range(4)]
    for text in texts:
        s = language.START + text
        for at in range(3, len(s)):
            for order in range(4):
                counts[order].setdefault(s[at - order : at], {}).setdefault(s[at], 0)
                counts[order][s[at - order : at]][s[at]] += 1
    grams = {}
    for text in texts:
        s = language.START + text
        for at in range(3, len(s)):
            code = int.from_bytes(s[at - 3 : at + 1], "big")
            grams[code] = grams.get(code, 0) + 1
    gram = np.array(sorted(grams))
    trees = language._compile(["xx"], np.zeros(len(gram), dtype=int), gram, np.array([grams[g] for g in sorted(grams)]))

    def probability(history, byte, order):
        if order < 0:
            return 1 / 256
        seen = counts[order].get(history[len(history) - order :], {})
        if not seen:
            return probability(history, byte, order - 1)
        total = sum(seen.values()) + len(seen)
        return seen[byte] / total if byte in seen else len(seen) / total * probability(history, byte, order - 1)

    tested = [b"abracab", b"", b"zebra abba", b"b", texts[0][5000:9000], texts[0][:50][::-1]]
    want = [-sum(np.log2(probability((language.START + t)[: i + 3], t[i], 3)) for i in range(len(t))) for t in tested]
    assert np.allclose(trees.code_lengths(tested)[:, 0], want, rtol=1e-5)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 ²½ !?", "aa"), (4, "kalo", "aa"), (4, "kalo", None)], "doc_id long, text string, lang string")
    trees = language.fit_context_trees(docs)
    got = sorted(tuple(r)[:2] for r in language.identify_language(docs, trees).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]
    kept = language.keep_identified(docs, trees)
    assert kept.columns == docs.columns and kept.count() == 2
    assert language.fit_context_trees(docs.where("lang is null")) is None
    assert {r["lang_pred"] for r in language.identify_language(docs, None).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), trees).count() == 0


def test_toxic_sentences_are_located(spark):
    """Only documents are labelled; the insults are made up for the test."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        sentences = [prose(rng, "aa", 8) for _ in range(rng.randint(2, 12))]
        toxic = int(i % 4 == 0)
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" you {rng.choice(['zorky', 'blarg'])}"
        rows.append((i, ". ".join(sentences) + ".", toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_sentence_model(docs, docs.where("doc_id < 300"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    for i, text, toxic in rows[300:]:
        assert got[i]["predicted"] == toxic
        assert [bool(re.search("zorky|blarg", text[s["start"] : s["end"]])) for s in got[i]["offending"]] == [True] * toxic


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", None), (3, "fine. fine", 0), (3, "fine. fine", 0)], "doc_id long, text string, toxic int")
    for labelled in (docs, docs.limit(0)):
        got = toxicity.score_toxicity(docs, toxicity.fit_sentence_model(docs, labelled)).collect()
        assert len(got) == 4 and all(r["predicted"] == 0 and 0 <= r["score"] < 0.5 for r in got)


EXPECTED = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([\x20-]?[0-9])+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == IP:
        return all(int(p) <= 255 for p in found.split("."))
    if kind == CARD:
        total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == EMAIL or 9 <= len(digits) <= 15


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(["@", ".", "a", "b-", "1", "25", "4111", " ", "-", "+", "(", ")", "é", "_"], k=rng.randint(0, 40)))
        want = sorted((m.start(), kind, m.end()) for kind, p in EXPECTED.items() for m in re.finditer(p, text) if passes(kind, m[0]))
        assert base_spans(text) == want, text


def luhn(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if personal_data.passes_luhn(digits + c))


def test_looser_forms_are_found(spark):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        n = rng.randint(1000000, 9999999)
        said = [f"mail x{str(n)[: i % 7]}@host{i}.example.com", f"call +1 (555) {n % 900 + 100}-{n % 9000 + 1000}", f"card {luhn(rng)}"]
        said += [f"order {n} of 2024", "look at that. Then go", "at home. Fine"]
        rows.append((i, f"{prose(rng, 'aa', 5)} {rng.choice(said)} {prose(rng, 'aa', 5)} {rng.choice(said)}"))
    rows += [(1000, "write jane42 at host7 dot example dot com now"), (1001, "nothing at all. Really")]
    rows += [(1002, None), (1003, ""), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert got[1000]["spans"] == "email:6:41" and got[1000]["n_email"] == 0
    assert [got[i]["spans"] for i in (1001, 1002, 1003)] == ["", "", ""]
    for i, text in rows[:600]:
        base = ",".join(f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in base_spans(text))
        assert got[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) - {""} <= set(got[i]["spans"].split(","))


def test_loose_forms_as_common_as_strict_ones_are_found(spark):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(5)
    rows, wanted = [], {}
    for i in range(900):
        area, line, card = rng.randint(200, 999), f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}", luhn(rng)
        strict = [f"x{i}@host{i}.example.com", f"+1 ({area}) {line}", card]
        loose = [f"x{i} at host{i} dot example dot com", f"({area}) {line}", card[:-1] + str((int(card[-1]) + 1) % 10)]
        other = ["look at that. Then go", f"order {rng.randint(1000000, 9999999)} of 2024", f"sum {luhn(rng)[:-5]}"]
        kind = i % 3
        said = (strict, loose, other)[i // 3 % 3][kind]
        before = f"{prose(rng, 'aa', 5)}. {('Mail:', 'Call', 'Card')[kind] if said not in other else 'So'} "
        rows.append((i, f"{before}{said}, {prose(rng, 'aa', 5)}"))
        if said in loose:
            wanted[i] = f"{('email', 'phone', 'card')[kind]}:{len(before)}:{len(before) + len(said)}"
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for kind in ("email", "phone", "card"):
        mine = [i for i, span in wanted.items() if span.startswith(kind)]
        assert sum(got[i] == wanted[i] for i in mine) >= 0.95 * len(mine), kind
    assert not any(got[i] for i, text in rows if re.search("look at|order", text))


def test_rare_kinds_are_learned_from_all_documents(spark):
    """One document in 40 has a phone number, and far fewer examples are drawn than there are documents; all numbers are made up for the test."""
    rng = random.Random(6)
    rows = []
    for i in range(12000):
        number = f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        said = f"call +1 {number}" if i % 40 == 0 else f"call {number}" if i % 400 == 1 else "look at that. Then go"
        rows.append((i, f"{prose(rng, 'aa', 3)} {said} {prose(rng, 'aa', 3)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(docs, 600).collect()}
    assert all(got[i].startswith("phone:") for i in range(1, 12000, 400))


def test_every_example_is_learned_from(spark):
    """However little they weigh together, and however many one document gives; all addresses are made up for the test."""
    rows = [(i, " ".join(f"mail x{i}y{j}@host{j}.example.com" for j in range(9)) + " look at that. Then go") for i in range(30)]
    scanned = personal_data._scan(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("row", F.col("doc_id"))
    found = personal_data._examples(scanned, 10).groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    got = {r["label"]: (r["n"], r["weight"]) for r in found.collect()}
    known = 3 * personal_data.LEAF_EXAMPLES * sum(len(personal_data.proposals(text)) for text in personal_data.COUNTEREXAMPLES)
    assert got[1.0] == (30 * 9, pytest.approx(10)) and got[0.0] == (30 + known, pytest.approx(10 + known))


def test_without_examples_the_base_spans_stand(spark):
    docs = spark.createDataFrame([(1, "a@b.cd 1.2.3.4"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert got == {1: "email:0:6,ip:7:14", 2: ""}
    assert find_personal_data(docs.limit(0)).count() == 0
