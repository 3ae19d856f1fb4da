"""Tokens, benchmark leaks and web archives, on small inputs made up for the tests."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelwatch.llm import bpe, decontaminate, warc
from panelwatch.llm.token_counts import TokenLedger, _encoding, count_tokens, fill_ledger

ODD_TEXTS = [None, "", " ", "a<|endoftext|> b", "<|endoftext|>", "x  \n\n y", "it's 'll", "　x\x00", "a" * 500, "ab" * 3000, "😀 é́", "١٢ ²½"]


def random_texts(seed, count=300):
    rng = random.Random(seed)
    return ["".join(rng.choices(" \n\t'sabtheé中<|>0١²_", k=rng.randint(1, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_encoding_equals_the_tokenizers_library(spark, vocabularies):
    import tokenizers

    reference = tokenizers.Tokenizer.from_file(f"{vocabularies}/{bpe.VOCABULARY}")
    texts = ODD_TEXTS + random_texts(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_documents(docs)
    want = {i: reference.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == want
    assert {r["doc_id"]: r["text"] for r in bpe.decode_documents(encoded).collect()} == {i: text or "" for i, text in enumerate(texts)}
    for row in bpe.round_trip(docs, with_ids=True).collect():
        ids = want[row["doc_id"]]
        assert (row["n_tokens"], row["ids"]) == (len(ids), ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()
    assert bpe.round_trip(docs.limit(0)).count() == 0


def test_long_runs_of_letters(vocabularies):
    """Single trees in lists and many in an array give the library's ids; time grows with the length only."""
    import tokenizers

    path = f"{vocabularies}/{bpe.VOCABULARY}"
    reference, rng = tokenizers.Tokenizer.from_file(path), random.Random(3)
    texts = ["".join(rng.choices(letters, k=80_000)) for letters in ("acgt", "abcdefghijklmnopqrstuvwxyz")]
    texts += ["".join(rng.choices("abcdehinrst", k=rng.randint(1, 30))) for _ in range(200)]
    for some in (texts[:2], texts[2:], texts[5:9]):
        encoded = bpe.Tokenizer(path).encode(some)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [reference.encode(t, add_special_tokens=False).ids for t in some]


def test_ledger_follows_inserts_deletes_and_revisions(spark, vocabularies, workdir):
    length = {text: len(_encoding(f"{vocabularies}/byte_bpe_50k.tiktoken").encode_ordinary(text)) for text in ("one two", "three", "three four")}
    schema = "source string, lang string, text string, sign int"
    first = spark.createDataFrame([("a", "en", "one two", 1), ("a", "en", "three", 1), ("b", None, None, 1), ("b", "en", "three", 1)], schema)
    second = spark.createDataFrame([("a", "en", "three", -1), ("a", "en", "three four", 1), ("b", "en", "three", -1)], schema)
    ledger = TokenLedger(spark, f"{workdir}/ledger")
    assert ledger.totals().count() == 0
    assert [ledger.commit("1", first), ledger.commit("2", second), ledger.commit("2", second)] == [True, True, False]
    got = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in ledger.totals().collect()}
    assert got == {("a", "en"): (2, length["one two"] + length["three four"]), ("b", None): (1, 0)}


def test_a_table_in_several_batches_gives_the_plain_sums(spark, vocabularies, workdir):
    rows = [(i if i % 50 else None, "ab"[i % 2], "en" if i % 3 else None, text) for i, text in enumerate(ODD_TEXTS + random_texts(2))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    ledger = TokenLedger(spark, f"{workdir}/ledger")
    fill_ledger(ledger, docs)
    assert {r["batch"] for r in ledger.commits().collect()} == {"part 0", "part 1", "part 2", "recount"}
    want = {}
    for r in count_tokens(docs.selectExpr("*", "1 as sign")).collect():
        documents, tokens = want.get((r["source"], r["lang"]), (0, 0))
        want[r["source"], r["lang"]] = documents + 1, tokens + r["tokens"]
    assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in ledger.totals().collect()} == want


def test_an_attempt_without_commit_does_not_count(spark, vocabularies, workdir):
    schema = "source string, lang string, text string, sign int"
    ledger = TokenLedger(spark, f"{workdir}/ledger")
    ledger.commit("1", spark.createDataFrame([("a", "en", "one", 1)], schema))
    before = ledger.totals().collect()
    left_behind = spark.read.parquet(f"{workdir}/ledger/deltas").selectExpr("source", "lang", "tokenizer", "documents", "tokens", "'lost' as attempt")
    left_behind.write.mode("append").parquet(f"{workdir}/ledger/deltas")
    assert ledger.totals().collect() == before


def brute_match(item, text, cuts=None):
    """The fewest edits between ``item`` and a stretch of ``text`` that starts and ends at one of ``cuts``, if given."""
    allowed = [cuts is None or at in cuts for at in range(len(text) + 1)]
    row = [0 if ok else None for ok in allowed]
    for at in range(1, len(row)):
        row[at] = 0 if allowed[at] else row[at - 1] + 1
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(edits for edits, ok in zip(row, allowed) if ok)


def test_edit_distance_and_leaks(spark):
    rng = random.Random(5)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(2))
        assert min(len(item), *decontaminate.edit_distances(item, text)) == brute_match(item, text)
        assert min(len(item), list(decontaminate.edit_distances(item, text, anchored=True))[-1]) == brute_match(item, text, {0, len(text)})
    items = ["".join(rng.choices("abcde ", k=rng.randint(20, 120))).strip() for _ in range(12)]
    rows = []
    for i in range(80):
        item = list(rng.choice(items))
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(item))
            item[at : at + rng.randint(0, 1)] = rng.choice(["x", "", "yz"])
        rows.append((i, "".join(rng.choices("abcde ", k=60)) + " " + "".join(item).upper() + "\n" + "".join(rng.choices("abcde ", k=60))))
    docs = spark.createDataFrame([*rows, (99, None), (98, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (50, None), (51, "short"), (52, "")], "item_id long, text string")
    want = set()
    for i, text in rows:
        for k, item in enumerate(items):
            item, text = decontaminate.normalised(item), decontaminate.normalised(text)
            cuts = {0, len(text), *(at for at in range(1, len(text)) if " " in text[at - 1 : at + 1])}
            if brute_match(item, text, cuts) <= len(item) // decontaminate.CHARACTERS_PER_EDIT:
                want.add((i, k))
    for block in (100, 10**6):
        assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark, block).collect()} == want
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {*range(80), 98, 99} - {i for i, _ in want}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_as_whole_words_at_any_length(spark):
    long = "which of these rivers flows into the northern sea"
    texts = [f"So {long}?", f"So {long}s", f"So {long}side", f"X{long}", f"which{long}", "他们说北京是中国的首都和最大城市之一", "who wrote emmas first book"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, long), (2, "北京是中国的首都"), (3, "who wrote emma's first book"), (4, "So"), (5, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start"], r["edits"]) for r in decontaminate.find_leaks(docs, benchmark.where("item_id < 4")).collect()}
    assert got == {(0, 1, 3, 0), (1, 1, 3, 1), (3, 1, 0, 1), (5, 2, 3, 0), (6, 3, 0, 1)}
    assert {r["item_id"] for r in decontaminate.ordinary_items(benchmark).collect()} == {2, 4, 5}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {2, 4, 5}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark, ordinary_words=0).collect()} == {4}


def test_short_items_are_found_unchanged_as_whole_words(spark):
    texts = ["So: Who wrote\nEmma? Nobody", "who wrote emma?", "who wrote emms?", "xwho wrote emma?", "yes, it is", "yesterday", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "Yes"), (3, " ")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start"], r["edits"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 1, 4, 0), (1, 1, 0, 0), (4, 2, 0, 0)}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {2, 3, 4, 5, 6}


def test_archived_pages_come_back(spark, workdir):
    shared, small = "é" * 60, "tiny"
    rows = [(1, "u1", shared), (2, None, shared), (3, "u 3", None), (4, "u4", small), (5, "u5", small), (6, "u6", "long" * 400_000)]
    folder = f"{workdir}/warc"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, folder), folder)
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"]) for r in read.collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        copy = i == 2
        assert got[i] == ("revisit" if copy else "response", 1 if copy else None, len(payload), hashlib.sha256(payload).hexdigest(), None if copy else payload)
    assert warc.write_archives(pages.limit(0), folder).count() == 0


def test_archives_are_read_side_by_side(spark, workdir):
    pages = spark.range(50).selectExpr("id AS page_id", "'u' AS url", "repeat(id, 200) AS html").repartition(50)
    archives = warc.write_archives(pages, f"{workdir}/warc")
    read = warc.read_archives(archives, f"{workdir}/warc").selectExpr("page_id", "spark_partition_id() AS task").collect()
    assert sorted(r["page_id"] for r in read) == list(range(50))
    assert len({r["task"] for r in read}) > min(10, archives.count() - 1)


@pytest.mark.parametrize("many_in_a_member", [False, True])
def test_very_long_headers_are_read(many_in_a_member):
    """A header of over two megabytes, and a record that claims, wrongly, to be far longer than its file."""
    records = [warc.record({"WARC-Record-ID": str(i), "WARC-Target-URI": "u" * (2_500_000 if i == 1 else 5)}, b"block") for i in range(4)]
    whole = [zlib.decompress(r, 31) for r in records]
    whole[2] = whole[2].replace(b"Content-Length: 5", b"Content-Length: 55555555555")
    for archive in (b"".join(whole), zlib.compress(b"".join(whole), wbits=31) if many_in_a_member else b"".join(records[:2] + records[3:])):
        entries = list(warc.read_archive(pa.PythonFile(io.BytesIO(archive), mode="r")))
        assert [e.headers["warc-record-id"] for e in entries if e.problem is None] == ["0", "1", "3"]
        assert len(entries[1].headers["warc-target-uri"]) == 2_500_000


def plain(member):
    return zlib.decompress(member, 31)


@pytest.mark.parametrize("form", [bytes, plain])
def test_reader_skips_damage(form):
    """Some of the bytes are damaged on purpose."""
    members = [form(warc.record({"WARC-Type": "resource", "WARC-Record-ID": str(i)}, os.urandom(50 + i))) for i in range(8)]
    members[2] = members[2][:-40] + bytes(b ^ 255 for b in members[2][-40:-20]) + members[2][-20:]
    members[4] = members[4][:-15]
    members.insert(6, b"noise" + warc.GZIP_START + b"more noise")
    archive = b"".join(members)
    entries = list(warc.read_archive(pa.PythonFile(io.BytesIO(archive), mode="r")))
    assert [e.headers["warc-record-id"] for e in entries if e.problem is None] == ["0", "1", "3", "5", "6", "7"]
    assert [e.start for e in entries] == [0, *[e.end for e in entries[:-1]]] and entries[-1].end == len(archive)
    assert sum(e.problem is not None for e in entries) == 3


def test_records_in_one_gzip_member_are_read():
    """Some of the bytes are damaged on purpose."""
    records = [plain(warc.record({"WARC-Type": "resource", "WARC-Record-ID": str(i)}, os.urandom(300_000))) for i in range(8)]
    records[3] = records[3][:-50] + b"x" * 20 + records[3][-30:]
    packer = zlib.compressobj(wbits=31)
    member = packer.compress(b"".join(records)) + packer.flush()
    following = warc.record({"WARC-Type": "resource", "WARC-Record-ID": "8"}, b"after")

    def read(archive):
        entries = list(warc.read_archive(pa.PythonFile(io.BytesIO(archive), mode="r")))
        assert [e.start for e in entries] == [0, *[e.end for e in entries[:-1]]] and entries[-1].end == len(archive)
        return [e.headers.get("warc-record-id") for e in entries]

    assert read(member + following) == ["0", "1", "2", None, "4", "5", "6", "7", "8"]
    cut = read(member[:1_700_000] + following)
    assert cut == ["0", "1", "2", None, "4", None, "8"]
