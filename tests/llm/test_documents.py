"""The per-document operators against their libraries and against plain Python, odd rows included."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from adlens.llm import byte_bpe, personal_data, quality_rules, token_counts, token_files
from adlens.llm.pretokens import BYTE_LEVEL, Memo

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = "aab  \n'stréÖß日本語٣²½\x1c _-!🙂İΣ́AB" + "abcdefghijklmnopqrstuvwxyz"


def texts():
    """Made-up texts: random characters, long runs, special tokens written out, repeats, nothing."""
    rnd = random.Random(7)
    odd = [None, "", " \n\t ", "a" * 3000, "é" * 999, "x <|endoftext|> Y<|startoftext|>", "one two three four five " * 40]
    return odd + ["".join(rnd.choices(LETTERS, k=rnd.randint(0, 80))) for _ in range(400)] + ["same text"] * 2


@pytest.fixture(scope="module")
def docs(spark):
    """Columns of the results are there already, to see that the operators keep clear of them."""
    rows = [(k, text, k, "clash", None) for k, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, spans string, kept boolean")


def test_token_counts_equal_the_library(docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path, limit=50).collect():
        text = texts()[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 50)


def test_byte_bpe_equals_the_library_and_returns_the_text(docs):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("test", pat_str=BYTE_LEVEL, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.round_trip(docs, path).collect():
        text = texts()[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_files_hold_the_library_ids_in_order(docs, tmp_path):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    files = token_files.write_corpus(docs.repartition(5), path, 1, str(tmp_path / "corpus"))
    rows = sorted(token_files.read_corpus(docs.sparkSession, files).collect())
    assert [row.doc_id for row in rows] == list(range(len(texts())))
    start = 0
    for row, text in zip(rows, texts(), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_hold_documents_without_an_id(spark, tmp_path):
    """They come first. The last text has letters that Python's tables may not know yet."""
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = [(None, "b"), (-3, "c d"), (None, "a a a"), (0, None), (7, "x\U00010d4a\U00010d4b y")]
    files = token_files.write_corpus(spark.createDataFrame(rows, "doc_id long, text string"), path, 1, str(tmp_path / "corpus"))
    found = sorted(token_files.read_corpus(spark, files).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens) for r in found[:-1]] == [(None, 4), (None, 2), (-3, 3), (0, 1)]
    last = np.array([*Tokenizer.from_file(path).encode(rows[-1][1], add_special_tokens=False).ids, 1], "<u4")
    assert (found[-1].doc_id, found[-1].ids_crc32) == (7, zlib.crc32(last.tobytes()))


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_any_stretch_of_a_token_file_can_be_read(tmp_path, bits):
    rnd = np.random.default_rng(bits)
    documents = [(k, rnd.integers(0, 1 << bits, n).astype("<u4")) for k, n in enumerate([0, 5, 20_000, 1, 8192, 0])]
    whole = np.concatenate([ids for _, ids in documents])
    path = str(tmp_path / "some.tokens")
    assert token_files.write_file(path, iter(documents), bits) == len(whole)
    file = token_files.TokenFile(path)
    for start, stop in [(0, 0), (0, 1), (8190, 8195), (19_000, 28_198), (0, len(whole))]:
        assert (file.ids(start, stop) == whole[start:stop]).all()


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) < 256 for part in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield kind, *m.span()


def test_personal_data_equals_plain_patterns():
    rnd = random.Random(5)
    for _ in range(20_000):
        text = "".join(rnd.choices("1234 0.-+()@ab.c_ é25", k=rnd.randint(5, 45)))
        expected = sorted(plain_spans(text), key=lambda s: (s[1], personal_data.KINDS.index(s[0])))
        assert [tuple(s) for s in personal_data.find(text)[0]] == expected


def test_checksums_and_context_add_spans():
    # Published example numbers, not real accounts.
    assert personal_data.masked("iban GB82 WEST 1234 5698 7654 32 ok") == "iban [iban] ok"
    assert personal_data.find("iban GB83 WEST 1234 5698 7654 32")[1] == []
    assert personal_data.masked("call 020 7946 0958") == "call [local_phone]"
    assert personal_data.masked("part 020 7946 0958") == "part 020 7946 0958"


def test_very_long_numbers_and_lists_of_numbers():
    """Made-up numbers: one with more digits than Python converts, and so many that pairs of them must not be compared."""
    assert [s.kind for s in personal_data.find(f"{'0' * 5000}1.2.3.4")[0]] == ["ip"]
    many = " ".join(["+49 30 1234567, call 020 7946 0958;"] * 20_000)
    assert len(personal_data.find(many)[1]) == 40_000


def test_personal_data_of_odd_rows(docs):
    rows = personal_data.report(docs).collect()
    assert len(rows) == len(texts())
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns
    assert masked.where("doc_id = 0").first().text is None


def test_quality_measures_equal_plain_counts(spark, docs):
    for row in quality_rules.rate(docs.select("doc_id", "text")).collect():
        text = texts()[row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = collections.defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        repeated = {k + j for found in windows.values() if len(found) > 1 for k in found for j in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert [row[c] for c in quality_rules.BASE] == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_rules_agree_on_junk(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 8)))
    good = [" ".join(word() for _ in range(60)).capitalize() + "." for _ in range(300)]
    junk = [" ".join(word() + "***" for _ in range(60)) for _ in range(30)]
    rows = [(k, text, "x") for k, text in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_remembered_results_that_are_asked_for_again_stay():
    computed = []
    known = Memo(lambda key: computed.append(key) or len(key), size=3)
    assert [known[key] for key in ("a", "bb", "ccc", "d", "a", "bb")] == [1, 2, 3, 1, 1, 2]
    assert computed == ["a", "bb", "ccc", "d"]
