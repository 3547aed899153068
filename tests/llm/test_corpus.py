"""The operators that compare documents with each other, against brute force and planted copies."""

import random

import numpy as np
import pytest

import corpus_pipeline
from adlens.llm import components, decontamination, importance, jobs, passages, simhash, url_filter

SCHEMA = "doc_id long, text string, component_id string"


def words(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(k, text, "other") for k, text in enumerate(texts)], SCHEMA)


def test_components_of_a_random_graph(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)]
    least = {k: k for pair in links for k in pair}
    for _ in links:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {k: v for k, v in least.items() if k != v}


def brute_components(bits, most):
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= most
    label = np.arange(len(bits))
    while True:
        after = np.where(near, label, len(bits)).min(axis=1)
        if (after == label).all():
            return label
        label = after


@pytest.mark.parametrize("hot", [50_000, 100])
def test_near_fingerprints_join_as_in_brute_force(spark, hot):
    """Three clouds of near copies and random ones; with a low bound the clouds are cut into parts."""
    rnd = np.random.default_rng(4)
    bits = rnd.integers(0, 1 << 63, 500).astype(np.uint64)
    for center in bits[:3]:
        flips = np.uint64(1) << rnd.integers(0, 64, (400, 4)).astype(np.uint64)
        bits = np.concatenate([bits, center ^ np.bitwise_xor.reduce(flips[:, : rnd.integers(2, 5)], axis=1)])
    bits = np.unique(bits)
    table = spark.createDataFrame([(b,) for b in bits.view(np.int64).tolist()], "bits long")
    found = components.connected_components(simhash.near_links(table, hot=hot)).collect()
    root = {r.node: r.component for r in found}
    mine = [root.get(b, b) for b in bits.view(np.int64).tolist()]
    label = brute_components(bits, simhash.MAX_BITS)
    assert len(set(mine)) == len(set(label.tolist())) == len(set(zip(mine, label.tolist())))


def test_groups_of_near_copies(spark):
    rnd = random.Random(3)
    long = words(rnd, 600)
    docs = frame(spark, [None, "", long, long + " end", words(rnd, 50), "one two", "ONE  two"])
    rows = {r.doc_id: r for r in simhash.groups(docs).collect()}
    assert [rows[k].component_id for k in range(7)] == [0, 0, 2, 2, 4, 5, 5]
    assert rows[1].fingerprint == "0" * 16
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5]


def test_repeated_ids_keep_one_row_of_each_group(spark):
    rnd = random.Random(16)
    copied, single, other = (words(rnd, 300) for _ in range(3))
    rows = [(1, copied), (1, copied), (2, copied), (2, single), (3, other), (None, None)]
    docs = spark.createDataFrame([(k, text, "x") for k, text in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in simhash.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (2, single), (3, other), (None, None)], key=str)


def test_edited_benchmark_items_are_found(spark):
    rnd = random.Random(5)
    item = words(rnd, 40).split()
    edited = item[:10] + ["changed"] + item[11:20] + item[21:30] + ["put", "in"] + item[30:]
    docs = frame(spark, [" ".join([words(rnd, 100), *edited, words(rnd, 9)]), words(rnd, 300), None, "", " ".join(item).upper() + "!"])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")] + [(k, words(rnd, 30)) for k in range(20, 30)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {k: r.item_id for k, r in rows.items()} == {0: 7, 4: 7}
    assert rows[0].similarity == 38 / 40 and (rows[0].first_word, rows[0].last_word) == (100, 140)
    assert [r.doc_id for r in decontamination.keep_clean(docs, benchmark).orderBy("doc_id").collect()] == [1, 2, 3]
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_passages_that_many_items_share_are_found_whatever_the_blocks(spark, monkeypatch):
    """Reading tests put several questions on one passage; a document may copy only that."""
    rnd = random.Random(17)
    passage = words(rnd, 60)
    items = [(k, f"{passage} {words(rnd, 12)}") for k in range(5)] + [(k, words(rnd, 30)) for k in range(5, 30)]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    rows = [(1, f"{words(rnd, 50)} {passage} {words(rnd, 50)}"), (1, words(rnd, 90)), (None, passage), (None, None), (2, words(rnd, 300))]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = sorted(map(tuple, decontamination.find_passages(docs, benchmark).collect()), key=str)
    assert sorted((r[0] or 0, r[1]) for r in found) == [(d, k) for d in (0, 1) for k in range(5)]
    assert sorted(map(tuple, decontamination.keep_clean(docs, benchmark).collect()), key=str) == sorted(
        [(*rows[k], "x") for k in (1, 3, 4)], key=str)
    split = decontamination.blocks
    monkeypatch.setattr(decontamination, "blocks", lambda items: split(items, 400))
    assert sorted(map(tuple, decontamination.find_passages(docs, benchmark).collect()), key=str) == found


def test_counters_grow_with_the_distinct_sequences(spark):
    rnd = random.Random(18)
    few, many = ([(words(rnd, 3),) for _ in range(n)] for n in (10, 8000))
    sizes = [url_filter.counters_for(spark.createDataFrame(a, "address string")) for a in (few, many)]
    assert sizes[0] == 1 << url_filter.LEAST_BITS < sizes[1]


def test_long_parts_and_paraphrases_of_benchmark_items_are_found(spark):
    rnd = random.Random(13)
    long, short = words(rnd, 500).split(), words(rnd, 40).split()
    paraphrase = [word if k % 10 < 7 else "other" for k, word in enumerate(short)]
    texts = [[*long[:350]], [*long[200:230]], paraphrase, long[10:16], words(rnd, 200).split()]
    docs = frame(spark, [" ".join([words(rnd, 50), *text, words(rnd, 50)]) for text in texts])
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {k: (r.item_id, r.similarity) for k, r in rows.items()} == {0: (1, 0.7), 1: (1, 0.06), 2: (2, 0.7)}
    assert (rows[0].first_word, rows[0].last_word) == (50, 399)


def test_repeated_passages_are_found_inside_other_texts(spark):
    rnd = random.Random(6)
    texts, planted = [None, "", "four words are few"], set()
    for _ in range(40):
        passage = words(rnd, rnd.randint(51, 70))
        for _ in range(3):
            planted.add(len(texts))
            texts.append(f"{words(rnd, rnd.randint(5, 90))} {passage} {words(rnd, rnd.randint(5, 90))}")
    line = words(rnd, 13)  # a common line is no passage
    texts += [f"{line}\n{words(rnd, 80)}" for _ in range(60)]
    rows = passages.repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in rows} == planted
    assert all(r.removed == (r.doc_id != r.kept_in) for r in rows)


def test_passages_are_found_whole_when_earlier_documents_hold_a_part(spark):
    rnd = random.Random(14)
    texts, whole = [], []
    for _ in range(60):
        passage = words(rnd, 55).split()
        texts.append(" ".join([words(rnd, 40), *passage[15:40], words(rnd, 40)]))
        for _ in range(2):
            whole.append(len(texts))
            texts.append(" ".join([words(rnd, 40), *passage, words(rnd, 40)]))
    rows = passages.repeated_passages(frame(spark, texts)).collect()
    assert set(whole) <= {r.doc_id for r in rows}
    assert {r.kept_in for r in rows if r.doc_id == 2} == {0, 1}


def test_passages_with_a_changed_word_are_found(spark):
    rnd = random.Random(15)
    texts = []
    for _ in range(100):
        passage = words(rnd, 51).split()
        for middle in (passage[25], "changed"):
            texts.append(" ".join([words(rnd, 40), *passage[:25], middle, *passage[26:], words(rnd, 40)]))
    found = {r.doc_id for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert len(found) > 0.9 * len(texts)


def test_paragraphs_with_a_changed_word_are_similar(spark):
    rnd = random.Random(8)
    # Equal words leave no place to cut, so each text is one long paragraph.
    same = " ".join(["again"] * 30)
    shingles = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 60).astype(np.uint64))
    held = {1: shingles[:50].astype(np.uint32).tobytes(), 2: shingles[3:52].astype(np.uint32).tobytes(), 3: shingles[30:].astype(np.uint32).tobytes()}
    assert [sorted(pair) for pair in passages.compare(held, 0.8)] == [[1, 2]]
    assert len(passages.paragraphs(same)[3]) == 1
    assert len(passages.paragraphs(words(rnd, 200))[3]) > 8


def test_texts_are_cut_together_as_each_by_itself():
    rnd = random.Random(8)
    texts = [words(rnd, n) for n in (200, 4, 0, 5, 60, 9, 0)]
    _, starts, ends, content, text, first = passages.paragraphs(*texts)
    together = list(zip(text.tolist(), (starts - first).tolist(), (ends - first).tolist(), content.tolist()))
    alone = [(k, *row) for k, t in enumerate(texts) for row in zip(*(c.tolist() for c in passages.paragraphs(t)[1:4]))]
    assert together == alone and {0, 3, 4, 5} == set(text.tolist())


def test_importance_draws_documents_like_the_target(spark):
    rnd = random.Random(9)
    likes, others = [[words(rnd, 1) for _ in range(200)] for _ in range(2)]
    texts = [" ".join(rnd.choices(likes if k % 2 else others, k=80)) for k in range(400)] + [None, ""]
    target = spark.createDataFrame([(k,) for k in range(1, 100, 2)], "doc_id long")
    kept = {r.doc_id for r in importance.resample(frame(spark, texts), target, 200 / 402).where("kept").collect()}
    assert len(kept) == 200 and sum(k % 2 for k in kept) >= 198
    assert importance.resample(frame(spark, texts).limit(0), target, 0.5).count() == 0


def test_importance_tells_the_order_of_words(spark):
    texts = ["red fish swims here"] * 200 + ["fish red here swims"] * 200
    target = spark.createDataFrame([(k,) for k in range(100)], "doc_id long")
    weights = {r.doc_id: r.log_weight for r in importance.resample(frame(spark, texts), target, 0.5).collect()}
    assert weights[150] > 1 > -1 > weights[250]


def test_the_importance_cut_does_not_follow_the_share_of_labelled_documents(spark, tmp_path):
    rnd = random.Random(12)
    likes, others = [[words(rnd, 1) for _ in range(200)] for _ in range(2)]
    # Four fifths of the documents are good, but only a fifth of the labelled ones.
    texts = [" ".join(rnd.choices(likes if k % 5 else others, k=80)) for k in range(1000)]
    labels = [(k, int(k % 5 > 0), 0) for k in range(1000) if k % 5 == 0 or k % 80 < 5]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in jobs.choose_by_importance(spark, str(tmp_path)).where("kept").collect()}
    good = {k for k in range(1000) if k % 5}
    assert len(kept & good) > 0.9 * len(good) and len(kept - good) < 20


def test_urls_are_judged_by_the_longest_rule_and_else_by_their_characters(spark):
    rnd = random.Random(10)
    rules = {"net/": "block", "good.net/en/": "allow"}
    urls = [f"http://{rnd.choice(['pills', 'casino'])}{k}.net/x" for k in range(300)]
    urls += [f"https://www.good.net/en/story{k}" for k in range(300)]
    urls += [None, "no scheme", "HTTP://A.Good.NET?q", "ftp://casino7.org/x", "http://www.good.org/en/story9#top", "http://notgood.net/en/"]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, rule string")
    rows = [r[1:5] for r in url_filter.judge(pages, rules).orderBy("page_id").collect()]
    assert rows[0][2:] == ("net/", "block") and rows[300] == ("www.good.net", "/en/story0", "good.net/en/", "allow")
    assert [r[:3] for r in rows[600:603]] == [("", "", None), ("", "", None), ("a.good.net", "", None)]
    assert [r[2:] for r in rows[603:]] == [(None, "block"), (None, "allow"), ("net/", "block")]


def test_the_pipeline_runs_over_a_folder_of_tables(spark, tmp_path):
    rnd = random.Random(11)
    item, copy = words(rnd, 30), words(rnd, 500)
    texts = [copy, copy + " end", f"{words(rnd, 50)} {item}", f"{words(rnd, 60)} mail someone@example.com", None, "junk " * 50]
    documents = spark.createDataFrame(
        [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == [0, 3]
    assert all(r.token_ids for r in rows)
