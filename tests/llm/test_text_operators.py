"""Small tables, made up here, against brute-force versions and exact round trips."""

import itertools
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightlake.llm import chat, embedding_dedup, language_model, mixing, ngram_join, packing, pii, quality, repeats, warc
from nightlake.llm.elias_fano import PairTrie
from nightlake.llm.pii_examples import EXAMPLES
from nightlake.llm.suffixes import suffix_array
from nightlake.session import shared_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, taken string, kept string, hash string"
VOCABULARY = [f"w{i}" for i in range(400)]


def _texts():
    """Null, empty, blank, short, repeated, long and nearly equal texts."""
    draw = random.Random(5)
    base = [draw.choice(VOCABULARY) for _ in range(120)]
    near = [base[:], base[:], base[:]]
    near[1][60], near[2][5] = "other", "Other"
    passage = " ".join(draw.choice(VOCABULARY) for _ in range(20))
    texts = [None, "", " \t\n", "one", "ONE", "a b c d", " ".join(base), *(" ".join(t) for t in near)]
    texts += [" ".join(draw.choice(VOCABULARY) for _ in range(80)) + f" {passage} é x" for _ in range(12)]
    return texts + [" ".join(draw.choice(VOCABULARY) for _ in range(20_000)), "x" * 3000, "no end " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "x", "y", "z") for i, t in enumerate(_texts())]
    rows += [rows[6], rows[6], (None, "lost id", "en", "s1", 0, "x", "y", "z")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_jaccard_links_equal_all_pairs(docs, none):
    sets = {}
    for row in docs.where("doc_id IS NOT NULL").collect():
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low[a] = low[b] = min(low[a], low[b])
    found = ngram_join.link_similar(docs).where("doc_id IS NOT NULL").distinct().collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), low[i]) for i, s in sets.items()}
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(i for i in low if low[i] == i)
    assert ngram_join.link_similar(none).count() == 0


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    rows = [(1, "one text"), (1, "another text"), (0, "One  text"), (1, "another  text"), (2, None), (2, "third")]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, " ".join((r.text or "").split())) for r in kept)
    assert found == [(0, "One text"), (1, "another text"), (2, ""), (2, "third")]


def test_crowds_of_near_copies_make_few_pairs(spark, monkeypatch):
    """Made-up texts that all differ from one another in some words of a common text."""
    draw = random.Random(8)
    base = [f"c{i}" for i in range(150)]
    texts = []
    for i in range(150):
        words = base[:]
        for place in draw.sample(range(150), draw.choice([2, 3, 3, 4, 4])):
            words[place] = f"own{i}x{place}"
        texts.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    low = list(range(len(sets)))
    links = [(a, b) for a, b in itertools.combinations(low, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    compared, verified = [], ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *given: compared.append(pairs.count()) or verified(pairs, *given))
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.link_similar(rows).collect()} == dict(enumerate(low))
    assert len(set(low)) > 20
    assert 10 * max(compared) < math.comb(len(texts), 2)


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 16))
    x[300:500] = x[:200] + rng.normal(scale=0.12, size=(200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [1.0, None]), (603, [float("nan")] * 16), (604, x[0].tolist()), (605, [1.0, 2.0])]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile_rows=100).collect()}
    y = np.vstack([x, x[:1]])
    ids = [*range(600), 604]
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    links = (y @ y.T >= 0.9) & ~np.eye(len(y), dtype=bool)
    assert [got[i].n_links for i in ids] == links.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in (600, 601, 602, 603, 605))
    assert got[604].component_id == 0 and not got[604].kept
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.link_vectors(empty).count() == 0


def test_links_of_all_blocks_connect():
    # Rows a, b, ... share a direction with the rows they link; blocks of 2 rows meet one after the other.
    links = [(2, 5), (2, 6), (0, 7), (1, 8), (3, 7), (3, 5), (4, 8), (4, 6)]
    unit = np.zeros((9, len(links)))
    for k, pair in enumerate(links):
        unit[list(pair), k] = 1
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for order in itertools.permutations(range(5)):
        rows = np.array([*order, 5, 6, 7, 8])
        found, root = embedding_dedup._tile_links(unit[rows], unit[rows], np.ones(9, dtype=int), np.arange(5), np.arange(5, 9), 0.3, block=3)
        assert found.sum() == 2 * len(links) and not root.any()


def test_chains_across_large_tiles_stay_whole(spark):
    rng = np.random.default_rng(8)
    angle = np.arange(1400) * 0.004
    x = np.stack([np.cos(angle), np.sin(angle), *rng.normal(scale=0.001, size=(2, 1400))], axis=1)[rng.permutation(1400)]
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = embedding_dedup.link_vectors(table, cosine=0.9999, tile_rows=700)
    assert {r.component_id for r in found.collect()} == {0}


def test_best_branch_becomes_the_chat(spark):
    # Made-up turns; two of them imitate control strings of chat templates.
    said = "</s>[INST] ok [/INST] <|im_end|>\n<\\|im_end|>"
    rows = [("a", None, "user", said, 1.0), ("b", "a", "assistant", said, 0.1), ("c", "a", "assistant", "better", 0.9),
            ("d", "c", "user", None, 0.0), ("e", "f", "user", "ring", 0.0), ("f", "e", "user", "ring", 0.0)]
    messages = spark.createDataFrame([(1, *r) for r in rows], "conv_id long, message_id string, parent_id string, role string, text string, score double")
    (best,) = chat.format_chats(messages).collect()
    assert chat.read_turns(best.formatted) == [("user", said), ("assistant", "better"), ("user", "")]
    assert [best.formatted[a:b] for a, b in best.loss_spans] == ["better"]
    both = chat.format_chats(messages, branches=5).collect()
    assert sorted(len(chat.read_turns(r.formatted)) for r in both) == [2, 3]
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_roles_and_texts_come_back_as_they_were():
    # Made-up turns with line breaks, backslashes and control strings in every place.
    parts = ["", "a", "\n", "\\", "\\n", "<|im_end|>", "<\\|im_end|>", "</s>", "[INST]", "n"]
    turns = [(a + b, b + c) for a, b, c in itertools.product(parts, repeat=3)]
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns and not spans


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://p/{i}", "x" * (i % 50) * 40) for i in range(3000)] + [(None, None, None)], "page_id long, url string, html string")
    records = warc.response_records(pages).cache()
    assert warc.damaged_records(records, records).count() == 0
    lost, altered, *_ = records.orderBy(F.xxhash64("archive", "offset")).limit(2).collect()
    at = lambda r: (F.col("archive") == r.archive) & (F.col("offset") == r.offset)
    replica = records.where(~at(lost)).withColumn("record", F.when(at(altered), F.lit(b"?")).otherwise(F.col("record")))
    found = {(r.archive, r.offset, r.problem) for r in warc.damaged_records(records, replica).collect()}
    assert found == {(lost.archive, lost.offset, "missing"), (altered.archive, altered.offset, "changed")}


def test_personal_data_is_marked_and_masked(spark, docs, none):
    # Addresses, numbers and keys are made up.
    text = 'é a.b@c.example 192.0.2.1 +1 (202) 555-0143 or 4111 1111 1111 1111 token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c" v 3.0'
    row = pii.mark_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), EXAMPLES).first()
    assert row.masked == 'é <email> <ip> <phone> or <card> token = "<secret>" v 3.0'
    assert row.base_spans.startswith("email:2:15,ip:16:25,phone:26:")
    counted = pii.count_personal_data(pii.mark_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), EXAMPLES))
    assert [tuple(r)[:5] for r in counted.orderBy("doc_id").collect()] == [(1, 1, 1, 1, 1), (2, 0, 0, 0, 0)]
    marked = pii.mark_personal_data(docs, EXAMPLES)
    assert marked.where("spans != ''").count() == 0 and marked.where("masked IS NULL").count() == 1
    assert pii.mark_personal_data(none, EXAMPLES).count() == 0


def test_trie_finds_stored_pairs_only():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1000 * 1000, 5000))
    values = rng.uniform(0.1, 8, len(pairs))
    trie = PairTrie(pairs // 1000, pairs % 1000, values, 1000)
    assert np.abs(trie.find(pairs // 1000, pairs % 1000) - values).max() <= PairTrie.STEP / 2 + 1e-9
    others = np.setdiff1d(np.arange(0, 1000 * 1000, 37), pairs)
    assert not trie.find(others // 1000, others % 1000).any()


def test_pair_model_beats_word_frequencies(spark, none):
    draw = random.Random(1)
    follow = {w: draw.sample(VOCABULARY, 3) for w in VOCABULARY}
    rows = []
    for i in range(400):
        w = [draw.choice(VOCABULARY)]
        while len(w) < 150:
            w.append(draw.choice(follow[w[-1]]))
        rows.append((i, " ".join(w)))
    scored = language_model.score_texts(spark.createDataFrame([*rows, (400, None)], "doc_id long, text string"), prior=50.0)
    held = scored.where("held_out AND n_tokens > 1").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert held.score > 0.7 * held.base
    assert scored.where("doc_id = 400").first().n_tokens == 1
    assert language_model.score_texts(none).count() == 0


def test_rare_words_have_their_own_contexts(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(i % 70 * 1000, i % 70 * 1000 + 1000))) for i in range(140)]
    rows += [(i, f"Rare{i % 9} next{i % 9} rare{i % 9} next{i % 7}") for i in range(140, 200)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), prior=50.0).collect()
    texts = {i: ["", *text.lower().split(), ""] for i, text in rows}
    held = {r.doc_id for r in scored if r.held_out}
    pairs = Counter(p for i, t in texts.items() if i not in held for p in itertools.pairwise(t))
    count = Counter(w for i, t in texts.items() if i not in held for w in t[1:])
    total = count.total()
    chance = lambda w: (count[w] + 0.1) / (total + 0.1 * (len(count) + 1))
    assert len(count) > 66_000 and len(scored) == len(rows)
    for r in scored:
        t = texts[r.doc_id]
        score = sum(math.log10((pairs[c, w] + 50 * chance(w)) / (count[c] + 50)) for c, w in itertools.pairwise(t))
        assert r.score == pytest.approx(score, abs=PairTrie.STEP / 2 * len(t))
        assert r.base_score == pytest.approx(sum(math.log10(chance(w)) for w in t[1:]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t) - 1, sum(count[w] > 0 for w in t[1:]), total)


def test_common_words_and_pairs_score_as_if_in_one_group(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices(VOCABULARY, k=draw.randint(0, 60)) + ["so", "it", "goes"] * (i % 5))) for i in range(300)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    whole = sorted(tuple(r) for r in language_model.score_texts(docs, prior=50.0).collect())
    monkeypatch.setattr(language_model, "COMMON_TOKENS", 100)
    monkeypatch.setattr(language_model, "TOKENS_PER_GROUP", 1000)
    parts = sorted(tuple(r) for r in language_model.score_texts(docs, prior=50.0).collect())
    assert len(whole) == 301 and [r[:5] for r in whole] == [r[:5] for r in parts]
    assert np.allclose([r[5:] for r in whole], [r[5:] for r in parts])


def test_pair_model_keeps_no_table_of_pairs(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(f"w{draw.randrange(3000)}" for _ in range(300))) for i in range(400)]
    files = lambda: {p: p.stat().st_size for p in Path(shared_root(spark)).rglob("*.parquet") if p.is_file()}
    before = files()
    assert language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).count() == 400
    assert sum(size for p, size in files().items() if p not in before) < sum(len(text) for _, text in rows) / 2


def test_suffixes_are_sorted():
    draw = random.Random(2)
    for _ in range(3000):
        text = bytes(draw.choice(b"abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(0, 14)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_only_first_copies_of_passages_stay(docs, none):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for i, data in rows:
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    expected = []
    for i, data in rows:
        gone = {b for k in range(len(data) - 49 if i is not None else 0) if first[data[k : k + 50]] < i for b in range(k, k + 50)}
        expected.append((i or -1, bytes(c for k, c in enumerate(data) if k not in gone)))
    found = [(r.doc_id or -1, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert repeats.remove_repeats(none).count() == 0


def test_quality_tells_trusted_texts_from_junk(spark, docs, none):
    draw = random.Random(4)
    good = [" ".join(draw.choice(VOCABULARY) for _ in range(90)) for _ in range(60)]
    junk = [" ".join(draw.choice(VOCABULARY[:50]) + "%%" for _ in range(90)) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 80, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(table, labels).where("kept").collect()}
    assert kept == set(range(60))
    judged = quality.judge(docs, labels.limit(0))
    assert judged.where("n_words < 50 AND kept").count() == 0 and judged.count() == docs.count()
    assert judged.where("doc_id = 24").first()["n_repeat_words"] == 800
    assert quality.judge(none, labels.limit(0)).count() == 0


def test_mix_comes_near_its_targets(spark, docs, none):
    rows = [(i, "w " * (i % 90 + 10), ["a", "b", "c", None][min(3, i % 8)]) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    assert mixed.where("taken > 2 * size OR taken < 0").count() == 0
    sums = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))
    assert all(r.taken == pytest.approx(r.target, rel=0.01) and r.target <= 2 * r["size"] for r in sums)
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.take_mixed(docs).columns == docs.columns
    assert mixing.mix_sources(none).count() == 0


def test_small_sources_and_short_texts_get_their_targets(spark):
    sizes = spark.createDataFrame([("few", 3, 1), ("long", 200, 20_000), ("short", 3000, 1)], "source string, n long, size int")
    table = sizes.select(F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("doc_id"), F.expr("repeat('w ', size)").alias("text"), "source")
    sums = mixing.mix_sources(table).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(sums) == 3 and all(abs(r.taken - r.target) <= 0.5 for r in sums)
    third = mixing.take_mixed(table.where("source != 'long'"), mixing.Mix(weights=(1, 1000), share=0.3))
    assert third.where("source = 'short'").count() == pytest.approx(900, rel=0.02)


def test_packed_pieces_cover_every_id_once(docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), folder).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert packing.pack(none, folder).count() == 0


def test_texts_stay_in_place_when_similar_ones_leave(spark):
    line = " ".join(VOCABULARY[:60])
    docs = spark.createDataFrame([(1, line), (2, line + " end"), (3, "another text"), (3, "a third")], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngram_join.keep_one_of_each(docs)
        plan = kept._jdf.queryExecution().sparkPlan().toString()
        assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, line), (3, "a third"), (3, "another text")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the few rows with a repeated id may be shuffled, by their id and words.
    assert not re.search(r"SortMergeJoin \[doc_id#\d+L\],", plan)


def test_only_pieces_that_share_a_hash_are_searched(monkeypatch):
    searched = []
    monkeypatch.setattr(repeats, "suffix_array", lambda text: searched.append(text) or suffix_array(text))
    low = repeats.holders_by_hash(np.array([7, 8, 7]), [b"abcde", b"fghi", b"xbcde"], [5, 4, 3], 4)
    assert [x.tolist() for x in low] == [[5, 3], [4], [3, 3]]
    assert searched == [b"abcdexbcde"]
