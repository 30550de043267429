"""The conversation trie, importance resampling and token coding against plain versions on made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from nightlake.llm import bpe, importance
from nightlake.llm.prefix_trie import trie_report

TURNS = "conv_id long, turn int, role string, text string, depth string, key_a string, block string, words string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _trie(conversations):
    """Nodes of the trie of ``{conv_id: [(role, text), ...]}``, by walking every beginning."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(_words(p[-1][1])) for p in below if p)
        ending = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        nodes.add((min(ids), len(path), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ending.encode()).hexdigest()))
    return nodes


def test_trie_equals_walking_every_beginning(spark):
    # Made-up chats: some equal, some that part after 1 to 20 turns, one without turns, texts null or blank.
    draw = random.Random(9)
    chats = {c: [] for c in (3, -4)}
    for c in range(5, 90):
        start = chats[draw.choice(list(chats))]
        turns = start[: draw.randint(0, 20)] + [(draw.choice("ab"), draw.choice(["", " ", "x y", "x  y", "z"])) for _ in range(draw.randint(0, 6))]
        chats[c] = start if c % 9 == 0 else turns
    rows = [(c, i or None, r, t or None, "x", "y", "z", "w") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "a", "lost", "x", "y", "z", "w")], TURNS)
    ids = spark.createDataFrame([(c, "x") for c in [*chats, 5, None]], "conv_id long, depth string")
    found = trie_report(table, ids).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == _trie(chats)
    assert trie_report(table.limit(0), ids.limit(0)).count() == 0
    (root,) = trie_report(table.limit(0), ids.where("conv_id > 80")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.saved_tokens) == (81, 0, 9, 1, 0)


def _plain_draw(docs, target, rules):
    """Rank of each (doc_id, text) row by sorting all scores."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    def buckets(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(w[i : i + n]) for n in range(1, rules.longest_run + 1) for i in range(len(w) - n + 1)]
        return len(w), [zlib.crc32(r.encode()) % rules.buckets for r in runs]

    def total(texts):
        counts = [0] * rules.buckets
        for t in texts:
            for b in buckets(t)[1]:
                counts[b] += 1
        return counts

    s, t = total(text for _, text in docs), total(target)
    m, S, T = rules.buckets, sum(s), sum(t)
    gain = [math.floor(1000 * math.log((b + 1) * (S + m) / ((a + 1) * (T + m)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        n, found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, n >= rules.least_words))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = order[: rules.percent * len(order) // 100]
    return sorted([(*r[:4], i + 1) for i, r in enumerate(drawn)], key=str), len(rows) - len(drawn)


@pytest.mark.parametrize("rules", [importance.Resampling(), importance.Resampling(longest_run=2, buckets=50, percent=37, accuracy=20), importance.Resampling(percent=100)])
def test_draw_equals_sorting_all_scores(spark, rules):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(90)] + ["Ünï", "漢字", "A1"]
    docs = [(i, " ".join(draw.choices(vocabulary[i % 60 :], k=draw.randint(10, 40)))) for i in range(3000)]
    docs += [(3000, None), (3001, ""), (3002, "-- !"), (None, docs[8][1]), docs[5], docs[5], docs[7]]
    target = [" ".join(vocabulary[60:]), None, "w80, w81"]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score int, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(table, wanted, rules).collect()
    ranked, others = _plain_draw(docs, target, rules)
    assert sorted((tuple(r) for r in found if r.rank), key=str) == ranked
    assert sum(r.rank is None for r in found) == others
    assert importance.resample(table.limit(0), table.limit(0), rules).count() == 0


def test_codes_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(3)
    signs = [*"aab'sStTre \n\t 01é漢字🎉\x85\x1c", "<|endoftext|>", "'ll", "  ", " the", "<|endof"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["", "ab" * 20_000, "word " * 20_000, "".join(chr(c) for c in range(1, 0x3000))]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").withColumn("ids", F.lit("x"))
    coded = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    for row in coded.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    words = bpe.vocabulary(path)
    for text in texts[:500]:
        part = library.encode(text, add_special_tokens=False).ids[1:4]
        assert words.decode(part) == library.decode(part, skip_special_tokens=False)
    digests = bpe.coding_digests(docs.where("doc_id = -1"), path).first()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(digests) == (-1, 0, nothing, nothing)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0
