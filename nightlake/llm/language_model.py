"""Score texts with a language model of word pairs, trained on most of the same corpus.

Every word goes by a 64-bit hash, so the vocabulary has no limit and no word list is collected.
Tokens are dealt out by their word, each with the word before it, so a group counts its own words and
pairs and no machine ever holds the whole model.  It builds a compact trie of its training pairs, which
holds how much more likely a word is after its context than on its own, and adds up its part of each
text's score; then the parts are summed per block of texts.  Only the few words and pairs that are too common for one group are counted beforehand;
their tokens are spread over all groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake.llm.elias_fano import PairTrie
from nightlake.llm.shingling import scramble, word_hashes
from nightlake.llm.tables import stored

ADDED = 0.1
TOKENS_PER_GROUP = 2_000_000
#: A word or pair is common from so many tokens on, or from this part of all tokens if that is more.
COMMON_TOKENS = 100_000
COMMON_PART = 5000
#: Stands before the first and after the last word of a text.
EDGE = 0


def _pair_ids(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return scramble(scramble(context.view(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A block of texts at a time: its rows, whether each is held out; text number, context and word of each token."""
    for batch in batches:
        low = 0
        for words, bounds in word_hashes(batch["text"]):
            n = len(bounds) - 1
            rows, low = batch.slice(low, n), low + n
            word = np.insert(words.view(np.int64), bounds[1:], EDGE)
            context = np.concatenate([[EDGE], word[:-1]])  # the end of one text is the edge before the next
            held_out = rows["held_out"].to_numpy(zero_copy_only=False)
            yield rows, held_out, np.repeat(np.arange(n), np.diff(bounds) + 1), context, word


def _counted(ids: np.ndarray, held_out: np.ndarray) -> pa.RecordBatch:
    names, number, used = np.unique(ids, return_inverse=True, return_counts=True)
    seen = np.bincount(number, ~held_out, len(names)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(used), pa.array(seen)], ["id", "used", "seen"])


def _count(rows: DataFrame, label: str, among: np.ndarray | None = None) -> DataFrame:
    """Tokens (``used``) and training tokens (``seen``) of each word, or of each pair of the words ``among``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held_out, text, context, word in _tokens(batches):
            if among is None:
                yield _counted(word, held_out[text])
            else:
                both = np.isin(word, among) & np.isin(context, among)
                yield _counted(_pair_ids(context[both], word[both]), held_out[text[both]])

    counts = rows.mapInArrow(count, "id long, used long, seen long")
    return stored(counts.groupBy("id").agg(F.sum("used").alias("used"), F.sum("seen").alias("seen")), label)


def _common(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of at least ``limit`` tokens in ascending order, with their training tokens."""
    found = sorted(tuple(r) for r in counts.where(F.col("used") >= limit).select("id", "seen").collect())
    return np.array([i for i, _ in found], np.int64), np.array([n for _, n in found], np.int64)


def _seen(ids: np.ndarray, trained: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """First place and training tokens of each distinct id, and the number of each id among them."""
    names, first, number = np.unique(ids, return_index=True, return_inverse=True)
    seen = np.bincount(number, trained, len(names)).astype(np.int64)
    _, here, there = np.intersect1d(names, common[0], assume_unique=True, return_indices=True)
    seen[here] = common[1][there]
    return first, seen, number


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _dealt(docs: DataFrame, groups: int, common_words: np.ndarray, common_pairs: np.ndarray) -> DataFrame:
    """All tokens, many to a row: a group's words in one block of texts, how often each stands there, contexts and texts.

    One row of each block also names its documents.
    """
    kind = T.ArrayType(T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType())]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (rows, held_out, text, context, word) in enumerate(_tokens(batches), TaskContext.get().partitionId() << 32):
            named = pa.StructArray.from_arrays([rows["doc_id"], rows["held_out"], pa.array(np.bincount(text))], ["doc_id", "held_out", "n_tokens"])
            key, split = word.copy(), np.flatnonzero(np.isin(word, common_words))
            key[split] = _pair_ids(context[split], word[split])
            split = split[np.isin(key[split], common_pairs)]
            key[split] += text[split] + number
            part = scramble(key.view(np.uint64)) % np.uint64(groups) * np.uint64(2) + held_out[text]
            order = np.argsort(part << np.uint64(40) | word.view(np.uint64) >> np.uint64(24))
            text, context, word, part = text[order].astype(np.int16), context[order], word[order], part[order].astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            runs = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(word, prepend=0) != 0))
            run_starts = np.searchsorted(runs, starts)
            columns = {
                "part": pa.array(part[starts] // 2),
                "block": pa.array(np.full(len(starts), number)),
                "held_out": pa.array(part[starts] % 2 == 1),
                "words": _lists(word[runs], run_starts),
                "times": _lists(np.diff(runs, append=len(word)).astype(np.int32), run_starts),
                "contexts": _lists(context, starts),
                "texts": _lists(text, starts),
                "docs": pa.ListArray.from_arrays(pa.array([0] + [len(named)] * len(starts), pa.int32()), named),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "part long, block long, held_out boolean, words array<long>, times array<int>, contexts array<long>, texts array<short>"
    return docs.mapInArrow(deal, T.StructType.fromDDL(schema).add("docs", kind))


def score_texts(docs: DataFrame, prior: float = 1000.0) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, ``base_score`` and ``score`` of every row of ``docs``.

    Tokens are words in lower case and one end per text, so a null or blank text has one token.  A
    tenth of the documents, by a checksum of the id, is held out of training.  ``base_score`` uses
    word frequencies alone; ``score`` is the log10 probability under the pair model, where
    ``prior`` says how many sightings the word's own frequency is worth.  A task that is
    repeated must find the rows of ``docs`` in the same order, as in stored files.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    counts = _count(texts, "lm-words")
    used, total, known = (n or 0 for n in counts.agg(F.sum("used"), F.sum("seen"), F.count_if(F.col("seen") > 0)).first())
    mass = total + ADDED * (known + 1)
    limit = max(COMMON_TOKENS, used // COMMON_PART)
    words = _common(counts, limit)
    # A pair is no more common than its words.
    pairs = _common(_count(texts, "lm-pairs", words[0]), limit) if len(words[0]) else words

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flat = {c: pc.list_flatten(table[c]).to_numpy() for c in ("words", "times", "contexts", "texts")}
        row = np.repeat(np.arange(len(table)), pc.list_value_length(table["texts"]).to_numpy())
        trained = ~table["held_out"].to_numpy()[row]
        word, context = np.repeat(flat["words"], flat["times"]), flat["contexts"]
        _, c, word_number = _seen(word, trained, words)
        chance = (c + ADDED) / mass
        base = np.log10(chance)
        first, seen, pair_number = _seen(_pair_ids(context, word), trained, pairs)
        names, context = np.unique(context[first], return_inverse=True)
        of_word = word_number[first]
        order = np.lexsort((of_word, context))
        order = order[seen[order] > 0]
        ratio = np.log10(1 + seen[order] / (prior * chance[of_word[order]]))
        gain = PairTrie(context[order], of_word[order], ratio, len(c)).find(context, of_word)
        # Every word of a text is also the context of one token, so each brings its own share of that.
        alone = math.log10(prior) - np.log10(c + prior)
        ids, number = np.unique(row << 15 | flat["texts"], return_inverse=True)
        starts = np.searchsorted(ids, np.arange(len(table)) << 15)
        add = lambda values: np.bincount(number, values, len(ids))
        return pa.table(
            {
                "block": table["block"],
                "docs": table["docs"],
                "texts": _lists((ids & 0x7FFF).astype(np.int16), starts),
                "known": _lists(add((c > 0)[word_number]).astype(np.int32), starts),
                "base": _lists(add(base[word_number]), starts),
                "gain": _lists(add(alone[word_number] + gain[pair_number]), starts),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        named = pc.list_flatten(table["docs"]).combine_chunks()
        text = pc.list_flatten(table["texts"]).to_numpy()
        known, base, gain = (np.bincount(text, pc.list_flatten(table[c]).to_numpy(), len(named)) for c in ("known", "base", "gain"))
        columns = {c: named.field(c) for c in ("doc_id", "held_out", "n_tokens")}
        return pa.table({**columns, "n_known": known.astype(np.int64), "train_tokens": np.full(len(named), total), "base_score": base, "score": base + gain})

    dealt = _dealt(texts, used // TOKENS_PER_GROUP + 1, words[0], pairs[0])
    parts = T.StructType.fromDDL("block long, texts array<short>, known array<int>, base array<double>, gain array<double>")
    parts = T.StructType([parts["block"], dealt.schema["docs"], *parts.fields[1:]])
    scored = T.StructType([*dealt.schema["docs"].dataType.elementType.fields, *T.StructType.fromDDL("n_known long, train_tokens long, base_score double, score double")])
    return dealt.groupBy("part").applyInArrow(answer, parts).groupBy("block").applyInArrow(add_up, scored)
