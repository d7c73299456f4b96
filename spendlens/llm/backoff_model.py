"""Katz backoff scoring of texts with word n-grams of up to ORDER words.

Good-Turing discounting takes some probability from rare n-grams, and each
context's backoff weight hands exactly that mass to the words never seen after
it, by their probability after the context without its first word.  So the
probabilities after every context, of any length, sum to one.

Texts are first written as blocks: a few megabytes of text, each word as a number
into the block's own list of word hashes.  A block asks for the corpus count of
each distinct n-gram it holds once, so what is shuffled follows distinct n-grams
and not tokens.  Sizes are counted one after the other, and the answers have no hashes:
a block knows the order of its own questions.  A model to keep has its n-grams and
contexts as tables in the shared checkpoint folder, by ranges of hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import hash_words, mix, stored

# The longest n-grams: each word's probability depends on up to ORDER - 1 words before it.
ORDER = 3
# Counts above this are reliable and keep their full weight.
RELIABLE = 5
BLOCK_BYTES = 4_000_000
# About as many tokens are counted in one group.
GROUP_TOKENS = 1_000_000
END, START = 0, 1
_MARKS = hash_words([b"\n<end>", b"\n<start>"])


@dataclass
class Rates:
    """What turns counts into probabilities: totals of the learning texts and discount factors by n-gram size and count."""

    tokens: int
    distinct_words: int
    factors: dict[int, np.ndarray]
    word_scale: float
    unknown: float

    def word_p(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their count; those never seen share `unknown`."""
        return np.where(counts > 0, discounted(counts, self.factors[1]) * self.word_scale, self.unknown)

    def seen_p(self, size: int, counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Probability of the last word of n-grams that were seen, by their count and their context's.

        Half a count is added to each context, so that some probability is always left for unseen words.
        """
        return self.word_p(counts) if size == 1 else discounted(counts, self.factors[size]) / (contexts + 0.5)


@dataclass
class BackoffModel:
    """A learned model: `ngrams` has size, part, hashes and totals; `contexts` has part, hashes and log_weights."""

    order: int
    groups: int
    rates: Rates
    ngrams: DataFrame | None
    contexts: DataFrame


def discounts(how_many: list[int]) -> np.ndarray:
    """Good-Turing factors by count: 0 for none, then counts 1 to RELIABLE, then 1 for all above.

    `how_many[r]` says how many events have count r.  Where these are too irregular
    for a factor between 0 and 1, half a count is taken instead.
    """
    n, out = how_many, [0.0]
    for r in range(1, RELIABLE + 1):
        tail = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return np.array([*out, 1.0])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    return counts * factors[np.minimum(counts, RELIABLE + 1)]


def gathered(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The same rows in tables of about `most` bytes of text; a longer text has a table of its own."""
    held, size = [], 0
    for batch in batches:
        reach = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < batch.num_rows:
            before = reach[start - 1] if start else 0
            stop = min(int(np.searchsorted(reach, before + most - size)) + 1, batch.num_rows)
            held.append(batch.slice(start, stop - start))
            size += int(reach[stop - 1] - before)
            start = stop
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def summed(places: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The sum of the weights at each place; doubles also where there is nothing to add up."""
    return np.bincount(places, weights=weights, minlength=size).astype(np.float64)


def one_row(**columns: pa.Array | np.ndarray | int) -> pa.RecordBatch:
    """A single row whose columns are whole arrays, or plain numbers."""
    return pa.RecordBatch.from_arrays(
        [pa.array([c]) if isinstance(c, int) else pa.ListArray.from_arrays([0, len(c)], pa.array(c) if isinstance(c, np.ndarray) else c) for c in columns.values()],
        names=list(columns),
    )


def token_blocks(df: DataFrame, learn: Column, key: str, text: str) -> DataFrame:
    """The texts as blocks of numbered words.

    Columns: block; keys, learn and sizes (tokens, the end included) with an entry for each text;
    codes with one for each token; vocabulary, the hash that each code stands for.
    """
    source = df.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            table = table.combine_chunks()
            keys, learns, texts = (table[c].combine_chunks() for c in ("key", "learn", "text"))
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
            found, row = split.flatten(), pc.list_parent_indices(split)
            full = pc.not_equal(found, "")
            coded = found.filter(full).dictionary_encode()
            sizes = np.bincount(row.filter(full).to_numpy(), minlength=len(texts)) + 1
            codes = np.full(sizes.sum(), END, np.int32)
            inside = np.ones(len(codes), bool)
            inside[np.cumsum(sizes) - 1] = False
            codes[inside] = coded.indices.to_numpy() + 2
            hashes = np.concatenate([_MARKS, hash_words(coded.dictionary.cast(pa.binary()).to_pylist())])
            yield one_row(
                block=uuid.uuid4().int >> 65, keys=keys, learn=learns, sizes=sizes.astype(np.int64), codes=codes, vocabulary=hashes.view(np.int64),
            )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(
        number, f"block long, keys array<{kind}>, learn array<boolean>, sizes array<long>, codes array<int>, vocabulary array<long>"
    )


class Block:
    """One block's tokens, with the distinct n-grams that it asks counts for."""

    def __init__(self, row: dict[str, pa.Array]):
        self.sizes, self.word = row["sizes"].to_numpy(), row["codes"].to_numpy()
        self.words = row["vocabulary"].to_numpy().view(np.uint64)[self.word]
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.at = np.arange(len(self.word)) - self.starts[self.text]

    def before(self, values: np.ndarray, start: int | np.uint64) -> np.ndarray:
        """Each token's value from the token before it; `start` for the first of a text."""
        out = np.concatenate([values[:1], values[:-1]])
        out[self.starts] = start
        return out

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each size: the size, the tokens that end an n-gram of it, and the hashes of their contexts and n-grams.

        A text begins with one start mark, so its first tokens end short n-grams only.
        """
        hashes = self.words
        yield 1, np.arange(len(hashes)), np.zeros(len(hashes), np.uint64), hashes
        for size in range(2, order + 1):
            contexts = self.before(hashes, _MARKS[START])
            hashes = mix(mix(contexts) + self.words)
            tokens = np.flatnonzero(self.at >= size - 2)
            yield size, tokens, contexts[tokens], hashes[tokens]


def first_row(table: pa.Table | pa.RecordBatch, row: int = 0) -> dict[str, pa.Array]:
    """The arrays in one row of a table of blocks."""
    return {name: table.column(name)[row].values for name in table.schema.names if name != "block"}


def by_range(hashes: np.ndarray, groups: int, *values: np.ndarray) -> Iterator[tuple[np.ndarray | int, ...]]:
    """Sorted hashes and the values beside them, cut into equal ranges of hashes: the range's number, then its arrays."""
    width = 2**64 // groups + 1
    cuts = np.searchsorted(hashes, np.array([g * width for g in range(1, groups)], np.uint64))
    for part, arrays in enumerate(zip(*(np.split(a, cuts) for a in (hashes.view(np.int64), *values)))):
        if len(arrays[0]):
            yield part, *arrays


def packed(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts as bytes, with those from 127 on in an array of their own: nearly all are small."""
    return {"small": np.minimum(counts, 127).astype(np.int8), "large": counts[counts >= 127]}


def unpacked(answers: pa.Table) -> np.ndarray:
    """All counts in the rows of some answers."""
    counts = pc.list_flatten(answers["small"]).to_numpy().astype(np.int64)
    counts[counts == 127] = pc.list_flatten(answers["large"]).to_numpy()
    return counts


def asked_counts(blocks: DataFrame, size: int, groups: int) -> DataFrame:
    """The distinct n-grams of one size in each block by range of hashes: how often its learning texts have them
    (counts), and whether others have them too (elsewhere).
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                arrays = first_row(batch, row)
                block, number = Block(arrays), batch.column("block")[row].as_py()
                learn = np.repeat(arrays["learn"].to_numpy(zero_copy_only=False), block.sizes)
                *_, (_, tokens, _, hashes) = block.ngrams(size)
                distinct, place = np.unique(hashes, return_inverse=True)
                counts = np.bincount(place, weights=learn[tokens], minlength=len(distinct)).astype(np.int32)
                elsewhere = np.bincount(place, minlength=len(distinct)) > counts
                for part, h, c, e in by_range(distinct, groups, counts, elsewhere):
                    yield one_row(size=size, part=part, block=number, hashes=h, counts=c, elsewhere=e)

    return blocks.mapInArrow(ask, "size long, part long, block long, hashes array<long>, counts array<int>, elsewhere array<boolean>")


def corpus_counts(asked: DataFrame) -> DataFrame:
    """How often the learning texts have each n-gram, as answers to the blocks in the order of their hashes.

    small and large are the counts, packed; first is true in one block only for each n-gram; elsewhere tells whether any text that is
    not learned from has it.  Each range of hashes also has a row with block -1: how_many n-grams have each count up
    to RELIABLE + 1, and the numbers of tokens and of distinct n-grams.
    """

    def add_up(asked: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(asked["hashes"]).to_numpy()
        flat = {c: pc.list_flatten(asked[c]).to_numpy() for c in ("hashes", "counts", "elsewhere")}
        hashes, first, place = np.unique(flat["hashes"], return_index=True, return_inverse=True)
        sums = np.bincount(place, weights=flat["counts"], minlength=len(hashes)).astype(np.int64)
        others = np.bincount(place, weights=flat["elsewhere"].astype(bool), minlength=len(hashes)) > 0
        is_first = np.zeros(len(place), bool)
        is_first[first] = True
        how_many = np.bincount(sums[(sums > 0) & (sums <= RELIABLE + 1)], minlength=RELIABLE + 2)
        size, part, cuts = asked["size"][0].as_py(), asked["part"][0].as_py(), np.cumsum(sizes)[:-1]
        answers = zip(asked["block"].to_pylist(), *(np.split(a, cuts) for a in (sums[place], is_first, others[place])))
        none = np.empty(0, np.int64)
        rows = [one_row(size=size, part=part, block=k, **packed(t), first=f, elsewhere=e, how_many=none, tokens=0, distinct=0) for k, t, f, e in answers]
        rows.append(one_row(size=size, part=part, block=-1, **packed(none), first=none.astype(bool), elsewhere=none.astype(bool), how_many=how_many,
                            tokens=int(sums.sum()), distinct=int((sums > 0).sum())))
        return pa.Table.from_batches(rows)

    return asked.groupBy("size", "part").applyInArrow(
        add_up, "size long, part long, block long, small array<tinyint>, large array<long>, first array<boolean>, elsewhere array<boolean>, "
        "how_many array<long>, tokens long, distinct long"
    )


def learned_ngrams(blocks: DataFrame, counts: DataFrame, order: int, groups: int) -> DataFrame:
    """A model's table of all learned n-grams: size, part (a range of hashes), hashes and totals."""

    def select(left: pa.Table, right: pa.Table) -> pa.Table:
        block, rows = Block(first_row(left)), []
        for size, _, _, hashes in block.ngrams(order):
            distinct, own = np.unique(hashes), right.filter(pc.equal(right["size"], size)).sort_by("part")
            totals = unpacked(own)
            chosen = pc.list_flatten(own["first"]).to_numpy().astype(bool) & (totals > 0)
            rows += [one_row(size=size, part=part, hashes=h, totals=t) for part, h, t in by_range(distinct[chosen], groups, totals[chosen])]
        longs = pa.list_(pa.int64())
        return pa.Table.from_batches(rows, pa.schema([("size", pa.int64()), ("part", pa.int64()), ("hashes", longs), ("totals", longs)]))

    def join(parts: pa.Table) -> pa.Table:
        hashes, totals = (pc.list_flatten(parts[c]).to_numpy() for c in ("hashes", "totals"))
        order = np.argsort(hashes.view(np.uint64))
        return pa.Table.from_batches([one_row(size=parts["size"][0].as_py(), part=parts["part"][0].as_py(), hashes=hashes[order], totals=totals[order])])

    schema = "size long, part long, hashes array<long>, totals array<long>"
    chosen = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(select, schema)
    return chosen.groupBy("size", "part").applyInArrow(join, schema)


def known_counts(asked: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Answers to blocks of any texts from a model's table of n-grams: size, part, block and the packed counts."""

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [one_row(**{c: left[c][k].as_py() for c in ("size", "part", "block")}, **packed(found(left["hashes"][k].values.to_numpy(), right, "totals")))
                for k in range(left.num_rows)]
        return pa.Table.from_batches(rows, pa.schema([*((c, pa.int64()) for c in ("size", "part", "block")), ("small", pa.list_(pa.int8())), ("large", pa.list_(pa.int64()))]))

    return asked.groupBy("size", "part").cogroup(ngrams.groupBy("size", "part")).applyInArrow(
        answer, "size long, part long, block long, small array<tinyint>, large array<long>"
    )


def found(hashes: np.ndarray, table: pa.Table, column: str) -> np.ndarray:
    """The values beside some hashes in a range of a model's table, 0 for those it lacks."""
    values = pc.list_flatten(table[column]).to_numpy()
    if not len(values):
        return np.zeros(len(hashes), values.dtype)
    known, hashes = pc.list_flatten(table["hashes"]).to_numpy().view(np.uint64), hashes.view(np.uint64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], 0)


def learn_rates(counts: DataFrame, order: int) -> Rates:
    """Discount factors and totals; with nothing to learn from, every word is unknown."""
    sums = [F.sum(F.col("how_many")[r]).alias(f"n{r}") for r in range(RELIABLE + 2)]
    totals = (F.sum(c).alias(c) for c in ("tokens", "distinct"))
    rows = {r["size"]: r for r in counts.where("block < 0").groupBy("size").agg(*totals, *sums).collect()}
    how_many = {size: [rows[size][f"n{r}"] if size in rows else 0 for r in range(RELIABLE + 2)] for size in range(1, order + 1)}
    total, distinct = (rows[1]["tokens"] or 0, rows[1]["distinct"]) if rows else (0, 0)
    factors = {size: discounts(n) for size, n in how_many.items()}
    mass = total - sum(r * n * (1 - factors[1][r]) for r, n in enumerate(how_many[1]))
    # Unknown words share what discounting frees, and never less than half a token's worth.
    unknown = max(1 - mass / total, 0.5 / (total + 0.5)) if total else 1.0
    return Rates(total, distinct, factors, (1 - unknown) / mass if total else 0.0, unknown)


def summed_weights(context: np.ndarray, p: np.ndarray, shorter: np.ndarray, groups: int) -> Iterator[dict[str, np.ndarray | int]]:
    """By range of hashes, the contexts of some n-grams with the summed probabilities of these and of their shorter forms."""
    hashes, place = np.unique(context, return_inverse=True)
    for part, h, m, c in by_range(hashes, groups, summed(place, p, len(hashes)), summed(place, shorter, len(hashes))):
        yield {"part": part, "hashes": h, "mass": m, "covered": c}


def block_results(blocks: DataFrame, counts: DataFrame, rates: Rates, order: int, groups: int, all_contexts: bool) -> DataFrame:
    """Scores of all texts, and what the contexts' weights are made of, in rows of their own (block -1).

    Scores: keys, n_tokens, n_known, base_score and score have an entry for each text.  The scores still lack the
    backoff weights of the contexts in `unseen`, of which the texts in `places` have one each.
    Contexts: those in each range of hashes (part), with the probability of the words seen after them (mass), and
    that which these words have after the shorter context (covered).  Each learned n-gram is counted in one block.
    Texts that are learned from have no unseen n-grams, so unless `all_contexts`, only those of other texts are listed.
    """
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    columns = {"block": "long", "keys": f"array<{kind}>", "n_tokens": "array<long>", "n_known": "array<long>", "base_score": "array<double>",
               "score": "array<double>", "unseen": "array<long>", "places": "array<long>", "part": "long", "hashes": "array<long>",
               "mass": "array<double>", "covered": "array<double>"}

    def judge(left: pa.Table, right: pa.Table) -> pa.Table:
        arrays = first_row(left)
        block = Block(arrays)
        texts, length = len(block.sizes), len(block.word)
        none = {c: pa.array([], arrays["keys"].type if c == "keys" else pa.float64() if "double" in t else pa.int64()) for c, t in columns.items() if "array" in t}
        unseen, places, rows = [], [], []
        totals, elsewhere = np.zeros(length, np.int64), np.ones(length, bool)
        for size, tokens, contexts, hashes in block.ngrams(order):
            own = right.filter(pc.equal(right["size"], size)).sort_by("part")
            _, token, place = np.unique(hashes, return_index=True, return_inverse=True)
            # A context is followed by a token each time it occurs; the start occurs as often as the end.
            before = block.before(totals, totals[-1] if size == 2 else 0)
            # Counts are 0 where a text is too short for the size.
            totals, context, p = np.zeros(length, np.int64), np.zeros(length, np.uint64), np.zeros(length)
            answers = unpacked(own)
            totals[tokens], context[tokens] = answers[place], contexts
            seen = totals > 0
            p[seen] = rates.seen_p(size, totals[seen], before[seen])
            if size == 1:
                known = summed(block.text, seen, texts).astype(np.int64)
                base = np.log10((totals + 0.1) / (rates.tokens + 0.1 * (rates.distinct_words + 1)))
                log_p = np.log10(rates.word_p(totals))
            else:
                log_p[seen] = np.log10(p[seen])
                # An n-gram is only seen where all shorter ones at its end are, so each unseen size adds its weight.
                lacking = ~seen & (before > 0)
                unseen.append(context[lacking])
                places.append(block.text[lacking])
            if "first" in own.column_names:
                first, others = (pc.list_flatten(own[c]).to_numpy().astype(bool) for c in ("first", "elsewhere"))
                if size > 1:
                    chosen = tokens[token[first & (answers > 0)]]
                    chosen = chosen if all_contexts else chosen[block.before(elsewhere, True)[chosen]]
                    rows += [one_row(**{"block": -1, **none, **found}) for found in summed_weights(context[chosen], p[chosen], shorter[chosen], groups)]
                elsewhere = np.zeros(length, bool)
                elsewhere[tokens] = others[place]
            shorter = p
        rows.append(one_row(**{
            "block": left["block"][0].as_py(), **none, "part": -1, "keys": arrays["keys"], "n_tokens": block.sizes, "n_known": known,
            "base_score": summed(block.text, base, texts), "score": summed(block.text, log_p, texts),
            "unseen": np.concatenate(unseen).view(np.int64), "places": np.concatenate(places),
        }))
        return pa.concat_tables([pa.Table.from_batches([row]).select(list(columns)) for row in rows])

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(judge, ", ".join(f"{c} {t}" for c, t in columns.items()))


def stored_results(blocks: DataFrame, counts: DataFrame, *settings) -> DataFrame:
    """`block_results` in a table for each half of the blocks, so that shuffle files of one half only take disk at a time."""
    half = F.col("block") < 2**62
    return reduce(DataFrame.unionByName, [stored(block_results(blocks.where(h), counts.where(h), *settings), "block-results") for h in (half, ~half)])


def context_weights(results: DataFrame) -> DataFrame:
    """What a word unseen after a context has its probability after the shorter context multiplied by.

    Columns: part, a range of hashes; hashes of the contexts in it, of all sizes; log_weights.
    """

    def weigh(parts: pa.Table) -> pa.Table:
        hashes, place = np.unique(pc.list_flatten(parts["hashes"]).to_numpy().view(np.uint64), return_inverse=True)
        free, rest = (1 - summed(place, pc.list_flatten(parts[c]).to_numpy(), len(hashes)) for c in ("mass", "covered"))
        # Something is always left to unseen words; rounding must not take it.
        weights = np.log10(np.maximum(free, 1e-15) / np.maximum(rest, 1e-15))
        return pa.Table.from_batches([one_row(part=parts["part"][0].as_py(), hashes=hashes.view(np.int64), log_weights=weights)])

    parts = results.where("block < 0").select("part", "hashes", "mass", "covered")
    return parts.groupBy("part").applyInArrow(weigh, "part long, hashes array<long>, log_weights array<double>")


def with_weights(scores: DataFrame, contexts: DataFrame, groups: int) -> DataFrame:
    """A row for each text: key, n_tokens, n_known, base_score and the whole score."""
    kind = scores.schema["keys"].dataType.elementType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, unseen in zip(batch.column("block").to_pylist(), batch.column("unseen")):
                for part, h in by_range(np.unique(unseen.values.to_numpy().view(np.uint64)), groups):
                    yield one_row(part=part, block=block, hashes=h)

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [one_row(part=left["part"][k].as_py(), block=left["block"][k].as_py(), log_weights=found(left["hashes"][k].values.to_numpy(), right, "log_weights"))
                for k in range(left.num_rows)]
        return pa.Table.from_batches(rows, pa.schema([("part", pa.int64()), ("block", pa.int64()), ("log_weights", pa.list_(pa.float64()))]))

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        row = first_row(left)
        score = row["score"].to_numpy()
        if right.num_rows:
            _, place = np.unique(row["unseen"].to_numpy().view(np.uint64), return_inverse=True)
            weights = pc.list_flatten(right.sort_by("part")["log_weights"]).to_numpy()
            score = score + summed(row["places"].to_numpy(), weights[place], len(score))
        return pa.table({"key": row["keys"], **{c: row[c] for c in ("n_tokens", "n_known", "base_score")}, "score": score})

    asked = scores.select("block", "unseen").mapInArrow(ask, "part long, block long, hashes array<long>")
    answers = asked.groupBy("part").cogroup(contexts.groupBy("part")).applyInArrow(answer, "part long, block long, log_weights array<double>")
    return scores.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add, f"key {kind}, n_tokens long, n_known long, base_score double, score double"
    )


def scored(results: DataFrame, model: BackoffModel, key: str) -> DataFrame:
    """The whole scores of the texts in some results."""
    scores = results.where("block >= 0").select("block", "keys", "n_tokens", "n_known", "base_score", "score", "unseen", "places")
    return with_weights(scores, model.contexts, model.groups).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(model.rates.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def learned(df: DataFrame, learn: Column, key: str, text: str, order: int, whole: bool) -> tuple[DataFrame, BackoffModel]:
    """The results for all texts, and a model of those for which `learn` is true.

    Only a `whole` model has the n-grams and all contexts; others can score just these texts.
    """
    if order < 2:
        raise ValueError("a backoff model needs n-grams of two words at least")
    blocks = stored(token_blocks(df, learn, key, text), "token-blocks", large_rows=True)
    groups = blocks.agg(F.coalesce(F.sum(F.size("codes")), F.lit(0))).first()[0] // GROUP_TOKENS + 1
    # One size after the other, so that their shuffle files never add up.
    sizes = [stored(corpus_counts(asked_counts(blocks, size, groups)), "corpus-counts") for size in range(1, order + 1)]
    counts = reduce(DataFrame.unionByName, sizes)
    rates = learn_rates(counts, order)
    answers = counts.where("block >= 0").select("size", "part", "block", "small", "large", "first", "elsewhere")
    results = stored_results(blocks, answers, rates, order, groups, whole)
    halves = [results.where(F.col("part") % 2 == k) for k in (0, 1)]
    contexts = reduce(DataFrame.unionByName, [stored(context_weights(h), "contexts", large_rows=True) for h in halves])
    ngrams = stored(learned_ngrams(blocks, answers, order, groups), "ngrams", large_rows=True) if whole else None
    return results, BackoffModel(order, groups, rates, ngrams, contexts)


def learn_model(df: DataFrame, text: str = "text", order: int = ORDER) -> BackoffModel:
    """A model of all texts, to score others with."""
    return learned(df, F.lit(True), text, text, order, whole=True)[1]


def score_with(model: BackoffModel, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score texts under a model learned before; the columns are those of `score_texts`."""
    blocks = stored(token_blocks(df, F.lit(False), key, text), "token-blocks", large_rows=True)
    asked = reduce(DataFrame.unionByName, [asked_counts(blocks, size, model.groups) for size in range(1, model.order + 1)])
    counts = stored(known_counts(asked, model.ngrams), "known-counts")
    return scored(stored_results(blocks, counts, model.rates, model.order, model.groups, False), model, key)


def score_texts(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text under a model of the texts for which `learn` is true.

    Returns a row for each row: key, n_tokens, n_known, train_tokens, base_score (smoothed single words) and
    score (the backoff model).  Both are log10 probabilities of the whole text, its end included.  Null and
    empty texts are just an end; where nothing is there to learn from, every token is unknown.
    """
    return scored(*learned(df, learn, key, text, order, whole=False), key)
