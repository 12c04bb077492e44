"""Tell clean documents from junk by how well a language model predicts them.

The model is an interpolated modified Kneser-Ney model of pairs of words, learned from
all trusted documents.  What the discounts of pairs free is dealt out by the number of
different words that each word follows.  Words that hardly any trusted document holds
count as one and the same word, which is then spelled out by a model of the same kind
over runs of up to four characters.

The vocabulary is bounded by ``COMMON_WORDS`` and the spelling by 64**4 runs, so both are
sent to every task, with the most frequent pairs.  All other pairs grow with the corpus:
they stay a distributed table that is joined with those of the documents.  Both sides are
worked through in ``PARTS`` parts, one after another, which needs less disk than all at
once, and reads the texts once more for each.

Most pairs of a text stand in few others.  A trusted document would know all of its own, so
it is measured with the pairs of the others; otherwise no new text could keep up with it.

A document is kept when its perplexity is not above what a given share of the trusted
documents in its language reach, its words don't mostly repeat the one before, which is
easy to predict, and none of its words begins as only those of toxic texts do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import word_beginnings
from logweave.llm.common import corpus_session, shuffles_removed, stored
from logweave.llm.shingles import BREAKS, CASED_LETTERS, hash_words, text_bytes, word_bounds, word_texts
from logweave.session import table_path

ORDER = 4
BITS = 6
# Bytes, and pairs of words, whose counts a task gathers before it passes them on.
FLUSH_BYTES = 1 << 23
FLUSH_PAIRS = 1 << 22
# A word is in the vocabulary if it is at least one in this many of the trusted texts'
# different words and stands in three of them.  ``OTHER`` stands for all other words.
COMMON_WORDS, WORD_TEXTS, OTHER = 500_000, 3, 0
# A pair is sent to all tasks if it is at least one in this many.
COMMON_PAIRS = 500_000
# A pair of words is one number: the first word's, shifted, and the second's.
SHIFT = 20
PARTS = 3
QUANTILE = 0.98
MARGIN = 1.2
# Bytes of usual text added to each document, so that a few odd letters do not
# condemn a very short one.
USUAL_BYTES = 60
# A text repeats itself if more than this part of its words equal the word before.  So many
# other words are added to each text, so that a short one may say a word twice.
REPEATED, OTHER_WORDS = 0.2, 10


def _classes() -> np.ndarray:
    """The class of each byte: letters, capitals, digits, common marks, UTF-8 parts."""
    table = np.zeros(256, dtype=np.uint32)
    table[97:123] = np.arange(1, 27)
    table[65:91], table[48:58] = 27, 28
    for i, marks in enumerate([" ", "\n\r", "\t", ".", ",", "!?", ";:", "'\"", "-_", "()[]{}", "|", "&%$#*@", "/\\"]):
        table[[ord(c) for c in marks]] = 29 + i
    table[0x80:0xC0] = 42 + np.arange(64) % 16
    table[0xC0:0xE0], table[0xE0:0xF0], table[0xF0:] = 58 + np.arange(32) % 3, 61, 62
    return table


CLASSES = _classes()
OUTSIDE = CLASSES[ord("\n")]


def _runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The run ending at each byte; it does not reach past white space or its text."""
    # Classes are told apart from OUTSIDE, so that nothing is zero.  A byte that ends its
    # word or text hands nothing on; any other hands its run on, one place higher.
    classes = CLASSES[data] ^ OUTSIDE
    hands_on = np.where(BREAKS, 0, 1 << BITS).astype(np.uint32)[data]
    hands_on[starts[starts > 0] - 1] = 0
    runs = classes.copy()
    for _ in range(1, ORDER):
        runs[1:] = runs[:-1] * hands_on[:-1] + classes[1:]
    return runs ^ np.uint32(sum(int(OUTSIDE) << (BITS * place) for place in range(ORDER)))


WORD, SPELLING = range(2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of texts that hold each word, by hash, and of character runs, by code."""
    runs, words, size = [], [], 0
    spelling = np.zeros(1 << (BITS * ORDER), dtype=np.int64)

    def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        kinds = np.full(len(keys), kind, dtype=np.int8)
        return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(keys), pa.array(n)], names=["kind", "run", "n"])

    def gathered() -> Iterator[pa.RecordBatch]:
        np.add(spelling, np.bincount(np.concatenate(runs), minlength=len(spelling)), out=spelling)
        yield rows(WORD, *np.unique(np.concatenate(words), return_counts=True))

    for batch in batches:
        data, starts = text_bytes(batch.column(0))
        if len(data):
            first, last = word_bounds(data, starts)
            runs.append(_runs(data, starts))
            word = hash_words(data, first, last, CASED_LETTERS).view(np.int64)
            text = word_texts(first, starts)
            order = np.lexsort((text, word))
            word, text = word[order], text[order]
            new = np.ones(len(word), dtype=bool)
            new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
            words.append(word[new])
            size += len(data)
        if size > FLUSH_BYTES:
            yield from gathered()
            runs, words, size = [], [], 0
    if size:
        yield from gathered()
    seen = np.flatnonzero(spelling)
    yield rows(SPELLING, seen, spelling[seen])


def _cuts(of: dict[int, int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and more; ``of[n]`` things have count n."""
    n = [max(of.get(i, 0), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.05) for i in (1, 2, 3))


def _discounts(counts: DataFrame) -> Callable[[Column], Column]:
    """The discounts for a table's column ``n``."""
    one, two, more = _cuts(dict(counts.where("n <= 4").groupBy("n").count().collect()))
    return lambda n: F.when(n == 1, one).when(n == 2, two).otherwise(more)


def _spelling_bits(runs: DataFrame) -> np.ndarray:
    """-log2 P(last character | the characters before it) of every possible run."""
    counts = {ORDER: runs}
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("run").bitwiseAND((1 << (BITS * order)) - 1)
        counts[order] = stored(
            counts[order + 1].groupBy(shorter.alias("run")).agg(F.count(F.lit(1)).alias("n")), "runs"
        )
    chance = np.full(1, 1.0 / (1 << BITS), dtype=np.float32)
    for order in range(1, ORDER + 1):
        table = counts[order].withColumns(
            {"context": F.shiftright("run", BITS), "less": _discounts(counts[order])(F.col("n"))}
        )
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("freed"))
        joined = table.join(contexts, "context").select(
            "run", "context", ((F.col("n") - F.col("less")) / F.col("total")).alias("own"),
            (F.col("freed") / F.col("total")).alias("rest"),
        ).toPandas()
        # Below, each context's freed share is dealt out by the next shorter context.
        rest = np.ones(1 << (BITS * (order - 1)), dtype=np.float32)
        rest[joined["context"]] = joined["rest"]
        chance = np.tile(chance, (1 << (BITS * order)) // len(chance))
        by_context = chance.reshape(len(rest), -1)
        by_context *= rest[:, None]
        chance[joined["run"]] += joined["own"]
    np.log2(chance, out=chance)
    return np.negative(chance, out=chance).astype(np.float16)


class Model(NamedTuple):
    """What every task knows.

    ``spelling[run]`` is in bits.  ``words`` are the sorted hashes of the vocabulary; a
    word's number is its place there plus one.  By number, ``alone`` is a word's chance by
    the words it follows, ``left`` what the discounts of the pairs that begin with it sum up to, and
    ``after`` the bits that leaving these pairs costs.  ``cuts`` are the discounts.
    ``pairs`` are the most frequent pairs, sorted, and ``held`` the trusted texts that hold
    them.  ``toxic`` are the marks of toxic texts."""

    spelling: np.ndarray
    words: np.ndarray
    alone: np.ndarray
    left: np.ndarray
    after: np.ndarray
    cuts: tuple[float, float, float]
    pairs: np.ndarray
    held: np.ndarray
    toxic: np.ndarray


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands, and whether it does."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class Words(NamedTuple):
    """The words of some texts in order: hash, number in the vocabulary, text, bounds, and the
    places of those that follow another word of their text."""

    hashed: np.ndarray
    number: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    second: np.ndarray


def _words(data: np.ndarray, starts: np.ndarray, vocabulary: np.ndarray) -> Words:
    first, last = word_bounds(data, starts)
    hashed = hash_words(data, first, last, CASED_LETTERS).view(np.int64)
    at, known = _found(vocabulary, hashed)
    text = word_texts(first, starts)
    return Words(hashed, np.where(known, at + 1, OTHER), text, first, last, np.flatnonzero(text[1:] == text[:-1]) + 1)


def _pairs(words: Words) -> np.ndarray:
    """Each pair of neighbouring words as one number."""
    return (words.number[words.second - 1] << SHIFT) | words.number[words.second]


def _pairs_of_part(texts: pa.Array, vocabulary: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of each text that belong to a part: pair, text, and how often it stands there."""
    words = _words(*text_bytes(texts), vocabulary)
    pair, text = _pairs(words), words.text[words.second]
    own = ((pair >> SHIFT) + pair) % PARTS == part
    held, times = np.unique((text[own] << (2 * SHIFT)) | pair[own], return_counts=True)
    return held & ((1 << (2 * SHIFT)) - 1), held >> (2 * SHIFT), times


def _count_pairs(texts: DataFrame, vocabulary: Broadcast, part: int) -> DataFrame:
    """(pair, n): how many ``texts(text)`` hold each pair of a part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size = [], 0

        def gathered() -> pa.RecordBatch:
            counts = np.unique(np.concatenate(pairs), return_counts=True)
            return pa.RecordBatch.from_arrays([*map(pa.array, counts)], names=["pair", "n"])

        for batch in batches:
            pairs.append(_pairs_of_part(batch.column(0), vocabulary.value, part)[0])
            size += len(pairs[-1])
            if size > FLUSH_PAIRS:
                yield gathered()
                pairs, size = [], 0
        if size:
            yield gathered()

    return texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def fit(texts: DataFrame, toxic: DataFrame | None = None) -> tuple[Model, list[DataFrame]]:
    """Learn from all of ``texts(text)``: the model, and for each part a table (pair, n) of the
    texts that hold a pair.

    ``toxic(text, lang)`` are examples of toxic texts; without them, no text counts as toxic.
    With them, ``texts`` need their ``lang`` too.
    """
    spark = texts.sparkSession
    counts = stored(
        texts.select("text").mapInArrow(_count, "kind byte, run long, n long").groupBy("kind", "run").agg(F.sum("n").alias("n")),
        "word-and-run-counts",
    )
    words = counts.where(F.col("kind") == WORD)
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where((F.col("n") >= WORD_TEXTS) & (F.col("n") * COMMON_WORDS >= total)).select("run").toPandas()
    vocabulary = np.sort(common["run"].to_numpy(dtype=np.int64))

    held = spark.sparkContext.broadcast(vocabulary)
    parts = [stored(_count_pairs(texts, held, part), "pairs") for part in range(PARTS)]
    pairs = reduce(DataFrame.union, parts)
    cuts = _cuts(dict(pairs.where("n <= 4").groupBy("n").count().collect()))
    less = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    begun = pairs.groupBy(F.shiftright("pair", SHIFT).alias("word")).agg(F.sum("n").alias("n"), F.sum(less).alias("left")).toPandas()
    ended = pairs.groupBy(F.col("pair").bitwiseAND((1 << SHIFT) - 1).alias("word")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    every = int(begun["n"].sum())
    frequent = pairs.where(F.col("n") * COMMON_PAIRS >= every).toPandas().sort_values("pair")

    left, after = np.ones(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    left[begun["word"]] = begun["left"]
    after[begun["word"]] = np.log2(begun["n"] / begun["left"])
    follows = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    follows[ended["word"]] = ended["n"]
    own = np.array([0.0, *_cuts(dict(enumerate(np.bincount(follows, minlength=5)[:5])))])[np.minimum(follows, 3)]
    alone = (follows - own + own.sum() / len(own)) / follows.sum() if len(ended) else np.full(len(own), 1 / len(own))
    model = Model(
        _spelling_bits(counts.where(F.col("kind") == SPELLING).select("run", "n")), vocabulary, alone, left, after, cuts,
        frequent["pair"].to_numpy(dtype=np.int64), frequent["n"].to_numpy(dtype=np.int64),
        np.empty(0, dtype=np.int64) if toxic is None else word_beginnings.find_marks(toxic, texts),
    )
    return model, parts


def _gain(pair: np.ndarray, n: np.ndarray, model: Model) -> np.ndarray:
    """Bits that a pair saves if ``n`` texts hold it, against one that none holds."""
    more = n - np.array([0.0, *model.cuts])[np.minimum(n, 3)]
    return np.log2(1 + more / (model.left[pair >> SHIFT] * model.alone[pair & ((1 << SHIFT) - 1)]))


def _measure(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: bits as if all but the most frequent pairs were new, the same without one
    of the texts that hold each pair, bytes, and whether it repeats itself."""
    data, starts = text_bytes(texts)
    if not len(data):
        none = np.zeros(len(texts))
        return none, none, none.astype(np.int64), none.astype(bool)
    upto = np.zeros(len(data) + 1)
    np.cumsum(model.spelling[_runs(data, starts)], dtype=np.float64, out=upto[1:])
    words = _words(data, starts, model.words)
    number, text, second = words.number, words.text, words.second
    bits = -np.log2(model.alone[number])
    bits[second] += model.after[number[second - 1]]
    bits -= np.where(number == OTHER, 0, upto[words.last] - upto[words.first])
    by_text = lambda places, weights=None: np.bincount(text[places], weights=weights, minlength=len(texts))
    total = np.diff(upto[starts]) + by_text(slice(None), bits)
    pair = _pairs(words)
    at, known = _found(model.pairs, pair)
    at, pair, place = at[known], pair[known], second[known]
    seen, others = (by_text(place, _gain(pair, model.held[at] - without, model)) for without in (0, 1))
    repeats = by_text(second[words.hashed[second] == words.hashed[second - 1]])
    repetitive = repeats > REPEATED * (by_text(slice(None)) + OTHER_WORDS)
    return total - seen, total - others, np.diff(starts), repetitive


def measured(docs: DataFrame, model: Model, parts: list[DataFrame]) -> DataFrame:
    """(doc_id, bits, others, bytes, repetitive, toxic) of ``docs(doc_id, text, lang)``, one
    row for each id.  ``others`` are the bits of a text that the model has learned from, by the pairs
    of the other texts."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select("doc_id", "text", "lang")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = word_beginnings.marked(batch.column(1), batch.column(2), held.value.toxic)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (*_measure(batch.column(1), held.value), toxic))],
                names=["doc_id", "bits", "others", "bytes", "repetitive", "toxic"],
            )

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = (batch.column(i).to_numpy() for i in (0, 1))
            new = ~_found(held.value.pairs, pair)[1]
            pair, n = pair[new], n[new]
            saved = (pa.array(_gain(pair, n - without, held.value), pa.float32()) for without in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(pair), *saved], names=["pair", "seen", "others"])

    def saved(part: int) -> DataFrame:
        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair, text, times = _pairs_of_part(batch.column(1), held.value.words, part)
                new = ~_found(held.value.pairs, pair)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[new])), pa.array(pair[new]), pa.array(times[new], pa.int32())],
                    names=["doc_id", "pair", "times"],
                )

        known = parts[part].mapInArrow(gains, "pair long, seen float, others float")
        return (
            docs.mapInArrow(listed, f"doc_id {kind}, pair long, times int")
            .join(known.hint("merge"), "pair")
            .groupBy("doc_id")
            .agg(*(F.sum(-F.col("times") * F.col(c)).alias(c) for c in ("seen", "others")))
        )

    nothing = F.lit(0).cast("long"), F.lit(False), F.lit(False)
    every = docs.mapInArrow(
        totals, f"doc_id {kind}, bits double, others double, bytes long, repetitive boolean, toxic boolean"
    )
    for part in range(PARTS):
        every = every.union(stored(saved(part), "saved-bits").select("doc_id", "seen", "others", *nothing))
    return every.groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in ("bits", "others", "bytes")), *(F.max(c).alias(c) for c in ("repetitive", "toxic"))
    )


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def perplexities(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None) -> DataFrame:
    """(id, trusted, perplexity, repetitive, toxic) of ``docs(doc_id, text, lang)``: per byte, null for empty texts."""

    def texts(ids: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text", "lang").join(ids.hint("merge"), "doc_id", "left_semi").select("text", "lang")

    learned = fit(stored(texts(trusted), "trusted-texts"), None if toxic is None else texts(toxic))
    own = trusted.distinct().select("doc_id", F.lit(True).alias("trusted")).hint("merge")
    sizes = measured(docs, *learned).join(own, "doc_id", "left")
    bits = F.when(F.col("trusted"), F.col("others")).otherwise(F.col("bits"))
    sizes = stored(sizes.withColumn("bits", bits).drop("others"), "document-bits")
    bits, size = sizes.where("trusted").agg(F.sum("bits"), F.sum("bytes")).first()
    usual = USUAL_BYTES * bits / size if size else 0.0
    mean = (F.col("bits") + usual) / (F.col("bytes") + USUAL_BYTES)
    perplexity = F.when(F.col("bytes") > 0, F.pow(F.lit(2.0), mean)).alias("perplexity")
    return sizes.select(F.col("doc_id").alias("id"), "trusted", perplexity, "repetitive", "toxic")


def judged(
    docs: DataFrame, trusted_ids: DataFrame, columns: list[str] | None = None, toxic_ids: DataFrame | None = None
) -> DataFrame:
    """``docs(doc_id, text, lang, ...)`` with perplexity, threshold, repetitive,
    toxic and keep.

    ``trusted_ids(doc_id)`` names the documents to learn from; they grow with the corpus
    and are joined by shuffle whatever their size.  Each language with trusted
    documents has a threshold of its own; the others share the threshold of all.  ``toxic_ids(doc_id)`` names examples
    of toxic texts; documents with words that mark such texts are rejected.  Without any
    trusted document every text is kept.  Empty and null texts hold nothing to keep and are rejected.  Rows with
    the same id are judged together, as one text.  Columns of the added names are replaced;
    all others are kept, whatever their names.
    """
    spark = corpus_session(docs.sparkSession)
    docs = docs.drop("perplexity", "threshold", "repetitive", "toxic", "keep")
    columns = columns or docs.columns
    trusted = trusted_ids.select("doc_id").hint("merge")
    level = F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN
    with shuffles_removed(spark):
        scores = perplexities(docs, trusted, toxic_ids)
        languages = docs.select(F.col("doc_id").alias("id"), "lang")
        learned = stored(languages.join(scores.where("trusted"), "id").select("lang", "perplexity"), "trusted-scores")
        overall = learned.agg(level).first()[0]
        own = stored(learned.where("lang IS NOT NULL").groupBy("lang").agg(level.alias("threshold")), "thresholds")
    threshold = F.coalesce("own.threshold", F.lit(float("inf") if overall is None else overall))
    keep = (F.col("scores.perplexity") <= threshold) & ~F.col("scores.repetitive") & ~F.col("scores.toxic")
    return (
        docs.select(*map(_quoted, dict.fromkeys([*columns, "doc_id", "lang"]))).alias("docs")
        .join(scores.alias("scores"), F.col("docs.doc_id").eqNullSafe(F.col("scores.id")))
        .join(own.alias("own"), F.col("docs.lang") == F.col("own.lang"), "left")
        .select(
            *(F.col(f"docs.{_quoted(c)}") for c in columns), "scores.perplexity", threshold.alias("threshold"),
            "scores.repetitive", "scores.toxic", F.coalesce(keep, F.lit(False)).alias("keep"),
        )
    )


def trusted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return spark.read.parquet(table_path(folder, "labels")).where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled toxic."""
    return spark.read.parquet(table_path(folder, "labels")).where("toxic = 1").select("doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity, threshold and decision for each of the ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return judged(docs, trusted_labels(spark, folder), ["doc_id", "lang"], toxic_labels(spark, folder))


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents the model finds too surprising, repetitive or toxic."""
    return judged(docs, trusted_labels(spark, folder), toxic_ids=toxic_labels(spark, folder)).where("keep").select(*map(_quoted, docs.columns))
