"""Find credentials in whole texts through an inverted index of trigrams.

Each rule's regular expression gives a Boolean query over trigrams that any match
contains.  The index lists, for the trigrams that rules ask for, the documents that
hold them; intersecting the lists gives each rule's candidates, and only their texts
are searched.  Rules without mandatory trigrams search every text.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.llm.credential_rules import ANY, RULES, Rule, trigram_query
from logweave.session import table_path

SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """All matches of a rule, leftmost first and without overlap, as (start, rank, end, kind).

    Positions are code points, counted over the text before, between and in the
    matches.  Matches whose group is too short are left out afterwards, so they still
    use up their text.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), whole.alias("found"), counted.alias("counted")
    )
    step = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        fits = F.length(piece["counted"]) >= rule.least
        return F.struct(
            end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")
        )

    return F.when(text.rlike(rule.pattern), F.aggregate(pieces, step, add, lambda done: done["spans"])).otherwise(
        F.array().cast(SPAN)
    )


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The postings (trigram, doc_id) of the given lower-case trigrams in ``docs(doc_id, text)``."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = lower.select("doc_id", *(F.contains("lower", F.lit(t)).alias(f"has{i}") for i, t in enumerate(trigrams)))
    present = F.array_compact(F.array(*(F.when(F.col(f"has{i}"), F.lit(t)) for i, t in enumerate(trigrams))))
    return held.select(F.explode(present).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document fulfils."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def fulfilled(rule: Rule) -> Column:
        options = [
            F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(needed))))) == len(needed)
            for needed in trigram_query(rule.pattern)
        ]
        return F.when(F.exists(F.array(*options), lambda x: x), F.lit(rule.kind))

    kinds = F.array_compact(F.array(*map(fulfilled, rules)))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs(doc_id, text, ...)``.

    Spans are sorted by start and then by the order of the rules.  Null and empty
    texts have none.  Repeated rows are searched and returned each.
    """
    corpus_session(docs.sparkSession)
    ranks = {rule.kind: i for i, rule in enumerate(rules)}
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    indexed = [r for r in rules if trigram_query(r.pattern) != ANY]
    plain = [r for r in rules if r not in indexed]
    none = F.array().cast(SPAN)

    everywhere = F.concat(none, *(spans(F.col("text"), r, ranks[r.kind]) for r in plain))
    found = docs.select("doc_id", "content", F.coalesce(everywhere, none).alias("spans"))
    if indexed:
        trigrams = sorted({t for r in indexed for needed in trigram_query(r.pattern) for t in needed})
        matching = stored(candidates(trigram_index(docs, trigrams), indexed), "secret-candidates")
        verified = F.concat(none, *(
            F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r, ranks[r.kind])).otherwise(none)
            for r in indexed
        ))
        more = stored(
            docs.join(matching, "doc_id")
            .select("doc_id", "content", verified.alias("more"))
            .where(F.size("more") > 0)
            .dropDuplicates(["doc_id", "content"]),
            "secret-spans",
        )
        found = found.join(more, ["doc_id", "content"], "left").select(
            "doc_id", F.concat("spans", F.coalesce("more", none)).alias("spans")
        )
    return found.select("doc_id", F.array_sort("spans").alias("spans"))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in each of the ``documents``, with counts of the base kinds."""
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")))
    base = [rule.kind for rule in RULES[:3]]
    of_kinds = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(listed(of_kinds(base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
