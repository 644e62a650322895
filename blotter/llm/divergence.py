"""How the sources of a language differ in the words that they use.

Identical texts are collapsed first: each distinct text of a language is read
once, and its term counts are added to every source as often as the source
holds the text. Pairs of sources are then evaluated over the terms that both
have; what the other terms add follows from how often each count occurs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import broadcast_if_small, stored

#: A run of letters a-z and non-ASCII characters in lower-cased UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xFF]+")
#: Probabilities are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Counts that a task holds before it passes them on.
HELD = 1_000_000
_COUNTS = ["lang", "source", "term", "n", "docs"]


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that mark it.

    A language keeps the terms found in at least ``min_docs`` of its documents.
    A group's probability of a kept term is its count plus one, over all its
    kept counts plus the number of kept terms, in parts of ``PARTS``, rounded
    down, plus one part. The divergence of two probabilities p and q is
    ``(p - q) ** 2 / q``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source, with the divergences summed over all kept terms;
    * part ``term``: the ``top`` terms that the source has and uses more than its language does.

    Null texts, languages and sources count as empty ones. A source without
    terms has its pairs all the same. Ties go to the item that comes first in
    byte order. Repeated rows each count.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    counts = stored(_term_counts(texts), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")).where(
        F.col("docs") >= min_docs).select("lang", "term", "n")
    kept = stored(kept, "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    used = counts.select("lang", "source", "term", "n").join(
        kept.withColumnRenamed("n", "lang_n"), ["lang", "term"])
    used = stored(used, "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "own_terms", "terms", "lang_total"]), "source-groups")
    return _pairs(used, groups).unionByName(_terms(used, groups, top))


def _term_counts(texts: DataFrame) -> DataFrame:
    """Per language, source and term: occurrences ``n`` and documents ``docs``; each distinct text is read once."""
    keyed = texts.withColumn("digest", F.md5("text"))
    copied = stored(
        keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")).groupBy("lang", "digest").agg(
            F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("sources"))
        .where("rows > 1").drop("rows"), "copied-texts")
    small = broadcast_if_small(copied)
    alone = keyed.join(small, ["lang", "digest"], "left_anti").select(
        "lang", "text", F.create_map("source", F.lit(1).cast("long")).alias("sources"))
    one_of_each = keyed.select("lang", "digest", "text").join(small.select("lang", "digest"), ["lang", "digest"]).groupBy(
        "lang", "digest").agg(F.min("text").alias("text")).join(small, ["lang", "digest"])
    return (
        alone.unionByName(one_of_each.select("lang", "text", "sources"))
        .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each task's texts, weighted by how often each source holds them."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def tables() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, docs) in counts.items():
            names = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in (lang, source)]
            yield pa.record_batch([*names, pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                                   pa.array([docs[term] for term in terms], pa.int64())], _COUNTS)

    for batch in batches:
        for lang, text, sources in zip(*(batch[name].to_pylist() for name in ("lang", "text", "sources"))):
            found = Counter(_TERM.findall(text.encode().lower()))
            if not found:
                continue
            for source, copies in sources:
                terms, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                held -= len(terms)
                terms.update(found if copies == 1 else {t: n * copies for t, n in found.items()})
                docs.update(found.keys() if copies == 1 else dict.fromkeys(found, copies))
                held += len(terms)
            if held > HELD:
                yield from tables()
                counts, held = {}, 0
    yield from tables()


def _probability(count: str, total: str, terms: str) -> Column:
    """The parts of ``PARTS`` that a term with this count has; products may pass 64 bits."""
    return F.expr(f"1 + cast({PARTS} as decimal(10,0)) * cast({count} + 1 as decimal(19,0)) div ({total} + {terms})")


def _divergence(p: str, q: str) -> str:
    """SQL for the divergence of p from q as an exact decimal."""
    return f"cast(({p} - {q}) * ({p} - {q}) div {q} as decimal(20,0))"


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source with every other source of its language, over all kept terms.

    A term that one source lacks has the same probability there as any other
    such term. So each source's terms are first taken as if the other lacked
    them all, grouped by count, and shared terms are corrected afterwards.
    """
    known = groups.where("terms > 0").withColumn("absent", _probability("0", "total", "terms"))
    of = lambda side: known.select("lang", *[F.col(c).alias(f"{side}_{c}") for c in ("source", "own_terms", "absent")])
    pairs = of("a").join(of("b"), "lang").where("a_source != b_source")
    by_count = (
        used.groupBy("lang", "source", "n").agg(F.count("*").alias("n_terms"))
        .join(known.select("lang", "source", "total", "terms"), ["lang", "source"])
        .select("lang", "source", "n_terms", _probability("n", "total", "terms").alias("p"))
    )

    def against_absent(side: str, divergence: str) -> DataFrame:
        return pairs.join(by_count.withColumnRenamed("source", f"{side}_source"), ["lang", f"{side}_source"]).select(
            "lang", "a_source", "b_source", F.expr(f"n_terms * {divergence}").alias("value"))

    chance = used.join(known.select("lang", "source", "total", "terms", "absent"), ["lang", "source"]).select(
        "lang", "term", "source", "absent", _probability("n", "total", "terms").alias("p"))
    chance = stored(chance, "term-probabilities")
    side = lambda name: chance.select("lang", "term", *[F.col(c).alias(f"{name}_{c}") for c in ("source", "absent", "p")])
    both_ways = [
        F.struct(F.col(f"{a}_source").alias("a_source"), F.col(f"{b}_source").alias("b_source"), F.expr(
            f"{_divergence(f'{a}_p', f'{b}_p')} - {_divergence(f'{a}_p', f'{b}_absent')}"
            f" - {_divergence(f'{a}_absent', f'{b}_p')} + {_divergence(f'{a}_absent', f'{b}_absent')}").alias("value"))
        for a, b in (("x", "y"), ("y", "x"))]
    shared = side("x").join(side("y"), ["lang", "term"]).where("x_source < y_source").select(
        "lang", F.inline(F.array(*both_ways)))
    rest = known.select("lang", "terms").distinct().join(pairs, "lang").select(
        "lang", "a_source", "b_source",
        F.expr(f"(terms - a_own_terms - b_own_terms) * {_divergence('a_absent', 'b_absent')}").alias("value"))
    parts = [against_absent("a", _divergence("p", "b_absent")), against_absent("b", _divergence("a_absent", "p")), shared, rest]
    summed = [df.groupBy("lang", "a_source", "b_source").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
              for df in parts]
    names = groups.select("lang", F.col("source").alias("a_source")).join(
        groups.select("lang", F.col("source").alias("b_source")), "lang").where("a_source != b_source")
    nothing = names.withColumn("value", F.lit(0).cast("decimal(38,0)"))
    values = nothing
    for part in summed:
        values = values.unionByName(part)
    values = values.groupBy("lang", "a_source", "b_source").agg(F.sum("value").cast("long").alias("value")).select(
        "lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), "value")
    return values.withColumn("rank", _rank())


def _terms(used: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language does, the most telling first."""
    p = used.join(groups.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _probability("n", "total", "terms").alias("p"), _probability("lang_n", "lang_total", "terms").alias("q"))
    marked = p.where("p > q").withColumn("value", F.expr(_divergence("p", "q")).cast("long")).drop("p", "q")
    return marked.withColumn("rank", _rank()).where(F.col("rank") <= top)


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
