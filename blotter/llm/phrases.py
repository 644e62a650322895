"""Phrases whose words stand together more often than apart.

Counts are kept as stripes: each prefix has a counter of the words that follow
it. Tasks fill stripes of their own and pass them on whole, packed with others
of the same bucket; then they are merged entry by entry. From the merged stripes
come the longer phrases, the totals of each phrase's parts, and how much of a
phrase is taken up by a longer one. Merged entries are rows, so a common prefix
with very many next words never has to fit in one place.

A first reading of the texts adds up small counters, each shared by several
phrases of any length. Stripes leave out what a counter shows to be rare.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import stored

#: Stripe entries that a task holds before it passes them on, and bytes of text that it splits at once.
HELD = 500_000
BLOCK = 1 << 20
#: Least and greatest number of counters, as powers of two. A corpus that fills the greatest number has more
#: phrases counted than needed; the exact counts decide all the same.
FEWEST, MOST = 20, 27
#: Counters that are added up together, as a power of two.
SLICE = 16
#: Stripes travel in so many buckets per language, or in one for 64 MB of text if that is more.
BUCKETS = 512

#: Punctuation and line ends part phrases; a byte that no UTF-8 text has stands for them.
_CUT = b"\xff"
_BYTES = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def collocations(docs: DataFrame, max_words: int = 4, min_count: int = 30, absorbed: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The strongest phrases of two to ``max_words`` words of each language.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases
    lie within a piece and are found at least ``min_count`` times, overlaps
    included. A phrase is cut in two where the parts hold together least:
    ``score`` is 2,000,000 times its count ``a`` over the sum of the parts'
    counts ``l`` and ``r``, rounded down, the lowest of all cuts (the first of
    equals). A phrase goes if a longer one that contains it has at least
    ``absorbed`` percent of its count.

    Returns ``lang`` (``und`` for null), ``rank`` from 1 to ``top``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Ties go to
    the more frequent phrase, then to byte order. Null and empty texts add nothing.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    common = _common(texts, max_words, min_count, size)
    stripes = stored(_merged(texts, max_words, min_count, common, max(BUCKETS, size >> 26)), "phrase-stripes")
    totals = stripes.where("word = ''").select("lang", "n")
    phrase = F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "word")
    counts = stored(stripes.where("word <> ''").select("lang", phrase.alias("phrase"), F.col("n").alias("a")), "phrase-counts")

    split = F.split("phrase", " ")
    phrases = counts.withColumn("words", split).where(F.size("words") > 1)
    part = lambda start, words: F.array_join(F.slice("words", start, words), " ")
    length = F.size("words")
    taken = phrases.select("lang", "a", F.explode(F.array(part(1, length - 1), part(2, length - 1))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(taken, ["lang", "phrase"], "left").where(
        f"longer is null or {_big(100)} * longer < {_big(absorbed)} * a")
    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, length).alias("rest"))
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)) for side, name in (("first", "l"), ("rest", "r"))]
    weakest = F.min(F.struct(F.expr(f"{_big(2_000_000)} * a div (l + r)").alias("score"), "cut", "l", "r"))
    scored = cuts.join(sides[0], ["lang", "first"]).join(sides[1], ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        weakest.alias("weakest")).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _big(number: int) -> str:
    """SQL for a number whose products may pass 64 bits."""
    return f"cast({number} as decimal(19,0))"


def _merged(texts: DataFrame, max_words: int, min_count: int, common: np.ndarray, buckets: int) -> DataFrame:
    """Stripes of frequent phrases of up to ``max_words`` words, all tasks' merged.

    Single words have an empty prefix; the entry with an empty word counts all words.
    A task merges one bucket after the other and holds each entry once.
    """

    def stripes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, _Stripes] = {}
        for frame in frames:
            for lang, of_lang in frame.groupby("lang")["text"]:
                own = found.setdefault(lang, _Stripes(lang, max_words))
                for block in _blocks(of_lang):
                    own.add(block, common)
                    if own.held() > HELD:
                        yield own.packed(buckets)
                        own = found[lang] = _Stripes(lang, max_words)
        for own in found.values():
            yield own.packed(buckets)

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged, held, current = [], {}, None
        for frame in frames:
            for lang, bucket, lines in zip(frame["lang"], frame["bucket"], frame["stripes"]):
                if current != (lang, bucket):
                    merged += _frequent(current, held, min_count)
                    held, current = {}, (lang, bucket)
                    if len(merged) > HELD:
                        yield pd.DataFrame(merged, columns=columns)
                        merged = []
                for stripe in lines.split("\n"):
                    prefix, *entries = stripe.split("\t")
                    counts = held.setdefault(prefix, {})
                    for entry in entries:
                        word, _, n = entry.partition(" ")
                        counts[word] = counts.get(word, 0) + int(n)
        yield pd.DataFrame(merged + _frequent(current, held, min_count), columns=columns)

    columns = ["lang", "prefix", "word", "n"]
    packed = texts.where("text is not null").mapInPandas(stripes, "lang string, bucket int, stripes string")
    by_bucket = packed.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
    return by_bucket.mapInPandas(merge, "lang string, prefix string, word string, n long")


def _frequent(bucket: tuple[str, int] | None, stripes: dict[str, dict[str, int]], min_count: int) -> list[tuple]:
    """Entries of a bucket's merged stripes that reach ``min_count``, and the count of all words."""
    return [(bucket[0], prefix, word, n) for prefix, counts in stripes.items() for word, n in counts.items()
            if n >= min_count or word == ""]


def _blocks(texts: pd.Series) -> Iterator[list[bytes]]:
    """The words of the texts, about ``BLOCK`` bytes at a time, with a mark between pieces."""
    held, size = [], 0
    for text in texts:
        data, start = text.encode().translate(_BYTES), 0
        while start < len(data):
            cut = data.find(_CUT, start + BLOCK)
            held.append(data[start:cut if cut >= 0 else len(data)])
            size += len(held[-1])
            start += len(held[-1])
            if size >= BLOCK:
                yield _words(held)
                held, size = [], 0
    if held:
        yield _words(held)


def _words(pieces: list[bytes]) -> list[bytes]:
    return _CUT.join(pieces).replace(_CUT, b" \xff ").split()


class _Words(dict):
    """The number of each word that a task has met in a language, and the words' hashes; 0 parts pieces."""

    def __init__(self, lang: str):
        super().__init__({_CUT: 0})
        self.lang, self.seed, self.hashes = lang, xxhash.xxh32_intdigest(lang.encode()), array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed) | 1)
        return number

    def phrases(self, words: list[bytes], max_words: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each word's number, and per length the hashes of the phrases that begin at each word; 0 across a cut."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        single = np.frombuffer(self.hashes, np.uint64)[numbers]
        hashes = [single]
        for length in range(2, max_words + 1):
            shorter, last = hashes[-1][:-1], single[length - 1:]
            hashes.append(np.where((shorter > 0) & (last > 0), _longer(shorter, last), np.uint64(0)))
        return numbers, hashes


def _longer(shorter: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all words but the last and of the last word."""
    mixed = (shorter * np.uint64(0x9E3779B97F4A7C15)) ^ (last >> np.uint64(7))
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F) | np.uint64(1)


class _Stripes(_Words):
    """A task's stripes of one language."""

    def __init__(self, lang: str, max_words: int):
        super().__init__(lang)
        self.counts: list[Counter] = [Counter() for _ in range(max_words)]
        self.total = 0

    def held(self) -> int:
        """Words and entries in memory."""
        return len(self) + sum(map(len, self.counts))

    def add(self, words: list[bytes], common: np.ndarray) -> None:
        """Count the phrases of a run of words that may be frequent: so may be both phrases of one word less."""
        numbers, hashes = self.phrases(words, len(self.counts))
        self.total += int(np.count_nonzero(numbers))
        frequent = np.ones(len(numbers) + 1, bool)
        for length, (of_length, counts) in enumerate(zip(hashes, self.counts), 1):
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (of_length > 0))
            at = at[_is_common(common, of_length[at])]
            counts.update(zip(*(numbers[at + i].tolist() for i in range(length))))
            frequent = np.zeros(len(of_length), bool)
            frequent[at] = True

    def packed(self, buckets: int) -> pd.DataFrame:
        """A row per bucket with a line for each stripe: the prefix, then each next word with its count."""
        words = [word.decode(errors="replace") for word in self]
        single = np.frombuffer(self.hashes, np.uint64)
        lines: defaultdict[int, list[str]] = defaultdict(list, {0: [f"\n\t {self.total}"]})
        for length, counts in enumerate(self.counts, 1):
            if not counts:
                break
            phrases = np.array(list(counts), np.int64)
            hashes = single[phrases[:, 0]]
            for place in range(1, length - 1):
                hashes = _longer(hashes, single[phrases[:, place]])
            # The more buckets there are, the more of them share the stripe of a common prefix.
            share = (single[phrases[:, -1]] >> np.uint64(20)) % np.uint64(buckets // BUCKETS)
            bucket = ((hashes >> np.uint64(20)) + share) % np.uint64(buckets)
            order = np.lexsort((*phrases.T[::-1], bucket))
            numbers = np.fromiter(counts.values(), np.int64, len(counts))
            stripe = None
            for place, (*prefix, word), n in zip(bucket[order].tolist(), phrases[order].tolist(), numbers[order].tolist()):
                if stripe != (place, prefix):
                    stripe = place, prefix
                    lines[place].append("\n" + " ".join([words[i] for i in prefix]))
                lines[place].append(f"\t{words[word]} {n}")
        return pd.DataFrame({"lang": self.lang, "bucket": list(lines), "stripes": ["".join(of)[1:] for of in lines.values()]})


def _is_common(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the counters of these hashes reach the wanted count; ``common`` has a bit for each."""
    place = hashes >> np.uint64(64 - 3 - int(len(common)).bit_length() + 1)
    return (common[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _common(texts: DataFrame, max_words: int, min_count: int, size: int) -> np.ndarray:
    """A bit for each counter that reaches ``min_count`` over all phrases of up to ``max_words`` words.

    There is about one counter for 16 bytes of text (``size`` in all). Tasks count no further
    than needed; their counters are added up slice by slice, and only bits
    reach the driver.
    """
    bits = min(max(FEWEST, (size // 16).bit_length()), MOST)
    enough = min(min_count, 255)
    # Added up in two steps, so that no task gets the counters of all others: first those of about 32 GB of text.
    parts = 1 + (size >> 35)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, words = np.zeros(1 << bits, np.uint8), {}
        for frame in frames:
            for lang, of_lang in frame.groupby("lang")["text"]:
                for block in _blocks(of_lang):
                    own = words.setdefault(lang, _Words(lang))
                    hashes = np.concatenate(own.phrases(block, max_words)[1])
                    places, counts = np.unique(
                        (hashes[hashes > 0] >> np.uint64(64 - bits)).astype(np.uint32), return_counts=True)
                    counters[places] = np.minimum(counters[places] + counts, enough)
                    if len(own) > HELD:
                        del words[lang]
        slices = counters.reshape(-1, 1 << SLICE)
        for i in np.flatnonzero(slices.any(axis=1)).tolist():
            yield pd.DataFrame({"slice": [i], "part": [TaskContext.get().partitionId() % parts],
                                "counters": [zlib.compress(slices[i].tobytes(), 1)]})

    def add_up(rows: pd.DataFrame) -> np.ndarray:
        whole = np.zeros(1 << SLICE, np.int64)
        for counters in rows["counters"]:
            whole += np.frombuffer(zlib.decompress(counters), np.uint8)
        return np.minimum(whole, enough).astype(np.uint8)

    def partly(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": rows["slice"][:1], "counters": [zlib.compress(add_up(rows).tobytes(), 1)]})

    def reached(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": rows["slice"][:1], "bits": [np.packbits(add_up(rows) >= enough, bitorder="little").tobytes()]})

    slices = (
        texts.where("text is not null").mapInPandas(count, "slice int, part int, counters binary")
        .groupBy("slice", "part").applyInPandas(partly, "slice int, counters binary")
        .groupBy("slice").applyInPandas(reached, "slice int, bits binary")
    )
    common = np.zeros((1 << bits - SLICE, 1 << SLICE - 3), np.uint8)
    for row in slices.toLocalIterator():
        common[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return common.ravel()
