"""Phrases whose words occur together more often than apart, mined by partition.

A phrase that occurs often enough in the whole corpus occurs, in at least one of a few
shards, its share of that number.  So every shard is mined completely at a support
lowered in proportion, phrase length by phrase length: a phrase is counted only if all
shorter ones inside it were frequent.  What is frequent in some shard goes on if its
counts in all shards together reach the support; one more pass counts just these, exactly.
Mining moves hashes only, and phrases as text move once they are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import settled
from .hash_sets import HashSet, hash_set

SHARDS = 3
NO_LANGUAGE = "und"

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_PIECE_ENDS + b"\t", b"\n" * len(_PIECE_ENDS) + b" ")
_MINED_BYTES = 1 << 20
_COUNTED_BYTES = 4 << 20
_HELD_HASHES = 4_000_000
_REMEMBERED_WORDS = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


_OF_BYTE = np.array([0 if b in b" \n" else xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _plain(texts: list[bytes]) -> bytes:
    """The texts in lower case, with a space between words and a line end after each piece."""
    return b"\n".join(texts).lower().translate(_PLAIN)


def _hashes(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and piece end in order, and which of them are words.

    Different words may share a hash, so whoever counts by it counts too much at worst.
    """
    text = np.frombuffer(plain, np.uint8)
    end = text == 10
    letter = ~(end | (text == 32))
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    at = np.nonzero(starts | end)[0]
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    sizes = np.diff(at, append=len(text))
    place = np.arange(at[0], len(text)) - np.repeat(at, sizes)
    found = _OF_BYTE[text[at[0] :]]
    found *= np.cumprod(np.full(sizes.max(), _MIX))[place]
    found = np.add.reduceat(found, at - at[0])
    found = (found ^ (found >> np.uint64(32))) * _MIX
    return found ^ (found >> np.uint64(29)), letter[at]


class _Words:
    """Numbers for words, as long as a task remembers them: 0 ends a piece, 1 is no word."""

    def __init__(self):
        self.numbers = {b"\n": 0, b"": 1}

    def read(self, plain: bytes) -> tuple[list[bytes], np.ndarray]:
        """The words and piece ends of a plain text in order, and their numbers."""
        words = plain.replace(b"\n", b" \n ").split(b" ")
        new = list(set(words).difference(self.numbers))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        return words, np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def forget(self) -> None:
        if len(self.numbers) > _REMEMBERED_WORDS:
            self.__init__()


def _chunks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, about ``most_bytes`` together."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py() or b""
            held.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= most_bytes:
                yield lang, held.pop(lang)
                del size[lang]
        if len(held) > 64:
            yield from held.items()
            held, size = {}, {}
    yield from held.items()


def _phrase_hashes(lang: str, hashes: np.ndarray, is_word: np.ndarray, frequent: HashSet | None, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``length`` words: the hash of the phrase at each place, and whether all shorter ones inside are ``frequent``."""
    phrase = (hashes ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _MIX
    possible = is_word
    yield phrase, possible
    for more in range(1, length):
        inner = np.zeros(len(phrase), bool)
        inner[possible] = frequent.holds(phrase[possible])
        possible = inner[:-1] & inner[1:]
        phrase = phrase[:-1]
        phrase = (phrase ^ (phrase >> np.uint64(29)) ^ hashes[more:]) * _MIX
        yield phrase, possible


def _mine(length: int, frequent: Broadcast[HashSet] | None, shards: int):
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(shard, hash, n) of the phrases of ``length`` words in a task's texts; a task belongs to one shard."""
        shard = TaskContext.get().partitionId() % shards
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict(
                {"shard": pa.array(np.full(len(found), shard, np.int32)), "hash": pa.array(found.view(np.int64)), "n": pa.array(n.astype(np.int64))}
            )

        for lang, texts in _chunks(batches, _MINED_BYTES):
            *_, (phrases, possible) = _phrase_hashes(lang, *_hashes(_plain(texts)), frequent and frequent.value, length)
            held.append(phrases[possible])
            size += len(held[-1])
            if size > _HELD_HASHES:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    return mine


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct row, and how often the row occurs."""
    order = np.lexsort(columns)
    starts = np.ones(len(order), bool)
    starts[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    first = np.nonzero(starts)[0]
    return order[first], np.diff(np.append(first, len(order)))


def _count(sent: Broadcast[HashSet], length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(lang, phrase, words, n) of the phrases in ``frequent``, and each language's number of words, as an empty phrase."""
        known, frequent = _Words(), sent.value
        for lang, texts in _chunks(batches, _COUNTED_BYTES):
            plain = _plain(texts)
            words, numbers = known.read(plain)
            real = np.nonzero(numbers != 1)[0]
            numbers = numbers[real]
            phrases, lengths, counts = [b""], [0], [int((numbers > 0).sum())]
            for k, (hashes, possible) in enumerate(_phrase_hashes(lang, *_hashes(plain), frequent, length)):
                at = np.nonzero(possible)[0]
                at = at[frequent.holds(hashes[at])]
                if len(at):
                    first, n = _distinct([numbers[at + i] for i in range(k + 1)])
                    phrases += [b" ".join([words[real[p + i]] for i in range(k + 1)]) for p in at[first].tolist()]
                    lengths += [k + 1] * len(n)
                    counts += n.tolist()
            known.forget()
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(phrases), pa.string()),
                    "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                    "words": pa.array(lengths, pa.int32()),
                    "n": pa.array(counts, pa.int64()),
                }
            )

    return count


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 3, support: int = 10, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``most_words`` words that occurs ``support`` times or more in its language.

    The empty phrase has the number of all words of the language, whatever it is.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    frequent, sent = None, None
    for length in range(1, most_words + 1):
        mined = texts.mapInArrow(_mine(length, sent, shards), "shard int, hash long, n long")
        local = [F.coalesce(F.sum(F.when(F.col("shard") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(shards)]
        n = [F.col(f"n{k}") for k in range(shards)]
        kept = mined.groupBy("hash").agg(*local).filter(F.array_max(F.array(*n)) >= -(-support // shards)).filter(sum(n) >= support)
        found = hash_set(settled(kept.select("hash")))
        if sent:
            sent.unpersist()
        frequent = found if frequent is None else frequent.joined(found)
        sent = send(frequent)
    counted = texts.mapInArrow(_count(sent, most_words), "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | (F.col("words") == 0))


def _part(words, start: int, length) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    most_words: int = 3,
    support: int = 10,
    absorbed_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """The phrases of each language whose parts go together most, best first.

    A phrase of 2 to ``most_words`` words that occurs a times, cut into a first part that
    occurs l times and a rest that occurs r times, scores a * a / (l * r) in millionths,
    rounded down; its lowest-scoring cut counts, the first of equal ones.  A phrase is
    left out if ``absorbed_percent`` of its occurrences or more could lie in one longer
    phrase.  Returns lang, rank, phrase, a, l, r, n (the language's words) and score for
    the first ``per_language`` phrases by score, a and phrase.

    ASCII letters are lower-cased; phrases never span ``.,;:!?`` or a line end.  NULL and
    empty texts have no words, a NULL language is ``und``, repeated rows count each time,
    and other columns are ignored.  Without frequent phrases the result is empty.
    """
    counts = settled(phrase_counts(docs, text_col, lang_col, most_words, support))
    parts = counts.filter("words > 0")
    long = parts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("list"))
    cuts = long.select("lang", "phrase", "a", "words", "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part("list", 1, F.col("k")).alias("first"), F.array_join(F.slice("list", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest")
    )
    scored = settled(
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .select("lang", "phrase", "a", "k", "l", "r", F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))").alias("score"))
    )
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = [(start, size) for size in range(2, most_words) for start in range(1, most_words - size + 2)]
    absorbed = None
    if inner:
        inside = F.array(*(F.when((F.col("words") > size) & (F.col("words") >= start + size - 1), _part("list", start, size)) for start, size in inner))
        absorbed = long.select("lang", "a", F.explode(inside).alias("phrase")).filter("phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        best = best.join(absorbed, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", (F.xxhash64("phrase") % 64).alias("salt"))
    # Ranking inside salted parts first leaves at most 127 times the wanted rows of a language for the last sort.
    near = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).filter(F.col("rank") <= per_language)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= per_language)
    total = counts.filter("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
