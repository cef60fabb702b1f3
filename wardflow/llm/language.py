"""Language identification by unigram pieces, summed over all segmentations.

Each language is a distribution over the pieces of a fixed public vocabulary.  A
word's probability is the sum over every way to cut it into pieces, which a
forward pass gives without listing them; a text's is the product over its words.
The distributions are fitted by expectation maximisation to word counts of a
bounded sample of labelled texts.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm import words

LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
UNKNOWN = "und"
#: Words scored together, and words whose scores a worker keeps.
CHUNK = 4096
KEPT = 200_000
FLAGS = 1 << 20


def vocabulary_pieces(path: str | None = None) -> list[str]:
    """Lower-cased pieces of letters of a sentencepiece model, by default the one in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == WORD_START or LETTERS.fullmatch(p.removeprefix(WORD_START)))


def _codes(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of letters, with the mark of a word's start, padded with 0."""
    size = np.array([len(w) + 1 for w in batch])
    codes = np.zeros((len(batch), size.max()), np.uint64)
    flat = np.frombuffer("".join(WORD_START + w for w in batch).encode("utf-32-le"), np.uint32)
    codes[np.arange(codes.shape[1]) < size[:, None]] = flat
    return codes, size


class Pieces:
    """Finds vocabulary pieces in words; id 0 is a character that no piece covers."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        size = np.array([len(p) for p in pieces])
        codes = np.zeros((len(pieces), self.longest), np.uint64)
        codes[np.arange(self.longest) < size[:, None]] = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        hashes = self._sums(codes)[np.arange(len(pieces)), size]
        order = np.argsort(hashes)
        self.hashes, self.count = hashes[order], len(pieces) + 1
        self.flags = np.zeros(FLAGS, bool)
        self.flags[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _sums(codes: np.ndarray) -> np.ndarray:
        up, _ = words.powers(codes.shape[1] + 1)
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum(words.mix(codes) * up[1 : codes.shape[1] + 1], axis=1, out=out[:, 1:])
        return out

    def ending(self, codes: np.ndarray, size: np.ndarray):
        """For each end in the words and each length: the words that have a piece there, and its id."""
        sums, (_, down) = self._sums(codes), words.powers(codes.shape[1] + 1)
        for end in range(1, codes.shape[1] + 1):
            row, alive = [], size >= end
            for n in range(1, min(end, self.longest) + 1):
                h = (sums[:, end] - sums[:, end - n]) * down[end - n]
                at = np.flatnonzero(alive & self.flags[(h >> np.uint64(44)).astype(np.int64)])
                key = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
                same = self.hashes[key] == h[at]
                at, ids = at[same].astype(np.int32), key[same].astype(np.int32) + 1
                if n == 1:
                    every = np.zeros(len(codes), np.int32)
                    every[at] = ids
                    at = np.flatnonzero(alive).astype(np.int32)
                    ids = every[at]
                row.append((at, ids))
            yield end, row


def _forward(pieces: Pieces, chance: np.ndarray, batch: list[str]) -> np.ndarray:
    """Logarithm of each word's probability in each language (columns of ``chance``)."""
    codes, size = _codes(batch)
    recent = [np.ones((len(batch), chance.shape[1]))]  # sums that end at the latest places, latest first
    scale, out = np.zeros(len(batch)), np.zeros((len(batch), chance.shape[1]))
    for end, row in pieces.ending(codes, size):
        total = np.zeros_like(recent[0])
        for back, (at, ids) in enumerate(row):
            total[at] += recent[back][at] * chance[ids]
        recent = [total, *recent[: pieces.longest - 1]]
        over = size == end
        out[over] = np.log(np.maximum(total[over], 1e-300)) + scale[over, None]
        if end % 16 == 0:  # keeps long words within the range of floats
            top = np.maximum(np.max([r.max(axis=1) for r in recent], axis=0), 1e-300)
            recent = [r / top[:, None] for r in recent]
            scale += np.log(top)
    return out


def fit_language(pieces: Pieces, counts: dict[str, int], rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from its word counts."""
    longest = 40  # longer words are too rare to shape a language's pieces
    batch = sorted((w for w in counts if len(w) < longest), key=len)
    weight = np.array([counts[w] for w in batch], float)
    chunks = []
    for i in range(0, len(batch), CHUNK):
        codes, size = _codes(batch[i : i + CHUNK])
        chunks.append((list(pieces.ending(codes, size)), size, weight[i : i + CHUNK]))
    chance = np.full(pieces.count, 1.0 / pieces.count)
    for _ in range(rounds):
        expected = np.zeros(pieces.count)
        for ends, size, n in chunks:
            before = np.zeros((len(size), size.max() + 1))
            before[:, 0] = 1
            for end, row in ends:
                for back, (at, ids) in enumerate(row, 1):
                    before[at, end] += before[at, end - back] * chance[ids]
            after = np.zeros_like(before)
            after[np.arange(len(size)), size] = n / np.maximum(before[np.arange(len(size)), size], 1e-300)
            for end, row in reversed(ends):
                for back, (at, ids) in enumerate(row, 1):
                    part = chance[ids] * after[at, end]
                    after[at, end - back] += part
                    np.add.at(expected, ids, before[at, end - back] * part)
        chance = expected + 0.05
        chance /= chance.sum()
    return chance


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chance: np.ndarray  # piece by language
    known: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def word_scores(self, w: words.Words, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per word its logarithmic probability by language, and its letters; words of earlier texts are kept."""
        keys = hashes.tolist()
        if len(self.known) > KEPT:
            self.known.clear()
        new = [(k, w.word(i).decode("utf-8", "replace").lower()) for k, i in zip(keys, first.tolist(), strict=True) if k not in self.known]
        runs = sorted({r for _, text in new for r in LETTERS.findall(text)}, key=len)
        scored = {}
        for i in range(0, len(runs), CHUNK):
            part = runs[i : i + CHUNK]
            scored.update(zip(part, _forward(self.pieces, self.chance, part), strict=True))
        fresh = {}
        for k, text in new:
            row = np.zeros(len(self.languages) + 1)
            for r in LETTERS.findall(text):
                row[:-1] += scored[r]
                row[-1] += len(r) if r.isascii() else sum(map(str.isalpha, r))  # fractions and powers are no letters
            fresh[k] = row
        rows = [fresh.get(k) if k in fresh else self.known[k] for k in keys]
        self.known.update(fresh)
        return np.array(rows).reshape(len(keys), len(self.languages) + 1)

    def score(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Most likely language and its probability for each text; ``und`` for a text without letters."""
        names, scores = [], []
        for w in words.read_words(texts, words.LETTERS_AND_DIGITS):
            total = np.zeros((len(w.bounds) - 1, len(self.languages) + 1))
            if len(w.hashes):
                unique, first, of = np.unique(w.hashes, return_index=True, return_inverse=True)
                rows = self.word_scores(w, unique, first)[of]
                full = np.flatnonzero(np.diff(w.bounds))
                total[full] = np.add.reduceat(rows, w.bounds[full], axis=0)
            likely = np.exp(total[:, :-1] - total[:, :-1].max(axis=1, keepdims=True))
            best = likely.argmax(axis=1)
            share = likely.max(axis=1) / likely.sum(axis=1)
            lettered = total[:, -1] > 0
            names += [self.languages[b] if x else UNKNOWN for b, x in zip(best, lettered, strict=True)]
            scores += np.where(lettered, share, 0.0).tolist()
        return names, scores


def train_languages(labelled: DataFrame, vocabulary: str | None = None, texts: int = 400) -> LanguageModel | None:
    """A model from ``text`` and ``lang``, fitted to about ``texts`` texts of each language.

    The sample is drawn by a hash of the text.  Rows with a NULL text or language
    are left out; without any labelled row there is no model.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= share[F.col("lang")] * (1 << 30))
    runs = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    pieces = Pieces(vocabulary_pieces(vocabulary))
    shared = labelled.sparkSession.sparkContext.broadcast(pieces)

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        chance = fit_language(shared.value, dict(zip(counts["word"], counts["count"], strict=True)))
        return pd.DataFrame({"lang": counts["lang"].iloc[:1], "chance": [chance.tobytes()]})

    # a language's sample is bounded, so its words fit in one task
    fitted = runs.groupBy("lang", "word").count().groupBy("lang").applyInPandas(fit, "lang string, chance binary")
    chances = {r["lang"]: np.frombuffer(r["chance"]) for r in fitted.collect()}
    languages, untold = sorted(sizes), np.full(pieces.count, 1 / pieces.count)
    return LanguageModel(languages, pieces, np.stack([chances.get(lang, untold) for lang in languages], axis=1))


def identify_language(docs: DataFrame, model: LanguageModel | None, column: str = "language") -> DataFrame:
    """Adds ``column`` (replaced if ``docs`` has it): ``name`` and ``score`` of each whole text's language.

    The score is the language's share of the text's probability, with all
    languages equally likely beforehand.  A NULL text, or one without letters, is
    ``und`` with score 0, and so is every text if there is no model.
    """
    kept = docs.drop(column)
    if model is None:
        return kept.withColumn(column, F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType(kept.schema.fields + [T.StructField(column, T.DataType.fromDDL("struct<name: string, score: double>"))])

    def identify(batches):
        for batch in batches:
            names, scores = shared.value.score(batch.column("text"))
            found = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    return kept.mapInArrow(identify, kind)


def held_out(doc_id: Column) -> Column:
    """The fixed quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
