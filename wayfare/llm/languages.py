"""Language identification by unigrams summed over all segmentations.

A fixed public vocabulary of word pieces is shared by all languages; each
language has its own piece probabilities. A word can be cut into pieces in
many ways, and its probability in a language is the sum over all of them,
which the forward algorithm finds in one pass over the word. A text's
log-probability is the sum over its words, and the language with the largest
one wins.

The piece probabilities come from the tokenizer's own segmentation of a
bounded sample of labelled documents. Scoring reads every text in full.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.samples import balanced_sample, remainder
from wayfare.sources.tables import table_path

UNDETERMINED = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
_START = "▁"  # marks the start of a word in the vocabulary
_WORD = re.compile(r"[^\W\d_]{1,40}")  # longer runs of letters are scored in stretches of 40
_SMOOTHING = 0.1
_UNKNOWN_LETTER = 1e-9
_CHUNK_CHARS = 4_000_000
_CACHED_TOKENS = 300_000
_CHAR_BITS = 21


class PieceTrie:
    """The vocabulary as a table of steps: a node and a letter lead to the next node."""

    def __init__(self, pieces: list[str]):
        nodes: dict[str, int] = {"": 0}
        steps: dict[int, int] = {}
        ends: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    steps[nodes[piece[:n - 1]] << _CHAR_BITS | ord(piece[n - 1])] = nodes[piece[:n]]
            ends[nodes[piece]] = number
        self.keys = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[k] for k in sorted(steps)], np.int64)
        self.piece = np.full(len(nodes), -1)
        self.piece[list(ends)] = list(ends.values())

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The next node for each pair, or -1 where no piece goes on that way."""
        keys = nodes << _CHAR_BITS | letters
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.next[at], -1)


class SegmentationModel:
    """Piece probabilities per language, and the forward algorithm over them."""

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray):
        self.languages = languages
        self.pieces = pieces
        self.probabilities = probabilities
        self.trie = PieceTrie(pieces)
        self._known: dict[str, int] = {}
        self._scores = np.empty((0, len(languages) + 1))

    def word_log_probabilities(self, words: list[str]) -> np.ndarray:
        """Per word and language, the log-probability summed over all segmentations.

        The forward algorithm runs over all words at once: position by
        position, then by length of the piece that starts there.
        """
        marked = [_START + w for w in words]
        sizes = np.array([len(w) for w in marked])
        letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # One row per position and one for the end of each word.
        rows = first + np.arange(len(words))
        reached = np.zeros((len(letters) + len(words), len(self.languages)))
        reached[rows] = 1.0
        for offset in range(int(sizes.max(initial=0))):
            alive = np.flatnonzero(sizes > offset)
            nodes = np.zeros(len(alive), np.int64)
            length = 0
            while len(alive):
                nodes = self.trie.step(nodes, letters[first[alive] + offset + length])
                length += 1
                piece = np.where(nodes >= 0, self.trie.piece[nodes], -1)
                hit = piece >= 0
                start = rows[alive[hit]] + offset
                reached[start + length] += reached[start] * self.probabilities[piece[hit]]
                if length == 1:
                    start = rows[alive[~hit]] + offset
                    reached[start + 1] += reached[start] * _UNKNOWN_LETTER
                on = (nodes >= 0) & (sizes[alive] > offset + length)
                alive, nodes = alive[on], nodes[on]
        return np.log(np.maximum(reached[rows + sizes], 1e-300))

    def _learn_tokens(self, tokens: set[str]) -> None:
        """Score tokens not met before: their letters, and whether they have any."""
        new = [t for t in tokens if t not in self._known]
        words = [_WORD.findall(t) for t in new]
        owner = np.repeat(np.arange(len(new)), [len(w) for w in words])
        scores = np.zeros((len(new), len(self.languages) + 1))
        flat = [w for ws in words for w in ws]
        for start in range(0, len(flat), 50_000):
            part = slice(start, start + 50_000)
            np.add.at(scores[:, :-1], owner[part], self.word_log_probabilities(flat[part]))
        scores[:, -1] = [any(map(str.isalpha, t)) for t in new]
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._scores = np.concatenate([self._scores, scores])

    def identify(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        results: list[tuple[str, float]] = []
        chunk: list[list[str]] = []
        chars = 0
        for text in texts:
            chunk.append((text or "").lower().split())
            chars += len(text or "")
            if chars > _CHUNK_CHARS:
                results += self._identify_chunk(chunk)
                chunk, chars = [], 0
        return results + self._identify_chunk(chunk)

    def _identify_chunk(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        if len(self._known) > _CACHED_TOKENS:
            self._known.clear()
            self._scores = self._scores[:0]
        self._learn_tokens(set().union(*texts))
        results = []
        for tokens in texts:
            total = self._scores[[self._known[t] for t in tokens]].sum(axis=0)
            if not total[-1]:
                results.append((UNDETERMINED, 0.0))
                continue
            total = total[:-1]
            best = int(total.argmax())
            results.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return results


def fit_segmentation_model(labelled: DataFrame, vocabulary_path: str,
                           docs_per_language: int = 2000) -> SegmentationModel:
    """Learn piece probabilities from ``labelled`` rows of ``doc_id``, ``text`` and ``lang``.

    About ``docs_per_language`` documents of each language are read. Null
    languages are ignored.
    """
    with open(vocabulary_path, "rb") as file:
        proto = file.read()
    sample = balanced_sample(labelled.where("lang is not null"), "lang", docs_per_language)

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts if t for w in _WORD.findall(t.lower()))
                pieces: Counter = Counter()
                for (_, count), ids in zip(words.items(), tokenizer.encode(list(words), num_threads=1)):
                    for piece in ids:
                        pieces[piece] += count
                yield pd.DataFrame({"lang": lang, "piece": list(pieces), "n": list(pieces.values())})

    counts = (sample.select("lang", "text").mapInPandas(count_pieces, "lang string, piece int, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r["lang"] for r in counts})
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=proto)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    usable = [i for i, name in enumerate(names) if name == name.lower() and (
        name == _START or _WORD.fullmatch(name.removeprefix(_START)))]
    table = np.full((len(names), len(languages)), _SMOOTHING)
    for row in counts:
        table[row["piece"], languages.index(row["lang"])] += row["n"]
    table = table[usable] / table[usable].sum(axis=0)
    return SegmentationModel(languages, [names[i] for i in usable], table)


def identify_language(text: Column, model: SegmentationModel) -> Column:
    """``struct<lang, score>`` per text; ``und`` and 0 for null or a text without letters."""
    parts = model.languages, model.pieces, model.probabilities

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = SegmentationModel(*parts)
        for texts in batches:
            yield pd.DataFrame(local.identify(texts), columns=["lang", "score"])

    return identify(text)


def document_languages(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``.

    A third of the documents is held out: the model learns from the others
    that have a language. With none of those, every text is ``und``.
    """
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_segmentation_model(docs.where(~held_out), vocabulary_path)
    if not model.languages:
        guess = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    else:
        guess = identify_language(F.col("text"), model)
    return (docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def with_known_language(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages.

    Texts without letters are rejected. Short texts that could be in several
    languages stay. If no row has a language to learn from, all rows stay.
    """
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_segmentation_model(docs.where(~held_out), vocabulary_path)
    if not model.languages:
        return docs
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    guessed = whole.withColumn("guess", identify_language(F.col("doc.text"), model))
    return guessed.where(F.col("guess.lang") != UNDETERMINED).select("doc.*")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document."""
    return document_languages(spark.read.parquet(table_path(root, "documents")), default_vocabulary())
