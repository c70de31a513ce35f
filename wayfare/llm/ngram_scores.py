"""Log-probabilities of texts under a bigram model of the whole corpus.

The model grows with the corpus, so no machine holds all of it. Documents are
packed into chunks of about a million words. A chunk sends each distinct word
and word pair once, with its count in training documents, to the shard that
the pair's hash belongs to. A shard adds up the counts of all chunks, builds
a compact trie of its pairs and answers every chunk's questions from it. The
answers return to the chunks, which add up the scores of their documents.

A word's probability is a mixture: mostly its share of all words, and partly
its share of the words that followed the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.ngram_trie import PairTrie, decoded
from wayfare.llm.samples import remainder
from wayfare.session import materialize
from wayfare.sources.tables import table_path

CONTEXT_SHARE = 0.1
_CHUNK_BYTES = 10_000_000
_SHARD_BYTES = 15_000_000
# No word holds white space, so these can't be mistaken for one.
_BEGIN, _END = b"\t", b"\n"

_CHUNK = ("chunk string, words binary, tokens binary, "
          "docs array<struct<doc_id:long, held_out:boolean, size:long>>")
_QUESTION = "chunk string, shard int, words binary, word_counts binary, pairs binary, pair_counts binary"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes: all first bytes, then all second bytes, and so on.

    Sorted and small numbers have long runs of equal bytes in that order.
    """
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


class _Chunk:
    """The distinct words and pairs of some documents, in a fixed order.

    ``words`` are the hashes of distinct words and ``tokens`` the documents'
    words as numbers into them; each document is framed by a begin and an end.
    """

    def __init__(self, words: np.ndarray, tokens: np.ndarray, shards: int):
        self.tokens = tokens
        self.begins = words[tokens] == np.uint64(xxhash.xxh64_intdigest(_BEGIN))
        self.scored = np.flatnonzero(~self.begins)
        upper = words & np.uint64(0xFFFFFFFF00000000)
        pairs = upper[tokens[self.scored - 1]] | words[tokens[self.scored]] >> np.uint64(32)
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)
        self.word_parts = self._parts(words, shards)
        self.pair_parts = self._parts(self.pairs, shards)

    @staticmethod
    def _parts(keys: np.ndarray, shards: int) -> dict[int, np.ndarray]:
        """The places in ``keys`` of each shard's keys; shards without any are left out."""
        shard = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        present, first = np.unique(shard[order], return_index=True)
        return dict(zip(present.tolist(), np.split(order, first[1:])))

    def part(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of a shard's words and of its pairs."""
        none = np.empty(0, np.int64)
        return self.word_parts.get(shard, none), self.pair_parts.get(shard, none)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack documents into chunks."""
    docs: list[tuple] = []
    tokens: list[bytes] = []
    size = 0

    def packed() -> pd.DataFrame:
        numbers, distinct = pd.factorize(np.array(tokens, dtype=object))
        words = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))
        name = xxhash.xxh3_128_hexdigest(words.tobytes() + repr(docs).encode())
        listed = [{"doc_id": d, "held_out": h, "size": n} for d, h, n in docs]
        return pd.DataFrame([(name, _pack(words), _pack(numbers.astype(np.uint32)), listed)],
                            columns=["chunk", "words", "tokens", "docs"])

    for batch in batches:
        for doc_id, text, held_out in zip(batch["doc_id"].astype(object), batch["text"], batch["held_out"]):
            data = (text or "").encode("utf-8", "surrogatepass").lower()
            words = data.split()
            docs.append((None if pd.isna(doc_id) else int(doc_id), bool(held_out), len(words) + 1))
            tokens += [_BEGIN, *words, _END]
            size += len(data) + 10
            if size >= _CHUNK_BYTES:
                yield packed()
                docs, tokens, size = [], [], 0
    if docs:
        yield packed()


def _questions(chunks: Iterator[pd.DataFrame], shards: int) -> Iterator[pd.DataFrame]:
    """What each chunk asks of each shard, with its own counts in training documents."""
    for batch in chunks:
        for row in batch.itertuples():
            words, tokens = _unpack(row.words, np.uint64), _unpack(row.tokens, np.uint32)
            chunk = _Chunk(words, tokens, shards)
            trained = np.repeat([not d["held_out"] for d in row.docs], [d["size"] + 1 for d in row.docs])
            word_counts = np.bincount(tokens[trained], minlength=len(words)).astype(np.uint32)
            pair_counts = np.bincount(chunk.pair_of[trained[chunk.scored]],
                                      minlength=len(chunk.pairs)).astype(np.uint32)
            asked = []
            for shard in sorted(chunk.word_parts.keys() | chunk.pair_parts.keys()):
                w, p = chunk.part(shard)
                asked.append((row.chunk, shard, _pack(words[w]), _pack(word_counts[w]),
                              _pack(chunk.pairs[p]), _pack(pair_counts[p])))
            yield pd.DataFrame(asked, columns=_names(_QUESTION))


def _answers(asked: pd.DataFrame) -> pd.DataFrame:
    """Answer all chunks' questions to one shard from its words and its trie of pairs."""
    def added(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([_unpack(k, np.uint64) for k in asked[keys]])
        count = np.concatenate([_unpack(c, np.uint32) for c in asked[counts]])
        distinct, number = np.unique(every[count > 0], return_inverse=True)
        return distinct, np.bincount(number, count[count > 0], len(distinct)).astype(np.int64)

    words, word_counts = added("words", "word_counts")
    trie = PairTrie(*added("pairs", "pair_counts"))
    rows = []
    for chunk, shard, w, p in zip(asked["chunk"], asked["shard"], asked["words"], asked["pairs"]):
        w = _unpack(w, np.uint64)
        at = np.minimum(np.searchsorted(words, w), max(0, len(words) - 1))
        known = words[at] == w if len(words) else np.zeros(len(w), bool)
        counts = np.zeros(len(w), np.int64)
        counts[known] = word_counts[at[known]]
        rows.append((chunk, shard, _pack(counts), _pack(trie.codes(_unpack(p, np.uint64))), len(words)))
    return pd.DataFrame(rows, columns=["chunk", "shard", "word_counts", "codes", "distinct"])


def corpus_scores(docs: DataFrame, context_share: float = CONTEXT_SHARE) -> DataFrame:
    """Scores of every row of ``docs`` under a model of the documents not held out.

    Returns ``doc_id``, ``held_out`` (a fifth of the documents), ``n_tokens``
    (words and one end), ``n_known`` (those that occur in training documents),
    ``train_tokens``, ``base_score`` (the log10 probability from smoothed word
    counts alone) and ``score`` (that of the mixture). Null texts count as
    empty. Repeated rows and rows without an id are scored like any others.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(remainder("doc_id", 5) == 1, F.lit(False)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(12, -(-size // _SHARD_BYTES))
    chunks = materialize(texts.mapInPandas(_chunks, _CHUNK))
    questions = chunks.mapInPandas(lambda batches: _questions(batches, shards), _QUESTION)
    answers = materialize(questions.groupBy("shard").applyInPandas(
        _answers, "chunk string, shard int, word_counts binary, codes binary, distinct long"))
    vocabulary = (answers.groupBy("shard").agg(F.max("distinct").alias("n"))
                  .agg(F.sum("n")).first()[0] or 0) - 1  # without the begin mark
    framed = chunks.select(F.inline("docs"))
    trained = framed.where("not held_out").agg(F.sum("size")).first()[0] or 0
    vocabulary = max(0, vocabulary)
    smoothed = trained + 0.5 * (vocabulary + 1)

    def score(asked: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        results = []
        for row in asked.itertuples():
            words = _unpack(row.words, np.uint64)
            chunk = _Chunk(words, _unpack(row.tokens, np.uint32), shards)
            counts = np.zeros(len(words))
            codes = np.zeros(len(chunk.pairs), np.uint16)
            for answer in answered.itertuples():
                w, p = chunk.part(answer.shard)
                counts[w] = _unpack(answer.word_counts, np.int64)
                codes[p] = _unpack(answer.codes, np.uint16)
            count = counts[chunk.tokens[chunk.scored]]
            before = counts[chunk.tokens[chunk.scored - 1]]
            share = (count + 0.5) / smoothed
            followed = decoded(codes)[chunk.pair_of] / np.maximum(before, 1)
            mixed = np.where(before > 0, context_share * followed + (1 - context_share) * share, share)
            starts = np.flatnonzero(chunk.begins) - np.arange(chunk.begins.sum())
            results.append(pd.DataFrame({
                "doc_id": pd.array([d["doc_id"] for d in row.docs], dtype="Int64"),
                "held_out": [d["held_out"] for d in row.docs],
                "n_tokens": [d["size"] for d in row.docs],
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": trained,
                "base_score": np.add.reduceat(np.log10(share), starts),
                "score": np.add.reduceat(np.log10(mixed), starts)}))
        return pd.concat(results) if results else pd.DataFrame(columns=_names(_RESULT))

    return (chunks.groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInPandas(score, _RESULT))


_RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")


def corpus_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every stored document."""
    return corpus_scores(spark.read.parquet(table_path(root, "documents")))
