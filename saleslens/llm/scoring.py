"""Score documents with a masked language model.

The model is a small network that predicts each token from the two tokens
before and the two after it. It is trained on every document: tasks train
copies on their own texts, masking a few positions of each, and the copies are
averaged.

The network's tokens are the most frequent words and classes of all others. A
word of a class has the probability of its class, given both sides, times its
share of that class, which comes from counts over the whole corpus. The sum of
the logarithms over a document's words is its pseudo-likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.arrays import chunks, word_hashes
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

N_WORDS = 127
#: Tokens: the most frequent words, then classes of the other words by hash.
N_TOKENS = 255
PADDING = 255
#: Words whose shares every task holds; those of rarer words are joined.
N_NEAR = 1 << 18
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 32
_BATCH = 1024
_SHAPES = [(len(OFFSETS), 256, HIDDEN), (HIDDEN, N_TOKENS), (N_TOKENS,)]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [word_hashes(data, starts, lower=True)[0] for _, data, starts in chunks(batch)]
        word, n = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_counts=True)
        yield pa.record_batch({"word": word.view(np.int64), "n": n})


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash) and n, its occurrences, for every word of the documents."""
    counts = docs.select("text").mapInArrow(_word_counts, "word bigint, n bigint")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")


def frequent_words(words: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, sorted."""
    top = words.orderBy(F.desc("n"), "word").limit(N_WORDS)
    return np.sort(np.array([r["word"] for r in top.collect()], np.int64).view(np.uint64))


def class_shares(words: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """word, n and log_share, the logarithm of the word's share of its class,
    for every word outside the vocabulary. Each count is raised by one; the
    shares of a class add up to 1."""
    rest = words.where(~F.col("word").isin(vocabulary.view(np.int64).tolist())).withColumn(
        "class", F.pmod("word", F.lit(N_TOKENS - N_WORDS)))
    totals = rest.groupBy("class").agg(F.sum(F.col("n") + 1).alias("total"))
    # Multiples of 2^-20 add up exactly, so sums don't depend on the order of the words.
    log_share = F.round(F.log((F.col("n") + 1) / F.col("total")) * 2**20) / 2**20
    return stored(rest.join(F.broadcast(totals), "class").select("word", "n", log_share.alias("log_share")), "words")


def tokenize(docs: DataFrame, vocabulary: np.ndarray, shares: DataFrame) -> DataFrame:
    """row (a number of its own), doc_id, the text's tokens, one byte each, the
    sum of log_share over its words, and the rare words that it leaves out."""
    top = shares.orderBy(F.desc("n"), "word").limit(N_NEAR).select("word", "log_share").toArrow()
    near = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(near)
    near, near_share = near[order], top["log_share"].to_numpy()[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, starts in chunks(batch):
                word, doc = word_hashes(data, starts, lower=True)
                token = (N_WORDS + word % np.uint64(N_TOKENS - N_WORDS)).astype(np.uint8)
                if len(vocabulary):
                    at = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
                    token = np.where(vocabulary[at] == word, at, token).astype(np.uint8)
                share, rare = np.zeros(len(word)), token >= N_WORDS
                if len(near):
                    at = np.minimum(np.searchsorted(near, word), len(near) - 1)
                    held = near[at] == word
                    share[held] = near_share[at[held]]
                    rare &= ~held
                every = np.arange(part.num_rows + 1)
                ends = np.searchsorted(doc, every).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(token)])
                left = pa.ListArray.from_arrays(np.searchsorted(doc[rare], every).astype(np.int32), word[rare].view(np.int64))
                yield pa.record_batch({"row": part["row"], "doc_id": part["doc_id"], "tokens": tokens, "rare": left,
                                       "log_share": np.diff(np.concatenate(([0.0], np.cumsum(share)))[ends])})

    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, "row bigint, doc_id bigint, tokens binary, rare array<bigint>, log_share double")


def _contexts(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens end to end, the four tokens around each, and each text's start."""
    starts = np.concatenate(([0], np.cumsum([len(t) for t in tokens.to_pylist()])))
    flat = np.frombuffer(b"".join(tokens.to_pylist()), np.uint8)
    doc = np.repeat(np.arange(len(tokens)), np.diff(starts))
    around = np.full((len(OFFSETS), len(flat)), PADDING, np.uint8)
    for row, step in zip(around, OFFSETS, strict=True):
        to, of = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        row[to] = np.where(doc[to] == doc[of], flat[of], PADDING)
    return flat, around, starts


class MaskedModel:
    """Summed context embeddings, tanh, and a softmax over all tokens."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            rng = np.random.Generator(np.random.PCG64(5))
            weights = np.concatenate([rng.normal(0, 0.1, int(np.prod(s))) for s in _SHAPES])
        self.weights = weights.astype(np.float32)
        self.embed, self.out, self.bias = (
            part.reshape(shape) for part, shape in
            zip(np.split(self.weights, np.cumsum([int(np.prod(s)) for s in _SHAPES])[:-1]), _SHAPES, strict=True))

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(sum(table[row] for table, row in zip(self.embed, around, strict=True)))
        logits = hidden @ self.out + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits

    def log_probabilities(self, token: np.ndarray, around: np.ndarray) -> np.ndarray:
        found = np.empty(len(token), np.float32)
        for i in range(0, len(token), 8192):
            part = slice(i, i + 8192)
            _, logits = self._forward(around[:, part])
            found[part] = logits[np.arange(len(logits)), token[part]] - np.log(np.exp(logits).sum(axis=1))
        return found

    def train(self, token: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One gradient step for each block of masked positions."""
        for i in range(0, len(token), _BATCH):
            part = slice(i, i + _BATCH)
            hidden, logits = self._forward(around[:, part])
            error = np.exp(logits)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(error)), token[part]] -= 1
            error *= rate / _BATCH
            inner = (error @ self.out.T) * (1 - hidden**2)
            self.out -= hidden.T @ error
            self.bias -= error.sum(axis=0)
            for table, row in zip(self.embed, around[:, part], strict=True):
                np.subtract.at(table, row, inner)


def train_masked_model(tokens: DataFrame, rounds: int = 2, mask_every: int = 8, rate: float = 30.0) -> MaskedModel:
    """Train on all rows of ``tokens``: in each round every task starts from
    the same weights and learns from one position in ``mask_every`` of each of
    its texts; the new weights are their mean by positions learnt from."""
    model = MaskedModel()
    for turn in range(rounds):
        start = model.weights

        def learn(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, n = MaskedModel(start.copy()), 0
            for batch in batches:
                flat, around, _ = _contexts(batch["tokens"])
                masked = np.random.Generator(np.random.PCG64([turn, len(flat)])).permutation(len(flat))[::mask_every]
                own.train(flat[masked], around[:, masked], rate / (1 + turn))
                n += len(masked)
            yield pa.record_batch({"at": np.arange(len(start) + 1), "total": np.append(own.weights, 1).astype(np.float64) * n})

        sums = tokens.select("tokens").mapInArrow(learn, "at bigint, total double").groupBy("at").agg(F.sum("total"))
        total = np.array([x for _, x in sorted(map(tuple, sums.collect()))])
        if not len(total) or not total[-1]:
            break
        model = MaskedModel(total[:-1] / total[-1])
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_tokens, log_likelihood (the sum over
    all words, natural logarithm) and mean_log_prob (null without words).

    The model is trained on the same documents. Texts that are null or empty
    have no words and a sum of 0; repeated rows get equal scores.
    """
    words = count_words(docs)
    vocabulary = frequent_words(words)
    shares = class_shares(words, vocabulary)
    tokens = stored(tokenize(docs, vocabulary, shares), "tokens")
    model = train_masked_model(tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                flat, around, starts = _contexts(batch["tokens"])
                sums = np.concatenate(([0.0], np.cumsum(model.log_probabilities(flat, around), dtype=np.float64)))
                yield pa.record_batch({
                    "row": batch["row"], "doc_id": batch["doc_id"], "n_tokens": np.diff(starts),
                    "total": np.diff(sums[starts]) + batch["log_share"].to_numpy()})

    scored = tokens.select("row", "doc_id", "tokens", "log_share").mapInArrow(
        score, "row bigint, doc_id bigint, n_tokens bigint, total double")
    rare = (tokens.select("row", F.explode("rare").alias("word")).join(shares, "word")
            .groupBy("row").agg(F.sum("log_share").alias("rare")))
    total = F.col("total") + F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"),
        F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_prob"))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))
