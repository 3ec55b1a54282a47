"""Toxicity scores by weak supervision.

Many weak voters look at a text: each one fires when a lexicon word or a word-beginning pattern
occurs, or occurs often. A generative model estimates how accurate the voters are and how far they
only repeat each other, and turns their votes into one probability a document. A linear
classifier learns from these probabilities and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.sampling import labelled_sample
from ledgerline.llm.staging import once
from ledgerline.llm.textkernel import WORD, mix, pieces, prefix_hashes, split_words

# Labelled documents to fit on, at most, and the number of voters.
SAMPLE_ROWS = 20_000
VOTERS = 300
PREFIX_BYTES = (4, 5, 6, 7)
# A voter fires when its term makes up at least this part of the words; 0: when it occurs at all.
RATES = (0.0, 0.005, 0.01, 0.02, 0.04)
TOXIC_FROM = 0.7
# Correlations up to this are taken for chance.
LEAST_CORRELATION = 0.2


class Model(NamedTuple):
    """Voter hashes in ascending order with the weights of the linear classifier."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float


def votes(texts: pa.Array, voters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and voter, once each, for every voter that fires; only the given ``voters``, if any.

    A voter is a term's hash whose lowest four bits hold the number of its rate.
    """
    words = split_words(texts)
    is_word = words.kind == WORD
    total = np.maximum(1, np.bincount(words.row[is_word], minlength=len(texts)))
    found = [(words.row[is_word], words.hash[is_word])]
    for size in PREFIX_BYTES:
        which, hashes = prefix_hashes(words, size)
        on = is_word[which]
        found.append((words.row[which[on]], mix(hashes[on] + np.uint64(size))))
    row, term = (np.concatenate(x) for x in zip(*found, strict=True))
    term &= ~np.uint64(15)
    if voters is not None:
        wanted = voters & ~np.uint64(15)
        seen = np.zeros(1 << 16, bool)  # settles nearly every word without a search
        seen[wanted >> np.uint64(48)] = True
        near = np.flatnonzero(seen[term >> np.uint64(48)])
        near = near[np.isin(term[near], wanted)]
        row, term = row[near], term[near]
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][:len(row)])
    count = np.diff(np.r_[first, len(row)])
    row, term = row[first], term[first]
    rate = count / total[row]
    fires = [(rate >= least) & ((level == 0) | (count > 1)) for level, least in enumerate(RATES)]
    row, voter = (np.concatenate(x) for x in zip(*((row[on], term[on] | np.uint64(level))
                                                   for level, on in enumerate(fires)), strict=True))
    if voters is not None:
        keep = np.isin(voter, voters)
        row, voter = row[keep], voter[keep]
    return row, voter


def find_voters(sample: DataFrame, count: int = VOTERS) -> np.ndarray:
    """The ``count`` terms and rates most typical of texts labelled toxic, in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                row, voter = votes(part.column("text"))
                toxic = np.asarray(part.column("label"))[row]
                voter, at = np.unique(voter, return_inverse=True)
                bad = np.bincount(at, toxic, len(voter)).astype(np.int64)
                yield pa.record_batch([pa.array(voter.view(np.int64)), pa.array(bad),
                                       pa.array(np.bincount(at, minlength=len(voter)) - bad)], ["voter", "toxic", "clean"])

    size = sample.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    lift = (F.log((F.col("toxic") + 0.5) / (size["toxic"] + 1))
            - F.log((F.col("clean") + 0.5) / (size["all"] - size["toxic"] + 1)))
    best = (sample.select("label", "text").mapInArrow(run, "voter long, toxic long, clean long")
            .groupBy("voter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= max(5, size["toxic"] // 200)) & (lift > 1))
            .orderBy(F.desc(F.col("toxic") * lift), "voter").limit(count))
    return np.sort(np.asarray(best.select("voter").toArrow()["voter"]).view(np.uint64))


def label_model(fired: np.ndarray, annotated: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of the toxic class for each document, from ``fired`` (documents x voters, 0 or 1).

    The annotation is one more voter, and the only one that also votes for the clean class. The share of
    toxic texts is taken from it and held: estimated anew each round it would rise with every chance vote.
    Expectation maximisation estimates each voter's accuracy against the current probabilities.
    Voters that fire together more often than the class explains only repeat each other, as nested patterns
    do: each counts by the inverse of the sum of its squared correlations.
    """
    prior = np.clip(annotated.mean(), 1e-3, 0.5)
    base = np.log(prior / (1 - prior))
    belief = np.where(annotated == 1, 0.9, 0.1 * prior)
    firing = np.maximum(fired.sum(axis=0), 1)
    for _ in range(rounds):
        accuracy = np.clip((fired.T @ belief + prior) / (firing + 1), 1e-3, 0.99)
        in_toxic, in_clean = (fired.T @ p / max(p.sum(), 1e-9) for p in (belief, 1 - belief))
        rest = fired - np.outer(belief, in_toxic) - np.outer(1 - belief, in_clean)
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        related = (rest.T @ rest) / np.outer(scale, scale)
        say = 1 / np.maximum(1, np.where(related > LEAST_CORRELATION, related**2, 0).sum(axis=0))
        right = np.clip(((annotated == 1) * belief + (annotated == 0) * (1 - belief)).mean(), 0.6, 0.999)
        note = np.where(annotated == 1, 1, -1) * np.log(right / (1 - right))
        # Silence speaks for the clean class as far as the voter would have fired: chance votes then cancel out.
        silent = np.log((1 - np.clip(in_toxic, 0, 0.99)) / (1 - np.clip(in_clean, 0, 0.99)))
        odds = base + fired @ (say * (np.log(accuracy / (1 - accuracy)) - base)) + (1 - fired) @ (say * np.minimum(silent, 0)) + note
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def linear_classifier(fired: np.ndarray, belief: np.ndarray, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton steps."""
    x = np.c_[fired, np.ones(len(fired))]
    ridge = np.r_[np.full(fired.shape[1], penalty), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (p - belief) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Voters, label model and classifier from at most ``rows`` documents of ``labels(doc_id, toxic)``.

    Without any toxic label there are no voters, and every text gets the same low score.
    """
    sample = labelled_sample(spark, docs, labels, "toxic", rows)
    voters = find_voters(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                row, voter = votes(part.column("text"), voters)
                order = np.argsort(row, kind="stable")
                at = np.searchsorted(row[order], np.arange(part.num_rows + 1)).astype(np.int32)
                where = np.searchsorted(voters, voter[order]).astype(np.int32)
                yield pa.record_batch([part.column("label"), pa.ListArray.from_arrays(pa.array(at), pa.array(where))], ["label", "votes"])

    table = sample.select("doc_id", "label", "text").mapInArrow(run, "label int, votes array<int>").toArrow()
    if not len(voters) or not table.num_rows:
        return Model(voters[:0], np.zeros(0), -3.0)
    fired = np.zeros((table.num_rows, len(voters)), np.float32)
    lists = table["votes"].combine_chunks()
    fired[np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths())), np.asarray(lists.flatten())] = 1
    weights, bias = linear_classifier(fired, label_model(fired, np.asarray(table["label"])))
    return Model(voters, weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; null and empty texts get the score of no votes.

    The other columns stay; an input column named ``score`` is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.record_batch([texts], ["text"])
            out = [np.zeros(0)]
            for part in pieces(batch, "text"):
                row, voter = votes(part.column("text"), model.voters)
                sums = np.bincount(row, model.weights[np.searchsorted(model.voters, voter)], part.num_rows)
                out.append(1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30))))
            yield pa.array(np.concatenate(out))

    return docs.withColumn("score", once(F.arrow_udf(run, "double"))("text"))
