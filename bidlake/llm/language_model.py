"""Score documents by masked pseudo-likelihood with a small bidirectional network.

Every word is predicted from the two words on each side of it.  The sum of the
logarithms of these conditional probabilities is the score of a document: fluent
text scores high per word, shuffled or foreign text low.

Words are tokens: each word that the corpus holds at least 20 times has its own, so the
vocabulary grows with the corpus.  Rarer words, of which little can be learned, share a
fixed number of tokens by hash.  The network has one hidden layer that adds up a
vector per neighbour and place.  The tokens are the leaves of a Huffman tree, and the
network predicts each turn on the way to a leaf.  The chances of all tokens add up to
1, at a cost per word that grows with the logarithm of the vocabulary.

The vocabulary is counted over all documents, and every word of the corpus is
learned once.  Training runs in rounds: each task improves the shared network on its
own part of the documents, then every vector is averaged by how often tasks used it.
Every task sends the vectors that it used, so there is one task for each core and not
one for each part of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.llm.text import SPACED, words

LEAST_COUNT, SHARED = 20, 16
PLACES = np.array([-2, -1, 1, 2])
HIDDEN = 16
ROUNDS = 2
BATCH = 4_096
RATE = 0.1
# Nodes around the root that all words meet at once.
CROWN = 63
# Vectors that are averaged together.
BLOCK = 256


def _huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(parent, side, weight) of all nodes: the leaves in the order of counts, then the inner ones, the root last."""
    n = len(counts)
    leaves = np.argsort(counts, kind="stable").tolist()
    weight = counts.tolist() + [0] * (n - 1)
    parent, side = np.zeros(2 * n - 1, np.int32), np.zeros(2 * n - 1, np.float32)
    leaf, inner = 0, n
    for new in range(n, 2 * n - 1):
        for turn in (0, 1):
            if leaf < n and (inner >= new or weight[leaves[leaf]] <= weight[inner]):
                node, leaf = leaves[leaf], leaf + 1
            else:
                node, inner = inner, inner + 1
            parent[node], side[node] = new, turn
            weight[new] += weight[node]
    return parent, side, np.array(weight, float)


def _log_loss(sums: np.ndarray) -> np.ndarray:
    """-log of the chance of turns; the sum of an unlikely one is positive."""
    loss = np.abs(sums)
    np.exp(np.negative(loss, out=loss), out=loss)
    loss += 1
    np.log(loss, out=loss)
    loss += np.maximum(sums, 0)
    return loss


def _errors(signs: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Slopes of the log loss; `sums`, of which signs * sums is positive for unlikely turns, is overwritten."""
    sums *= signs
    np.exp(np.minimum(np.negative(sums, out=sums), 30, out=sums), out=sums)
    sums += 1
    return np.divide(signs, sums, out=sums)


@dataclass
class Network:
    """vectors: one for each place and token, one for each inner node, and the offset of the hidden layer.

    The last value of a node's vector is its bias.  Vectors are kept and travel in half
    precision; a task that works with them makes one copy in single precision.

    Most turns are taken at the few nodes around the root, the crown.  All words meet all of
    these in one matrix product.  gate: for each token, where its path enters the crown;
    signs: for each gate and crown node, 1 or -1 for the turn taken there, 0 off the path.
    turns_below: for each token, how many turns lead from it to the crown.
    """

    tokens: int
    parent: np.ndarray
    side: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        root = len(self.parent) - 1
        self.crown = max(self.tokens, root + 1 - CROWN)
        self.first = len(PLACES) * (self.tokens + 1) - self.tokens  # a node's vector is at this plus its number
        last, self.turns_below = np.arange(self.tokens, dtype=np.int32), np.zeros(self.tokens, np.int16)
        while (below := self.parent[last] < self.crown).any():
            last[below] = self.parent[last[below]]
            self.turns_below += below
        node, gate = np.unique(last, return_inverse=True)
        self.gate = gate.astype(np.int16)  # at most CROWN + 1 ways lead in
        self.signs = np.zeros((len(node), root + 1 - self.crown), np.float32)
        rows = np.arange(len(node))
        while len(rows):
            up = self.parent[node]
            self.signs[rows, up - self.crown] = 1 - 2 * self.side[node]
            rows, node = rows[up != root], up[up != root]

    @classmethod
    def fresh(cls, counts: np.ndarray) -> Network:
        n = len(counts)
        parent, side, weight = _huffman(counts + 1)
        near = len(PLACES) * (n + 1)
        vectors = np.zeros((near + n, HIDDEN + 1), np.float16)
        random = np.random.default_rng(19)
        for at in range(0, near, BATCH):
            part = vectors[at : min(at + BATCH, near)]
            part[:] = random.normal(0, 0.2, part.shape)
        right = np.zeros(2 * n - 1)
        turned = np.flatnonzero(side)
        right[parent[turned]] = weight[turned]
        vectors[near:-1, -1] = np.log(right[n:] / (weight[n:] - right[n:]))
        vectors[-1] = 0.5
        return cls(n, parent, side, vectors)

    def single(self) -> Network:
        """A copy in single precision, which works faster and can learn."""
        return replace(self, vectors=self.vectors.astype(np.float32))

    def _single(self, numbers: np.ndarray) -> np.ndarray:
        return self.vectors.take(numbers, axis=0).astype(np.float32, copy=False)

    def _hidden(self, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vectors used, hidden layer) for each place of `at`, which is seen from both sides only."""
        used = tokens[at[:, None] + PLACES] + np.arange(len(PLACES), dtype=np.int32) * (self.tokens + 1)
        hidden = self._single([-1]) + sum(self._single(used[:, i]) for i in range(len(PLACES)))
        np.maximum(hidden, 0, out=hidden)
        hidden[:, -1] = 1
        return used, hidden

    def _top(self) -> np.ndarray:
        return self.vectors[self.first + self.crown : -1].astype(np.float32, copy=False)

    def _turns(self, wanted: np.ndarray, hidden: np.ndarray) -> Iterator[tuple]:
        """(node vectors' numbers, node vectors, signs, sums) of each level from the leaves to the crown.

        `wanted` starts with the tokens that have most turns to take, so every level
        needs the first rows only and copies none of the hidden layer.
        """
        left = -self.turns_below.take(wanted)
        for level in range(-left.min(initial=0)):
            wanted = wanted[: np.searchsorted(left, -level)]
            up = self.parent.take(wanted)
            numbers = up + self.first
            own = self._single(numbers)
            yield numbers, own, 1 - 2 * self.side.take(wanted), np.einsum("ij,ij->i", own, hidden[: len(own)])
            wanted = up

    def log_chances(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place."""
        wanted, hidden = tokens[at], self._hidden(tokens, at)[1]
        gate = self.gate[wanted]
        off_path = np.log(2) * (self.signs == 0).sum(axis=1)  # what the sums of 0 add to the loss
        logs = off_path[gate] - _log_loss(self.signs.take(gate, axis=0) * (hidden @ self._top().T)).sum(axis=1)
        order = np.argsort(-self.turns_below.take(wanted), kind="stable")
        ordered = logs.take(order)
        for _, _, signs, sums in self._turns(wanted.take(order), hidden.take(order, axis=0)):
            ordered[: len(sums)] -= _log_loss(signs * sums)
        logs[order] = ordered
        return logs

    def learn(self, tokens: np.ndarray, at: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
        """One step down the log loss of predicting the tokens at these places.

        squares: the summed squared slopes of every vector, which shorten its steps;
        uses: how often each vector was used.
        """
        wanted, (beside, hidden) = tokens[at], self._hidden(tokens, at)
        gate, top = self.gate[wanted], self._top()
        error = _errors(self.signs.take(gate, axis=0), hidden @ top.T)
        back, top_slopes = error @ top, error.T @ hidden
        turns = self.turns_below.take(wanted)
        order = np.argsort(-turns, kind="stable")
        place, ordered = np.argsort(order), back.take(order, axis=0)
        rows, nodes, errors = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for level, (numbers, own, signs, sums) in enumerate(self._turns(wanted.take(order), hidden.take(order, axis=0))):
            error = _errors(signs, sums)
            own *= error[:, None]
            ordered[: len(own)] += own
            rows.append(np.flatnonzero(turns > level))
            nodes.append(numbers.take(place.take(rows[-1])))
            errors.append(error.take(place.take(rows[-1])))
        back[order] = ordered
        back *= hidden > 0
        back[:, -1] = 0
        rows, nodes, errors = np.concatenate(rows), np.concatenate(nodes), np.concatenate(errors)

        def step(numbers: np.ndarray, slope: np.ndarray, times: np.ndarray) -> None:
            total = squares[numbers] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            squares[numbers] = total
            uses[numbers] += times
            slope *= (RATE / np.sqrt(total))[:, None]
            self.vectors[numbers] = self._single(numbers) - slope

        passed = np.bincount(gate, minlength=len(self.signs)) @ (self.signs != 0)
        crown = np.arange(self.first + self.crown, len(self.vectors))
        step(crown, np.vstack((top_slopes, back.sum(axis=0))), np.append(passed, len(at)))
        step(*_summed(beside.ravel(), lambda i: back.take(i // len(PLACES), axis=0)))
        step(*_summed(nodes, lambda i: hidden.take(rows.take(i), axis=0) * errors.take(i)[:, None]))


def _summed(numbers: np.ndarray, slopes: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number, summed slope, how often) of every different number; `slopes` gives those at some places of `numbers`."""
    order = np.argsort(numbers)
    ordered = numbers.take(order)
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    times = np.diff(starts, append=len(ordered))
    sums = slopes(order.take(starts))
    # Most numbers come once, and their slope is the sum.
    often = times > 1
    if often.any():
        ends = np.cumsum(times[often])
        sums[often] = np.add.reduceat(slopes(order[np.repeat(often, times)]), ends - times[often])
    return ordered.take(starts), sums, times


def _tokens(texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, lengths) of texts laid end to end, with two edge tokens around each.

    vocabulary: sorted word hashes; the token of a word is its position.
    """
    n = len(vocabulary)
    edge = np.full(2, n + SHARED, np.int32)
    parts, lengths = [edge], []
    for text in texts:
        hashes = words(text, SPACED)[0]
        own = (n + hashes % np.uint64(SHARED)).astype(np.int32)
        if n:
            place = np.minimum(np.searchsorted(vocabulary, hashes), n - 1).astype(np.int32)
            own = np.where(vocabulary[place] == hashes, place, own)
        parts += [own, edge]
        lengths.append(len(own))
    return np.concatenate(parts), np.array(lengths, np.int64)


def _vocabulary(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary, token counts) from the words of all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [words(t, SPACED)[0] for t in batch["text"]]
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"word": hashes.view(np.int64), "n": n})

    counts = texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    frequent = counts.where(F.col("n") >= LEAST_COUNT).toArrow()  # the vocabulary, which every task holds as well
    hashes, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(hashes)
    rest = (counts.agg(F.sum("n")).first()[0] or 0) - n.sum()
    return hashes[order], np.append(n[order], np.full(SHARED, rest // SHARED)).astype(np.int64)


@dataclass
class LanguageModel:
    vocabulary: np.ndarray
    network: Network

    def log_scores(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """(number of words, summed log-probability) per text."""
        tokens, lengths = _tokens(texts, self.vocabulary)
        places = np.flatnonzero(tokens != self.network.tokens)
        logs = np.zeros(len(places) + 1)
        for at in range(0, len(places), BATCH):
            own = places[at : at + BATCH]
            logs[at + 1 : at + 1 + len(own)] = self.network.log_chances(tokens, own)
        sums, ends = np.cumsum(logs), np.cumsum(lengths)
        return lengths, sums[ends] - sums[ends - lengths]


def _average(group: pd.DataFrame) -> pd.DataFrame:
    """One block of vectors from those of all tasks."""
    sums, uses = np.zeros((BLOCK, HIDDEN + 1)), np.zeros(BLOCK)
    for numbers, weights, values in zip(group["numbers"], group["uses"], group["vectors"]):
        numbers, weights = np.frombuffer(numbers, np.int32) % BLOCK, np.frombuffer(weights, np.int64)
        sums[numbers] += np.frombuffer(values, np.float16).reshape(-1, HIDDEN + 1) * weights[:, None]
        uses[numbers] += weights
    used = np.flatnonzero(uses)
    values = (sums[used] / uses[used, None]).astype(np.float16)
    numbers = (group["block"].iloc[0] * BLOCK + used).astype(np.int32)
    return pd.DataFrame({"numbers": [numbers.tobytes()], "vectors": [values.tobytes()]})


def train(documents: DataFrame) -> LanguageModel:
    """Learn from every document with a text.  Without any words all tokens are equally likely."""
    texts = documents.select("text").where(F.col("text").isNotNull())
    context = documents.sparkSession.sparkContext
    texts = texts.coalesce(context.defaultParallelism)
    vocabulary, counts = _vocabulary(texts)
    network = Network.fresh(counts)
    for turn in range(ROUNDS):

        # The first network follows from the counts, which are much smaller.
        known = context.broadcast(network) if turn else None

        def improve(batches: Iterator[pd.DataFrame], known: Broadcast | None = known) -> Iterator[pd.DataFrame]:
            own = (known.value if known else Network.fresh(counts)).single()
            squares, uses = np.full(len(own.vectors), 0.01, np.float32), np.zeros(len(own.vectors), np.int64)
            random = np.random.default_rng(23)
            for batch in batches:
                tokens, _ = _tokens(batch["text"], vocabulary)
                places = random.permutation(np.flatnonzero(tokens != own.tokens))
                for at in range(0, len(places), BATCH):
                    own.learn(tokens, places[at : at + BATCH], squares, uses)
            used = np.flatnonzero(uses).astype(np.int32)
            blocks, starts = np.unique(used // BLOCK, return_index=True)
            for block, numbers in zip(blocks, np.split(used, starts[1:])):
                yield pd.DataFrame({
                    "block": [block], "numbers": [numbers.tobytes()], "uses": [uses[numbers].tobytes()],
                    "vectors": [own.vectors[numbers].astype(np.float16).tobytes()],
                })

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        learned = part.mapInPandas(improve, "block int, numbers binary, uses binary, vectors binary")
        learned = learned.groupBy("block").applyInPandas(_average, "numbers binary, vectors binary").toArrow()
        for numbers, values in zip(learned["numbers"], learned["vectors"]):
            network.vectors[np.frombuffer(numbers.as_py(), np.int32)] = np.frombuffer(values.as_py(), np.float16).reshape(-1, HIDDEN + 1)
    return LanguageModel(vocabulary, network)


def scored(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every document row.

    A null or wordless text has no words, a log_score of 0 and a null mean.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n long, total double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = replace(known.value, network=known.value.network.single())
        for texts in batches:
            lengths, totals = own.log_scores(texts)
            yield pd.DataFrame({"n": lengths, "total": totals})

    return documents.select("doc_id", score("text").alias("s")).select(
        "doc_id", F.col("s.n").alias("n_words"), F.col("s.total").alias("log_score"),
        F.when(F.col("s.n") > 0, F.col("s.total") / F.col("s.n")).alias("mean_log_score"),
    )
