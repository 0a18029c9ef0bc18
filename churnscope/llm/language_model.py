"""Log-likelihood of whole documents under a gated recurrent language model.

A word's probability is that of its class given all that came before, by a
gated recurrent network over classes, times that of the word in its class, by
its count in the whole training corpus. Frequent words are classed by their
neighbours, the rest by those of words that end alike.

Everything is learnt from every training document. The network goes over them in
a few turns. In each, all tasks start from the same weights and learn from their
own documents; the mean of what they learnt is where the next turn starts.

Frequent words' counts are shared with all tasks. All other words go through
one exchange by word, which returns a sum for each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import deepcopy
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from churnscope.llm.words import chunks, sums, texts
from churnscope.session import materialise, new_run_dir

#: Words whose counts all tasks hold, and those that tell words apart by standing beside them.
FREQUENT, TELLING = 16_000, 64
#: Classes of frequent words, of endings, and the network's state.
WORD_CLASSES, ENDING_CLASSES, STATE = 40, 12, 24
ENDINGS = 256
#: Documents learnt from side by side, and tokens between two steps of the weights.
LANES, WINDOW = 512, 32
#: Step sizes of the turns in which the network learns, each from other documents.
TURNS = (0.01, 0.006, 0.003, 0.001)
#: Tokens that a task learns from at once.
LEARNT_TOGETHER = 400_000
#: Tokens that the network sees in all; a smaller corpus is repeated, so many times at most.
LEAST_LEARNT, MOST_REPEATS = 4_000_000, 50
BATCH_BYTES = 8 << 20
END = b""

#: What a task knows of one document's rarer words.
_SUM = np.dtype([("doc", "<i8"), ("logs", "<f8"), ("n", "<i4"), ("copies", "<i4")])
_PAIR = np.dtype([("code", "<u4"), ("n", "<i8")])
_EXCHANGED = {"words": np.uint64, "docs": np.int64, "times": np.int32}


def held_out(doc_id: int | None) -> bool:
    """One document in seven is only scored."""
    return crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


def tokens(text: bytes) -> list[bytes]:
    """The text's words with A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def _word_key(word: bytes) -> int:
    """A hash whose last byte says how the word ends."""
    return xxh3_64_intdigest(word) & ~0xFF | xxh3_64_intdigest(word[-2:]) & 0xFF


def frequent_words(docs: DataFrame, most: int) -> list[bytes]:
    """About the ``most`` most frequent words of the training documents, the end among them."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, BATCH_BYTES):
            count = Counter(chain.from_iterable(t.lower().split() for d, t in zip(batch["doc_id"].to_pylist(), texts(batch), strict=True) if not held_out(d)))
            least = 1 + count.total() // 500_000
            some = [(w, n) for w, n in count.items() if n >= least]
            yield pa.record_batch([pa.array([w for w, _ in some], pa.binary()), pa.array([n for _, n in some], pa.int64())], names=["word", "n"])

    counted = docs.mapInArrow(task, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [END, *(bytes(r.word) for r in counted.orderBy(F.desc("n"), "word").limit(most).collect())]


def _exchange(docs: DataFrame, number: dict[bytes, int], buckets: int) -> DataFrame:
    """Counts of all words, worked into sums for documents.

    ``kind`` 0: for the documents of group ``key``, packed in ``sums``: the sum
    of log10(count + 1) over a document's rarer words, how many of these are
    known, and its copies.
    1: the count ``n`` of frequent word ``key``. 2: of the other words with
    ending ``key``, all (``n``) and the ``distinct`` ones. 3: how often words
    stand beside the telling ones, packed in ``sums``.
    """
    telling = min(TELLING, len(number))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, BATCH_BYTES):
            said = [tokens(t) for t in texts(batch)]
            size = np.fromiter(map(len, said), np.int64, len(said))
            ids = np.fromiter((number.get(w, -1) for s in said for w in s), np.int64, size.sum())
            learn = np.array([not held_out(d) for d in batch["doc_id"].to_pylist()])
            row, keys = np.repeat(np.arange(len(said)), size), batch["key"].to_numpy()
            common = np.bincount(ids[(ids >= 0) & learn[row]], minlength=len(number))
            rare = np.flatnonzero(ids < 0)
            wanted = set(rare.tolist())
            hashes = np.fromiter((_word_key(w) for k, w in enumerate(chain.from_iterable(said)) if k in wanted), np.uint64, len(rare))
            full = ids.copy()
            full[rare] = len(number) + (hashes & np.uint64(0xFF)).astype(np.int64)
            beside = _beside(full, learn[row], telling, len(number) + ENDINGS)
            order = np.lexsort((row[rare], hashes))
            hashes, owner = hashes[order], row[rare][order]
            first = np.flatnonzero((np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0) | (np.diff(owner, prepend=-1) != 0))
            times, hashes, owner = np.diff(first, append=len(hashes)), hashes[first], owner[first]
            # a document's own mark has no times; held-out words count below zero
            hashes = np.concatenate((hashes, keys.view(np.uint64)))
            times = np.concatenate((np.where(learn[owner], times, -times), np.zeros(len(keys), np.int64))).astype(np.int32)
            owners = np.concatenate((keys[owner], keys))
            bucket = (hashes >> np.uint64(16)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            n = np.bincount(bucket.astype(np.int64), minlength=buckets)
            cut = np.cumsum(n)[:-1]
            parts = [[x.tobytes() for x in np.split(v[order], cut)] for v in (hashes, owners, times)]
            seen = np.flatnonzero(common)
            where = [seen[seen % buckets == b] for b in range(buckets)]
            columns = [pa.array(range(buckets), pa.int32()), *(pa.array(p, pa.binary()) for p in parts), pa.array([x.tobytes() for x in where], pa.binary()), pa.array([common[x].tobytes() for x in where], pa.binary())]
            pairs = [beside[beside["code"] % buckets == b].tobytes() for b in range(buckets)]
            yield pa.record_batch([*columns, pa.array(pairs, pa.binary())], names=["bucket", *_EXCHANGED, "frequent", "counts", "pairs"])

    def settle(table: pa.Table) -> pa.Table:
        word, doc, times = (np.frombuffer(b"".join(table[k].to_pylist()), t) for k, t in _EXCHANGED.items())
        common, n_common = (np.frombuffer(b"".join(table[k].to_pylist()), np.int64) for k in ("frequent", "counts"))
        marks = times == 0
        marked, word, doc, times = doc[marks], word[~marks], doc[~marks], times[~marks].astype(np.int64)
        distinct, at = np.unique(word, return_inverse=True)
        count = np.bincount(at, np.maximum(times, 0), len(distinct)).astype(np.int64)
        docs_, of = np.unique(np.concatenate((doc, marked)), return_inverse=True)
        each = np.abs(times)
        logs = np.bincount(of[: len(doc)], each * np.log10(count[at] + 1), len(docs_))
        known = np.bincount(of[: len(doc)], each * (count[at] > 0), len(docs_)).astype(np.int64)
        copies = np.bincount(of[len(doc) :], minlength=len(docs_))
        total = np.bincount(common, n_common, len(number)).astype(np.int64)
        seen, ending = np.flatnonzero(total), (distinct & np.uint64(0xFF)).astype(np.int64)
        n_ending, v_ending = (np.bincount(ending, x, ENDINGS).astype(np.int64) for x in (count, count > 0))
        packed = np.empty(len(docs_), _SUM)
        packed["doc"], packed["logs"], packed["n"], packed["copies"] = docs_, logs, known, copies
        group = docs_ % buckets
        order = np.argsort(group, kind="stable")
        groups, first = np.unique(group[order], return_index=True)
        parts = [x.tobytes() for x in np.split(packed[order], first[1:])] if len(first) else []
        pairs = np.frombuffer(b"".join(table["pairs"].to_pylist()), _PAIR)
        codes, at = np.unique(pairs["code"], return_inverse=True)
        added = np.empty(len(codes), _PAIR)
        added["code"], added["n"] = codes, np.bincount(at, pairs["n"], len(codes))
        kinds = np.repeat([0, 1, 2, 3], [len(groups), len(seen), ENDINGS, 1])
        return pa.table({
            "kind": pa.array(kinds, pa.int32()), "key": np.concatenate((groups, seen, np.arange(ENDINGS), [0])),
            "n": np.concatenate((np.zeros(len(groups), np.int64), total[seen], n_ending, [0])),
            "distinct": np.concatenate((np.zeros(len(groups), np.int64), np.ones(len(seen), np.int64), v_ending, [0])),
            "sums": pa.array(parts + [None] * (len(seen) + ENDINGS) + [added.tobytes()], pa.binary()),
        })

    sent = docs.mapInArrow(send, "bucket int, words binary, docs binary, times binary, frequent binary, counts binary, pairs binary")
    return sent.groupBy("bucket").applyInArrow(settle, "kind int, key long, n long, distinct long, sums binary")


def _beside(ids: np.ndarray, learn: np.ndarray, telling: int, words: int) -> np.ndarray:
    """How often each word of the training documents stands before and after each of the first ``telling`` ones."""
    before, after = ids[:-1], ids[1:]
    both = learn[:-1] & learn[1:]
    ahead, behind = both & (after < telling), both & (before < telling)
    codes = np.concatenate((before[ahead] * 2 * telling + after[ahead], (after[behind] * 2 + 1) * telling + before[behind]))
    count = np.bincount(codes, minlength=words * 2 * telling)
    seen = np.flatnonzero(count)
    out = np.empty(len(seen), _PAIR)
    out["code"], out["n"] = seen, count[seen]
    return out


def _document_sums(found: DataFrame) -> DataFrame:
    """``key``, ``logs`` and ``n`` of each document, from what all buckets of words say; equal rows share theirs."""

    def add(table: pa.Table) -> pa.Table:
        part = np.frombuffer(b"".join(table["sums"].to_pylist()), _SUM)
        docs, of = np.unique(part["doc"], return_inverse=True)
        logs, n, copies = (np.bincount(of, part[k], len(docs)) for k in ("logs", "n", "copies"))
        return pa.table({"key": docs, "logs": logs / copies, "n": np.rint(n / copies).astype(np.int64)})

    return found.where("kind = 0").select("key", "sums").groupBy("key").applyInArrow(add, "key long, logs double, n long")


def cluster(rows: np.ndarray, classes: int, steps: int = 15) -> np.ndarray:
    """Class of each row by k-means on square roots of shares; the classes start from rows at even steps."""
    points = np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))
    centres = points[np.linspace(0, len(points) - 1, classes).astype(int)]
    for _ in range(steps):
        own = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        n = np.bincount(own, minlength=classes)[:, None]
        centres = np.where(n > 0, total / np.maximum(n, 1), centres)
    return own


def word_classes(pairs: np.ndarray, n_frequent: int) -> np.ndarray:
    """Class of each frequent word, then of each ending, from the words beside them."""
    table = np.zeros((n_frequent + ENDINGS) * 2 * min(TELLING, n_frequent))
    table[pairs["code"]] = pairs["n"]
    table = table.reshape(n_frequent + ENDINGS, -1)
    return np.concatenate((cluster(table[:n_frequent], WORD_CLASSES), WORD_CLASSES + cluster(table[n_frequent:], ENDING_CLASSES)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """A gated recurrent unit that reads the last class and predicts the next."""

    def __init__(self, classes: int, state: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"read": (classes, 3 * state), "carry": (state, 3 * state), "say": (state, classes), "bias": (classes,)}
        self.p = {k: (rng.normal(size=s) * 0.1 * (k != "bias")).astype(np.float32) for k, s in shapes.items()}
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.steps = 0

    def step(self, state: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its gradient needs."""
        n = state.shape[1]
        given, own = self.p["read"][last], state @ self.p["carry"]
        gates = _sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
        return new + keep * (state - new), keep, reset, new, own[:, 2 * n :]

    def log_shares(self, state: np.ndarray) -> np.ndarray:
        value = state @ self.p["say"] + self.p["bias"]
        value -= value.max(axis=1, keepdims=True)
        return value - np.log(np.exp(value).sum(axis=1, keepdims=True))

    def window(self, state: np.ndarray, last: np.ndarray, following: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Gradients over one window, back to its start only; the state goes on to the next."""
        steps, n = [], state.shape[1]
        for t in range(len(last)):
            state = state * ~fresh[t][:, None]
            before = state
            state, *rest = self.step(state, last[t])
            steps.append((before, state, *rest))
        states = np.concatenate([s[1] for s in steps])
        error = states @ self.p["say"] + self.p["bias"]
        np.exp(error - error.max(axis=1, keepdims=True), out=error)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(error)), following.ravel()] -= 1
        error /= len(error)
        grad = {"say": states.T @ error, "bias": error.sum(axis=0), "carry": np.zeros_like(self.p["carry"])}
        back = (error @ self.p["say"].T).reshape(len(last), -1, n)
        down, given = np.zeros_like(state), np.empty((len(last), len(state), 3 * n), np.float32)
        for t in reversed(range(len(last))):
            before, _, keep, reset, new, own = steps[t]
            down = down + back[t]
            d_new = down * (1 - keep) * (1 - new**2)
            given[t] = np.concatenate((down * (before - new) * keep * (1 - keep), d_new * own * reset * (1 - reset), d_new), axis=1)
            through = given[t].copy()
            through[:, 2 * n :] *= reset
            grad["carry"] += before.T @ through
            down = (down * keep + through @ self.p["carry"].T) * ~fresh[t][:, None]
        grad["read"] = np.eye(len(self.p["bias"]), dtype=np.float32)[last.ravel()].T @ given.reshape(-1, 3 * n)
        return state, grad

    def learn(self, classes: np.ndarray, end: int, rate: float) -> None:
        """Learn from documents in a row, each ended by class ``end``, by truncated backpropagation."""
        lanes = max(1, min(LANES, len(classes) // (8 * WINDOW)))
        stream = classes[: len(classes) // lanes * lanes].reshape(lanes, -1).T.astype(np.int64)
        last = np.vstack((np.full((1, lanes), end), stream[:-1]))
        state = np.zeros((lanes, self.p["carry"].shape[0]), np.float32)
        self.moments = self.moments or {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for at in range(0, len(stream), WINDOW):
            part = slice(at, at + WINDOW)
            state, grad = self.window(state, last[part], stream[part], last[part] == end)
            self.steps += 1
            for k, g in grad.items():
                m, v = self.moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)

    def score(self, classes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of each document's classes, all documents side by side."""
        order = np.argsort(-sizes, kind="stable")
        start, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
        state, last = np.zeros((len(sizes), self.p["carry"].shape[0]), np.float32), np.full(len(sizes), end)
        out = np.zeros(len(sizes))
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        for t, n in enumerate(active):
            state = self.step(state[:n], last[:n])[0]
            last = classes[start[:n] + t]
            out[order[:n]] += self.log_shares(state)[np.arange(n), last]
        return out


def _numbered(documents: list[bytes], number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token, frequent words first and then endings, and tokens of each document."""
    said = [tokens(t) for t in documents]
    n = len(number)
    ids = (i if (i := number.get(w, -1)) >= 0 else n + (xxh3_64_intdigest(w[-2:]) & 0xFF) for s in said for w in s)
    size = np.fromiter(map(len, said), np.int64, len(said))
    return np.fromiter(ids, np.int64, size.sum()), size


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The classes of many documents in a row."""
    held, size = [], 0
    for document in chain.from_iterable(b["classes"].to_pylist() for b in batches):
        held.append(document)
        size += len(document)
        if size >= LEARNT_TOGETHER:
            yield np.frombuffer(b"".join(held), np.uint8)
            held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8)


def trained(coded: DataFrame, network: Network, end: int, tokens: int) -> Network:
    """The network after all turns over the training documents in ``coded``.

    Each task returns its weights times the tokens that it learnt from. A few
    tasks add them up, so that little reaches the driver.
    """
    spark, repeats = coded.sparkSession, min(MOST_REPEATS, -(-LEAST_LEARNT // max(tokens, 1)))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            for k, weights in zip(batch["n"].to_pylist(), batch["weights"].to_pylist(), strict=True):
                n, total = n + k, total + np.frombuffer(weights)
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([total.tobytes()], pa.binary())], names=["n", "weights"])

    for turn, rate in enumerate(TURNS):
        shared = spark.sparkContext.broadcast(network)

        def learn(batches: Iterable[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own, n = deepcopy(shared.value), 0
            for together in _gathered(batches):
                for _ in range(repeats):
                    own.learn(together, end, rate)
                n += len(together)
            if n:
                weights = np.concatenate([v.ravel() for v in own.p.values()]).astype(float) * n
                yield pa.record_batch([pa.array([n]), pa.array([weights.tobytes()], pa.binary())], names=["n", "weights"])

        part = coded.where(~F.col("held_out") & (F.pmod("key", F.lit(len(TURNS))) == turn)).select("classes")
        learnt = part.mapInArrow(learn, "n long, weights binary").repartition(8).mapInArrow(add, "n long, weights binary").collect()
        if learnt:
            mean = sum(np.frombuffer(r.weights) for r in learnt) / sum(r.n for r in learnt)
            cuts = np.cumsum([v.size for v in network.p.values()])[:-1]
            network.p = {k: w.reshape(v.shape).astype(np.float32) for (k, v), w in zip(network.p.items(), np.split(mean, cuts), strict=True)}
    return network


def log_likelihoods(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (words that training documents have),
    ``train_tokens``, ``base_score`` (by smoothed counts alone) and ``score``, both log10 probabilities of the whole text.

    Null and empty texts are their end alone. Rows without id are learnt from.
    Equal rows are counted each and score alike.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    number = {w: i for i, w in enumerate(frequent_words(docs, frequent))}
    found = materialise(_exchange(docs, number, int(spark.conf.get("spark.sql.shuffle.partitions"))), f"{folder}/counts")
    few = found.where("kind in (1, 2)").groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).toPandas()  # frequent words and endings
    n, distinct = np.zeros((2, len(number) + ENDINGS))
    at = few["key"].to_numpy(np.int64) + np.where(few["kind"] == 2, len(number), 0)
    n[at], distinct[at] = few["n"], np.where(few["kind"] == 2, few["distinct"], 1)
    all_tokens, all_words = int(n.sum()), int(distinct.sum())

    pairs = np.frombuffer(b"".join(bytes(r.sums) for r in found.where("kind = 3").select("sums").collect()), _PAIR)  # words x telling words at most
    class_of = word_classes(pairs, len(number))
    end = WORD_CLASSES + ENDING_CLASSES
    class_of[0] = end  # the end is a class of its own
    in_each = np.bincount(class_of, n, end + 1)
    in_class = np.log10(in_each + np.bincount(class_of, distinct, end + 1) + 1)[class_of]
    own = np.log10(n + 1)
    own[len(number) :] = 0  # the exchange has these words' counts
    shared = spark.sparkContext.broadcast((number, class_of.astype(np.uint8), own, in_class, n > 0))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, class_of, own, in_class, known = shared.value
        for batch in chunks(batches, BATCH_BYTES):
            ids, size = _numbered(texts(batch), number)
            classes, ends = class_of[ids].tobytes(), np.cumsum(size)
            counted = sums(own[ids], size)
            columns = [
                batch["doc_id"], batch["key"], pa.array([held_out(d) for d in batch["doc_id"].to_pylist()]), pa.array(size), pa.array(sums((known & (own > 0))[ids], size)),
                pa.array(counted), pa.array(counted - sums(in_class[ids], size)),
                pa.array([classes[a:b] for a, b in zip((ends - size).tolist(), ends.tolist(), strict=True)], pa.binary()),
            ]
            yield pa.record_batch(columns, names=[*kept, "inside", "classes"])

    kept = ["doc_id", "key", "held_out", "n_tokens", "known", "counted"]
    schema = "doc_id long, key long, held_out boolean, n_tokens long, known long, counted double"
    coded = materialise(docs.mapInArrow(code, f"{schema}, inside double, classes binary"), f"{folder}/classes")
    network = Network(end + 1, STATE)
    network.p["bias"] += np.log((in_each + 1) / (in_each + 1).sum()).astype(np.float32)
    ready = spark.sparkContext.broadcast(trained(coded, network, end, all_tokens))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            part = np.cumsum(whole["n_tokens"].to_numpy()) // (BATCH_BYTES // 8)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                batch = whole.slice(a, b - a)
                classes = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint8).astype(np.int64)
                said = ready.value.score(classes, batch["n_tokens"].to_numpy(), end) / np.log(10)
                yield pa.record_batch([*(batch[c] for c in kept), pa.array(said + batch["inside"].to_numpy())], names=[*kept, "local"])

    scored = coded.mapInArrow(score, f"{schema}, local double")
    return scored.join(_document_sums(found), "key").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.col("n")).alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("logs") - F.col("n_tokens") * float(np.log10(all_tokens + all_words + 1))).alias("base_score"),
        (F.col("local") + F.col("logs")).alias("score"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document of the corpus."""
    return log_likelihoods(spark.read.parquet(f"{source_dir}/documents.parquet"))
