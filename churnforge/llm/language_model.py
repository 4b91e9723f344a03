"""A log-bilinear language model over a whole corpus, and a smoothed unigram baseline.

The model predicts a token from the two tokens before it. Every word with enough occurrences has
parameters of its own (in very large corpora, every word with a certain share of it). Prediction
has two levels: first a token's class, then the token within it. The most frequent words are classes
of their own; others share a class by their last two bytes, and the more words there are, the more classes. The rare
words of a class stand together as one more member and divide its part by their exact counts in the
corpus. So probabilities add up to one over all known tokens and one unknown token in each shared
class. Copies of the model learn from parts of the training texts by noise-contrastive estimation,
and Spark averages the parameters over the copies that met them. Their number follows the size of the
corpus against that of the model, so what they send stays below a fixed share of the text. Scores are
normalised over all classes, and over all members of a token's class, with batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.textbuffers import LOWER, Words, slices
from churnforge.session import run_folder

LEAST_COUNT = 20  # occurrences of a word with parameters of its own
WORD_CLASSES = 256
ENDING_CLASSES = 128
CLASS_WORDS = 256  # in a shared class, on average at most
SIZE = 16
NOISE = 64
NOISE_WITHIN = 4  # for each token, from its class
BATCH = 2048
SCORED = 256  # contexts at once, so that their scores stay in the processor's cache
RATE = 0.1
COMMON_SHARE = 2e-6
OWN_SHARE = 2e-7  # least share of all tokens for parameters of its own, so that the model stays bounded
TOKENS_PER_ROW = 20  # that a copy of the model learns from, for each row of parameters that it sends
BLOCK = 64  # rows of parameters sent together
END = np.uint64(1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of all tokens of the texts, lower-cased (A-Z), with an end
    token after each text, and the number of tokens of each."""
    data = LOWER[data]
    words = Words(data, offsets)
    last = data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, data[np.maximum(words.end - 2, 0)], 0)
    at = words.bounds[1:]
    return (np.insert(words.hashes(), at, END).view(np.int64),
            np.insert((31 * before + last) % ENDING_CLASSES, at, 0), words.counts + 1)


class ClassModel:
    """Parameters by member, a word or the rare words of a class: a vector as context, one as
    target within its class (``size`` each) and a bias. The two places before a token weigh the
    context vectors by a row each after the members and the start of a text. Rows with the
    target vectors and biases of the classes follow."""

    def __init__(self, noise: np.ndarray, table: np.ndarray | None = None, group: np.ndarray | None = None):
        self.noise = noise
        self.members = len(noise)
        self.group = np.arange(self.members) if group is None else group
        self.class_noise = np.bincount(self.group, noise) / noise.sum()
        self.within = np.log(noise / noise.sum() / self.class_noise[self.group])
        self.by_class = np.argsort(self.group, kind="stable")
        self.ends = np.cumsum(np.bincount(self.group))
        self.starts = np.concatenate(([0], self.ends[:-1]))
        self.top = self.members + 3
        if table is None:
            rng = np.random.default_rng(1)
            table = np.zeros((self.top + len(self.class_noise), 2 * SIZE + 1))
            table[:, :2 * SIZE] = rng.normal(0, 0.1, (len(table), 2 * SIZE))
            table[:self.members, -1] = self.within
            table[self.top:, -1] = np.log(self.class_noise)
            table[self.top - 2: self.top, :SIZE] = 1
        self.context = np.ascontiguousarray(table[:, :SIZE], np.float32)
        self.target = np.ascontiguousarray(table[:, SIZE:], np.float32)  # with the bias last

    @property
    def table(self) -> np.ndarray:
        """All parameters, a row per member and class."""
        return np.concatenate((self.context, self.target), axis=1)

    def contexts(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members one and two places before each token; before a text stands number ``members``."""
        one, two = np.roll(ids, 1), np.roll(ids, 2)
        heads = np.cumsum(counts) - counts
        one[heads] = two[heads] = two[heads[counts > 1] + 1] = self.members
        return one, two

    def step(self, table: np.ndarray, squares: np.ndarray, rows: tuple[np.ndarray, ...], parts: tuple[np.ndarray, ...]) -> None:
        """Adds each part's slopes (a line per column) up in the rows given for them and moves these rows."""
        at, which = np.unique(np.concatenate(rows), return_inverse=True)
        sums = np.zeros((table.shape[1], len(at)), np.float32)
        begin = 0
        for part in parts:
            here = which[begin: begin + part.shape[1]]
            begin += part.shape[1]
            for total, values in zip(sums, part):
                np.add.at(total, here, values)
        slope = np.ascontiguousarray(sums.T)
        size = squares.take(at, axis=0)
        size += slope * slope
        squares[at] = size
        slope *= np.float32(RATE)
        slope /= np.sqrt(size, out=size)
        slope += table.take(at, axis=0)
        table[at] = slope

    def train(self, ids: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation; each batch shares its noise classes."""
        if not hasattr(self, "squares"):
            self.squares = np.ones_like(self.context), np.ones_like(self.target)  # of the slopes so far; steps shrink with them
        context, target, bias = self.context, self.target[:, :-1], self.target[:, -1]
        first, second = self.top - 2, self.top - 1
        one, two = self.contexts(ids, counts)
        order = rng.permutation(len(ids))
        offset = np.log(NOISE * self.class_noise).astype(np.float32)
        inner = (self.within + np.log(NOISE_WITHIN)).astype(np.float32)
        total = np.concatenate(([0], np.cumsum(self.noise[self.by_class])))
        shared = self.ends - self.starts > 1
        for k in range(0, len(order), BATCH):
            at = order[k: k + BATCH]
            word, near, far = ids[at], one[at], two[at]
            own = self.group[word]
            noise = rng.choice(len(offset), NOISE, p=self.class_noise)
            a, b = context[near], context[far]
            seen = a * context[first] + b * context[second]
            row, others = self.top + own, self.top + noise
            right = _pull((seen * target[row]).sum(axis=1) + bias[row] - offset[own])
            wrong = _pull(seen @ target[others].T + bias[others] - offset[noise]) - 1
            back = right[:, None] * target[row] + wrong @ target[others]

            some = np.flatnonzero(shared[own])
            low, high = total[self.starts[own[some]]], total[self.ends[own[some]]]
            drawn = np.searchsorted(total, low[:, None] + (high - low)[:, None] * rng.random((len(some), NOISE_WITHIN)), "right") - 1
            drawn = np.clip(drawn, self.starts[own[some]][:, None], self.ends[own[some]][:, None] - 1)
            met = np.concatenate((word[some][:, None], self.by_class[drawn]), axis=1)
            vectors = target[met]
            pull = _pull(np.einsum("ij,ikj->ik", seen[some], vectors) + bias[met] - inner[met])
            pull[:, 1:] -= 1
            back[some] += np.einsum("ik,ikj->ij", pull, vectors)

            seen = np.concatenate((seen.T, np.ones((1, len(at)), np.float32)))  # the last line is the bias
            weights = context[[first, second]].T
            up = np.ascontiguousarray(back.T)
            self.step(self.target, self.squares[1], (row, others, *met.T), (
                right * seen, seen @ wrong, *(seen[:, some] * p for p in pull.T)))
            self.step(self.context, self.squares[0], (near, far, np.array([first, second])), (
                up * weights[:, :1], up * weights[:, 1:], np.stack(((back * a).sum(axis=0), (back * b).sum(axis=0)), axis=1)))

    def log_probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's probability."""
        context, target, bias = self.context, self.target[:, :-1], self.target[:, -1]
        one, two = self.contexts(ids, counts)
        pair, which = np.unique(one * (self.members + 1) + two, return_inverse=True)
        seen = context[pair // (self.members + 1)] * context[self.top - 2] + context[pair % (self.members + 1)] * context[self.top - 1]
        own = self.group[ids]
        row = self.top + own
        total = _log_totals(seen, target[self.top:], bias[self.top:])
        chance = (seen[which] * target[row]).sum(axis=1) + bias[row] - total[which]
        by_class = np.argsort(own, kind="stable")
        cuts = np.flatnonzero(np.diff(own[by_class])) + 1
        for at in np.split(by_class, cuts):
            members = self.by_class[self.starts[own[at[0]]]: self.ends[own[at[0]]]] if len(at) else at
            if len(members) > 1:
                here = seen[which[at]]
                chance[at] += (here * target[ids[at]]).sum(axis=1) + bias[ids[at]] - _log_totals(here, target[members], bias[members])
        return chance


def _pull(x: np.ndarray) -> np.ndarray:
    """How far a token's score is from telling it from noise, 0 to 1, written over the scores."""
    np.exp(np.clip(x, -20, 20, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _log_totals(seen: np.ndarray, target: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of all targets' exponential scores, for each context."""
    weights = np.concatenate((target.T, bias[None])) * np.float32(np.log2(np.e))
    seen = np.concatenate((seen, np.ones((len(seen), 1), np.float32)), axis=1)
    ones = np.ones(len(target), np.float32)
    score = np.empty((min(SCORED, len(seen)), len(target)), np.float32)  # one buffer for all blocks
    total = np.empty(len(seen), np.float32)
    with np.errstate(over="ignore", divide="ignore"):
        for k in range(0, len(seen), SCORED):
            block = seen[k: k + SCORED]
            part = np.matmul(block, weights, out=score[:len(block)])
            total[k: k + SCORED] = np.log2(np.exp2(part, out=part) @ ones)
    for k in np.flatnonzero(~np.isfinite(total)):  # too large or small for the plain sum
        part = seen[k] @ weights
        total[k] = part.max() + np.log2(np.exp2(part - part.max()).sum())
    return total * np.float32(np.log(2))


def _member_ids(own: np.ndarray, hashes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    return np.where(own[at] == hashes, at, len(own) + shared)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Base-10 log-probabilities of whole texts under the unigram baseline and the model.

    ``docs`` needs doc_id and text; both models learn from the rows where ``held_out`` is not
    true. Tokens are lower-cased (A-Z) runs of characters other than space and 0x09-0x0D, then
    one end token. The baseline gives a token (c + 1) / (N + V + 1), where c is its count, N
    that of all and V that of distinct training tokens. Returns doc_id, held_out, n_tokens,
    n_known (c > 0), train_tokens (N), base_score and score. Null and empty texts are one end
    token; repeated rows are scored each; an empty table gives no rows, and without training
    rows every token is unknown.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, f"model-{name}")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out").select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch):
                hashes, endings, _ = tokens(data, offsets)
                value, one, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(endings[one]), pa.array(n)], ["token", "ending", "n"])

    counted = training.mapInArrow(count, "token bigint, ending bigint, n bigint")
    counts = stored(counted.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("c")), "counts")
    n_all, v_all = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    least = max(LEAST_COUNT, OWN_SHARE * n_all)
    is_own = (F.col("c") >= least) | (F.col("token") == int(END))
    known = counts.where(is_own | (F.col("c") >= max(2, COMMON_SHARE * n_all))).toArrow().sort_by("token")
    token, ending, c = (known[name].to_numpy() for name in ("token", "ending", "c"))
    if not len(token):
        token, ending, c = np.array([int(END)]), np.array([0]), np.array([0])
    mine = (c >= least) | (token == int(END))
    own = token[mine]
    splits = 1 + len(own) // (ENDING_CLASSES * CLASS_WORDS)
    rest = np.zeros((ENDING_CLASSES * splits, 2))
    by_class = counts.where(~is_own).groupBy((F.col("ending") * splits + F.pmod("token", F.lit(splits))).alias("class"))
    for r in by_class.agg(F.sum("c").alias("n"), F.count("*").alias("v")).toArrow().to_pylist():
        rest[r["class"]] = r["n"], r["v"]
    alone = np.lexsort((own, -c[mine], own != int(END)))[:WORD_CLASSES]
    group = len(alone) + ending[mine] * splits + own % splits
    group[alone] = np.arange(len(alone))
    group = np.concatenate((group, len(alone) + np.arange(len(rest))))
    noise = np.concatenate((c[mine] + 1.0, rest.sum(axis=1) + 1))
    shared = spark.sparkContext.broadcast((own, noise, group, splits, np.stack((token, c), axis=1), np.log10(rest.sum(axis=1) + 1)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, noise, group, splits, _, _ = shared.value
        model, rng, seen = ClassModel(noise, group=group), np.random.default_rng(TaskContext.get().partitionId()), 0
        for batch in batches:
            for _, data, offsets in slices(batch):
                hashes, endings, sizes = tokens(data, offsets)
                model.train(_member_ids(own, hashes, endings * splits + hashes % splits), sizes, rng)
                seen += len(hashes)
        if not seen:
            return
        met = (model.squares[0] > 1).any(axis=1) | (model.squares[1] > 1).any(axis=1)
        rows = np.concatenate((np.where(met, seen, 0)[:, None], model.table), axis=1).astype(np.float32)
        blocks = [rows[k: k + BLOCK].tobytes() for k in range(0, len(rows), BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array(blocks, pa.binary())], ["block", "rows"])

    def average(copies: pa.Table) -> pa.Table:
        total = 0.0
        for rows in copies.column("rows"):
            rows = np.frombuffer(rows.as_buffer(), np.float32).reshape(-1, 2 * SIZE + 2).astype(float)
            rows[:, 1:] *= rows[:, :1]
            total = total + rows
        total[:, 1:] /= np.maximum(total[:, :1], 1)
        return pa.table({"block": copies.column("block")[:1], "rows": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    model = ClassModel(noise, group=group)
    copies = max(1, int(n_all / (TOKENS_PER_ROW * len(model.context))))
    fitted = training.coalesce(copies).mapInArrow(train, "block bigint, rows binary")
    blocks = fitted.groupBy("block").applyInArrow(average, "block bigint, rows binary").toArrow().sort_by("block")
    if len(blocks):
        table = np.frombuffer(b"".join(blocks.column("rows").to_pylist()), np.float32).reshape(-1, 2 * SIZE + 2)
        met = table[:, 0] > 0
        model.context[met], model.target[met] = table[met, 1: SIZE + 1], table[met, SIZE + 1:]
    model = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _, _, splits, known, share = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hashes, endings, sizes = tokens(data, offsets)
                endings = endings * splits + hashes % splits
                ids = _member_ids(own, hashes, endings)
                chance = model.value.log_probabilities(ids, sizes) / np.log(10)
                chance = chance - np.where(ids >= len(own), share[endings], 0)
                at = np.minimum(np.searchsorted(known[:, 0], hashes), len(known) - 1)
                found = known[at, 0] == hashes
                c = np.where(found, known[at, 1], 0)
                part = np.where(found, np.log10(c + 1), 0)
                ends = np.cumsum(sizes)
                def per_text(x: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(x, ends - sizes)
                owner = np.repeat(np.arange(len(sizes)), sizes)[~found]
                number = row + np.arange(len(sizes))
                row += len(sizes)
                none = pa.nulls(len(sizes), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), none, rows.column("doc_id"), rows.column("held_out"), pa.array(sizes),
                     pa.array(per_text((c > 0).astype(np.int64))), pa.array(per_text(part)),
                     pa.array(per_text(chance + np.where(ids >= len(own), part, 0)))], names)
                gap = len(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number[owner]), pa.array(hashes[~found]), pa.nulls(gap, pa.int64()), pa.nulls(gap, pa.bool_()),
                     pa.nulls(gap, pa.int64()), pa.nulls(gap, pa.int64()), pa.nulls(gap, pa.float64()), pa.nulls(gap, pa.float64())], names)

    names = ["row", "token", "doc_id", "held_out", "n_tokens", "n_known", "logs", "chance"]
    scored = stored(docs.mapInArrow(score, "row bigint, token bigint, doc_id bigint, held_out boolean, n_tokens bigint, "
                                           "n_known bigint, logs double, chance double"), "scores")
    rare = scored.where("token is not null").select("row", "token").join(counts.select("token", "c"), "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("rare_logs"))
    texts = scored.where("token is null").drop("token").join(rare, "row", "left").fillna(0, ["more", "rare_logs"])
    return texts.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * float(np.log10(n_all + v_all + 1))).alias("base_score"),
        (F.col("chance") + F.col("rare_logs")).alias("score"))
