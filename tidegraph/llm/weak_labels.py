"""A quality classifier trained on the votes of rough rules.

Several rules look at each document and vote to reject it, to keep it, or not at
all. None is right all the time, and how often each is right is not known. From
how often they agree, expectation-maximisation estimates that and with it the
probability that a document should go, for each kind of fault separately. These
probabilities train a linear scorer on hashed word stems, which then judges every
document too, also where the rules are silent. The worse of both verdicts holds.

The rules for abuse need words that abusive documents use. They come from rows that
people have labelled, so the classifier speaks the languages of its corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.words import map_batches, texts
from tidegraph.session import cut_lineage
from tidegraph.sources.tables import read_table

SLOTS = 1 << 20
# At most about this many documents are taken to learn stems and weights from.
TRAINING_DOCUMENTS = 20_000
STEM_BYTES = 5
SIGNS = b"#*$%&|<>!"
SMALL, CAPITAL = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REJECT, KEEP, SILENT = 2, 1, 0
# The rules of each kind of fault, in the order of their votes. Rules of one kind look for
# the same thing, so their agreement tells how good they are.
RULES = {"noise": ("signs", "decorated", "capitals"), "repetition": ("stutter", "variety"),
         "abuse": ("any_stem", "strong_stem", "two_stems")}


def shape(text: bytes, words: list[bytes]) -> tuple[float, ...]:
    """What the text looks like, as shares between 0 and 1.

    Signs among all characters, words that end in a sign, capitals among letters,
    words equal to the one before, and distinct words among all.
    """
    n = max(len(words), 1)
    capitals = len(text) - len(text.translate(None, CAPITAL))
    letters = capitals + len(text) - len(text.translate(None, SMALL))
    signs = len(text) - len(text.translate(None, SIGNS))
    decorated = sum(w[-1] in SIGNS for w in words) if signs else 0
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    return signs / max(len(text), 1), decorated / n, capitals / max(letters, 1), stutter / n, len(set(words)) / n


def features(text: bytes) -> tuple[np.ndarray, tuple[float, ...]]:
    """Hashed features of a text, each once, and its shape; the shape is among the features in coarse steps."""
    words = text.split()
    shares = shape(text, words)
    stems = {w[:STEM_BYTES] for w in text.lower().split()}
    steps = [b"\0%d %d" % (k, int(100 * share + 1).bit_length()) for k, share in enumerate(shares)]
    found = [crc32(t) for t in (*stems, *steps)]
    return np.unique(np.array(found, np.int64) % SLOTS), shares


def shape_votes(words: int, signs: float, decorated: float, capitals: float, stutter: float,
               distinct: float) -> tuple[int, ...]:
    """Votes of the rules on a text's shape; a few words are too little to go by."""
    if words < 10:
        return (SILENT,) * 5
    return (REJECT if signs > 0.02 else KEEP, REJECT if decorated > 0.1 else KEEP, REJECT if capitals > 0.3 else KEEP,
            REJECT if stutter > 0.1 else KEEP, REJECT if distinct < 0.3 else KEEP if distinct > 0.4 else SILENT)


def abuse_votes(odds: np.ndarray) -> tuple[int, ...]:
    """Votes by the log odds of the abusive stems that a text holds."""
    return (REJECT if len(odds) else KEEP, REJECT if (odds > 4).any() else KEEP,
            REJECT if len(odds) > 1 else KEEP if not len(odds) else SILENT)


def copy_keys(text: bytes) -> list[int]:
    """Four keys, each a pair of smallest hashes of the text's words; near-copies share one almost surely."""
    factors = np.random.default_rng(5).integers(1, 1 << 62, 8).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    words = np.array([crc32(w) for w in set(text.lower().split())] or [0], np.uint64) + np.uint64(1)
    least = ((words * factors[:, None]) >> np.uint64(32)).min(axis=1)
    return (least[::2] << np.uint64(31) | least[1::2] >> np.uint64(1)).astype(np.int64).tolist()


def without_copies(keys: Sequence[Sequence[int]]) -> list[int]:
    """Rows that share no key with an earlier one.

    A text that occurs fifty times would otherwise make its rare words look telling.
    """
    seen, kept = set(), []
    for k, own in enumerate(keys):
        own = set(enumerate(own))
        if seen.isdisjoint(own):
            kept.append(k)
        seen |= own
    return kept


def tied(rows: Sequence[np.ndarray], target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each slot the log odds of the target given the feature, and whether the tie is more than chance.

    Among so many features some go with the target by accident. The likelihood ratio
    must exceed what the best of them would reach ten times out of a hundred.
    """
    flat = np.concatenate([*rows, np.empty(0, np.int64)])
    total = np.bincount(flat, minlength=SLOTS).astype(float)
    hits = np.bincount(flat, np.repeat(target, [len(r) for r in rows]), SLOTS)
    share = np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3)
    rate = np.clip(hits / np.maximum(total, 1), 1e-9, 1 - 1e-9)
    gain = hits * np.log(rate / share) + (total - hits) * np.log((1 - rate) / (1 - share))
    odds = np.log((hits + 0.05) / share) - np.log((total - hits + 0.05) / (1 - share))
    return odds, gain > np.log(10 * max(np.count_nonzero(total), 1))


def abusive_stems(rows: Sequence[np.ndarray], abusive: np.ndarray) -> np.ndarray:
    """For each slot the log odds of abuse given the stem, zero unless the stem tells abuse by itself."""
    odds, telling = tied(rows, abusive)
    return np.where(telling & (odds > 3), odds, 0.0)


def agreement(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of rejection for each pattern of votes, by expectation-maximisation.

    Given whether a document should go, the rules are taken to vote independently.
    The start trusts every rule somewhat, which also settles which class is which.
    """
    if not len(patterns):
        return np.zeros(0)
    votes = patterns[:, :, None] == np.arange(3)                   # pattern, rule, vote
    reject = (patterns == REJECT).sum(axis=1) / np.maximum((patterns != SILENT).sum(axis=1), 1)
    bad = np.clip(reject, 0.02, 0.98)
    for _ in range(rounds):
        logs = []
        for weight in (counts * bad, counts * (1 - bad)):
            chance = (weight @ votes.reshape(len(votes), -1)).reshape(votes.shape[1:]) + 0.5
            chance /= chance.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + (votes * np.log(chance)).sum(axis=(1, 2)))
        bad = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return bad


def train_scorer(rows: Sequence[np.ndarray], target: np.ndarray, passes: int = 12,
                 rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer; features that only chance ties to the target keep the weight zero.

    Without rows to learn from it rejects nothing.
    """
    if not len(rows):
        return np.zeros(SLOTS), -50.0
    telling = tied(rows, target)[1]
    rows = [r[telling[r]] for r in rows]
    sizes = np.array([len(r) for r in rows], int)
    flat = np.concatenate([*rows, np.empty(0, np.int64)])
    weights, squares, bias, bias_squares = np.zeros(SLOTS), np.full(SLOTS, 1e-6), 0.0, 1e-6
    ends, random = np.cumsum(sizes), np.random.default_rng(3)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for part in np.array_split(order, max(1, len(rows) // 256)):
            slots = np.concatenate([flat[ends[i] - sizes[i]:ends[i]] for i in part]) if len(part) else flat[:0]
            row = np.repeat(np.arange(len(part)), sizes[part])
            score = np.bincount(row, weights[slots], len(part)) + bias
            error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - target[part]
            touched, where = np.unique(slots, return_inverse=True)
            slope = np.bincount(where, error[row], len(touched)) / max(len(part), 1) + 1e-5 * weights[touched]
            squares[touched] += slope ** 2
            weights[touched] -= rate * slope / np.sqrt(squares[touched])
            bias_squares += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(bias_squares)
    return weights, bias


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             abusive_col: str = "toxic", training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``id_col, votes, reject_probability, kept`` of each row.

    ``labels`` (``id_col, abusive_col`` 0 or 1) may cover some of the documents. Stems
    and weights are learnt from about ``training_documents`` of them, chosen by a hash
    of the id; the rules' accuracies from all documents. ``votes`` shows the rules'
    votes in order: 2 reject, 1 keep, 0 silent. Documents are kept whose
    probability is at most one half.

    Null texts count as empty; with no words to go by they are kept. Null labels are
    left out; without any, only the rules on shape speak. Repeated rows are judged
    once each and count as often; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(abusive_col).cast("int").alias("abusive")) \
        .dropna().groupBy("id").agg(F.max("abusive").alias("abusive"))
    share = min(1.0, training_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def hashed(batch: pa.RecordBatch) -> dict:
        raw = texts(batch, "text")
        return {"id": batch.column("id"), "abusive": batch.column("abusive"), "keys": [copy_keys(t) for t in raw],
                "slots": [features(t)[0].astype(np.int32).tobytes() for t in raw]}

    sample = map_batches(rows.join(chosen, "id"), hashed, "id long, abusive int, keys array<long>, slots binary").collect()
    sample = [sample[k] for k in without_copies([r["keys"] for r in sample])]
    training = [np.frombuffer(r["slots"], np.int32).astype(np.int64) for r in sample]
    stems = abusive_stems(training, np.array([r["abusive"] > 0 for r in sample], bool))
    strong = np.flatnonzero(stems), stems[np.flatnonzero(stems)]

    def table(entries: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        full = np.zeros(SLOTS)
        full[entries[0]] = entries[1]
        return full

    def votes_on(text: bytes, slots: np.ndarray, shares: tuple[float, ...], odds: np.ndarray) -> str:
        held = odds[slots]
        return "".join(map(str, shape_votes(len(text.split()), *shares) + abuse_votes(held[held > 0])))

    def vote(batch: pa.RecordBatch) -> dict:
        odds = table(strong)
        return {"id": batch.column("id"), "votes": [votes_on(t, *features(t), odds) for t in texts(batch, "text")]}

    voted = cut_lineage(map_batches(rows, vote, "id long, votes string"))
    counted = voted.groupBy("votes").count().collect()  # at most 3 to the number of rules
    patterns = np.array([[int(v) for v in r["votes"]] for r in counted], int).reshape(len(counted), sum(map(len, RULES.values())))
    counts, good, k = np.array([r["count"] for r in counted], float), np.ones(len(counted)), 0
    for rules in RULES.values():
        good *= 1 - agreement(patterns[:, k:k + len(rules)], counts)
        k += len(rules)
    posterior = {r["votes"]: 1 - g for r, g in zip(counted, good)}

    votes_of = {r["id"]: r["votes"] for r in voted.join(chosen, "id", "left_semi").collect()}
    weights, bias = train_scorer(training, np.array([posterior[votes_of[r["id"]]] for r in sample]))
    model = np.flatnonzero(weights), weights[np.flatnonzero(weights)]

    def score(batch: pa.RecordBatch) -> dict:
        odds, weight, votes, raw = table(strong), table(model), [], []
        for text in texts(batch, "text"):
            slots, shares = features(text)
            votes.append(votes_on(text, slots, shares, odds))
            raw.append(weight[slots].sum() + bias if slots.size and text.split() else -50.0)
        agreed = np.array([posterior[v] for v in votes])
        probability = np.maximum(agreed, 1 / (1 + np.exp(-np.clip(raw, -50, 50))))
        return {"id": batch.column("id"), "votes": votes, "reject_probability": probability, "kept": probability <= 0.5}

    return map_batches(rows, score, "id long, votes string, reject_probability double, kept boolean") \
        .withColumnRenamed("id", id_col)


def document_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each document is worth keeping, by a scorer trained on rules' votes."""
    return classify(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
