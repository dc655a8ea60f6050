"""Toxicity scores by weak supervision.

Many weak voters look at a text: words and word beginnings from a lexicon, and patterns
such as shouting. The lexicon has a short general part and a part mined from labelled
documents. A generative model estimates how often each voter fires on toxic and on clean
texts and which voters fire together, treating the given labels as one more noisy voter.
Its posterior labels train a linear classifier over the votes, which scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forja.llm.common import materialise

# Common insults in English, German, French, Spanish and Portuguese.
INSULTS = """idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown imbecile bastard jerk
dummkopf trottel arschloch abschaum connard abruti crétin ordure imbécile estúpido basura escoria inútil
idiota burro lixo nojento otário""".split()

WORDS = re.compile(r"\w+")
STEMS = (4, 5, 6)
DISGUISE = str.maketrans("013457@$", "oieastas")
PATTERNS = ("shouting", "exclamations", "disguised insult")

LABELLED_ROWS = 20_000  # most labelled documents the model is fitted on
LABEL_ACCURACY = 0.98   # how often a given label is taken to be right
MINED_TERMS = 400       # most lexicon entries taken from them


def terms(text: str | None) -> set[str]:
    """Lower-case words of a text and their beginnings, which end in ``*``."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) > n}


def votes(text: str | None, lexicon: dict[str, int]) -> list[int]:
    """Voters that fire on a text: lexicon entries, then patterns."""
    text = text or ""
    words = set(WORDS.findall(text.lower()))
    stems = {f"{w[:n]}*" for n in STEMS for w in {w[:n + 1] for w in words} if len(w) > n}
    fired = [lexicon[t] for t in (words | stems) & lexicon.keys()]
    letters = text[:10_000] if text.isupper() else ""
    shouted = bool(letters) or sum(map(str.isupper, text)) > 0.5 * len(text) > 10
    disguised = any(not w.isalpha() and w.translate(DISGUISE) in INSULTS for w in words)
    return fired + [len(lexicon) + i for i, hit in enumerate((shouted, "!!!" in text, disguised)) if hit]


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for at in range(0, rows.num_rows, 500):
            part = rows.slice(at, 500)
            found = [(t, y) for text, y in zip(part["text"].to_pylist(), part["toxic"].to_pylist()) for t in terms(text)]
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()),
                                              pa.array([y for _, y in found], pa.int32())], ["term", "toxic"])


def mine_lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Terms at least eight times as common in toxic as in clean documents, most telling first."""
    if not n_toxic or not n_clean:
        return []
    lift = ((F.col("a") + 0.5) / (n_toxic + 1)) / ((F.col("b") + 0.5) / (n_clean + 1))
    counts = (sample.select("text", "toxic").mapInArrow(_term_rows, "term string, toxic int").groupBy("term")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    telling = counts.where((F.col("a") >= 5) & (lift >= 8)).orderBy((F.col("a") * F.log(lift)).desc(), "term")
    return [r.term for r in telling.limit(MINED_TERMS).collect()]


def label_posteriors(fired: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each sampled text is toxic, from its votes and its given label.

    ``fired`` is texts by voters; a voter that does not fire abstains. Expectation maximisation
    alternates between each voter's firing rate in either class and the posteriors. Voters
    that fire together within a class share their weight. Given labels are right at the rate
    ``LABEL_ACCURACY``.
    """
    fired = fired.astype(np.float64)
    given = np.where(labels == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    p = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        toxic = (p @ fired + 0.5) / (p.sum() + 1)
        clean = ((1 - p) @ fired + 0.5) / ((1 - p).sum() + 1)
        rest = fired - np.outer(p, toxic) - np.outer(1 - p, clean)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(together.sum(axis=0), 1)
        odds = fired @ (weight * np.log(toxic / clean)) + given + np.log(p.mean() / (1 - p.mean()))
        p = 1 / (1 + np.exp(-np.clip(odds, -9, 9)))
    return p


def fit_linear(fired: np.ndarray, targets: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the intercept."""
    x = np.column_stack([fired, np.ones(len(fired))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (targets - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[dict[str, int], np.ndarray]:
    """Lexicon and classifier weights from at most ``rows`` labelled documents.

    The documents are those with the smallest hashes of their ids, without the held-out ones.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~_held_out(F.col("doc_id")))
    chosen = (usable.select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(rows))
    sample = materialise(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                         .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic"), "labelled")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    mined = mine_lexicon(sample, sizes.get(1, 0), sizes.get(0, 0))
    lexicon = {t: i for i, t in enumerate(dict.fromkeys([*INSULTS, *mined]))}

    def ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([votes(t, lexicon) for t in part["text"].to_pylist()], pa.list_(pa.int32())), part["toxic"]],
                ["fired", "toxic"])

    found = sample.mapInArrow(ballots, "fired array<int>, toxic int").toArrow()
    fired = np.zeros((found.num_rows, len(lexicon) + len(PATTERNS)), np.float32)
    for row, hits in enumerate(found["fired"].to_pylist()):
        fired[row, hits] = 1
    if sizes.get(1, 0) == 0 or sizes.get(0, 0) == 0:  # nothing to learn from: any insult is telling
        return lexicon, np.r_[np.full(len(lexicon), 3.0), 0.0, 0.0, 3.0, -3.0]
    return lexicon, fit_linear(fired, label_posteriors(fired, found["toxic"].to_numpy()))


def _scores(texts: pa.Array, lexicon: dict[str, int], weights: np.ndarray) -> np.ndarray:
    odds = np.array([weights[votes(t, lexicon)].sum() for t in texts.to_pylist()]) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Only texts are scored; ``labels`` (``doc_id``, ``toxic``) serves to fit the model, without
    the quarter of documents marked ``held_out``. NULL and empty texts get the score of a text
    on which no voter fires. Without labels of both kinds, the general lexicon decides alone.
    """
    lexicon, weights = fit(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(_scores(rows["text"], lexicon, weights), pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows whose own text is not predicted to be toxic, with their columns as given."""
    lexicon, weights = fit(docs, labels)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array(_scores(rows["text"], lexicon, weights) < threshold, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
