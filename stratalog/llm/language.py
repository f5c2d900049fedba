"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. One binary classifier per
code bit, a logistic regression over hashed character n-grams, predicts that
bit for a text. Decoding adds each bit's loss, weighted by how well the bit was
learned, and takes the language with the nearest codeword; a runner-up that is
nearly as close marks the text as ambiguous. A text written in letters that the
labelled texts hardly ever put side by side is in none of their languages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 4096
# Upper bound of the labelled rows that the bit classifiers are fitted on.
TRAINING_ROWS = 4000
# Codeword losses closer than this, per bit, leave the language open.
AMBIGUOUS_GAP = 0.05

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _folded(text: str) -> np.ndarray:
    return _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]


def ngram_features(text: str) -> np.ndarray:
    """Unit vector of the hashed two- and three-byte n-grams of a whole text."""
    b = _folded(text)
    two = b[:-1] * np.uint32(257) + b[1:]
    three = two[:-1] * np.uint32(263) + b[2:] + np.uint32(1 << 25)
    spread = np.uint32(2654435761)
    counts = np.bincount((two * spread) >> np.uint32(20), minlength=BUCKETS)
    counts += np.bincount((three * spread) >> np.uint32(20), minlength=BUCKETS)
    x = np.sqrt(counts.astype(np.float32))
    return x / np.linalg.norm(x)


def byte_pairs(text: str) -> np.ndarray:
    """How often each two bytes stand side by side in a text, as a sparse pair of places and counts."""
    b = _folded(text)
    return np.stack(np.unique(b[:-1] * np.uint32(256) + b[1:], return_counts=True)).astype(np.uint32)


def codewords(languages: int) -> np.ndarray:
    """One row of plus and minus ones per language.

    Up to five languages get all distinct two-way splits; more get the widest
    spaced of many random codes.
    """
    if languages <= 5:
        splits = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if i == languages - 1 or not s >> i & 1 else -1 for s in splits] for i in range(languages)], np.float32).reshape(languages, len(splits))
    rng = np.random.default_rng(5)
    bits = int(np.ceil(10 * np.log2(languages)))
    best, widest = None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (languages, bits))
        nearest = ((bits - code @ code.T) / 2 + bits * np.eye(languages)).min()
        if nearest > widest and (abs(code.sum(0)) < languages).all():
            best, widest = code, nearest
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray
    # The pairs of bytes in labelled texts, and the share of them that a text needs.
    known: np.ndarray
    least_known: float

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, its share of the total likelihood, and ambiguity."""
        margins = np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)
        losses = np.log1p(np.exp(-margins[:, None, :] * self.code[None])) @ self.bit_weights
        likely = np.exp(losses.min(1, keepdims=True) - losses)
        ordered = np.sort(losses, 1)
        close = ordered[:, 1] - ordered[:, 0] < AMBIGUOUS_GAP * self.bit_weights.sum() if losses.shape[1] > 1 else np.zeros(len(losses), bool)
        return losses.argmin(1), 1 / likely.sum(1), close

    def foreign(self, text: str) -> bool:
        """Whether a text is in none of the languages."""
        return known_share(byte_pairs(text), self.known) < self.least_known


def known_share(pairs: np.ndarray, known: np.ndarray) -> float:
    return float((pairs[1] * known[pairs[0]]).sum() / pairs[1].sum())


def least_known_share(pairs: list[np.ndarray]) -> float:
    """Half the share of known pairs that every labelled text has when it is
    compared with the other half of the labelled texts."""
    least = 1.0
    for part in (0, 1):
        known = np.zeros(1 << 16, bool)
        for p in pairs[part::2]:
            known[p[0]] = True
        least = min([least, *(known_share(p, known) for p in pairs[1 - part :: 2])])
    return least / 2


def fit(features: np.ndarray, labels: list[str], pairs: list[np.ndarray], steps: int = 300) -> LanguageModel:
    """Fit one logistic regression per code bit by gradient descent with momentum.

    Takes the n-gram features, the language and the byte pairs of each labelled text.
    """
    languages = sorted(set(labels))
    code = codewords(len(languages))
    x = np.ones((len(labels), BUCKETS + 1), np.float32)
    x[:, :-1] = features
    index = np.array([languages.index(y) for y in labels], np.int64)
    target = code[index]
    # Every language counts the same, however many rows it has.
    share = (1 / np.bincount(index)[index] / max(len(languages), 1)).astype(np.float32)[:, None] if len(labels) else np.zeros((0, 1), np.float32)
    w = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    speed = np.zeros_like(w)
    for _ in range(steps if code.shape[1] else 0):
        pull = share * target / (1 + np.exp(np.clip(target * (x @ w), -30, 30)))
        speed = 0.9 * speed + x.T @ pull - 1e-5 * w
        w += 4 * speed
    right = ((x @ w * target > 0) * share).sum(0) if len(labels) else np.zeros(0)
    known = np.zeros(1 << 16, bool)
    for p in pairs:
        known[p[0]] = True
    return LanguageModel(languages, code, w, np.clip(2 * right - 1, 0.05, 1).astype(np.float32), known, least_known_share(pairs))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        features = pa.array([ngram_features(t).astype(np.float16).tobytes() for t in texts], pa.binary())
        pairs = pa.array([byte_pairs(t).tobytes() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(1), features, pairs], ["doc_id", "lang", "features", "pairs"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model, fitted on the summaries of all sampled texts."""
    langs, features, pairs = [], [], []
    for batch in batches:
        langs += batch.column(1).to_pylist()
        features += [np.frombuffer(x.as_buffer(), np.float16) for x in batch.column(2)]
        pairs += [np.frombuffer(x.as_buffer(), np.uint32).reshape(2, -1) for x in batch.column(3)]
    model = fit(np.array(features, np.float16).reshape(-1, BUCKETS), langs, pairs)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def train(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on labelled rows outside the held-out quarter.

    Languages share the bounded sample evenly; its rows are picked by a hash of
    the doc_id. Rows without a doc_id, text or lang are not used. The sample is
    fitted within a task, so that the driver holds the finished model alone.
    """
    rows = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit(np.zeros((0, BUCKETS)), [], [])
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    limit = F.lit(0)
    for lang, n in counts.items():
        limit = F.when(F.col("lang") == lang, min(1_000_000, int(1_000_000 * training_rows / len(counts) / n) + 1)).otherwise(limit)
    sample = rows.where(place < limit).select("doc_id", "lang", "text").mapInArrow(_summaries, "doc_id string, lang string, features binary, pairs binary")
    return pickle.loads(sample.repartition(1).sortWithinPartitions("doc_id", "features").mapInArrow(_fitted, "model binary").first()["model"])


def predictor(model: LanguageModel, only_known: bool = False):
    """A column function of texts, giving lang_pred, score and ambiguous.

    With ``only_known``, texts in none of the model's languages are ``und`` with
    score 0, like texts without letters.
    """

    def readable(text: str) -> bool:
        return bool(_LETTER.search(text)) and not (only_known and model.foreign(text))

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNDETERMINED, object)
        scores, unsure = np.zeros(len(texts)), np.zeros(len(texts), bool)
        known = [i for i, t in enumerate(texts) if model.languages and t.is_valid and readable(t.as_py())]
        for first in range(0, len(known), 256):
            rows = known[first : first + 256]
            best, scores[rows], unsure[rows] = model.decode(np.array([ngram_features(texts[i].as_py()) for i in rows]))
            names[rows] = [model.languages[b] for b in best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)], ["lang_pred", "score", "ambiguous"])

    return predict


def identify(documents: DataFrame) -> DataFrame:
    """Predict the language of every document.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous``, one row per input row. Every text with letters gets one of the
    labelled languages. Texts that are null or have no letter are ``und`` with
    score 0, as is everything when no row has a label. Rows without a doc_id are
    not held out. Other columns are ignored.
    """
    found = predictor(train(documents))("text")
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents that are in one of the labelled languages, with that language.

    Rows go whose text is null, has no letters or is in none of the languages,
    such as text in another script. In the others ``lang`` becomes the predicted
    language, as labels may be missing or wrong; a label stays where the text is
    ambiguous. Without labels all texts with letters stay as they are.
    """
    model = train(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))

    # Spark repeats deterministic functions: here once for the filter and once for the label.
    predict = predictor(model, only_known=True).asNondeterministic()
    found = documents.select("*", predict("text").alias("found")).where("found.score > 0")
    label = F.when(F.col("found.ambiguous"), F.col("lang"))
    return found.withColumn("lang", F.coalesce(label, "found.lang_pred")).select(documents.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of a folder of tables."""
    return identify(read_table(spark, folder, "documents"))
