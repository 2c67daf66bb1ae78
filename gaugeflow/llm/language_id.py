"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm import texts
from gaugeflow.llm.tasks import Rows, map_partitions, use_small_batches
from gaugeflow.llm.texts import UNDETERMINED_LANGUAGE
from gaugeflow.session import materialize, scratch_scope

# (label, subword hash buckets, subword count per bucket)
_Example = tuple[int, np.ndarray, np.ndarray]

_EXAMPLE_SCHEMA = (
    "lang string, held_back boolean, draw double, buckets binary, counts binary"
)
_HELD_BACK_ONE_IN, _SPANS_PER_HELD_BACK = 5, 4
_MAX_SPAN_WORDS = 200
_MAX_SUBWORD_BYTES = 4
_CHUNK_BYTES = 1 << 15
# 2**32 divided by the golden ratio, which distributes subwords evenly across buckets.
_HASH_MULTIPLIER = 0x9E3779B1
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training hyperparameters.

    Training samples at most ``rows_per_language`` distinct texts per language and ``max_rows`` in
    total, without truncating them. A fifth of the sample is held out for calibration, which sets
    the threshold so that a ``false_rejections`` fraction of correctly classified spans is below it.
    """

    rows_per_language: int = 1500
    max_rows: int = 50_000
    bucket_bits: int = 17
    dimensions: int = 16
    updates_per_language: int = 3000
    learning_rate: float = 1.0
    false_rejections: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Model weights and calibration parameters, sized only by the settings and the languages.

    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + damping)``, since
    an average over few subwords is less reliable than one over many.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    threshold: float = 0.5

    def logits(self, words: Sequence[bytes]) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits for ``words`` and the number of subwords."""
        total, n = np.zeros(len(self.output)), 0
        for buckets in _hash_subwords(words, len(self.embeddings)):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n += len(buckets)
        return total @ self.output / n, n

    def probabilities(self, logits: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(logits * (self.sharpness * n / (n + self.damping)))

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability and a low-confidence rejection flag."""
        if not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0, True
        if not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, False
        probs = self.probabilities(*self.logits(_tokenize(text)))
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score <= self.threshold


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a bounded sample of ``docs``.

    Executors convert each sampled text, regardless of length, to subword counts, and do the same
    for random spans of it to simulate short texts. The examples are streamed to the driver for SGD.

    Rows with a null ``lang`` or no letters are skipped, and duplicate texts count once. Sampling is
    based on text hashes, so ids, other columns and row order don't affect the model. If no row is
    usable, the model has no languages. Raises ``ValueError`` if there are more languages than
    ``max_rows``.
    """
    labelled = docs.select(F.col("lang").cast("string"), texts.text().alias("text"))
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    n_texts = dict(lang_counts.take(settings.max_rows + 1))
    if len(n_texts) > settings.max_rows:
        raise ValueError(
            f"There are more languages than the {settings.max_rows} sampled rows"
        )
    rng = np.random.default_rng(settings.seed)
    # Initialize embeddings to zero so that unseen subwords don't favour any language.
    model = LanguageModel(
        languages=sorted(n_texts),
        embeddings=np.zeros(
            (1 << settings.bucket_bits, settings.dimensions), np.float32
        ),
        output=rng.standard_normal((settings.dimensions, len(n_texts)), np.float32),
    )
    if not n_texts:
        return model
    with scratch_scope():
        examples = materialize(
            _build_examples(
                _sample_per_language(valid_docs, n_texts, settings), settings
            )
        )
        train_set = examples.filter("NOT held_back")
        holdout_set = examples.filter("held_back")
        _run_sgd(model, _stream_examples(train_set, model), train_set.count(), settings)
        return _calibrate(model, _stream_examples(holdout_set, model), settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a calibrated ``score`` and a ``rejected`` flag per row.

    Predictions depend only on the text, which is never truncated. Rows with null or duplicate ids
    get no special treatment. A text that is null or has no letters is labelled ``und`` with score 0
    and rejected. A model with no languages labels every text ``und`` but rejects no additional
    rows. Ties go to the language that sorts first. Other columns are ignored, and an empty input
    returns no rows.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that ``identify_languages`` doesn't reject, with all their columns."""
    return docs.filter(~_prediction_column(docs, model)["rejected"])


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    arrow_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batch: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in batch)
        return pa.array([model.predict(text) for text in decoded], arrow_type)

    use_small_batches(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in downstream filters.
    return predict.asNondeterministic()(texts.utf8_text())


def _sample_per_language(
    docs: DataFrame, n_texts: dict[str, int], settings: TrainingSettings
) -> DataFrame:
    """Sample each language's lowest-hash texts, adding their rank (``place``) and sample ``size``.

    The scan prefilters to about twice the quota, which avoids sorting all of a large language.
    """
    quota = min(settings.rows_per_language, settings.max_rows // len(n_texts))
    strides = {lang: max(1, n // max(2 * quota, 64)) for lang, n in n_texts.items()}
    stride = F.create_map(
        *(F.lit(value) for pair in strides.items() for value in pair)
    )[F.col("lang")]
    lang_window = Window.partitionBy("lang")
    text_hash = F.col("draw")
    return (
        docs.withColumn("draw", F.xxhash64("lang", "text"))
        .filter(text_hash % stride == 0)
        .distinct()
        .withColumn(
            "place", F.row_number().over(lang_window.orderBy(text_hash, "text"))
        )
        .filter(F.col("place") <= quota)
        .select(
            "lang",
            text_hash,
            "place",
            F.count("*").over(lang_window).alias("size"),
            texts.utf8_text(),
        )
    )


def _build_examples(sample: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Featurize each training text in full, plus enough spans to fill its language's update quota.

    Held-out texts contribute only a fixed number of spans.
    """

    def featurize(rows: Rows) -> Rows:
        for lang, text_hash, row_number, sample_size, text in rows:
            rng = np.random.default_rng([settings.seed, text_hash % 2**64])
            words, is_holdout = (
                _tokenize(text.decode(errors="replace")),
                row_number % _HELD_BACK_ONE_IN == 0,
            )
            rank, n_train = (
                n - n // _HELD_BACK_ONE_IN for n in (row_number - 1, sample_size)
            )
            updates = range(rank, settings.updates_per_language, n_train)
            n_spans = _SPANS_PER_HELD_BACK if is_holdout else len(updates)
            spans = (_sample_span(words, rng) for _ in range(n_spans))
            for span in spans if is_holdout else chain([words], spans):
                features = _count_subwords(span, 1 << settings.bucket_bits)
                yield lang, is_holdout, rng.random(), *(
                    array.tobytes() for array in features
                )

    return map_partitions(sample, featurize, _EXAMPLE_SCHEMA)


def _stream_examples(examples: DataFrame, model: LanguageModel) -> Iterator[_Example]:
    """Stream the examples to the driver in their random order, one partition at a time."""
    label_by_lang = {lang: label for label, lang in enumerate(model.languages)}
    for row in examples.orderBy("draw").toLocalIterator():
        yield label_by_lang[row.lang], *(
            np.frombuffer(a, np.uint32) for a in (row.buckets, row.counts)
        )


def _tokenize(text: str) -> list[bytes]:
    """Split text into lowercase words, treating ASCII digits and punctuation as separators."""
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _hash_subwords(words: Sequence[bytes], n_buckets: int) -> Iterator[np.ndarray]:
    """Yield, in chunks, the hash buckets of all 2- to 4-byte n-grams of the space-padded words."""
    padded = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    for start in range(0, len(padded), _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + _MAX_SUBWORD_BYTES - 1]
        ngrams = chunk.astype(np.uint32)
        in_word = np.ones(len(chunk), bool)
        subwords = []
        for offset in range(1, _MAX_SUBWORD_BYTES):
            ngrams = ngrams[:-1] << 8 | chunk[offset:]
            in_word = in_word[:-1]
            subwords.append(ngrams[:_CHUNK_BYTES].compress(in_word[:_CHUNK_BYTES]))
            in_word = in_word & (chunk[offset:] != ord(" "))
        yield np.concatenate(subwords) * np.uint32(_HASH_MULTIPLIER) >> (
            33 - n_buckets.bit_length()
        )


def _count_subwords(
    words: Sequence[bytes], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword hash buckets of ``words`` and the count for each bucket."""
    buckets = counts = np.empty(0, np.uint32)
    for chunk_buckets in _hash_subwords(words, n_buckets):
        buckets, inverse = np.unique(
            np.append(buckets, chunk_buckets), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, np.ones(len(chunk_buckets))))
    return buckets, counts.astype(np.uint32)


def _sample_span(words: list[bytes], rng: np.random.Generator) -> list[bytes]:
    """Sample a short span of words with a random start and a log-uniform length."""
    length = int((min(len(words), _MAX_SPAN_WORDS) + 1) ** rng.random())
    start = rng.integers(len(words) - length + 1)
    return words[start : start + length]


def _run_sgd(
    model: LanguageModel,
    examples: Iterable[_Example],
    n_steps: int,
    settings: TrainingSettings,
) -> None:
    """Update the model in place by SGD on the log loss, one example at a time."""
    embeddings = model.embeddings
    output = model.output
    for step, (label, buckets, counts) in enumerate(examples):
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        gradient = _softmax(mean_embedding @ output)
        gradient[label] -= 1
        gradient *= settings.learning_rate * (1 - step / n_steps)
        embeddings[buckets] -= np.outer(frequencies, output @ gradient)
        output -= np.outer(mean_embedding, gradient) / settings.dimensions


def _calibrate(
    model: LanguageModel, spans: Iterable[_Example], settings: TrainingSettings
) -> LanguageModel:
    """Choose the logit scaling that minimizes log loss on held-out spans, then set the threshold.

    The threshold is clipped to [0.5, 0.9]: an accepted language must be more likely than all others
    combined, and an easy sample must not make the model require near certainty.
    """
    scored_spans = [
        (
            label,
            counts @ model.embeddings[buckets] @ model.output / counts.sum(),
            int(counts.sum()),
        )
        for label, buckets, counts in spans
    ]
    if not scored_spans:
        return model
    labels, logits, n = map(np.array, zip(*scored_spans))

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, n[:, None])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-3).mean()

    candidates = (
        replace(model, sharpness=float(sharpness), damping=damping)
        for sharpness in np.geomspace(0.25, 8, 21)
        for damping in (0, 5, 10, 20, 40, 80, 160)
    )
    model = min(candidates, key=log_loss)
    probs = model.probabilities(logits, n[:, None])
    correct_scores = probs.max(axis=1)[probs.argmax(axis=1) == labels]
    threshold = (
        np.quantile(correct_scores, settings.false_rejections)
        if len(correct_scores)
        else 0
    )
    return replace(model, threshold=float(np.clip(threshold, 0.5, 0.9)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
