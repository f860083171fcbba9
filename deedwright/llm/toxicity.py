"""Toxicity classifier using mean-pooled subword embeddings and a linear softmax layer.

Each word is represented as a bag of character n-grams (Joulin et al., 2017; Bojanowski et al.,
2017), so unseen misspellings and inflections share most embeddings with words seen in training.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.llm.batches import (
    lengths_to_bounds,
    find_run_bounds,
    map_texts,
    bounds_to_segment_ids,
    pack_segments,
    concat_ranges,
    release_memory,
    sum_segments,
    iter_text_chunks,
    iter_text_slices,
    unpack_segments,
)
from deedwright.llm.documents import sanitise_text
from deedwright.llm.numerics import Adam, sigmoid, softmax
from deedwright.llm.words import Terms, hash_spans, split_terms, window_starts
from deedwright.operators.lookup import lookup
from deedwright.runtime import checkpoint, materialize_with_stats, union_all

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.5
GRAM_SIZES = (3, 4, 5, 6)
# Added to the word count when averaging, so a single outlier word cannot dominate a short text.
_SMOOTHING_WORDS = 50
# A decisive word has a weight of about 1% in the average, so its embedding needs a large norm.
_EMBEDDING_SCALE = 100.0
# Salience floor that keeps subwords trainable even if they are equally common in both classes.
_MIN_SALIENCE = 1e-3
_COUNTING_CHUNK_BYTES = 2**19
_VOCABULARY_CHUNK_BYTES = 2**17
# Training sums over a fixed number of row bands, so rounding is the same on every machine.
_BANDS = 8
_THREADS = 4
# Approximate number of sparse matrix entries that a thread multiplies at a time.
_CELLS_PER_PIECE = 2**18
# Fixed-point resolution for prefix sums, so rounding errors do not carry over between texts.
_LOGIT_STEP = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_examples`` labelled documents are sampled by id hash, half per class. The
    ``max_subwords`` n-grams most associated with toxic texts get dedicated embeddings. The rest are
    hashed into ``buckets`` shared embeddings trained alongside them, so a fixed-size model covers
    every n-gram. Training holds the distinct words of each example in memory.
    """

    max_examples: int = 12_000
    max_subwords: int = 2_048
    dimensions: int = 16
    steps: int = 200
    rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0
    buckets: int = 2**20


@dataclass(frozen=True)
class BagsOfWords:
    """Bag-of-words features for a set of texts.

    Text ``i`` contains the ``vocabulary`` indices ``words[bounds[i]:bounds[i + 1]]``. ``rates``
    holds the corresponding smoothed term frequencies.
    """

    vocabulary: pa.Array
    words: np.ndarray
    rates: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _CsrMatrix:
    """CSR matrix in which row ``i`` has entries at ``columns[bounds[i]:bounds[i + 1]]``.

    Entries default to 1 if ``values`` is omitted. Products are computed in chunks to avoid
    allocating a temporary array for all entries.
    """

    columns: np.ndarray
    bounds: np.ndarray
    width: int
    values: np.ndarray | None = None

    def row_sums(self, column_weights: np.ndarray, pool: Executor) -> np.ndarray:
        def sum_band(band: int) -> list[np.ndarray]:
            return [
                sum_segments(
                    self._scaled(column_weights.take(self.columns[entries]), entries),
                    bounds,
                )
                for _, entries, bounds in self._pieces(band)
            ]

        return np.concatenate([np.empty(0), *chain(*pool.map(sum_band, range(_BANDS)))])

    def column_sums(self, row_weights: np.ndarray, pool: Executor) -> np.ndarray:
        def sum_band(band: int) -> np.ndarray:
            totals = np.zeros(self.width)
            for rows, entries, bounds in self._pieces(band):
                products = self._scaled(
                    np.repeat(row_weights[rows], np.diff(bounds)), entries
                )
                totals += np.bincount(self.columns[entries], products, self.width)
            return totals

        return sum(pool.map(sum_band, range(_BANDS)))

    def _scaled(self, factors: np.ndarray, entries: slice) -> np.ndarray:
        if self.values is not None:
            factors *= self.values[entries]
        return factors

    def _pieces(self, band: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the row slice, entry slice and relative row bounds of each chunk in a band."""
        start, end = (
            (len(self.bounds) - 1) * edge // _BANDS for edge in (band, band + 1)
        )
        while start < end:
            stop = min(
                np.searchsorted(self.bounds, self.bounds[start] + _CELLS_PER_PIECE), end
            )
            bounds = self.bounds[start : stop + 1]
            yield slice(start, stop), slice(bounds[0], bounds[-1]), bounds - bounds[0]
            start = stop


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model holding the hashed ``subwords``, their ``embeddings`` and the softmax layer.

    All other n-grams are hashed into ``buckets``. A binary softmax depends only on an embedding's
    projection onto the difference of the class weights, so each bucket stores just that scalar.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    buckets: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        terms = split_terms(texts)
        logit_sums = sum_segments(
            self._logits(terms.vocabulary)[terms.codes], terms.bounds
        )
        mean_logits = logit_sums / (np.diff(terms.bounds) + _SMOOTHING_WORDS)
        return softmax(np.outer(mean_logits, [0, 1]) + self.bias)[:, 1]

    def score_worst_passage(self, texts: pa.Array, width: int) -> np.ndarray:
        """Return each text's maximum ``score`` over sliding windows of ``width`` words.

        Shorter texts are scored in full. The layer is linear, so a passage's logit can be computed
        from the difference of two prefix sums of word logits.
        """
        terms = split_terms(texts)
        word_logits = self._logits(terms.vocabulary)
        prefix_sums = lengths_to_bounds(
            np.rint(word_logits / _LOGIT_STEP).astype(np.int64)[terms.codes]
        )

        lengths = np.diff(terms.bounds)
        widths = np.minimum(lengths, width)
        passage_counts = lengths - widths + 1
        starts = concat_ranges(terms.bounds[:-1], passage_counts)
        passage_sums = (
            prefix_sums[starts + np.repeat(widths, passage_counts)]
            - prefix_sums[starts]
        )
        max_sums = (
            np.maximum.reduceat(passage_sums, lengths_to_bounds(passage_counts)[:-1])
            * _LOGIT_STEP
        )
        return softmax(
            np.outer(max_sums / (widths + _SMOOTHING_WORDS), [0, 1]) + self.bias
        )[:, 1]

    def _logits(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's contribution to the toxicity logit, summed over its subwords."""
        weight_diff = self.weights[:, 1] - self.weights[:, 0]
        slot_logits = np.append(
            self.embeddings @ weight_diff, self.buckets * np.linalg.norm(weight_diff)
        )
        slots, bounds = _lookup_subword_slots(
            vocabulary, self.subwords, len(self.buckets)
        )
        return sum_segments(slot_logits[slots], bounds)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1, using only their text as features.

    Other labels and rows with a null id are ignored. An id with conflicting labels is treated as
    toxic. Null texts are treated as empty, and texts are deduplicated within each class. If either
    class has no examples, the model gives every text the same score, below 0.5.
    """
    valid_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "semi")
    )
    hash_ordered_labels = valid_labels.orderBy(
        F.xxhash64(F.lit(config.seed), "id"), "id"
    )
    sampled_labels = union_all(
        hash_ordered_labels.filter(f"label = {label}").limit(config.max_examples // 2)
        for label in (0, 1)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitise_text(text_col).alias("text")
    )
    examples = checkpoint(
        lookup(texts, materialize_with_stats(sampled_labels), ["id"], "inner")
        .drop("id")
        .distinct()
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "text")
    )
    subwords, salience = _select_subwords(examples, config)
    model = _fit(subwords, salience, *_collect_bags(examples), config)
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, based only on each row's text.

    Averaging over a long text dilutes a single toxic paragraph. Set ``passage_words`` to use the
    maximum score over sliding windows of that many words instead. This also raises the risk of
    false positives on long texts, so passages should be about as long as the training texts.

    Null and empty texts get the same score as a text with no words. Duplicate rows get identical
    scores, and empty input produces empty output. An existing ``toxicity`` column is replaced; all
    other columns are preserved.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError(f"A passage cannot have {passage_words} words")

    def score_chunk(texts: pa.Array) -> pa.Array:
        if passage_words is None:
            return pa.array(model.score(texts))
        return pa.array(model.score_worst_passage(texts, passage_words))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_texts(score_chunk, texts)

    return docs.withColumn("toxicity", score(sanitise_text(text_col)))


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, word_ids)`` for each n-gram size, then for longer whole words."""
    delimited_words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(vocabulary), ">", ""
    )
    values, offsets = unpack_segments(delimited_words, np.uint8)
    data = values.tobytes()
    char_offsets = np.append(np.flatnonzero(values & 0xC0 != 0x80), len(values))
    bounds = np.searchsorted(char_offsets, offsets)
    for size in GRAM_SIZES:
        starts, ngram_bounds = window_starts(bounds, size)
        yield hash_spans(
            data, char_offsets[starts], char_offsets[starts + size]
        ), bounds_to_segment_ids(ngram_bounds)
    long_word_ids = np.flatnonzero(np.diff(bounds) > max(GRAM_SIZES))
    yield hash_spans(
        data, offsets[long_word_ids], offsets[long_word_ids + 1]
    ), long_word_ids


def _count_by_text(
    terms: Terms, word_ids: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count slot occurrences per text, where word ``word_ids[i]`` maps to ``slots[i]``.

    Return parallel arrays of text indices, slots and counts for the pairs that occur.
    """
    slot_counts = np.bincount(word_ids, minlength=len(terms.vocabulary))
    slots_by_word = slots[np.argsort(word_ids, kind="stable")]
    token_slots = slots_by_word[
        concat_ranges(
            lengths_to_bounds(slot_counts)[terms.codes], slot_counts[terms.codes]
        )
    ]
    pairs = np.sort(
        np.repeat(bounds_to_segment_ids(terms.bounds), slot_counts[terms.codes]) << 32
        | token_slots
    )
    run_bounds = find_run_bounds(pairs)
    return (
        pairs[run_bounds[:-1]] >> 32,
        pairs[run_bounds[:-1]] & 0xFFFFFFFF,
        np.diff(run_bounds),
    )


def _lookup_subword_slots(
    vocabulary: pa.Array, subwords: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding slot of every n-gram in the vocabulary, and the bounds of each word.

    Hash bucket slots are numbered after the dedicated ``subwords`` slots.
    """
    lengths = pc.utf8_length(pc.utf8_lower(vocabulary)).to_numpy().astype(
        np.int64
    ) + len("<>")
    ngram_counts = sum(np.maximum(lengths - size + 1, 0) for size in GRAM_SIZES)
    bounds = lengths_to_bounds(ngram_counts + (lengths > max(GRAM_SIZES)))
    slots = np.empty(bounds[-1], np.min_scalar_type(len(subwords) + num_buckets))
    for chunk in iter_text_slices(vocabulary, _VOCABULARY_CHUNK_BYTES):
        hashes, word_ids = map(np.concatenate, zip(*_hash_subwords(vocabulary[chunk])))
        subword_ids = pc.index_in(hashes, pa.array(subwords)).fill_null(-1).to_numpy()
        chunk_slots = np.where(
            subword_ids < 0,
            len(subwords) + hashes.view(np.int64) % num_buckets,
            subword_ids,
        )
        slots[bounds[chunk.start] : bounds[chunk.stop]] = chunk_slots[
            np.argsort(word_ids, kind="stable")
        ]
    return slots, bounds


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's sorted distinct words with their smoothed term frequencies."""
    for chunk in iter_text_chunks(batches):
        terms = split_terms(chunk["text"])
        order = pc.sort_indices(terms.vocabulary).to_numpy().astype(np.intp)
        text_indices, ranks, counts = _count_by_text(
            terms, order, np.arange(len(order))
        )
        frequencies = counts / (np.diff(terms.bounds) + _SMOOTHING_WORDS)[text_indices]
        bounds = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "tag": chunk["tag"],
                "label": chunk["label"],
                "words": pa.ListArray.from_arrays(
                    bounds, terms.vocabulary.take(order[ranks])
                ),
                "rates": pack_segments(frequencies.astype(np.float32), bounds),
            }
        )


def _collect_bags(examples: DataFrame) -> tuple[BagsOfWords, np.ndarray]:
    """Collect bags of words and labels to the driver, in an order independent of partitioning."""
    table = (
        examples.withColumn("tag", F.xxhash64("text", "label"))
        .mapInArrow(
            _count_words, "tag long, label int, words array<string>, rates binary"
        )
        .toArrow()
    )
    # Dictionary-encode the words first so the sort does not have to copy every string.
    encoded = pc.list_flatten(table["words"]).dictionary_encode().combine_chunks()
    bounds = lengths_to_bounds(pc.list_value_length(table["words"]).to_numpy())
    table = table.drop_columns("words").append_column(
        "codes", pack_segments(encoded.indices.to_numpy(), bounds)
    )
    release_memory()
    table = table.sort_by("tag")
    reencoded = pa.array(
        unpack_segments(table["codes"], np.int32)[0]
    ).dictionary_encode()
    vocabulary = encoded.dictionary.take(reencoded.dictionary)
    bags = BagsOfWords(
        vocabulary,
        reencoded.indices.to_numpy(),
        *unpack_segments(table["rates"], np.float32),
    )
    return bags, table["label"].to_numpy()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk, the number of clean and toxic texts containing each subword."""
    for chunk in iter_text_chunks(batches, _COUNTING_CHUNK_BYTES):
        terms = split_terms(chunk["text"])
        hashes, word_ids = map(np.concatenate, zip(*_hash_subwords(terms.vocabulary)))
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        text_indices, slots, _ = _count_by_text(
            terms, word_ids, encoded.indices.to_numpy()
        )
        bins = 2 * slots + chunk["label"].to_numpy()[text_indices]
        clean_counts, toxic_counts = (
            np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {
                "subword": encoded.dictionary,
                "clean": clean_counts,
                "toxic": toxic_counts,
            }
        )


def _select_subwords(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords most associated with toxicity by G-test, and each slot's salience."""
    doc_frequencies = checkpoint(
        examples.mapInArrow(
            _count_document_frequencies, "subword long, clean long, toxic long"
        )
        .groupBy("subword")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    [(n_clean, n_toxic)] = doc_frequencies.agg(F.sum("clean"), F.sum("toxic")).collect()
    if not n_clean or not n_toxic:
        return np.empty(0, np.uint64), np.empty(0)
    class_shares = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    doc_count = F.col("clean") + F.col("toxic")
    g_score = sum(
        F.col(class_name)
        * F.log(F.greatest(class_name, F.lit(1)) / (doc_count * share))
        for class_name, share in class_shares.items()
    )
    log_ratio = F.log(
        (F.col("toxic") / class_shares["toxic"] + 2)
        / (F.col("clean") / class_shares["clean"] + 2)
    )
    top_subwords = (
        doc_frequencies.select(
            "subword", g_score.alias("evidence"), log_ratio.alias("ratio")
        )
        .filter("ratio > 0")
        .orderBy(F.desc("evidence"), "subword")
        .limit(config.max_subwords)
        .toArrow()
    )
    top_subwords_df = examples.sparkSession.createDataFrame(
        top_subwords.select(["subword"])
    )
    bucket_ratios = (
        doc_frequencies.join(F.broadcast(top_subwords_df), "subword", "anti")
        .groupBy(F.pmod("subword", F.lit(config.buckets)).alias("bucket"))
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
    )
    salience = np.append(
        top_subwords["ratio"].to_numpy() ** 2, np.zeros(config.buckets)
    )
    salience[len(top_subwords) + bucket_ratios["bucket"].to_numpy()] = (
        bucket_ratios["ratio"].to_numpy() ** 2
    )
    salience = np.maximum(salience / salience.max(initial=1e-9), _MIN_SALIENCE)
    return top_subwords["subword"].to_numpy().view(np.uint64), salience


def _build_sparse_matrices(
    bags: BagsOfWords, subwords: np.ndarray, num_buckets: int
) -> tuple[_CsrMatrix, _CsrMatrix, np.ndarray]:
    """Build the document-term matrix, the term-slot matrix and a mask of the slots in use.

    Unused slots are omitted from the term-slot matrix because their parameters would stay 0.
    """
    doc_term_matrix = _CsrMatrix(
        bags.words, bags.bounds, len(bags.vocabulary), bags.rates
    )
    slots, bounds = _lookup_subword_slots(bags.vocabulary, subwords, num_buckets)
    chunks = np.array_split(slots, len(slots) // _CELLS_PER_PIECE + 1)
    is_used = np.arange(len(subwords) + num_buckets) < len(subwords)
    for chunk in chunks:
        is_used[chunk] = True
    slot_to_column = np.cumsum(is_used) - 1
    for chunk in chunks:
        chunk[:] = slot_to_column[chunk]
    return doc_term_matrix, _CsrMatrix(slots, bounds, is_used.sum()), is_used


def _fit(
    subwords: np.ndarray,
    salience: np.ndarray,
    bags: BagsOfWords,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with class-balanced cross-entropy loss.

    Each embedding is a direction times a learned gain. Regularising both drives the embeddings of
    words that co-occur with toxic words by chance to zero, which matters when only a few words in
    a text are toxic.
    """
    rng = np.random.default_rng(config.seed)
    directions = rng.normal(0, 0.01, (len(subwords), config.dimensions))
    weights = rng.normal(0, 0.3, (config.dimensions, 2))
    buckets = np.zeros(config.buckets, np.float32)
    if not len(salience):
        return ToxicityModel(
            subwords, directions, weights, np.array([1.0, -1.0]), buckets
        )

    num_subwords = len(subwords)
    release_memory()
    doc_term_matrix, term_slot_matrix, is_used = _build_sparse_matrices(
        bags, subwords, config.buckets
    )
    release_memory()
    scales = _EMBEDDING_SCALE * salience[is_used]
    lengths = np.zeros(len(scales) - num_subwords)
    gains = np.ones(len(scales))
    bias = np.zeros(2)
    optimiser = Adam(
        dict(
            directions=directions,
            lengths=lengths,
            gains=gains,
            weights=weights,
            bias=bias,
        )
    )
    sample_weights = (0.5 / np.bincount(labels))[labels]
    signs = np.array([-1.0, 1.0])
    with ThreadPoolExecutor(_THREADS) as pool:
        for step in range(config.steps):
            # The layer is linear, so apply it before pooling to average scalars instead of vectors.
            weight_diff, factors = weights @ signs, gains * scales
            norm = np.linalg.norm(weight_diff)
            projections = np.append(directions @ weight_diff, lengths * norm)
            logits = (
                doc_term_matrix.row_sums(
                    term_slot_matrix.row_sums(projections * factors, pool), pool
                )
                + bias @ signs
            )
            errors = (sigmoid(logits) - labels) * sample_weights
            slot_grad = term_slot_matrix.column_sums(
                doc_term_matrix.column_sums(errors, pool), pool
            )
            subword_grad, bucket_grad = np.split(slot_grad * factors, [num_subwords])
            weight_diff_grad = (
                subword_grad @ directions
                + (bucket_grad * lengths).sum() * weight_diff / norm
            )
            gradients = {
                "directions": np.outer(subword_grad, weight_diff)
                + config.penalty * directions,
                "lengths": bucket_grad * norm + config.penalty * lengths,
                "gains": slot_grad * projections * scales + config.penalty * gains,
                "weights": np.outer(weight_diff_grad, signs) + config.penalty * weights,
                "bias": errors.sum() * signs,
            }
            optimiser.step(gradients, config.rate * (1 - step / config.steps))
    factors = gains * scales
    buckets[is_used[num_subwords:]] = lengths * factors[num_subwords:]
    return ToxicityModel(
        subwords, directions * factors[:num_subwords, None], weights, bias, buckets
    )
