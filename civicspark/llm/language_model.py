"""Score documents with a class-based bigram model (Brown et al., "Class-based n-gram models of natural language").

A token's probability is the class transition probability times the token's emission probability within its class.
Classes come from exchange clustering. The most frequent words are clustered until convergence, using a fixed-size
matrix of their corpus-wide bigram counts. All other words are then assigned in a single parallel pass, based on the
classes of all their neighbours. The vocabulary is unbounded and is never collected or broadcast; words are identified
by a 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, log10

from civicspark.llm import arrays, corpus
from civicspark.llm.blocks import BLOCK_BYTES, Blocks, pack_messages, unpack_messages
from civicspark.llm.word_classes import N_FIXED, cluster_words, assign_rare_word_classes
from civicspark.session import materialize_as_table

_CONTEXTS_SCHEMA = "recipient int, sender int, word array<long>, context array<short>, count array<int>"
_WORD_CLASSES_SCHEMA = "recipient int, sender int, word array<long>, count array<long>, word_class array<byte>"
_ANNOTATED_SCHEMA = "doc_id long, training boolean, n_known long, log_counts double, log_counts_plus_one double, classes binary"


@dataclass(frozen=True)
class _CommonWords:
    """The most frequent ``words``. ``classes`` has two extra entries: all other words, and the text boundary."""

    words: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray


def score_documents(
    docs: DataFrame,
    training: Column,
    n_classes: int = 48,
    n_common_words: int = 1000,
    max_sweeps: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``training`` is true, and score all rows with it.

    Text is split on ASCII whitespace, ASCII case is ignored, and an end token is appended. Returns one row per input
    row with ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (the text's log10 probability), ``perplexity`` and ``base_score`` (the log10 probability under a unigram model
    with add-one smoothing). Both models give out-of-vocabulary words a count of one.

    A null or empty text consists of only the end token. A null ``training`` is treated as false, and without training
    rows every token is out of vocabulary. Training rows are not deduplicated, and ids are passed through unchanged.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= n_classes <= 127 - N_FIXED:
        raise ValueError(f"n_classes must be between 1 and {127 - N_FIXED}")
    texts = docs.select(
        corpus.row_key(), corpus.text(), training.eqNullSafe(True).alias("training")
    )
    training_texts = texts.filter("training").select("text")

    counts = (
        training_texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize_as_table(counts, "word-counts")
    n_types, n_tokens, n_ends = counts.selectExpr(
        "count(*)",
        "coalesce(sum(n), 0)",
        "coalesce(sum(n) filter (where word is null), 0)",
    ).first()
    top_words = (
        counts.filter("word is not null")
        .orderBy(desc("n"), "word")
        .limit(n_common_words)
    )
    words = np.array([row.word for row in top_words.collect()], np.int64)
    bigrams = _count_bigrams(
        training_texts, partial(_encode_common_words, words), len(words) + N_FIXED
    )
    common = _CommonWords(words, *cluster_words(bigrams, n_classes, max_sweeps))

    blocks = Blocks.of(texts, block_bytes)
    contexts = blocks.map(
        partial(_count_contexts, common, blocks.count), _CONTEXTS_SCHEMA
    )
    responses = blocks.answer(
        contexts, partial(_assign_word_classes, common), _WORD_CLASSES_SCHEMA
    )
    annotated = materialize_as_table(
        blocks.map_with(responses, _annotate_documents, _ANNOTATED_SCHEMA),
        "word-classes",
    )
    transitions = _count_bigrams(
        annotated.filter("training").select("classes"),
        arrays.byte_view,
        n_classes + N_FIXED,
    )
    log_probs = _transition_log_probs(transitions)

    @arrow_udf("double")
    def score_class_sequences(sequences: pa.Array) -> pa.Array:
        classes, offsets = arrays.byte_view(sequences)
        left, right = _extract_bigrams(classes, offsets, len(log_probs) - 1)
        return pa.array(
            np.add.reduceat(
                log_probs[left, right], offsets[:-1] + np.arange(len(sequences))
            )
        )

    length = F.length("classes").cast("long") + 1
    base = (
        col("log_counts_plus_one")
        + log10(lit(n_ends + 1))
        - length * log10(lit(n_tokens + n_types + 1))
    )
    return annotated.select(
        "doc_id",
        "training",
        length.alias("n_tokens"),
        (col("n_known") + min(n_ends, 1)).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (col("log_counts") + score_class_sequences("classes")).alias("score"),
    ).withColumn("perplexity", expr("power(10, -score / n_tokens)"))


def _words(texts: arrays.ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = arrays.hash_words(texts)
    return hashes.view(np.int64), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, representing the end token as a null word."""
    for batch in arrays.split_batches(batches):
        words, counts = arrays.value_counts(_words(batch["text"])[0])
        yield pa.record_batch({"word": words, "n": counts})
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(batch)]})


def _encode_common_words(
    common: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = _words(texts)
    return arrays.index_of(words, common), offsets


def _extract_bigrams(
    symbols: np.ndarray, offsets: np.ndarray, boundary_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right symbols of all bigrams, with ``boundary_symbol`` at both ends of each sequence."""
    padded = np.insert(symbols, offsets, boundary_symbol)
    return padded[:-1], padded[1:]


def _count_bigrams(
    sequences: DataFrame,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    size: int,
) -> np.ndarray:
    """Encode a single-column DataFrame as symbols and return its ``size`` by ``size`` bigram count matrix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size**2, np.int64)
        for column in (batch.column(0) for batch in batches):
            for row_slice in arrays.slice_by_bytes(column, BLOCK_BYTES):
                left, right = _extract_bigrams(*encode(column[row_slice]), size - 1)
                counts += np.bincount(
                    left.astype(np.int64) * size + right, minlength=size**2
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cells = (
        sequences.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return (
        np.bincount(cells["cell"].to_numpy(), cells["n"].to_numpy(), size**2)
        .reshape(size, size)
        .astype(float)
    )


def _count_contexts(common: _CommonWords, n_buckets: int, block: pa.Table) -> pa.Table:
    """Count how often each word in a block follows and precedes each class in the training rows.

    Entries with a count of 0 serve only as lookup requests.
    """
    words, offsets = _words(block["text"])
    size = len(common.class_counts)
    unique_words, codes = arrays.factorize(words)
    classes = common.classes[arrays.index_of(unique_words, common.words)][codes]
    left, right = _extract_bigrams(classes, offsets, size - 1)
    row_indices = arrays.offsets_to_row_indices(offsets)
    positions = np.arange(len(words)) + row_indices
    training = block["training"].to_numpy()[row_indices]
    # Common words already have a class, so only their total context count is needed.
    needs_context = training & (classes == size - N_FIXED)
    contexts = np.stack([left[positions], size + right[positions + 1]]) * needs_context

    keys, counts = arrays.value_counts((codes << 9 | contexts << 1 | training).ravel())
    buckets = (unique_words % n_buckets)[keys >> 9]
    order = np.argsort(buckets, kind="stable")
    keys, counts = keys[order], counts[order]
    return pack_messages(
        block["block"][0],
        buckets[order],
        word=unique_words[keys >> 9],
        context=(keys >> 1 & 0xFF).astype(np.int16),
        count=(counts * (keys & 1)).astype(np.int32),
    )


def _assign_word_classes(common: _CommonWords, inbox: pa.Table) -> pa.Table:
    """Assign a class to each word in a bucket, and send the class and word count to each requesting block."""
    senders, words, contexts, counts = unpack_messages(inbox)
    unique_words, codes = arrays.factorize(words)
    ranks = arrays.index_of(unique_words, common.words)
    rare_classes = assign_rare_word_classes(
        common.class_counts, codes, contexts, counts
    )
    classes = np.where(
        ranks < len(common.words), common.classes[ranks], rare_classes
    ).astype(np.int8)
    totals = np.bincount(codes, counts).astype(np.int64) // 2
    run_starts = arrays.run_offsets(senders.astype(np.int64) << 32 | codes)[:-1]
    codes = codes[run_starts]
    return pack_messages(
        inbox["recipient"][0],
        senders[run_starts],
        word=words[run_starts],
        count=totals[codes],
        word_class=classes[codes],
    )


def _annotate_documents(block: pa.Table, inbox: pa.Table) -> pa.Table:
    """Compute each document's class sequence and the aggregates that depend only on word counts."""
    _, vocabulary, counts, classes = unpack_messages(inbox)
    words, offsets = _words(block["text"])
    word_indices = arrays.index_of(words, vocabulary)
    row_indices = arrays.offsets_to_row_indices(offsets)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values[word_indices], len(block)).astype(float)

    return pa.table(
        {
            "doc_id": pc.struct_field(block["row_key"], "doc_id"),
            "training": block["training"],
            "n_known": sum_by_document(counts > 0).astype(np.int64),
            "log_counts": sum_by_document(np.log10(np.maximum(counts, 1))),
            "log_counts_plus_one": sum_by_document(np.log10(counts + 1)),
            "classes": arrays.binary_column(classes[word_indices], offsets),
        }
    )


def _transition_log_probs(transitions: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each class transition followed by the emission of a word with count 1.

    Transitions are smoothed towards the class priors. The unknown word belongs to the class of unassigned words,
    and the boundary class emits only the end token.
    """
    class_totals = transitions.sum(axis=0)
    prior_weight = len(transitions)
    priors = (class_totals + 1) / (class_totals + 1).sum()
    smoothed = (transitions + prior_weight * priors) / (
        transitions.sum(axis=1, keepdims=True) + prior_weight
    )
    class_totals[-N_FIXED:] = class_totals[-N_FIXED] + 1, 1
    return np.log10(smoothed / np.maximum(class_totals, 1))
