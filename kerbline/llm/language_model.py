"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenised into lower-cased words plus an end token. The hidden states emit *symbols*:
the end token, a frequent word, or the word class (``kind``, a hash of the first and last letters) of
any other word. Within a class, words have add-one smoothed frequencies, with one pseudo-count
reserved for unknown words. This keeps the HMM tables at a fixed size, while the vocabulary stays in
Spark and can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm import hidden_markov
from kerbline.llm.hidden_markov import Tables
from kerbline.llm.words import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    combine_hashes,
    slice_batches,
    lengths_to_parent_indices,
    split_words,
)
from kerbline.plans.scratch import materialise

_END_SYMBOL = 0
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_LEXICON_WORD_LENGTH = 64
_BATCH_TEXT_BYTES = 8 << 20
_TRAINING_BATCH_TOKENS = 1 << 19
_SCORING_BATCH_TOKENS = 1 << 21


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    At most ``own_symbols`` words get a dedicated symbol. Training uses every training token, but
    splits sequences into chunks of ``piece_tokens`` to bound memory; scoring never splits them.
    ``listed_words`` does not affect results. It caps the number of word counts broadcast to tasks,
    which keeps frequent words out of the join that looks up all other counts.
    """

    states: int = 8
    iterations: int = 6
    own_symbols: int = 8192
    kinds: int = 4096
    piece_tokens: int = 512
    listed_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if self.own_symbols + self.kinds > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("own_symbols and kinds must together fit in 16 bits")
        if self.own_symbols > self.listed_words:
            raise ValueError("own_symbols cannot exceed listed_words")


class _Lexicon(NamedTuple):
    """The most frequent words by descending count. The first ``own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    kinds: np.ndarray
    own: int


def score_documents(
    docs: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model) and
    ``score`` (log10 probability under the hidden Markov model).

    Every input row produces one output row, including duplicates and rows with a null id, and
    duplicates count in training. A null or empty text consists of just the end token. With no
    training rows, all symbols are equally likely. Other columns are ignored, and empty input
    produces an empty result.
    """
    sc = docs.sparkSession.sparkContext
    is_training = F.coalesce(is_training, F.lit(False)).alias("is_training")
    docs = docs.select("doc_id", is_training, "text")
    vocabulary = materialise(_count_words(docs.filter("is_training"), settings.kinds))
    lexicon = _build_lexicon(vocabulary, settings)
    encoded_df = docs.mapInArrow(
        partial(_encode_texts, sc.broadcast(tuple(lexicon)), settings.kinds),
        f"{docs.drop('text').schema.toDDL()}, n_tokens long, symbols binary, "
        "n_listed long, listed_log double, unlisted array<binary>",
    )
    encoded_df = materialise(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )

    train_df = encoded_df.filter("is_training").select("symbols")
    n_texts = train_df.count()
    symbol_counts, n_tokens, vocab_size = _compute_symbol_counts(
        vocabulary, lexicon, n_texts, settings.kinds
    )
    broadcast_model = sc.broadcast(
        (_run_baum_welch(train_df, symbol_counts, settings).stacked(), symbol_counts)
    )
    scored_df = encoded_df.drop("unlisted").mapInArrow(
        partial(_score_sequences, broadcast_model),
        f"{encoded_df.drop('unlisted', 'symbols').schema.toDDL()}, share_log double",
    )

    # Both models use count + 1 as a token's numerator. Only the normalising factor differs.
    log_counts = (
        F.col("listed_log")
        + F.zeroifnull("unlisted_log")
        + float(np.log10(n_texts + 1))
    )
    base_log_norm = F.col("n_tokens") * -float(np.log10(n_tokens + vocab_size + 1))
    return scored_df.join(
        _aggregate_non_broadcast_words(encoded_df, vocabulary), "row", "left"
    ).select(
        "doc_id",
        "is_training",
        "n_tokens",
        (F.col("n_listed") + F.zeroifnull("n_unlisted") + min(n_texts, 1)).alias(
            "n_known"
        ),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts + base_log_norm).alias("base_score"),
        (log_counts + F.col("share_log")).alias("score"),
    )


def _hash_word_classes(words: TokenizedTexts, kinds: int) -> np.ndarray:
    letters = [words.spelling_bytes(position) for position in (0, 1, -1)]
    return (combine_hashes(letters) % kinds).astype(np.int32)


def _count_words(docs: DataFrame, kinds: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
            words = split_words(batch["text"])
            counts = np.bincount(words.ids, minlength=len(words.spellings))
            columns = [
                words.spellings.cast(pa.binary()),
                _hash_word_classes(words, kinds),
                counts,
            ]
            yield pa.record_batch(columns, ["word", "kind", "n"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, kind int, n long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("kind").alias("kind"), F.sum("n").alias("n")
    )


def _build_lexicon(vocabulary: DataFrame, settings: ModelSettings) -> _Lexicon:
    """Collect the top words, using a count cutoff to stay within the limits without breaking ties."""
    short_words = vocabulary.filter(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    count_histogram = (
        short_words.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(settings.listed_words + 1)
    )
    counts, words_per_count = (
        column.to_numpy() for column in count_histogram.toArrow().columns
    )
    lexicon_cutoff, symbol_cutoff = (
        int(counts[np.cumsum(words_per_count) > max_words].max(initial=1))
        for max_words in (settings.listed_words, settings.own_symbols)
    )
    top_words = short_words.filter(F.col("n") > lexicon_cutoff).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    counts = top_words["n"].to_numpy()
    n_word_symbols = int(np.sum(counts > symbol_cutoff))
    return _Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        top_words["kind"].to_numpy(),
        n_word_symbols,
    )


def _encode_texts(
    shared: Broadcast, kinds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as symbol ids, numbered: end token, then word classes, then frequent words."""
    lexicon = _Lexicon(*shared.value)
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    for batch in slice_batches(batches, "text", _BATCH_TEXT_BYTES):
        words = split_words(batch["text"])
        distinct_words = words.spellings.cast(pa.binary())
        ranks = (
            pc.index_in(distinct_words, lexicon.words)
            .fill_null(len(lexicon.words))
            .to_numpy()
        )
        symbols = 1 + np.where(
            ranks < lexicon.own, kinds + ranks, _hash_word_classes(words, kinds)
        )
        sequences = np.insert(
            symbols.astype(_SYMBOL_DTYPE)[words.ids],
            np.cumsum(words.per_text),
            _END_SYMBOL,
        )
        text_indices = lengths_to_parent_indices(words.per_text)
        is_unlisted = (ranks == len(lexicon.words))[words.ids]
        n_unlisted = np.bincount(text_indices[is_unlisted], minlength=len(batch))
        new_columns = {
            "n_tokens": words.per_text + 1,
            "symbols": to_binary_array(sequences, words.per_text + 1),
            "n_listed": words.per_text - n_unlisted,
            "listed_log": np.bincount(
                text_indices, log_counts[ranks][words.ids], len(batch)
            ).astype(float),
            "unlisted": to_list_array(
                distinct_words.take(words.ids[is_unlisted]), n_unlisted
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "is_training")} | new_columns
        )


def _compute_symbol_counts(
    vocabulary: DataFrame, lexicon: _Lexicon, n_texts: int, kinds: int
) -> tuple[np.ndarray, int, int]:
    """Return each symbol's summed add-one counts, and the total and distinct training token counts."""
    totals = vocabulary.groupBy("kind").agg(F.sum("n"), F.count("*")).toArrow()
    class_ids, token_counts, distinct_counts = (
        column.to_numpy() for column in totals.columns
    )
    word_counts = lexicon.counts[: lexicon.own] + 1
    class_counts = (
        np.bincount(class_ids, token_counts + distinct_counts, kinds)
        - np.bincount(lexicon.kinds[: lexicon.own], word_counts, kinds)
        + 1
    )
    symbol_counts = np.concatenate([[n_texts + 1.0], class_counts, word_counts])
    return (
        symbol_counts,
        int(token_counts.sum()) + n_texts,
        int(distinct_counts.sum()) + min(n_texts, 1),
    )


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_lengths = flatten_bytes(batch["symbols"])
    return data.view(_SYMBOL_DTYPE), byte_lengths // _SYMBOL_DTYPE.itemsize


def _run_baum_welch(
    train_df: DataFrame, symbol_counts: np.ndarray, settings: ModelSettings
) -> Tables:
    """Fit the HMM, pre-aggregating expected counts per partition and collecting only the totals."""
    model = hidden_markov.init_model(symbol_counts, settings.states, settings.seed)
    state_cols = [f"state_{state}" for state in range(settings.states)]
    schema = ", ".join(["line long", *(f"{name} double" for name in state_cols)])
    for _ in range(settings.iterations):
        broadcast_model = train_df.sparkSession.sparkContext.broadcast(model.stacked())
        partial_counts = train_df.mapInArrow(
            partial(_run_e_step, broadcast_model, settings.piece_tokens), schema
        )
        row_indices, *sums = (
            partial_counts.groupBy("line").sum(*state_cols).toArrow().columns
        )
        counts = np.zeros_like(model.stacked())
        counts[row_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums]
        )
        model = hidden_markov.reestimate_model(Tables.unstack(counts), symbol_counts)
        broadcast_model.unpersist()
    return model


def _run_e_step(
    shared: Broadcast, piece_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model, counts = Tables.unstack(shared.value), np.zeros_like(shared.value)
    for batch in slice_batches(
        batches, "symbols", _TRAINING_BATCH_TOKENS * _SYMBOL_DTYPE.itemsize
    ):
        symbols, lengths = _unpack_sequences(batch)
        chunks_per_text = -(-lengths // piece_tokens)
        chunk_lengths = np.full(chunks_per_text.sum(), piece_tokens)
        chunk_lengths[np.cumsum(chunks_per_text) - 1] = (lengths - 1) % piece_tokens + 1
        counts += hidden_markov.compute_expected_counts(
            model, symbols, chunk_lengths
        ).stacked()
    row_indices = np.flatnonzero(counts.any(axis=1))
    state_cols = {
        f"state_{state}": column for state, column in enumerate(counts[row_indices].T)
    }
    yield pa.record_batch({"line": row_indices} | state_cols)


def _score_sequences(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's log10 likelihood, omitting each token's count + 1 factor."""
    tables, symbol_counts = shared.value
    model = Tables.unstack(tables)
    model = model._replace(emissions=model.emissions / symbol_counts[:, None])
    for batch in slice_batches(
        batches, "symbols", _SCORING_BATCH_TOKENS * _SYMBOL_DTYPE.itemsize
    ):
        log_likelihoods = hidden_markov.compute_log10_likelihoods(
            model, *_unpack_sequences(batch)
        )
        yield batch.drop_columns(["symbols"]).append_column(
            "share_log", pa.array(log_likelihoods)
        )


def _aggregate_non_broadcast_words(
    encoded_df: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """For each row, count the known words that were not broadcast and sum their log10(count + 1)."""
    occurrences = encoded_df.select("row", F.explode("unlisted").alias("word"))
    return (
        occurrences.join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_unlisted"),
            F.sum(F.log10(F.col("n") + 1)).alias("unlisted_log"),
        )
    )
