"""Language identification with a byte-level bidirectional recurrent network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm import recurrent
from kerbline.llm.documents import ascii_lower, uniform
from kerbline.llm.words import flatten_bytes, slice_batches
from kerbline.plans.scratch import materialise

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BATCH_TEXT_BYTES = 2 << 20
_SCORES_PER_BATCH = 1 << 22
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class IdentifierSettings:
    """Network hyperparameters and limits on the training sample.

    Training uses at most ``sample_rows`` distinct texts, roughly balanced across languages, and
    takes ``excerpt_bytes`` from a random offset in each. The input window is ``window_bytes`` long.
    """

    units: int = 8
    window_bytes: int = 64
    sample_rows: int = 8192
    excerpt_bytes: int = 512
    updates: int = 160
    batch_windows: int = 96
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: recurrent.GruNetwork | None
    window_bytes: int

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang``, its ``score`` and the ``byte_share`` labelled with it.

        The network predicts language probabilities for every byte, and the score is the highest
        per-language mean. Ties go to the first language in code-point order. A text that is null or
        has no letters returns ``und`` with zeros, as does every text if no language was learned.
        """

        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            record_batches = (pa.record_batch([texts], ["text"]) for texts in batches)
            for batch in slice_batches(record_batches, "text", _BATCH_TEXT_BYTES):
                yield self._identify(batch["text"])

        usable_text = F.when(text.rlike(_LETTER_PATTERN), text).otherwise("")
        return F.arrow_udf(identify, "lang string, score double, byte_share double")(
            usable_text
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        data, lengths = flatten_bytes(pc.ascii_lower(texts))
        prob_sums, byte_counts = np.zeros((2, len(texts), 1 + len(self.languages)))
        if self.network is not None:
            windows, text_indices = recurrent.split_into_windows(
                data, lengths, self.window_bytes
            )
            scores_per_window = self.window_bytes * len(self.languages)
            batch_size = min(
                _WINDOWS_PER_BATCH, _SCORES_PER_BATCH // scores_per_window + 1
            )
            for start in range(0, len(text_indices), batch_size):
                batch_slice = slice(start, start + batch_size)
                probs = recurrent.predict_label_probabilities(
                    self.network, windows[:, batch_slice]
                )
                is_top_label = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
                np.add.at(
                    prob_sums[:, 1:], text_indices[batch_slice], probs.sum(axis=0).T
                )
                np.add.at(
                    byte_counts[:, 1:],
                    text_indices[batch_slice],
                    is_top_label.sum(axis=0).T,
                )
        rows = np.arange(len(texts))
        predicted = prob_sums.argmax(axis=1)
        sizes = np.maximum(lengths, 1)
        columns = [
            pa.array([UNDETERMINED, *self.languages]).take(predicted),
            np.minimum(prob_sums[rows, predicted] / sizes, 1),
            byte_counts[rows, predicted] / sizes,
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "byte_share"])


def train_identifier(
    labelled_df: DataFrame, settings: IdentifierSettings = IdentifierSettings()
) -> LanguageIdentifier:
    """Train a language identifier using only the ``text`` and ``lang`` columns.

    Rows with no language or no letters are dropped, and duplicate rows count once. If no rows
    remain, the identifier has no languages.
    """
    sample = _sample_balanced_excerpts(labelled_df, settings)
    if not sample.num_rows:
        return LanguageIdentifier((), None, settings.window_bytes)
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    data, lengths = flatten_bytes(sample["excerpt"].combine_chunks())
    windows, text_indices = recurrent.split_into_windows(
        data, lengths, settings.window_bytes
    )
    network = recurrent.train(
        windows,
        labels[text_indices],
        settings.units,
        settings.updates,
        settings.batch_windows,
        settings.seed,
    )
    return LanguageIdentifier(tuple(languages), network, settings.window_bytes)


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose language score exceeds ``min_score``. ``und`` never passes.

    An identifier with no languages cannot score texts, so it only drops those without letters.
    """
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    return docs.filter(identifier.predict(F.col("text"))["score"] > min_score)


def _sample_balanced_excerpts(
    labelled_df: DataFrame, settings: IdentifierSettings
) -> pa.Table:
    valid_df = (
        labelled_df.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER_PATTERN))
    )
    lang_counts = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    # Approximate a random rank within each language, so that languages are sampled round-robin.
    approx_rank = uniform(F.lit(settings.seed), "text") * F.col("texts")
    max_offset = F.greatest(F.octet_length("text") - settings.excerpt_bytes, F.lit(0))
    start = (uniform("text") * (max_offset + 1)).cast("int") + 1
    excerpt = F.substring(
        ascii_lower(F.col("text")).cast("binary"), start, settings.excerpt_bytes
    )
    sampled_df = valid_df.join(materialise(lang_counts), "lang").filter(
        approx_rank < settings.sample_rows
    )
    excerpts = sampled_df.select(
        approx_rank.alias("turn"), "lang", excerpt.alias("excerpt")
    ).distinct()
    return excerpts.orderBy("turn", "lang").limit(settings.sample_rows).toArrow()
