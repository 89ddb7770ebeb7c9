"""Language identification: a recurrent network classifies every byte, and the probabilities are averaged per text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, with_batch_column
from mapstrata.functions.sql import literal
from mapstrata.llm.arrays import concat_ranges, text_slices, utf8_bytes
from mapstrata.llm.corpus import (
    nest_row,
    limit_arrow_batch_size,
    choose_join_strategy,
    spread,
    unnest_row,
    uniform,
)
from mapstrata.llm.recurrent import (
    PADDING_ID,
    Network,
    fit,
    predict_position_probabilities,
    init_network,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOWS_PER_STEP = 64
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its class labels, network weights and window size in bytes."""

    languages: tuple[str, ...]
    network: Network
    window: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, computed in consecutive windows and averaged over all its bytes."""
        data, offsets = _lowercase_bytes(texts)
        lengths = np.diff(offsets)
        n_windows = -(-lengths // self.window)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + self.window * concat_ranges(0, n_windows)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], self.window
            )
            byte_probs = predict_position_probabilities(self.network, windows)
            byte_probs *= (windows != PADDING_ID)[:, None]
            np.add.at(sums, text_indices[batch], byte_probs.sum(axis=0).T)
        return sums / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        for batch in text_slices(texts, 2**23) if self.languages else []:
            rows = batch.start + np.flatnonzero(has_letter[batch])
            probs = self.probabilities(texts.take(rows))
            class_ids[rows], scores[rows] = probs.argmax(axis=1), probs.max(
                axis=1
            ).round(5).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 4_000,
    excerpt_chars: int = 1_000,
    n_units: int = 16,
    window: int = 64,
    n_steps: int = 240,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, skipping rows with a null language or no letters.

    Training uses a sample of at most `max_rows` distinct texts, roughly balanced across languages, with a random
    excerpt of at most `excerpt_chars` from each. The sample and the model don't depend on the input partitioning.
    If there are no usable rows, the model has no languages.
    """
    sample = _balanced_sample(labelled_docs, max_rows, excerpt_chars, seed)
    languages, class_ids = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = init_network(n_units, len(languages), rng)
    if len(languages) > 1:
        data, offsets = _lowercase_bytes(sample["excerpt"].combine_chunks())
        text_indices = rng.integers(len(class_ids), size=(n_steps, _WINDOWS_PER_STEP))
        # Windows may extend past either end of a text, so that training also covers text beginnings and short windows.
        starts = offsets[text_indices] + rng.integers(
            -window // 2, np.diff(offsets)[text_indices]
        ).clip(min=0)
        windows = [
            _extract_windows(data, *bounds, window)
            for bounds in zip(starts, offsets[text_indices + 1])
        ]
        fit(network, list(zip(windows, class_ids[text_indices])))
    return LanguageModel(tuple(languages), network, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, the most likely language of the whole `text`, and `score`, its probability.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties
    go to the language that sorts first. All rows, including duplicates, and all other columns are preserved.
    """
    return unnest_row(
        _with_prediction(docs, model), lang_pred="guess.lang_pred", score="guess.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of `languages` (default: any in the model) with at least `min_score`."""
    confident = _with_prediction(docs, model).filter(
        f"guess.score > 0 AND guess.score >= {float(min_score)}D"
    )
    return unnest_row(
        confident
        if languages is None
        else confident.filter(confident["guess.lang_pred"].isin(*languages))
    )


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    schema = "lang_pred string, score double"
    return with_batch_column(
        nest_row(limit_arrow_batch_size(spread(docs))),
        "guess",
        model.predict,
        schema,
        "row.text",
    )


def _balanced_sample(
    labelled_docs: DataFrame, max_rows: int, excerpt_chars: int, seed: int
) -> pa.Table:
    valid_docs = labelled_docs.filter(
        f"lang IS NOT NULL AND text RLIKE {literal(_LETTER)}"
    )
    valid_docs = valid_docs.select(
        "text", *aliased_columns(lang="string(lang)", draw=uniform(str(seed), "text"))
    )
    counts = materialize(
        valid_docs.groupBy("lang").agg(
            *aliased_columns(
                n_texts="approx_count_distinct(draw)", least_draw="min(draw)"
            )
        )
    )
    # Estimate each text's rank by `draw` within its language to avoid a per-language sort.
    rank = "(draw - least_draw) * n_texts"
    sampled = choose_join_strategy(counts)(valid_docs, counts, "lang").filter(
        f"{rank} <= {max_rows / max(counts.count(), 1)}D"
    )
    start = (
        f"1 + int({uniform('draw')} * greatest(length(text) - {excerpt_chars - 1}, 0))"
    )
    excerpts = sampled.select(
        "lang",
        *aliased_columns(
            rank=rank, excerpt=f"substring(text, {start}, {excerpt_chars})"
        ),
    )
    return (
        excerpts.distinct().orderBy("rank", "lang", "excerpt").limit(max_rows).toArrow()
    )


def _lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as UTF-8 bytes and offsets. Uppercase text is too rare to learn separately."""
    return utf8_bytes(pc.utf8_lower(texts))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> np.ndarray:
    """Return token ids with shape (step, window), reading bytes from each start and padding from each end onward."""
    positions = starts + np.arange(window)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING_ID)
    )
