"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a random bipolar vector. A trigram vector binds (multiplies) its letter vectors,
each rotated by its position. A profile bundles (sums) trigram vectors, weighted by the square root
of their counts so that repeated words do not dominate. A language's prototype is the profile of all
its training text, and each document is assigned the language with the highest cosine similarity.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from rotorlens.errors import UnusableDataError
from rotorlens.llm.hashing import chain, mix64
from rotorlens.llm.kernels import (
    map_chunks,
    columns_to_numpy,
    checkpoint_and_cleanup,
    sanitize_text,
    with_kernel_columns,
)
from rotorlens.llm.ragged import to_list_array
from rotorlens.llm.saved_models import read_model, write_model

UNDETERMINED = "und"
_CODE_POINT_BITS = 21
_TRIGRAM_BATCH_SIZE = 512
_MAX_PROTOTYPE_CELLS = 1 << 23
_CHUNK_SIZE = 1 << 19


def _count_trigrams(
    texts: pa.Array, profile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of profile IDs, trigrams and counts. `profile_ids` maps each text to its profile.

    One trigram is centered on each letter, and all non-letter characters are treated as the same symbol.
    """
    texts = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        f" {' '.join(texts.to_pylist())} ".encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    letters = np.where(np.strings.isalpha(alphabet.view("U1")), alphabet, 0).astype(
        np.int64
    )[code_points]
    centers = np.flatnonzero(letters[1:-1])
    packed_trigrams = (
        letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
    ) << _CODE_POINT_BITS | letters[2:]
    trigram_indices, trigrams = pd.factorize(packed_trigrams[centers])
    trigram_profile_ids = np.repeat(profile_ids, pc.utf8_length(texts).to_numpy() + 1)[
        centers
    ]
    pair_keys, counts = np.unique(
        trigram_indices * len(texts) + trigram_profile_ids, return_counts=True
    )
    return pair_keys % len(texts), trigrams[pair_keys // len(texts)], counts


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a row of bits, where 1 means negative. Each rotation shifts a vector by 64 positions."""
    block_indices = np.arange(dimensions // 64, dtype=np.uint64)
    packed_vectors = np.zeros((len(trigrams), len(block_indices)), np.uint64)
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) % (
            1 << _CODE_POINT_BITS
        )
        letters, inverse = np.unique(code_points, return_inverse=True)
        seeds = np.repeat(
            letters.astype(np.uint64)[:, None] + 1, len(block_indices), axis=1
        )
        packed_vectors ^= np.roll(mix64(chain(seeds, block_indices)), position, axis=1)[
            inverse
        ]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _build_profiles(
    rows: np.ndarray, trigrams: np.ndarray, counts: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build profiles from trigram counts. Integer weights make the result independent of summation order."""
    columns, unique_trigrams = pd.factorize(trigrams)
    order = np.argsort(columns, kind="stable")
    rows = rows[order]
    columns = columns[order]
    weights = np.rint(4 * np.sqrt(counts[order]))
    totals = np.bincount(rows, weights, shape[0])
    exact_dtype = np.float32 if totals.max(initial=0) < 1 << 24 else np.float64
    negative_sums = np.zeros(shape, exact_dtype)
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        vectors = trigram_vectors(
            unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE], shape[1]
        ).astype(exact_dtype)
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _TRIGRAM_BATCH_SIZE])
        )
        batch_weights = np.zeros((shape[0], len(vectors)), exact_dtype)
        batch_weights[rows[batch_slice], columns[batch_slice] - start] = weights[
            batch_slice
        ]
        active_rows = np.flatnonzero(np.bincount(rows[batch_slice]))
        negative_sums[active_rows] += batch_weights[active_rows] @ vectors
    return totals[:, None] - 2 * negative_sums


@dataclass(frozen=True)
class LanguageProfiles:
    """Language identification model with sorted language labels and one prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 2048) -> "LanguageProfiles":
        """Fit prototypes on the full `text` of every row with a non-null `lang` and at least one letter."""
        if dimensions < 192 or dimensions % 64:
            raise ValueError(
                f"The dimensions must be a multiple of 64 and at least 192, not {dimensions}."
            )

        def count_trigrams(chunk: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
            langs = chunk["lang"].dictionary_encode()
            lang_indices, trigrams, counts = _count_trigrams(
                chunk["text"], langs.indices.to_numpy()
            )
            return [langs.dictionary.take(lang_indices), trigrams, counts]

        def bundle_trigrams(chunk: pa.RecordBatch) -> list[pa.Array]:
            langs = chunk["lang"].dictionary_encode()
            shape = len(langs.dictionary), dimensions
            profiles = _build_profiles(
                langs.indices.to_numpy(),
                *columns_to_numpy(chunk, "trigram", "count"),
                shape,
            )
            return [
                langs.dictionary,
                to_list_array(
                    profiles.ravel(), np.arange(len(profiles) + 1) * dimensions
                ),
            ]

        labeled_df = docs.where("lang IS NOT NULL").select(
            col("lang").cast("string"), sanitize_text()
        )
        partial_counts_df = map_chunks(
            labeled_df,
            count_trigrams,
            "lang string, trigram bigint, count bigint",
            _CHUNK_SIZE,
        )
        counts_df = partial_counts_df.groupBy("lang", "trigram").agg(
            F.sum("count").alias("count")
        )
        partial_profiles_df = map_chunks(
            counts_df, bundle_trigrams, "lang string, part array<double>"
        )
        cells = checkpoint_and_cleanup(
            partial_profiles_df.select("lang", posexplode("part"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        if cells.n_rows > _MAX_PROTOTYPE_CELLS:
            raise UnusableDataError(
                f"The lang column has {cells.n_rows // dimensions} values; these are no languages."
            )
        table = cells.table.toArrow().sort_by(
            [("lang", "ascending"), ("pos", "ascending")]
        )
        return cls(
            tuple(table["lang"].unique().to_pylist()),
            table["sum"].to_numpy().reshape(-1, dimensions),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the languages and their prototypes to `model_dir`."""
        cells = self.prototypes.ravel().tolist()
        shape = self.prototypes.shape
        write_model(
            spark,
            model_dir,
            type(self),
            languages=self.languages,
            shape=shape,
            cells=cells,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageProfiles":
        """Load a model written by `save`."""
        model_data = read_model(spark, model_dir, cls)
        return cls(
            tuple(model_data["languages"]),
            np.reshape(model_data["cells"], model_data["shape"]),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its cosine similarity `score`, clipped to [0, 1], using only `text`.

        Ties resolve to the first language. Returns `und` with a score of 0 if the text is null or has
        no letters, or if the model has no languages. Duplicate rows get the same prediction.
        Texts are not truncated, existing output columns are overwritten, and empty input produces empty output.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        prototypes = self.prototypes

        def compare_profiles(chunk: pa.RecordBatch) -> list[np.ndarray]:
            row_indices = np.arange(len(chunk))
            profiles = _build_profiles(
                *_count_trigrams(chunk["text"], row_indices),
                (len(chunk), prototypes.shape[1]),
            )
            norms = np.outer(
                np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
            )
            similarities = np.full((len(chunk), len(labels)), -2.0)
            np.divide(
                profiles @ prototypes.T,
                norms,
                out=similarities[:, :-1],
                where=norms > 0,
            )
            best_indices = np.where(norms.any(axis=1), similarities.argmax(axis=1), -1)
            return [
                labels[best_indices],
                similarities[row_indices, best_indices].clip(0, 1),
            ]

        schema = "lang_pred string, score double"
        return with_kernel_columns(
            docs, compare_profiles, schema, sanitize_text(), chunk_size=_CHUNK_SIZE
        )
