"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are interleaved with one
bit per language in each slot, so a single lookup returns all languages that contain an n-gram.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftrightunsigned,
)

from tallywright.llm.blocks import (
    count_set_bits,
    apply_blockwise,
    iter_blocks,
    rolling_hashes,
    to_struct_array,
    preaggregate_counts,
    sliding_windows,
)
from tallywright.llm.columns import text_or_empty
from tallywright.llm.segments import Characters
from tallywright.session import cut_lineage, create_small_df

UNDETERMINED = "und"

# With these settings, the filters use 128 kB per language and at most 64 MB in total.
MAX_LANGUAGES = 512
_SLOT_BITS = 20
_PROBE_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_NUM_SLOTS = 2**_SLOT_BITS

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for ``languages``, ordered by descending training size. Bit n of a slot belongs to language n."""

    languages: tuple[str, ...]
    gram_sizes: tuple[int, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    gram_sizes: Sequence[int] = (3, 5),
    min_share: float = 5e-6,
    max_ratio: float = 8.0,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Build a Bloom filter of typical n-grams for each language, using all texts with a non-null language label.

    An n-gram is typical if its relative frequency in the language is at least ``min_share``, which bounds the filter's
    fill ratio, and no other language uses it more than ``max_ratio`` times as often. This excludes quotations and
    mislabelled texts, which would otherwise add every n-gram to every filter as the corpus grows. Languages whose
    texts contain no letters are omitted, and duplicate rows are counted each time.
    """
    spark = docs.sparkSession
    gram_sizes = tuple(gram_sizes)
    if not gram_sizes or min(gram_sizes) < 1:
        raise ValueError("There must be a size of n-gram, and none below 1.")
    labelled_docs = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    counts = cut_lineage(
        _count_ngrams(labelled_docs.where("lang IS NOT NULL"), gram_sizes)
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values.")

    lang_lookup = create_small_df(
        spark,
        [(*row, n) for n, row in enumerate(totals)],
        "lang string, total long, number int",
    )
    shares = counts.join(broadcast(lang_lookup), "lang").withColumn(
        "share", col("count") / col("total")
    )
    typical_grams = (
        shares.where(col("share") >= min_share)
        .withColumn("best_share", F.max("share").over(Window.partitionBy("gram")))
        .where(col("share") * max_ratio >= col("best_share"))
    )
    probes = array(
        *[
            shiftrightunsigned("gram", shift).bitwiseAND(_NUM_SLOTS - 1)
            for shift in _PROBE_SHIFTS
        ]
    )
    slot_bytes = (
        typical_grams.select("number", explode(probes).alias("slot"))
        .groupBy("slot", expr("number div 8").alias("byte"))
        .agg(expr("bit_or(shiftleft(1, number % 8))").alias("bits"))
        .toArrow()
    )
    slots = np.zeros((_NUM_SLOTS, -(-len(totals) // 8)), np.uint8)
    slots[slot_bytes["slot"].to_numpy(), slot_bytes["byte"].to_numpy()] = slot_bytes[
        "bits"
    ].to_numpy()
    fill_ratios = np.array(
        [(slots[:, n // 8] >> n % 8 & 1).mean() for n in range(len(totals))]
    )
    return LanguageModel(
        tuple(row.lang for row in totals),
        gram_sizes,
        slots,
        fill_ratios ** len(_PROBE_SHIFTS),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``language`` and ``score``, the fraction of its n-grams that match.

    Scores are corrected for each filter's false positive rate, and ties go to the language with more training text.
    The result is 'und' with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Duplicate rows and null ids each get their own result, other columns are ignored, and empty input returns no rows.
    No shuffle is required.
    """

    def classify_block(texts: pa.Array) -> pa.Array:
        labels = pa.array([*model.languages, UNDETERMINED])
        if not model.languages:
            return to_struct_array(
                language=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        characters = Characters(texts)
        text_idx, grams = _hash_ngrams(characters, model.gram_sizes)
        masks = np.bitwise_and.reduce(
            [
                model.slots.take(grams >> n & _NUM_SLOTS - 1, axis=0)
                for n in _PROBE_SHIFTS
            ]
        )
        hits = count_set_bits(masks, text_idx, len(texts))[:, : len(model.languages)]
        hit_rates = (
            hits / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)[:, None]
        )
        fp_rates = model.false_positive_rates
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        has_letter = np.logical_or.reduceat(
            characters.mapped(str.isalpha, bool), characters.offsets[:-1]
        )
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(model.languages))
        return to_struct_array(
            language=labels.take(best_idx), score=scores.max(axis=1) * has_letter
        )

    prediction = apply_blockwise(
        classify_block, text_or_empty(text_col), "struct<language string, score double>"
    )
    return docs.select(col(id_col).alias("doc_id"), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _count_ngrams(labelled_docs: DataFrame, gram_sizes: tuple[int, ...]) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``lang``."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for lang_idx, language in enumerate(languages.dictionary):
                for block in iter_blocks(
                    batch["text"].filter(languages.indices.to_numpy() == lang_idx)
                ):
                    grams, counts = np.unique(
                        _hash_ngrams(Characters(block), gram_sizes)[1],
                        return_counts=True,
                    )
                    yield pa.table(
                        {
                            "lang": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    partial_counts = labelled_docs.mapInArrow(
        lambda batches: preaggregate_counts(count_per_block(batches)),
        "lang string, gram long, count long",
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _hash_ngrams(
    characters: Characters, gram_sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every n-gram, over lowercased words with a single space on either side."""
    normalized = characters.mapped(_normalize_char, np.uint32)
    is_word_char = normalized != _SPACE
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[characters.offsets[:-1]] = True
    normalized = normalized[keep_mask]
    offsets = np.searchsorted(np.flatnonzero(keep_mask), characters.offsets)
    text_idx_chunks, hash_chunks = [], []
    for size in gram_sizes:
        text_idx, starts = sliding_windows(offsets, size)
        text_idx_chunks.append(text_idx)
        hash_chunks.append(rolling_hashes(normalized, size)[starts])
    return np.concatenate(text_idx_chunks), np.concatenate(hash_chunks).view(np.int64)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
