"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallywright.llm.blocks import (
    count_set_bits,
    apply_blockwise,
    sizes_to_parent_indices,
    ranges,
    limit_arrow_batch_size,
)
from tallywright.llm.columns import text_or_empty
from tallywright.llm.components import connected_components
from tallywright.llm.hamming_join import find_spanning_edges
from tallywright.llm.segments import NON_WHITESPACE_PATTERN, Words
from tallywright.llm.shuffles import join_spread
from tallywright.session import cut_lineage


def simhash(text_col: str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words(texts, NON_WHITESPACE_PATTERN)
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        text_indices = sizes_to_parent_indices(n_shingles)
        starts = ranges(words.offsets[:-1], n_shingles)
        hashes = words.hashes(
            starts, np.minimum(starts + shingle_words, words.offsets[1:][text_indices])
        )
        bit_counts = count_set_bits(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8), text_indices, len(texts)
        )
        majority_bits = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        )
        return pa.array(majority_bits.view("<i8").ravel())

    return apply_blockwise(compute_fingerprints, text_or_empty(text_col), "long")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_task_rows: int = 2**15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` (see ``simhash``) and ``component_id``, the minimum id in the component, for
    each input row. No match is missed, and exact duplicates are never expanded into pairs. ``max_task_rows`` only
    affects performance; see ``find_spanning_edges``.

    Null texts and texts without words share fingerprint 0 and are clustered like any other. Duplicate rows and null
    ids each get their own output row; a component with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints_df = cut_lineage(
            docs.select(id_col, simhash(text_col, shingle_words)).toDF(
                "doc_id", "fingerprint"
            )
        )
    distinct_df = cut_lineage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, max_task_rows)
    )

    # Most fingerprints have no edges and keep their own minimum id, so only the rest go through this salted join.
    members_df = cut_lineage(
        distinct_df.join(
            roots_df.union(roots_df.select("root", "root").distinct()).toDF(
                "fingerprint", "root"
            ),
            "fingerprint",
        )
    )
    min_ids_df = members_df.groupBy("root").agg(
        F.min("least_id").alias("least_linked_id")
    )
    linked_df = join_spread(
        members_df.drop("least_id"), min_ids_df, ["root"], "fingerprint", "inner"
    )
    components_df = distinct_df.join(linked_df, "fingerprint", "left").select(
        "fingerprint", coalesce("least_linked_id", "least_id").alias("component_id")
    )
    return join_spread(
        fingerprints_df, components_df, ["fingerprint"], "doc_id", "inner"
    ).select("doc_id", "fingerprint", "component_id")
