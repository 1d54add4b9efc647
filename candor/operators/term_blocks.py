"""Dictionary-encoded blocks of document terms, for jobs that apply several vocabularies to the same documents.

A *block* packs many `documents` into one row. `terms` is the dictionary of their distinct terms, with the
`n_occurrences` and `doc_freq` of each. `numbers` stores the documents' terms as dictionary indices, in the smallest
integer type that fits, and `lengths` stores the number of terms per document. Applying a vocabulary therefore takes
one lookup per block and distinct term, followed by vectorized array operations.

Functions that run on executors are nested and do not reference this library, so executors need not have it installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from candor.functions.text import text_or_empty
from candor.operators.features import Vocabulary, with_vector_size
from candor.operators.lexicon import Lexicon, other_columns
from candor.operators.term_stats import sum_stats
from candor.storage import checkpoint

TERMS_PER_BLOCK = 500_000
_ENCODED_TERMS_SCHEMA = "terms array<string>, lengths binary, numbers binary"


def build_blocks_from_bags(bags: DataFrame, by: str) -> DataFrame:
    """Pack documents with a `terms` array into blocks, each with a single `by` value, without a shuffle."""
    return _count_block_terms(_pack_blocks(bags, by, "terms", lambda terms: terms))


def build_blocks_from_text(
    documents: DataFrame, lexicon: Lexicon, by: str, text: str = "review"
) -> DataFrame:
    """Build blocks of the documents' `lexicon.term_bags`, cleaning each distinct token only once per block."""
    blocks = _pack_blocks(
        documents.withColumn(text, text_or_empty(text)),
        by,
        text,
        lambda texts: pc.ascii_split_whitespace(texts),
    )
    # Without the checkpoint, every task would keep two Python workers in memory.
    return _count_block_terms(
        checkpoint(blocks.withColumn("terms", lexicon.terms_of_pieces("terms")))
    )


def _pack_blocks(
    rows: DataFrame,
    by: str,
    input_col: str,
    tokenize: Callable[[pa.Array], pa.ListArray],
) -> DataFrame:
    """Tokenize `input_col` and pack the tokens into blocks, without term counts.

    Excluding its first document, a block holds fewer than `TERMS_PER_BLOCK` tokens.
    """

    def pack_block(metadata: pa.RecordBatch, tokens: pa.ListArray) -> pa.RecordBatch:
        terms = tokens.flatten().dictionary_encode()
        block = {
            by: metadata[by][:1],
            "documents": pa.ListArray.from_arrays(
                [0, len(metadata)], metadata.to_struct_array()
            ),
            "terms": pa.ListArray.from_arrays(
                [0, len(terms.dictionary)], terms.dictionary
            ),
            "lengths": [tokens.value_lengths().to_numpy().tobytes()],
            "numbers": [
                terms.indices.to_numpy()
                .astype(np.min_scalar_type(len(terms.dictionary)))
                .tobytes()
            ],
        }
        return pa.record_batch(block)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = (
                batch[by].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            metadata, tokens = batch.drop_columns(input_col), tokenize(batch[input_col])
            lengths = tokens.value_lengths().to_numpy()
            for group_id in np.unique(group_ids):
                row_ids = np.flatnonzero(group_ids == group_id)
                starts = (
                    np.flatnonzero(
                        np.diff(np.cumsum(lengths[row_ids]) // TERMS_PER_BLOCK)
                    )
                    + 1
                )
                yield from (
                    pack_block(metadata.take(chunk), tokens.take(chunk))
                    for chunk in np.split(row_ids, starts)
                )

    documents = StructField("documents", ArrayType(rows.drop(input_col).schema))
    return rows.mapInArrow(
        pack_batches,
        StructType(
            [rows.schema[by], documents, *StructType.fromDDL(_ENCODED_TERMS_SCHEMA)]
        ),
    )


def _count_block_terms(blocks: DataFrame) -> DataFrame:
    """Deduplicate each block's `terms`, drop nulls, and add `n_occurrences` and `doc_freq`."""

    def count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
        terms = block["terms"][0].values.dictionary_encode()
        lengths = block["lengths"][0].as_buffer()
        original_ids = np.frombuffer(
            block["numbers"][0].as_buffer(), np.min_scalar_type(len(terms))
        )
        term_ids = terms.indices.fill_null(-1).to_numpy()[original_ids]
        lengths = np.frombuffer(lengths, np.int32)
        doc_term_keys = np.sort(
            (np.repeat(np.arange(len(lengths)) << 32, lengths) | term_ids)[
                term_ids >= 0
            ]
        )
        term_ids = doc_term_keys.astype(np.int32)
        array_cols = {
            "terms": terms.dictionary,
            "n_occurrences": np.bincount(term_ids),
            "doc_freq": np.bincount(term_ids[np.diff(doc_term_keys, prepend=-1) > 0]),
        }
        return pa.record_batch(
            dict(zip(block.column_names, block.columns, strict=True))
            | {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in array_cols.items()
            }
            | {
                "lengths": [
                    np.bincount(doc_term_keys >> 32, minlength=len(lengths))
                    .astype(np.int32)
                    .tobytes()
                ]
            }
            | {
                "numbers": [
                    term_ids.astype(np.min_scalar_type(len(terms.dictionary))).tobytes()
                ]
            }
        )

    schema = StructType(
        [
            *blocks.schema,
            *StructType.fromDDL("n_occurrences array<bigint>, doc_freq array<bigint>"),
        ]
    )
    return blocks.mapInArrow(
        lambda batches: (
            count_terms(b.slice(i, 1)) for b in batches for i in range(len(b))
        ),
        schema,
    )


def compute_block_stats(blocks: DataFrame, by: str) -> DataFrame:
    """Compute the `term_stats` of the blocks' documents, grouped by the `by` column."""
    terms = blocks.select(by, inline(arrays_zip("terms", "n_occurrences", "doc_freq")))
    doc_counts = blocks.select(by, lit(None), lit(0), F.size("documents"))
    return sum_stats(terms.withColumnRenamed("terms", "term").union(doc_counts), [by])


def vectorize_blocks(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each block's `documents` with TF-IDF `features`, identical to the `weights` of `vocabulary.vectorize`."""
    terms = pa.array(vocabulary.terms, pa.string())
    idf = np.array(vocabulary.idf)
    size = vocabulary.vector_size

    def compute_tfidf(indices: np.ndarray, lengths: np.ndarray) -> pa.StructArray:
        n_rows = len(lengths)
        doc_term_keys = np.repeat(np.arange(n_rows) << 32, lengths) | indices
        doc_term_keys, counts = np.unique(
            doc_term_keys[indices >= 0], return_counts=True
        )
        row_ids = doc_term_keys >> 32
        indices = doc_term_keys.astype(np.int32)
        tfidf = counts * idf[indices]
        norms = np.sqrt(np.bincount(row_ids, tfidf * tfidf))
        offsets = np.searchsorted(row_ids, np.arange(n_rows + 1))
        sparse_vectors = {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, size, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(
                offsets, tfidf / np.where(norms, norms, 1.0)[row_ids]
            ),
        }
        return pa.record_batch(sparse_vectors).to_struct_array()

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocab_ids = (
                pc.index_in(batch["terms"].values, terms).fill_null(-1).to_numpy()
            )
            for block_index, (start, stop) in enumerate(
                pairwise(batch["terms"].offsets.to_pylist())
            ):
                term_ids = np.frombuffer(
                    batch["numbers"][block_index].as_buffer(),
                    np.min_scalar_type(stop - start),
                )
                lengths = np.frombuffer(
                    batch["lengths"][block_index].as_buffer(), np.int32
                )
                rows = pa.RecordBatch.from_struct_array(
                    batch["documents"][block_index].values
                )
                rows = rows.append_column(
                    "features", compute_tfidf(vocab_ids[start:][term_ids], lengths)
                ).to_struct_array()
                yield pa.record_batch(
                    {"documents": pa.ListArray.from_arrays([0, len(rows)], rows)}
                )

    doc_schema = StructType(
        [
            *blocks.schema["documents"].dataType.elementType,
            StructField("features", VectorUDT()),
        ]
    )
    schema = StructType([StructField("documents", ArrayType(doc_schema))])
    return blocks.select("documents", "terms", "lengths", "numbers").mapInArrow(
        vectorize_batches, schema
    )


def explode_vector_blocks(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode vectorized blocks into one row per document, with document columns, block columns and `features`."""
    rows = blocks.select(inline("documents"), *other_columns(blocks, "documents"))
    return with_vector_size(
        rows.select(*other_columns(rows, "features"), "features"),
        "features",
        vocabulary.vector_size,
    )
