"""Exact deduplication using content-defined chunking, implemented with native Spark expressions.

Each text is split at content-defined boundaries and represented by a recipe: the ordered list of its chunk ids.
Identical texts have identical recipes, so only recipes are grouped and joined. Chunk contents are shuffled once, after
map-side deduplication, to verify that there are no chunk id collisions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.corpus import drop_documents, get_valid_texts
from waymark.operators.joins import skew_join
from waymark.runtime import stored

# An atom ends after a period or a newline, or at 256 characters. Chunk boundaries always fall on atom boundaries.
_ATOM_PATTERN = r"(?s)[^.\n]{0,255}."
_MAX_ATOMS_PER_CHUNK = 256
_SHA256_BYTES = 32


@dataclass(frozen=True)
class ChunkStore:
    """A corpus stored as distinct `chunks` (chunk_id, chunk) and `recipes` (doc_id, recipe, text_sha256)."""

    chunks: DataFrame
    recipes: DataFrame

    def restore(self) -> DataFrame:
        """Reassemble each document from its chunks and return `doc_id` and `text`."""
        chunk_refs = self.recipes.selectExpr(
            "doc_id", "posexplode_outer(recipe) AS (place, chunk_id)"
        )
        grouped = skew_join(chunk_refs, self.chunks, ["chunk_id"]).groupBy("doc_id")
        return grouped.agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, chunk))).chunk, '') AS text"
            )
        )


def split_into_chunks(texts: DataFrame, atoms_per_chunk: int) -> DataFrame:
    """Add a `chunks` column, splitting after each atom whose hash is a multiple of `atoms_per_chunk`.

    An edit therefore affects only nearby chunks. A text that is not valid UTF-8 becomes a single, unmodified chunk.
    """
    atoms_expr = f"IF(is_valid_utf8(text), regexp_extract_all(text, r'{_ATOM_PATTERN}', 0), array(text))"
    is_end = f"xxhash64(atom) % {atoms_per_chunk} = 0 OR (i + 1) % {_MAX_ATOMS_PER_CHUNK} = 0 OR i + 1 = size(atoms)"
    start_expr = "IF(i = 0, 0, ends[i - 1])"
    chunk_expr = f"array_join(slice(atoms, {start_expr} + 1, last - {start_expr}), '')"
    return (
        texts.withColumn("atoms", F.expr(atoms_expr))
        .withColumn(
            "ends",
            F.expr(
                f"array_remove(transform(atoms, (atom, i) -> IF({is_end}, i + 1, 0)), 0)"
            ),
        )
        .withColumn("chunks", F.expr(f"transform(ends, (last, i) -> {chunk_expr})"))
        .drop("atoms", "ends")
    )


def build_chunk_store(
    docs: DataFrame, atoms_per_chunk: int = 16, id_bytes: int = 12
) -> ChunkStore:
    """Split documents into chunks and assign a unique id to each distinct chunk.

    The id is the first `id_bytes` bytes of the chunk's SHA-256. Chunks are compared in full, and on a hash
    collision the id length is doubled for all chunks and the check is repeated.
    """
    chunked_docs = split_into_chunks(get_valid_texts(docs), atoms_per_chunk)
    distinct_chunks = (
        chunked_docs.selectExpr("explode_outer(chunks) AS chunk")
        .filter("chunk IS NOT NULL")
        .distinct()
    )
    while True:
        chunk_id_expr = f"unhex(left(sha2(chunk, 256), {2 * id_bytes}))"
        chunks = distinct_chunks.selectExpr(f"{chunk_id_expr} AS chunk_id", "chunk")
        if not chunks.groupBy("chunk_id").count().filter("count > 1").count():
            break
        if id_bytes >= _SHA256_BYTES:
            raise ValueError("Two different chunks have the same SHA-256")
        id_bytes *= 2
    recipe_expr = f"transform(chunks, chunk -> {chunk_id_expr}) AS recipe"
    return ChunkStore(
        chunks,
        stored(
            chunked_docs.selectExpr(
                "doc_id", recipe_expr, "sha2(text, 256) AS text_sha256"
            )
        ),
    )


def find_exact_duplicate_groups(
    docs: DataFrame, atoms_per_chunk: int = 16, id_bytes: int = 12
) -> DataFrame:
    """Return `keep_id` (the largest id with the same text), `group_size`, `kept` and `text_sha256` per document.

    Texts are compared byte for byte, without normalization. Null and empty texts form one group. Rows are deduplicated
    by id, those with a null id are dropped, and other columns are ignored. Empty input produces an empty result.
    """
    recipes = build_chunk_store(docs, atoms_per_chunk, id_bytes).recipes
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return skew_join(recipes, groups, ["recipe"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return drop_documents(docs, find_exact_duplicate_groups(docs).filter("NOT kept"))
