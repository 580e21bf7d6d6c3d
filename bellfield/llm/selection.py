"""Apply an operator's filtering or resampling decisions to documents with any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bool_or,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from bellfield.llm.frames import broadcast_or_hash_join
from bellfield.sources.storage import materialize


def _wrap_documents(documents: DataFrame, id_col: str) -> DataFrame:
    """Return each non-null id with its row nested in a ``document`` struct, to avoid column name collisions."""
    wrapped = documents.select(
        col(id_col).cast("long").alias("doc_id"), struct("*").alias("document")
    )
    return wrapped.filter(col("doc_id").isNotNull())


def filter_documents(
    documents: DataFrame,
    decisions: DataFrame,
    condition: Column,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per id that satisfies ``condition``, given one row of ``decisions`` per row of ``documents``.

    Rows that share an id are deduplicated by smallest hash. That step is added to the plan only if there are duplicates.
    """
    per_id = decisions.groupBy("doc_id").agg(
        bool_or(condition).alias("stays"), count("*").alias("n_rows")
    )
    dropped_or_duplicated = materialize(
        per_id.filter("NOT stays <=> true OR n_rows > 1"), "dropped"
    )
    dropped_ids = dropped_or_duplicated.filter("NOT stays <=> true").select("doc_id")
    filtered = broadcast_or_hash_join(
        _wrap_documents(documents, id_col), dropped_ids, "doc_id", "left_anti"
    )
    if not dropped_or_duplicated.filter("stays").isEmpty():
        filtered = filtered.groupBy("doc_id").agg(
            min_by("document", xxhash64(to_json("document"))).alias("document")
        )
    return filtered.select("document.*")


def repeat_documents(
    documents: DataFrame, mix: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Repeat each row by its id's ``copies`` value in ``mix``. Rows that share an id use their rounded mean."""
    copy_counts = mix.groupBy("doc_id").agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )
    overrides = materialize(copy_counts.filter("copies != 1"), "copies")
    with_copies = broadcast_or_hash_join(
        _wrap_documents(documents, id_col), overrides, "doc_id", "left"
    ).fillna({"copies": 1})
    return with_copies.select(
        "document", explode(array_repeat(lit(0), "copies"))
    ).select("document.*")
