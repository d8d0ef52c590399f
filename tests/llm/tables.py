"""Small text tables that tests build."""

from __future__ import annotations

from forumlens.session import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, slot string, digest string"


def write_documents(spark, folder: str, rows: list[tuple], schema: str = DOCUMENTS) -> str:
    """Write (doc_id, text, lang, source) rows, with further columns whose names operators use themselves."""
    full = [(i, text, lang, source, len(text or ""), "x", "y", "z") for i, text, lang, source in rows]
    spark.createDataFrame(full, schema).repartition(3).write.parquet(table_path(folder, "documents"))
    return folder
