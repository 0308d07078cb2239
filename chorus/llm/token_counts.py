"""Exact token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers
from chorus.llm.tokens import count_in_chunks, encoder_for


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024,
                 chunk: int = 16_384, overlap: int = 512) -> DataFrame:
    """Count the tokens of every text as the ``tokenizers`` library gives them.

    Texts of more than ``chunk`` characters are encoded in overlapping chunks
    that are spliced where both provably agree, so memory follows the chunk and
    not the document. ``tokenizer`` is the path of the vocabulary file on every
    machine.

    Returns one row per row of ``documents``: doc_id, n_bytes (UTF-8), n_tokens
    and over_limit (more than ``limit`` tokens). A null text counts as empty;
    null and repeated doc_ids keep their rows; other columns are ignored.
    """
    python_workers(documents.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            counts = [count_in_chunks(encoder, text, chunk, overlap) if len(text) > chunk
                      else len(encoder.encode(text)) // 4 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    key = documents.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(counted, f"doc_id {key}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
