"""Tell documents apart by their id and their text, so that ids may repeat or be missing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1
#: Columns that name a document, in the order in which documents follow each other; neither is ever null.
KEY = ["order_id", "text_key"]
#: Place of the text among the columns that ``with_keys`` returns.
TEXT = 2


def row_key(other: Column | str = "text") -> Column:
    """One number for a document's id and its text (or another column that stands for the text); never null."""
    return F.xxhash64(F.col("doc_id").cast("long"), other)


def with_keys(docs: DataFrame, *also: str) -> DataFrame:
    """The columns of ``KEY``, ``text``, ``doc_id`` and those in ``also``. A null ``doc_id`` comes last."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(F.coalesce(doc_id, F.lit(LAST_ID)).alias("order_id"), F.xxhash64("text").alias("text_key"),
                       "text", doc_id.alias("doc_id"), *also)


def place_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Place of each row in the order of the batch's distinct keys, and these keys, one row for each column of ``KEY``."""
    ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    order = np.lexsort((texts, ids))
    ids, texts = ids[order], texts[order]
    new = np.ones(len(order), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return place, np.stack([ids[new], texts[new]])
