"""Counting the tokens of whole texts without tokenizing whole texts.

The tokenizer is a word BPE: white space separates its pre-tokens, so a text
has as many tokens as its words have. Each task hashes the words of its texts,
has the tokenizer count the pieces of every distinct word once, joins these
counts to the words' frequencies per document and sums.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.words import hash_words, slices

# Piece counts that a task remembers; further words are counted anew per slice.
_REMEMBERED = 2_000_000


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` of every row.

    ``tokenizer_path`` is a ``tokenizers`` JSON file whose pre-tokens never
    span white space; begin, end and padding tokens are not added. A NULL text
    counts as empty. Repeated rows and NULL ids are counted like any other.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, "text"):
            text = pc.fill_null(batch.column("text"), "")
            # Special strings are matched as written.
            words = hash_words(text, fold_case=False)
            codes, sample, of = np.unique(words.code, return_index=True, return_inverse=True)
            at = np.searchsorted(known, codes)
            old = np.zeros(len(codes), bool)
            if len(known):
                old = known[np.minimum(at, len(known) - 1)] == codes
            counts = np.zeros(len(codes), np.int64)
            counts[old] = pieces[at[old]]
            data = b"".join(x.encode() for x in text.to_pylist())
            new = [data[words.start[i]:words.end[i]].decode() for i in sample[~old]]
            counts[~old] = [len(e.ids) for e in tokenizer.encode_batch(new, add_special_tokens=False)]
            if len(known) + len(new) <= _REMEMBERED:
                known = np.concatenate((known, codes[~old]))
                order = np.argsort(known)
                known, pieces = known[order], np.concatenate((pieces, counts[~old]))[order]
            running = np.concatenate(([0], np.cumsum(counts[of])))
            totals = running[words.first[1:]] - running[words.first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(text).cast(pa.int64()), pa.array(totals), pa.array(totals > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column)
