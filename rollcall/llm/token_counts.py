"""Token counts of whole texts without encoding most of their words.

A pre-token that is a vocabulary string need not be merged if the model
encodes that string as one token.  Whether it does is settled once per
vocabulary by merging every vocabulary string, not assumed: some strings of a
BPE vocabulary are reachable only as parts of longer merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rollcall.llm.bpe import BYTE_LEVEL_PATTERN, encode_words, vocabulary
from rollcall.llm.textbatch import text_slices, utf8, with_text

PRE_TOKEN = regex.compile(BYTE_LEVEL_PATTERN)


@lru_cache(maxsize=4)
def whole_tokens(vocab_text: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and that the model encodes as one token."""
    vocab = vocabulary(vocab_text)
    byte_of = {c: b for b, c in enumerate(vocab.characters)}
    words = []
    for name in vocab.ids:
        try:
            word = bytes(byte_of[c] for c in name).decode("utf-8")
        except UnicodeDecodeError:  # part of a character: never a pre-token
            continue
        if PRE_TOKEN.fullmatch(word):
            words.append(word)
    _, offsets = encode_words(vocab, words)
    return frozenset(w for w, n in zip(words, np.diff(offsets).tolist(), strict=True) if n == 1)


def count_tokens(vocab_text: str, texts: list[str]) -> np.ndarray:
    """Number of tokens of each text; strings of added tokens count as one each."""
    vocab, whole = vocabulary(vocab_text), whole_tokens(vocab_text)
    words: list[str] = []
    ends, added = [], []
    for text in texts:
        pieces = vocab.specials.split(text)
        for piece in pieces:
            words += PRE_TOKEN.findall(piece)
        ends.append(len(words))
        added.append(len(pieces) - 1)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    lengths = np.ones(len(distinct), np.int64)
    rest = [i for i, word in enumerate(distinct) if word not in whole]
    _, offsets = encode_words(vocab, [distinct[i] for i in rest])
    lengths[rest] = np.diff(offsets)
    running = np.concatenate([[0], np.cumsum(lengths[codes])])
    bounds = np.array([0, *ends])
    return running[bounds[1:]] - running[bounds[:-1]] + np.array(added)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE model in the JSON format of the
    tokenizers library; the driver reads it and ships it to the tasks.  A null
    text counts as empty (0 and 0).  Rows are never merged: a repeated row or
    a null ``doc_id`` gives its own row.  Other columns of ``docs`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            _, starts = utf8(part["text"])
            tokens = count_tokens(shipped.value, part["text"].to_pylist())
            yield pa.record_batch([part["doc_id"], pa.array(np.diff(starts)), pa.array(tokens)],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text(docs, "doc_id").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
