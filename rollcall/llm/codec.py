"""Encoding and decoding of whole texts with a word-level BPE model.

The model lower-cases a text, normalises its characters (NFC), drops white
space and closes every word with an end-of-word mark.  Distinct words of a
slice of texts are merged once, see :mod:`rollcall.llm.bpe`.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rollcall.llm.bpe import Vocabulary, encode_words, ragged, vocabulary
from rollcall.llm.textbatch import text_slices, with_text

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def normalised(text: str) -> str:
    """NFC, then lower case character by character (no final form of sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode(vocab: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after another, and the offset of each text in them.

    Strings of added tokens inside a text become their own ids.
    """
    words: list[str] = []
    ends = []
    for text in texts:
        at = 0
        for match in vocab.specials.finditer(text):
            words += WORD.findall(normalised(text[at:match.start()]))
            words.append(match[0])
            at = match.end()
        words += WORD.findall(normalised(text[at:] if at else text))
        ends.append(len(words))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    ids, offsets = encode_words(vocab, ["" if w in vocab.added else w for w in distinct])
    added = [i for i, w in enumerate(distinct) if w in vocab.added]
    starts, lengths = offsets[:-1].copy(), np.diff(offsets)
    starts[added] = len(ids) + np.arange(len(added))
    lengths[added] = 1
    ids = np.concatenate([ids, np.array([vocab.added[distinct[i]] for i in added], np.int32)])
    flat = ids[ragged(starts[codes], lengths[codes])]
    running = np.concatenate([[0], np.cumsum(lengths[codes])])
    return flat, running[np.array([0, *ends])]


def decode(vocab: Vocabulary, ids: np.ndarray) -> str:
    """The text of token ids: the model has no decoder, so parts are joined by spaces."""
    return " ".join(map(vocab.names.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the text they decode to.  A null text counts as empty (no ids,
    empty text).  A repeated row or a null ``doc_id`` gives its own row; other
    columns of ``docs`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shipped.value)
        for part in text_slices(batches):
            flat, bounds = encode(vocab, part["text"].to_pylist())
            rows = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch(
                [part["doc_id"], pa.array(np.diff(bounds)),
                 pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary()),
                 pa.array([decode(vocab, r) for r in rows], pa.string())],
                names=["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text(docs, "doc_id").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")
