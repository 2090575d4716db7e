"""Personal data in whole texts: fixed patterns, and a labelling model for looser forms.

E-mail and IP addresses, card numbers and international phone numbers have
patterns.  What people write more freely (phone numbers without a country
code, card numbers grouped by dots, addresses spelled with "at" and "dot" or
with dots in brackets, IPv6) is found by a conditional random field over the
shapes of words, learned from a small labelled table.  The model only adds to
what the patterns find.
"""

from __future__ import annotations

import ipaddress
import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rollcall.llm.crf import ConditionalRandomField, Sequences
from rollcall.llm.textbatch import text_slices, with_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up phrases that teach the model: ``{kind:form}`` marks personal data, in which, as in
#: the rest of a phrase, 0 stands for any digit.
LABELLED_PHRASES = (
    "call me on {phone:(000) 000-0000} after noon", "phone {phone:000-000-0000} or write",
    "my number is {phone:000 000 0000} ask for me", "tel {phone:(000)000-0000}", "fax {phone:000.000.0000} please",
    "reach us at {phone:000-000-0000}.", "the desk {phone:(000) 000-0000} is open", "mobile {phone:0000 000 000} today",
    "and so {phone:(000) 000-0000} it went", "there {phone:000-000-0000}, then", "{phone:(000) 000 0000}",
    "call {phone:+0 (000) 000-0000} {ip:000.000.00.000} or not", "so {phone:+0 (000) 000-0000} {ip:00.00.000.00} and",
    "was {phone:+00 000 000 0000} {card:0000 0000 0000 0000} given", "the office ({phone:000-000-0000}) knows", "({phone:000-000-0000})", "or text {phone:000 000 000} tonight", "ring {phone:000-000-000} twice", "his phone: {phone:000.000.0000}",
    "card {card:0000.0000.0000.0000} expires soon", "paid with {card:0000_0000_0000_0000} at the till",
    "number {card:0000.0000.0000.0000}", "the card {card:0000/0000/0000/0000} was used", "visa {card:0000.0000.0000.0000}, thanks",
    "write {email:sam at example dot net} now", "{email:kim at school dot example dot org}", "or reach {email:ann at example dot com}.",
    "write to {email:mary at example dot org} today", "mail {email:j.smith (at) example (dot) com} or call",
    "send it to {email:info(at)example.com} please", "contact {email:anna[at]example[dot]net}", "{email:sales @ example.org} answers",
    "my address is {email:tom.b at mail dot example dot com}", "ask {email:lee00 (at) example.org}, they know",
    "reply to {email:help [at] example [dot] org}.", "or {email:office @ example.com} for more", "e-mail {email:ines(at)example(dot)com}",
    "from host {ip:00[.]0[.]00[.]000} last night", "blocked {ip:000[.]000[.]0[.]00}", "server {ip:00.0.0[.]00} was down",
    "login from {ip:0000:0db0:0000:0000:0000:ff00:0000:0000} failed", "the address {ip:0000:db0::ff00:00:0000} replied",
    "ping {ip:fe00::0ff:fe00:000a:0000}", "route {ip:0000:db0::0} is new", "seen at {ip:000(.)00(.)0(.)000}, then gone",
    "in 0000 there were 000 people", "it cost 00.00 in total", "version 0.0.0 came out", "on 0000-00-00 at 00:00",
    "order 0000000 has shipped", "the 00 of them and 0000 more", "id 00000000 in the list", "pages 000-000 and 00",
    "from 0000-0000 it grew", "about 000,000 of 0,000,000", "room 000 on floor 0", "a score of 0-0 or 00-00",
    "number 0000000000000000 in the file", "key 000000000000 is old", "chapter 0.00 and table 0.0",
    "width 000 height 000 depth 000", "values 0000 0000 0000 in rows", "sum 000 000 and 00 000", "isbn 000-0-00-000000-0",
    "the year 0000 (000 pages)", "see (00) and (0000) above", "ratio 00.000.000 of all", "ticket 000-0000 closed",
    "v0 w00 x000 y0000", "00 00 00 00", "0000-00-00 0000-00-00", "lot 00000-000 sold", "00/00/0000 was a monday",
    "look at the red dot on the map", "they met at noon and left", "0 apples @ 0.00 each", "follow @someone for news",
    "a dot at the end of it", "he is (at) home now", "at 00:00:00 it began", "aired 00:00 to 00:00 daily", "ab::cd00 in the code",
    "rows a[0] and b[00] match", "the dot moved at last", "open at 0 dot matrix in use",
)
LABELS = ("other", *(f"{edge}-{kind}" for kind in KINDS for edge in ("first", "next")))
#: A labelled table given by the caller may have so many rows; it is learned from whole.
LABELLED_ROWS = 10_000
#: Words on each side of an anchor that the model sees with it.
CONTEXT = 4

WORD = re.compile(r"\S+")
HAS_DIGIT = re.compile(r"[0-9]")
#: Every form of the four kinds holds a digit, an at sign or one of the words for it and for a dot.
ANCHOR = re.compile(r"[0-9@]|(?<![^\W_])(?:[aA][tT](?=[\])}>])|[dD][oO][tT](?![^\W_]))")
AT, DOT = (re.compile(rf"\s*[\[({{<]\s*(?:{sign})\s*[\])}}>]\s*|\s+{word}\s+", re.I) for sign, word in ((r"at|@", "(?:at|@)"), (r"dot|\.", "dot")))
MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
EDGES = re.compile(r"^[^0-9A-Za-z(+]*(.*?)[^0-9A-Za-z)]*$", re.DOTALL)


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def is_card(text: str) -> bool:
    return 16 <= len(digits := digits_of(text)) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 8 <= len(digits_of(text)) <= 15


def is_address(text: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))


def plain_address(text: str) -> str:
    """An address with its signs written out, as in ``a at b dot c`` or ``1[.]2``, in the usual form."""
    return DOT.sub(".", AT.sub("@", text))


def is_mail(text: str) -> bool:
    return MAIL.fullmatch(plain_address(text)) is not None


def is_host(text: str) -> bool:
    """A version 4 address in any form, or a version 6 address of three groups or more."""
    text = plain_address(text)
    if ADDRESS.fullmatch(text):
        return is_address(text)
    try:
        return len(ipaddress.IPv6Address(text).compressed.replace("::", ":").split(":")) > 2
    except ValueError:
        return False


CHECKS = {"email": is_mail, "ip": is_host, "card": is_card, "phone": is_phone}


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by kind and then by place."""
    spans, free = [], 0
    for match in DOMAIN.finditer(text):
        at = match.start()
        free = max(free, text.rfind("@", free, at) + 1)
        head = text[free:at]
        if local := len(head) - len(head.rstrip(LOCAL_PART)):
            spans.append(("email", at - local, match.end()))
            free = match.end()
    if HAS_DIGIT.search(text):
        for kind, pattern, holds in (("ip", ADDRESS, is_address), ("card", DIGITS, is_card), ("phone", PHONE, is_phone)):
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


def shapes(word: str) -> tuple[str, str, str]:
    """A word with runs of digits as their length and letters as ``a``; with both as ``x`` and long repeats
    as one; and its letters."""
    core = EDGES.sub(r"\1", word)
    fine = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", core))
    letters = core.strip("()[]{}<>").lower()
    rough = re.sub(r"(x[^x])\1{3,}", r"\1*", re.sub(r"[^\W_]+", "x", core))
    return fine, rough, letters if letters.isalpha() else ""


def word_features(words: list[str]) -> list[list[str]]:
    """Features of each word of a sequence: its shapes and letters and its neighbours'."""
    fine, rough, letters = zip(("^", "^", "^"), *map(shapes, words), ("$", "$", "$"), strict=True)
    return [[f"0{fine[i]}", f"-{fine[i - 1]}", f"+{fine[i + 1]}", f"0{fine[i]} {fine[i + 1]}", f"0{fine[i - 1]} {fine[i]}",
             f"r{rough[i]}", f"w{letters[i]}", f"p{letters[i - 1]}", f"n{letters[i + 1]}"] for i in range(1, len(words) + 1)]


Example = tuple[str, tuple[Span, ...]]


def marked_examples(phrases: Iterable[str], copies: int = 3) -> tuple[Example, ...]:
    """Texts and spans of phrases with ``{kind:form}``, each with several draws of its digits."""
    rng, made = random.Random(0), []
    for phrase in phrases:
        parts = re.split(r"\{(\w+):([^}]*)\}", phrase)
        for _ in range(copies):
            text, spans = "", []
            for i, part in enumerate(parts):
                if i % 3 == 1:
                    spans.append((part, len(text), len(text) + len(parts[i + 1])))
                else:
                    text += re.sub("0", lambda _: str(rng.randrange(10)), part)
            made.append((text, tuple(spans)))
    return tuple(made)


def table_examples(labelled: DataFrame) -> tuple[Example, ...]:
    """The rows of a small table of ``text`` and ``spans`` (kind, start, end); null texts teach nothing."""
    rows = labelled.where(F.col("text").isNotNull()).select("text", "spans").limit(LABELLED_ROWS + 1).collect()
    if len(rows) > LABELLED_ROWS:
        raise ValueError(f"a labelled table has at most {LABELLED_ROWS} rows")
    return tuple(sorted((r.text, tuple((s["kind"], s["start"], s["end"]) for s in r.spans or ())) for r in rows))


def labelled_words(text: str, spans: tuple[Span, ...]) -> tuple[list[str], list[int]]:
    """The words of a text and the label of each: it begins or goes on with a span, or neither."""
    words, labels = [], []
    for match in WORD.finditer(text):
        kind, start = next(((k, a) for k, a, b in spans if a < match.end() and match.start() < b), ("", 0))
        words.append(match[0])
        labels.append(LABELS.index(f"{'first' if match.start() <= start else 'next'}-{kind}") if kind else 0)
    return words, labels


class PhraseModel:
    """The random field and the numbers of the features it knows."""

    def __init__(self, examples: Iterable[Example]):
        table = [pair for pair in (labelled_words(*example) for example in examples) if pair[0]]
        features = [word_features(words) for words, _ in table]
        self.known: dict[str, int] = {}
        for word in (w for sequence in features for w in sequence):
            for name in word:
                self.known.setdefault(name, len(self.known))
        self.field = ConditionalRandomField(len(self.known), len(LABELS))
        if table:
            data = Sequences(self.numbers(features), np.array([len(w) for w, _ in table]))
            self.field.fit(data, np.array([label for _, labels in table for label in labels]))

    def numbers(self, features: list[list[list[str]]]) -> np.ndarray:
        get = self.known.get
        return np.array([[get(name, -1) for name in word] for sequence in features for word in sequence], np.int64)

    def labels(self, sequences: list[list[str]]) -> np.ndarray:
        """The label of every word of all sequences, one sequence after another."""
        data = Sequences(self.numbers([word_features(s) for s in sequences]), np.array([len(s) for s in sequences]))
        return self.field.viterbi(data)


@lru_cache(maxsize=2)
def phrase_model(examples: tuple[Example, ...]) -> PhraseModel:
    return PhraseModel(examples)


def near_anchors(text: str) -> list[list[tuple[int, int]]]:
    """The words within ``CONTEXT`` words of one with an anchor, as runs of (start, end)."""
    anchors = np.array([m.start() for m in ANCHOR.finditer(text)], np.int64)
    if not len(anchors):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    starts = np.array([a for a, _ in words])
    runs: list[list[tuple[int, int]]] = []
    end = 0
    for at in np.unique(np.searchsorted(starts, anchors, side="right") - 1).tolist():
        first, last = max(at - CONTEXT, 0), at + CONTEXT + 1
        if not runs or first > end:
            runs.append([])
            end = first
        runs[-1] += words[end:last]
        end = min(last, len(words))
    return runs


def model_spans(model: PhraseModel, texts: list[str]) -> list[list[Span]]:
    """What the model finds in each text, if it has the form of its kind."""
    runs = [(k, run) for k, text in enumerate(texts) for run in near_anchors(text)]
    found: list[list[Span]] = [[] for _ in texts]
    if not runs:
        return found
    labels = model.labels([[texts[k][a:b] for a, b in run] for k, run in runs]).tolist()
    at = 0
    for k, run in runs:
        open_: Span | None = None
        for (a, b), label in zip([*run, (0, 0)], [*labels[at:at + len(run)], 0], strict=True):
            edge, _, kind = LABELS[label].partition("-")
            if open_ and edge == "next" and kind == open_[0]:
                open_ = (kind, open_[1], b)
                continue
            if open_:
                found[k] += trimmed(texts[k], open_)
            open_ = (kind, a, b) if kind else None
        at += len(run)
    return found


def trimmed(text: str, span: Span) -> list[Span]:
    """The span without punctuation and single brackets at its ends, if it has the form of its kind."""
    kind, a, b = span
    core = EDGES.match(text[a:b])
    a, b = a + core.start(1), a + core.end(1)
    a += text[a:b].startswith("(") and ")" not in text[a:b]
    b -= text[a:b].endswith(")") and "(" not in text[a:b]
    return [(kind, a, b)] if CHECKS[kind](text[a:b]) else []


def find_personal_data(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    ``spans`` is an array of (kind, start, end, by_pattern), offsets in code
    points, end exclusive: first the matches of the patterns by kind and place,
    then those of the model that touch none of them.  A null or empty text has
    no spans.  Only ``doc_id`` and ``text`` are read; a repeated row gives its
    own row.

    ``labelled`` holds ``text`` and ``spans`` (kind, start, end) to learn from
    instead of the phrases given here.  An empty one teaches nothing, so only
    the patterns count.
    """
    model = phrase_model(marked_examples(LABELLED_PHRASES) if labelled is None else table_examples(labelled))
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part["text"].to_pylist()
            rows = []
            for text, more in zip(texts, model_spans(shipped.value, texts), strict=True):
                base = pattern_spans(text)
                fresh = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in base)] if more else []
                rows.append([dict(zip(kind.names, (*s, i < len(base)), strict=True))
                             for i, s in enumerate(base + fresh)])
            yield pa.record_batch([part["doc_id"], pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_text(docs, "doc_id").mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
