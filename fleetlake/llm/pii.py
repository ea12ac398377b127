"""Personal data in texts: fixed rules, and a skip-chain random field around them.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers. The
random field then judges what else looks related: numbers, in one or several groups of
digits, and words with an @. Each has a label; potentials tie it to its shape and the
word before, to the label of a direct neighbour, and, over any distance, to the label
of the last one that ends in the same digits or has the same name before its @. Messages
pass along these links until the labels of a document agree. What the rules found is
fixed; where the field is sure, it adds further spans, such as a phone number repeated
elsewhere without its prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = len(KINDS) + 1
FEATURES = 4096
# The field adds a word if its probability of being personal data is at least this.
SURE = 0.8
PASSES = 8
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,by_rule:boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; possessive runs never backtrack.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Words with an @, and numbers with their groups of digits. Neither begins within a word already seen.
_CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]*+|(?:\+|\()?(?<![0-9])[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
# Numbers that end in so many equal digits are taken for repeats of each other.
SAME_DIGITS = 7
_EDGE = ".,;:!?\"'()[]{}<>|=*#$%&"

Span = tuple[int, int, int]  # start, end, kind


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by start and then kind. Matches of one kind never overlap."""
    found: list[Span] = []
    done = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), 0))
            done = match.end()
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), 2))
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _shape(word: str) -> str:
    """Letters as a, digits as 9, each run written once with the length of digit runs."""
    shape = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", shape)[:40]


def _features(word: str, before: str) -> list[int]:
    clues = (f"s{_shape(word)}", f"w{before}", f"l{min(len(word), 24)}", "bias")
    return [crc32(c.encode("utf-8", "surrogatepass")) % FEATURES for c in clues]


def _same(word: str) -> str | None:
    """What repeats of a number or address have in common, however they are written."""
    if "@" in word:
        name = word.split("@")[0].lower()
        return f"{name}@" if len(name) > 2 else None
    digits = "".join(c for c in word if c.isdigit())
    return digits[-SAME_DIGITS:] if len(digits) >= SAME_DIGITS else None


class Field:
    """The candidates of a text with their features and links."""

    def __init__(self, text: str, rules: list[Span]):
        self.spans, self.words, self.before, self.rule, self.same = [], [], [], [], []
        self.near: list[tuple[int, int]] = []
        self.far: list[tuple[int, int]] = []
        last: dict[str, int] = {}
        at_rule = 0
        for n, match in enumerate(_CANDIDATE.finditer(text)):
            word = match[0].strip(_EDGE) if "@" in match[0] else match[0]
            start = match.start() + match[0].find(word) if word else match.start()
            end = start + len(word)
            before = text[max(0, match.start() - 24):match.start()].split()
            self.words.append(word)
            self.before.append(before[-1].lower() if before else "")
            while at_rule < len(rules) and rules[at_rule][1] <= start:
                at_rule += 1
            kinds = [k for a, b, k in rules[at_rule:at_rule + 4] if a < end and b > start]
            self.rule.append(kinds[0] if kinds else OTHER)
            self.spans.append((start, end))
            if n and match.start() - self.spans[n - 1][1] <= 2:
                self.near.append((n - 1, n))
            self.same.append(_same(word))
            if self.same[n] is not None:
                if self.same[n] in last:
                    self.far.append((last[self.same[n]], n))
                last[self.same[n]] = n
        self.features = [_features(w, b) for w, b in zip(self.words, self.before)]


def _shortened(word: str) -> str:
    """The number without its first group of digits, or the address without its last part."""
    if "@" in word:
        return word.rpartition(".")[0] or word
    return re.sub(r"^[+(]*[0-9]{1,4}[ ().-]*", "", word)


def _examples(field: Field) -> list[tuple[list[int], int, list[float]]]:
    """Features, label and counts of linked labels to learn from.

    What the rules found is fixed and needs no learning, and repeats of it have no known
    label. In their place stands each match in a shortened form: personal if linked to
    the match, and nothing if it stands alone or repeats a harmless number.
    """
    counts = _neighbour_counts(field)
    known = {s for s, k in zip(field.same, field.rule) if k != OTHER and s is not None}
    out, plain = [], []
    for word, before, features, kind, same, links in zip(field.words, field.before, field.features, field.rule, field.same, counts):
        if kind == OTHER:
            if same not in known:
                plain.append((features, OTHER, links.tolist()))
        elif same is not None:
            short = _features(_shortened(word), before)
            for label, linked in ((kind, kind), (OTHER, OTHER), (OTHER, None)):
                alike = np.zeros(2 * LABELS)
                alike[:LABELS] = links[:LABELS]
                if linked is not None:
                    alike[LABELS + linked] = 1
                out.append((short, label, alike.tolist()))
    return out + plain


def _neighbour_counts(field: Field) -> np.ndarray:
    """Per word, how many linked words have each label, near links first and then far ones."""
    counts = np.zeros((len(field.rule), 2 * LABELS))
    for shift, links in ((0, field.near), (LABELS, field.far)):
        for a, b in links:
            counts[a, shift + field.rule[b]] += 1
            counts[b, shift + field.rule[a]] += 1
    return counts


class Potentials:
    """Log potentials of word features and of label pairs on near and far links."""

    def __init__(self, words: np.ndarray, near: np.ndarray, far: np.ndarray):
        self.words, self.near, self.far = words, near, far

    def beliefs(self, field: Field) -> np.ndarray:
        """Label probabilities of the words by loopy message passing, rule labels held fixed."""
        own = self.words[np.array(field.features)].sum(axis=1)
        fixed = np.array(field.rule)
        held = fixed != OTHER
        own[held] = -50.0
        own[held, fixed[held]] = 0.0
        links = np.array(field.near + field.far, np.int64).reshape(-1, 2)
        if not len(links):
            return _normal(own)
        pair = np.concatenate([np.repeat(self.near[None], len(field.near), 0), np.repeat(self.far[None], len(field.far), 0)])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(links)) + len(links), np.arange(len(links))])
        messages = np.zeros((len(source), LABELS))
        for _ in range(PASSES):
            total = own.copy()
            np.add.at(total, target, messages)
            out = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + pair, axis=1)
            # Half of the old message stays, which keeps cycles from oscillating.
            messages = 0.5 * messages + 0.5 * (out - out.max(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
        return _normal(total)


def _normal(logs: np.ndarray) -> np.ndarray:
    p = np.exp(logs - logs.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit_potentials(docs: DataFrame, id_col: str, text_col: str, max_documents: int = 20_000,
                   max_examples: int = 20, steps: int = 300) -> Potentials:
    """Fit by pseudo-likelihood: the label of each example given its features and its neighbours' labels.

    About ``max_documents`` documents are used, picked by a hash of their ids, with up to
    ``max_examples`` of each, shortened matches first. These are all that reaches the driver.
    """

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                if text and (field := Field(text, rule_spans(text))).rule:
                    out += _examples(field)[:max_examples]
            yield pd.DataFrame(out, columns=["features", "label", "links"])

    share = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) * F.lit(docs.count()) < max_documents * 1_000_000
    seen = (docs.where(share).select(F.col(text_col).alias("text"))
            .mapInPandas(words, "features array<int>, label int, links array<double>").toPandas())
    return _learn(np.array(seen["features"].tolist(), np.int64).reshape(-1, 4), seen["label"].to_numpy(np.int64),
                  np.array(seen["links"].tolist(), float).reshape(-1, 2 * LABELS), steps)


def _learn(features: np.ndarray, labels: np.ndarray, links: np.ndarray, steps: int) -> Potentials:
    weights = np.zeros((FEATURES + 2 * LABELS, LABELS))
    if len(labels):
        truth = np.eye(LABELS)[labels]
        squares = np.full_like(weights, 1e-6)
        for _ in range(steps):
            error = _normal(weights[features].sum(axis=1) + links @ weights[FEATURES:]) - truth
            slope = 1e-5 * weights
            for k in range(features.shape[1]):
                np.add.at(slope, features[:, k], error / len(labels))
            slope[FEATURES:] += links.T @ error / len(labels)
            # A link says the same whichever end it is read from.
            pairs = slope[FEATURES:].reshape(2, LABELS, LABELS)
            pairs += pairs.transpose(0, 2, 1).copy()
            squares += slope ** 2
            weights -= 0.5 * slope / np.sqrt(squares)
    near, far = weights[FEATURES:].reshape(2, LABELS, LABELS)
    return Potentials(weights[:FEATURES], near, far)


def added_spans(text: str, rules: list[Span], potentials: Potentials) -> list[Span]:
    """Numbers and words that the field takes for personal data outside what the rules found."""
    field = Field(text, rules)
    if not field.rule:
        return []
    beliefs = potentials.beliefs(field)
    beliefs[:, OTHER] = 0.0
    best = beliefs.argmax(axis=1)
    return [(*field.spans[i], int(best[i])) for i in np.flatnonzero(beliefs.max(axis=1) >= SURE) if field.rule[i] == OTHER]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: kind, start, end (code points, end exclusive) and whether a rule found it.

    Spans come by start, then in the order of ``KINDS``. Null and empty texts have
    none. A column of that name is replaced; all others pass through.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(fit_potentials(docs, id_col, text_col))

    @F.pandas_udf(SPAN_TYPE)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                rules = rule_spans(text) if text else []
                more = added_spans(text, rules, shared.value) if text else []
                found = sorted([(*s, True) for s in rules] + [(*s, False) for s in more], key=lambda s: (s[0], s[2]))
                out.append([{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for a, b, k, r in found])
            yield pd.Series(out)

    return docs.withColumn(spans_col, run(F.col(text_col)))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    found = find_personal_data(docs, id_col, text_col, "_spans")

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, marks in zip(texts, spans):
            parts, at = [], 0
            for mark in marks if text else ():
                if mark["start"] >= at:
                    parts += [text[at:mark["start"]], f"<{mark['kind'].upper()}>"]
                at = max(at, mark["end"])
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return found.withColumn(text_col, mask(text_col, "_spans")).drop("_spans")
