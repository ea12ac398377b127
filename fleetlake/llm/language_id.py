"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's likelihood is the sum over all ways to cut it into pieces, computed by a
forward pass over its characters, so no single tokenisation has to be right. The
probabilities are fitted by expectation-maximisation: the expected use of each
piece, again over all segmentations, becomes its next probability.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import blocks, prepare, save

# Letters in a row; digits, punctuation and markup say nothing about the language.
LETTERS = re.compile(r"[^\W\d_]+")
# Longer runs of letters are scored in slices of this many characters.
SLICE = 48
# Probability of a character that no piece covers, the same in every language.
UNCOVERED = 1e-7
# Memory that a task may fill with the scores of words before it starts afresh.
REMEMBERED_BYTES = 48 << 20
# New words scored together.
WORDS_AT_ONCE = 10_000
UNDETERMINED = "und"


def vocabulary_pieces(model_path: str) -> set[str]:
    """The lower-cased letter pieces of a SentencePiece model, without word-start marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {p for p in pieces if LETTERS.fullmatch(p)}


def words_of(text: str | None) -> Counter:
    """How often each lower-cased word, cut into slices, occurs in a text."""
    words = Counter(LETTERS.findall((text or "").lower()))
    for word in [w for w in words if not w.isalpha()]:  # superscripts, fractions and Roman numerals are no letters
        n = words.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            words[part] += n
    for word in [w for w in words if len(w) > SLICE]:
        n = words.pop(word)
        for i in range(0, len(word), SLICE):
            words[word[i:i + SLICE]] += n
    return words


def forward(words: Sequence[str], place: dict[str, int], probability: np.ndarray, longest: int) -> np.ndarray:
    """Log probability of each word in each language, summed over its segmentations.

    ``probability`` has a row per piece, found by ``place``, and a last row of zeros. All words
    advance together, one character at a time, in order of length.
    """
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    ordered = [words[i] for i in order]
    sizes = np.array([len(w) for w in ordered])
    languages, none = probability.shape[1], len(probability) - 1
    out = np.empty((len(words), languages))
    reached = [np.ones((len(words), languages))]
    for end in range(1, int(sizes.max(initial=0)) + 1):
        alive = ordered[:np.count_nonzero(sizes >= end)]
        total = np.zeros((len(alive), languages))
        for start in (end - 1, *range(max(0, end - longest), end - 1)):
            found = np.array([place.get(w[start:end], none) for w in alive])
            used = probability[found]
            if start == end - 1:
                used[found == none] = UNCOVERED
            total += reached[start][:len(alive)] * used
        reached.append(total)
        ended = np.flatnonzero(sizes[:len(alive)] == end)
        out[np.array(order)[ended]] = total[ended]
    return np.log(out)


def _expected_use(word: str, probability: dict[str, float], longest: int) -> list[tuple[str, float]]:
    """Expected number of times each piece is used in a word, over all segmentations."""
    n = len(word)
    ahead, behind, spans = [1.0] + [0.0] * n, [0.0] * n + [1.0], []
    for end in range(1, n + 1):
        for start in range(max(0, end - longest), end):
            p = probability.get(word[start:end], UNCOVERED if end - start == 1 else 0.0)
            if p:
                spans.append((start, end, p))
                ahead[end] += ahead[start] * p
    for start, end, p in reversed(spans):
        behind[start] += p * behind[end]
    return [(word[s:e], ahead[s] * p * behind[e] / ahead[n]) for s, e, p in spans]


def fit_pieces(training: DataFrame, id_col: str, text_col: str, lang_col: str, pieces: set[str],
               docs_per_language: int = 500, rounds: int = 3) -> tuple[list[str], dict[str, tuple[float, ...]]]:
    """The languages and, per piece, its probability in each of them.

    Fits on about ``docs_per_language`` rows of each language, picked by a hash of
    their ids. What reaches the driver is one number per piece and language.
    """
    known = training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = known.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) * F.col("_rows") < docs_per_language * 1_000_000
    # One row per language: small enough for every executor, and no text is shuffled.
    sample = known.join(F.broadcast(sizes), F.col(lang_col) == F.col("_lang")).where(share)
    longest = max(map(len, pieces), default=1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang].update(words_of(text))
            yield pd.DataFrame([(k, w, n) for k, words in found.items() for w, n in words.items()],
                               columns=["lang", "word", "n"])

    words = save(sample.select(F.col("_lang").alias("lang"), F.col(text_col).alias("text"))
                 .mapInPandas(count, "lang string, word string, n long")
                 .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")

    model: dict[str, dict[str, float]] = {}
    for _ in range(rounds):
        previous = training.sparkSession.sparkContext.broadcast((model, pieces))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fitted, vocabulary = previous.value
            start = dict.fromkeys(vocabulary, 1e-4)
            used: dict[tuple[str, str], float] = defaultdict(float)
            for batch in batches:
                for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                    for piece, amount in _expected_use(word, fitted.get(lang, start), longest):
                        used[lang, piece] += n * amount
            yield pd.DataFrame([(*k, v) for k, v in used.items()], columns=["lang", "piece", "used"])

        use: dict[str, dict[str, float]] = defaultdict(dict)
        totals = (words.mapInPandas(expect, "lang string, piece string, used double")
                  .groupBy("lang", "piece").agg(F.sum("used").alias("used")))
        for lang, piece, amount in totals.collect():
            if piece in pieces:
                use[lang][piece] = amount
        model = {lang: {p: v / sum(found.values()) for p, v in found.items()} for lang, found in use.items()}

    languages = sorted(model)
    seen = {p for found in model.values() for p, v in found.items() if v > UNCOVERED}
    return languages, {p: tuple(max(model[k].get(p, 0.0), UNCOVERED) for k in languages) for p in seen}


def identify(docs: DataFrame, languages: list[str], table: dict[str, tuple[float, ...]],
             text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability under equal priors.

    A text that is null, has no letter, or meets a model without languages is
    ``und`` with score 0. All other columns pass through.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((languages, table))
    longest = max(map(len, table), default=1)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, pieces = shared.value
        place = {piece: i for i, piece in enumerate(pieces)}
        probability = np.array([*pieces.values(), (0.0,) * len(names)])
        memory: dict[str, tuple[float, ...]] = {}
        # An entry takes some 230 bytes, and 32 more for each language.
        remembered = REMEMBERED_BYTES // (230 + 32 * len(names))
        for texts in batches:
            texts, out = texts.fillna("").tolist(), []
            for lo, hi in blocks(texts):
                found = [words_of(text) for text in texts[lo:hi]]
                if len(memory) > remembered:
                    memory.clear()
                new = list({w for words in found for w in words if w not in memory}) if names else []
                for i in range(0, len(new), WORDS_AT_ONCE):
                    part = new[i:i + WORDS_AT_ONCE]
                    memory.update(zip(part, map(tuple, forward(part, place, probability, longest).tolist())))
                for words in found:
                    if not words or not names:
                        out.append((UNDETERMINED, 0.0))
                        continue
                    total = np.fromiter(words.values(), float, len(words)) @ np.array([memory[w] for w in words])
                    best = int(total.argmax())
                    out.append((names[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict(F.col(text_col))).select(*kept, "_found.lang_pred", "_found.score")


def detect_languages(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", vocabulary: str | None = None) -> DataFrame:
    """Fit on ``training`` and label every row of ``docs`` (see ``identify``).

    ``vocabulary`` is a SentencePiece model; by default ``piece_bpe_32k.model`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    prepare(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    languages, table = fit_pieces(training, id_col, text_col, lang_col, vocabulary_pieces(path))
    return identify(docs, languages, table, text_col)
