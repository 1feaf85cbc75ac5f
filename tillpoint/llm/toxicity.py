"""Score texts for toxicity with a linear classifier trained by weak supervision.

Many voters look at each labelled training text: lists of common insults in four languages, patterns such
as threats, masked swear words and shouting, the words and word beginnings that the labelled texts show to
be typical of toxic ones, the lack of any such sign, and the given label itself. A generative model
estimates how often each voter fires on toxic and on other texts, and how far voters repeat each other;
the probability it gives a text is the posterior label. A linear classifier over hashed words and word
beginnings, chosen by their link with these posterior labels, learns them and scores all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import WordTable, keep_rows, letter_words, slices, texts
from tillpoint.session import saved

#: Common insults; for each list one voter fires if a text has any of them.
INSULTS = {
    "English": ["asshole", "bastard", "bitch", "cunt", "dumbass", "faggot", "fucker", "idiot", "imbecile", "loser",
                "moron", "motherfucker", "nigger", "retard", "scum", "shithead", "slut", "stupid", "whore"],
    "German": ["abschaum", "arschloch", "dummkopf", "fotze", "hurensohn", "idiot", "missgeburt", "schlampe",
               "schwachkopf", "trottel", "vollidiot", "wichser"],
    "French": ["abruti", "connard", "connasse", "crétin", "débile", "enculé", "idiot", "imbécile", "ordure", "pute", "salaud", "salope"],
    "Spanish": ["basura", "cabrón", "escoria", "estúpido", "gilipollas", "idiota", "imbécil", "maricón", "pendejo", "puta", "subnormal"]}
#: Ways to be toxic that need no insult from a list.
PATTERNS = [re.compile(x) for x in (
    r"(?i)\b(?:kill|hang|shoot) (?:yourself|yourselves|you all)\b|\bgo to hell\b|\bdrop dead\b|\bi(?:'ll| will) kill you\b",
    r"(?i)\b(?:you|they) (?:are|re|'re) (?:all )?(?:worthless|pathetic|disgusting|trash|garbage|vermin|subhuman)\b|\bshut up\b",
    r"(?i)\b(?:f[*#@$%-]+(?:ck|k)|sh[*#@$%-]+t|b[*#@$%-]+tch|a[*#@$%-]+hole|c[*#@$%-]+nt)",
    r"(?:\b[A-Z]{3,}\b[ ,]+){3,}[A-Z]{3,}\b ?!|!{3,}")]
#: The model learns from about so many labelled texts, chosen by a hash of doc_id.
TRAINING_TEXTS = 15_000
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
VOTERS = 64
FEATURES = 2048
LEAST_TEXTS = 5
LEAST_STRENGTH = 10.8  # a chance of one in a thousand for a feature without meaning


def word_features(words: list[bytes]) -> tuple[np.ndarray]:
    """The buckets of each word and of its first 4, 5 and 6 letters."""
    found = np.empty((len(words), 1 + len(BEGINNINGS)), np.int64)
    for i, word in enumerate(words):
        text = word.decode(errors="replace")
        found[i] = xxhash.xxh32_intdigest(word)
        for j, size in enumerate(BEGINNINGS, 1):
            if len(text) > size:
                found[i, j] = xxhash.xxh32_intdigest(text[:size] + "*")
    return found & (BUCKETS - 1),


def signs(text: bytes) -> int:
    """A bit for each word list and pattern that finds something in a text."""
    words, whole = set(letter_words(text)), text.decode(errors="replace")
    fired = [not words.isdisjoint(x) for x in INSULT_WORDS] + [bool(x.search(whole)) for x in PATTERNS]
    return sum(1 << i for i, found in enumerate(fired) if found)


INSULT_WORDS = [{w.encode() for w in words} for words in INSULTS.values()]


def text_features(batches):
    table = WordTable(word_features)
    for part in slices(batches):
        found = part["text"].to_pylist()
        yield pa.RecordBatch.from_pydict({
            "toxic": part["toxic"].cast(pa.int32()), "signs": [signs(text) for text in found],
            "features": pa.array([np.unique(table.rows(letter_words(text))[0]) for text in found], pa.list_(pa.int32()))})


def link_strength(rows: DataFrame, labels: np.ndarray) -> np.ndarray:
    """G-test of each feature's presence against the labels, negative if it speaks for clean texts.

    Spark counts the texts of each feature; only the counts of features in several texts come back.
    """
    given = rows.sparkSession.createDataFrame(pa.table({"row": np.arange(len(labels)), "label": labels}))
    counts = (rows.select("row", F.explode("features").alias("feature")).join(F.broadcast(given), "row")
              .groupBy("feature").agg(F.count("*").alias("texts"), F.sum("label").alias("hits"))
              .where(F.col("texts") >= LEAST_TEXTS).toArrow())
    seen, hits = counts["texts"].to_numpy().astype(float), counts["hits"].to_numpy()
    total, positive = len(labels), labels.sum()
    score = np.zeros(len(seen))
    for count, base, share in (
            (hits, seen, positive), (seen - hits, seen, total - positive),
            (positive - hits, total - seen, positive), (total - positive - seen + hits, total - seen, total - positive)):
        expected = base * share / total
        score += np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0)
    strength = np.zeros(BUCKETS, np.float32)
    strength[counts["feature"].to_numpy()] = 2 * score * np.where(hits * total >= seen * positive, 1, -1)
    return strength


def chosen_features(rows: DataFrame, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chosen feature of each training text: the text's row and the feature's place.

    ``places`` has a place for each bucket, or -1 if it isn't chosen.
    """
    sent = rows.sparkSession.sparkContext.broadcast(places)

    def run(batches):
        for batch in batches:
            found = [sent.value[x.as_py()] for x in batch["features"]]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "places": [x[x >= 0].tobytes() for x in found]})
    found = rows.select("row", "features").mapInArrow(run, "row long, places binary").toArrow()
    sent.destroy()
    held = [np.frombuffer(x, np.int16) for x in found["places"].to_pylist()]
    return np.repeat(found["row"].to_numpy(), [len(x) for x in held]), np.concatenate(held).astype(np.int64)


def places_of(features: np.ndarray, other: int) -> np.ndarray:
    """For each bucket its place among ``features``, or ``other``."""
    places = np.full(BUCKETS, other, np.int16)
    places[features] = np.arange(len(features))
    return places


def posterior_labels(votes: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability of toxicity given all votes (texts x voters); the first voter is the given label.

    Rates of each voter and the labels are estimated in turn, with the share of toxic texts held at
    that of the given labels. Voters that agree beyond what the labels explain share their weight.
    """
    toxic, share = np.where(votes[:, 0], 0.95, 0.05), votes[:, 0].mean()
    for _ in range(rounds):
        rates = [(weight @ votes + 0.5) / (weight.sum() + 1) for weight in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-9
        repeats = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 1)
        weight = 1 / repeats.sum(0)
        weight[0] = 1
        fired = np.log(rates[0] / rates[1])
        # Where a word is missing its voter abstains; only the given label also speaks for clean.
        silent = np.zeros(len(weight))
        silent[0] = np.log((1 - rates[0][0]) / (1 - rates[1][0]))
        odds = np.log((share + 1e-6) / (1 - share + 1e-6)) + silent[0]
        toxic = 1 / (1 + np.exp(-np.clip(odds + votes @ ((fired - silent) * weight), -30, 30)))
    return toxic


def logistic_weights(rows: np.ndarray, features: np.ndarray, target: np.ndarray, n: int,
                     rounds: int = 400, decay: float = 1e-5) -> np.ndarray:
    """Weights of ``n`` features, then the constant, fitted to soft labels by gradient steps."""
    weights, mean, square = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, rounds + 1):
        odds = weights[n] + np.bincount(rows, weights[features], minlength=len(target))
        miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) / len(target)
        slope = np.append(np.bincount(features, miss[rows], minlength=n), miss.sum())
        slope[:n] += decay * weights[:n]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


@dataclass
class Model:
    places: np.ndarray   # for each bucket, the place of its weight; the last place has weight 0
    weights: np.ndarray
    constant: float

    def test(self):
        """A function that scores UTF-8 texts from 0 to 1."""
        table = WordTable(lambda words: (self.places[word_features(words)[0]],))

        def score(found: list[bytes]) -> np.ndarray:
            odds = np.empty(len(found))
            for i, text in enumerate(found):
                seen = np.zeros(len(self.weights), bool)
                seen[table.rows(letter_words(text))[0]] = True
                odds[i] = self.constant + self.weights[seen].sum()
            return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return score


def fit(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    Of more than ``training_texts`` labels, about so many are used. NULL labels are left out. If
    nothing is left to learn from, the model gives every text the score 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    share = training_texts / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30)))
    found = saved(texts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxic")
                  .mapInArrow(text_features, "toxic int, signs long, features array<int>")
                  .withColumn("id", F.monotonically_increasing_id()), "training-texts")
    given = found.select("id", "toxic", "signs").toArrow().sort_by("id")
    if not len(given):
        return Model(np.zeros(BUCKETS, np.int16), np.zeros(1), -30.0)
    numbers = found.sparkSession.createDataFrame(pa.table({"id": given["id"], "row": np.arange(len(given))}))
    return learn(found.join(F.broadcast(numbers), "id"), given["toxic"].to_numpy().astype(float), given["signs"].to_numpy())


def learn(rows: DataFrame, toxic: np.ndarray, signs: np.ndarray) -> Model:
    """A model from training texts: ``rows`` (row, features), and by row the given label and the signs."""
    typical = np.argsort(-link_strength(rows, toxic), kind="stable")[:VOTERS]
    n_signs = len(INSULTS) + len(PATTERNS)
    votes = np.zeros((len(toxic), 2 + n_signs + VOTERS), bool)
    votes[:, 0] = toxic > 0
    votes[:, 1:1 + n_signs] = signs[:, None] >> np.arange(n_signs) & 1
    at, place = chosen_features(rows, places_of(typical, -1))
    votes[at, 1 + n_signs + place] = True
    votes[:, -1] = ~votes[:, 1:].any(1)  # no sign at all
    labels = posterior_labels(votes)

    strength = np.abs(link_strength(rows, labels))
    used = np.argsort(-strength, kind="stable")[:FEATURES]
    used = used[strength[used] >= LEAST_STRENGTH]
    at, place = chosen_features(rows, places_of(used, -1))
    weights = logistic_weights(at, place, labels, len(used))
    return Model(places_of(used, len(used)), np.append(weights[:-1], 0.0), float(weights[-1]))


def score(model: Model, docs: DataFrame) -> DataFrame:
    """doc_id and the score (0 to 1) of every whole text. NULL counts as an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        test = sent.value.test()
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": test(part["text"].to_pylist())})
    return texts(docs).mapInArrow(run, "doc_id long, score double")


def drop_toxic(model: Model, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make_test():
        test = sent.value.test()
        return lambda found: (test(found) < threshold).tolist()
    return keep_rows(docs, make_test)
