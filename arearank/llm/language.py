"""Language of texts by a blended-spectrum string kernel.

Two texts are alike as far as the same runs of one, two and three characters are present in
both, however often. A bounded sample of labelled texts serves as Nyström landmarks: the
kernel between any text and the landmarks gives its coordinates, on which one ridge
regression per language, that one against the rest, is fitted. Texts are scored by products
of whole batches with the landmark matrix.

A text in none of the learned languages still scores something. What such texts score is
learned by leaving out one language at a time, for texts of each length.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.arrow import map_columns
from arearank.sources.files import materialize

#: Labelled texts per language: one for each bucket of a hash of the id.
SAMPLE_PER_LANGUAGE = 256
LANDMARKS = 192
RIDGE = 1e-3
ROWS_AT_ONCE = 128
UNKNOWN = "und"
#: Texts whose best language scores below this are taken for none of the learned ones, where
#: there are too few labelled texts to learn a level.
LEAST_SCORE = 0.1
#: Shares of sampled texts that score below a level: at most so many in a learned language,
#: and at most so many in others.
KNOWN_LOST = 0.001
OTHERS_REJECTED = 0.95
LEAST_EXAMPLES = 50


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def distinct_runs(text: str) -> np.ndarray:
    """Numbers of the different one-, two- and three-character runs of the text, in the order in
    which they begin, so that the first of them are those of a shorter text. Case doesn't count,
    and all characters other than letters are the same."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    one = np.where(_letters()[codes], codes, 1).astype(np.int64)
    runs = np.zeros((len(one), 3), np.int64)
    runs[:, 0] = one
    runs[:-1, 1] = one[:-1] << 21 | one[1:]
    runs[:-2, 2] = runs[:-2, 1] << 21 | one[2:]
    found, first = np.unique(runs, return_index=True)
    first = first[found > 0]
    return runs.ravel()[np.sort(first)]


@dataclass
class LanguageModel:
    """``runs`` are the run numbers of the columns of ``landmarks``, in order."""

    languages: list[str]
    runs: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        return self.score_runs([distinct_runs(t) for t in texts])

    def score_runs(self, texts: list[np.ndarray]) -> np.ndarray:
        return (_presence(texts, self.runs) @ self.landmarks.T) @ self.weights


def _presence(texts: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """A row for each text with its runs among ``known``; with all its runs it has length 1."""
    rows = np.zeros((len(texts), len(known)), np.float32)
    for row, runs in zip(rows, texts):
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        row[at[known[at] == runs]] = 1 / np.sqrt(len(runs))
    return rows


def fit(samples: list[tuple[str, np.ndarray]], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from pairs of language and distinct run numbers."""
    languages = sorted({lang for lang, _ in samples})
    picked = [k for k in np.linspace(0, len(samples) - 1, min(landmarks, len(samples))).astype(int)]
    used = np.unique(np.concatenate([samples[k][1] for k in picked])) if picked else np.array([], np.int64)
    rows = _presence([runs for _, runs in samples], used)
    marks = rows[picked]
    if not samples:
        return LanguageModel(languages, used, marks, np.zeros((0, 0), np.float32))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    held = values > values.max() * 1e-6
    whiten = vectors[:, held] / np.sqrt(values[held])
    spots = rows @ marks.T @ whiten
    target = np.array([[float(lang == x) for x in languages] for lang, _ in samples])
    weights = np.linalg.solve(spots.T @ spots + ridge * len(samples) * np.eye(spots.shape[1]), spots.T @ target)
    return LanguageModel(languages, used, marks, (whiten @ weights).astype(np.float32))


def rejection_levels(samples: list[tuple[str, np.ndarray]]) -> list[float]:
    """Least score of a text in a learned language, by the bit length of its number of
    distinct runs.

    Each language in turn is left out, as is every fourth text of the others. The scores of
    both, cut to each length, show what texts in other and in learned languages get. With fewer
    than three languages, none can be left out, and ``LEAST_SCORE`` holds for all lengths."""
    longest = max((len(runs).bit_length() for _, runs in samples), default=0)
    known, others = ([[] for _ in range(longest + 1)] for _ in range(2))
    languages = sorted({lang for lang, _ in samples})
    for left_out in languages if len(languages) > 2 else ():
        rest = [s for s in samples if s[0] != left_out]
        model = fit([s for k, s in enumerate(rest) if k % 4])
        for scores, texts in ((known, rest[::4]), (others, [s for s in samples if s[0] == left_out])):
            for bits in range(1, longest + 1):
                # From the shortest to the longest text of this bit length, evenly.
                sizes = [(1 << bits - 1) + (k * 5 % 8 << bits - 1) // 8 for k in range(len(texts))]
                cut = [runs[:size] for (_, runs), size in zip(texts, sizes) if len(runs) >= size]
                if cut:
                    scores[bits].extend(model.score_runs(cut).max(1).tolist())
    levels = [LEAST_SCORE]
    for mine, foreign in zip(known[1:], others[1:]):
        enough = min(len(mine), len(foreign)) >= LEAST_EXAMPLES
        level = min(np.quantile(mine, KNOWN_LOST), np.quantile(foreign, OTHERS_REJECTED)) if enough else levels[-1]
        levels.append(float(level))
    return levels


def learn_languages(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit on a sample of ``docs``, as :func:`labelled_runs` takes it."""
    return fit(labelled_runs(docs, id_col, text_col, lang_col, per_language))


def labelled_runs(
    docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = SAMPLE_PER_LANGUAGE
) -> list[tuple[str, np.ndarray]]:
    """Language and distinct runs of at most ``per_language`` rows of ``docs`` for each label,
    spread by a hash of their ids. Rows without a label or a letter are not used."""
    spread = F.xxhash64(id_col)
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = (
        usable.select(F.col(lang_col).alias("lang"), F.pmod(spread, F.lit(per_language)).alias("bucket"), F.col(id_col).alias("id"))
        .groupBy("lang", "bucket")
        .agg(F.min_by("id", F.xxhash64(F.lit(1), "id")).alias("id"))
    )
    ids = [r.id for r in chosen.select("id").collect()]
    rows = usable.where(F.col(id_col).isin(ids)).select(lang_col, text_col, id_col)

    def task():
        def step(columns):
            grams = [distinct_runs(t).tolist() if has_letter(t) else [] for t in columns[1]]
            return {"lang": columns[0], "grams": grams, "id": columns[2]}

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    found = map_columns(rows, f"lang string, grams array<long>, id {kind}", task).collect()
    found.sort(key=lambda r: (hash_order(r.id), r.lang))
    return [(r.lang, np.array(r.grams, np.int64)) for r in found if r.grams]


def hash_order(value: object) -> int:
    """A fixed shuffle of the sample, so that landmarks come from all labels."""
    return int.from_bytes(hashlib.blake2b(str(value).encode(), digest_size=8).digest(), "big")


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row: the language whose regression answers most,
    and that answer, held between 0 and 1. Text that is null or has no letter is ``und`` with
    score 0, as is every text if no language was learned. Ties go to the first by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task():
        model = shared.value

        def step(columns):
            ids, texts = columns
            known = [bool(model.languages) and has_letter(t) for t in texts]
            langs, scores = [UNKNOWN] * len(ids), [0.0] * len(ids)
            if any(known):
                rows = np.flatnonzero(known)
                answers = model.score([texts[k] for k in rows])
                for k, best, answer in zip(rows, answers.argmax(1), answers.max(1)):
                    langs[k], scores[k] = model.languages[best], min(1.0, max(0.0, float(answer)))
            return {id_col: ids, "lang_pred": langs, "score": scores}

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(
        docs.select(id_col, text_col), f"`{id_col}` {kind}, lang_pred string, score double", task, ROWS_AT_ONCE
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()), "doc_id", "text", "lang")
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without those whose text is in none of the languages that its labels teach.
    Texts too short to tell stay."""
    samples = labelled_runs(docs.where(~held_out(id_col)), id_col, text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast((fit(samples), rejection_levels(samples)))

    def task():
        model, levels = shared.value

        def step(columns):
            ids, texts = columns
            foreign = np.array([not (model.languages and has_letter(t)) for t in texts])
            rows = np.flatnonzero(~foreign)
            if len(rows):
                runs = [distinct_runs(texts[k]) for k in rows]
                least = [levels[min(len(r).bit_length(), len(levels) - 1)] for r in runs]
                foreign[rows] = model.score_runs(runs).max(1) < np.array(least)
            return {id_col: ids, "foreign": foreign}

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    found = map_columns(docs.select(id_col, text_col), f"`{id_col}` {kind}, foreign boolean", task, ROWS_AT_ONCE)
    rejected = materialize(found.where("foreign").select(id_col))
    return docs.join(rejected.distinct(), id_col, "left_anti")
