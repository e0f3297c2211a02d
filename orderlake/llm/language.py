"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A text's likelihood in a language is the sum over all ways to cut it into
pieces, found by the forward algorithm.  Pieces never cross white space, so a
word counts once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.lattice import Vocabulary, distinct_segments, forward_sums, vocabulary_file
from orderlake.llm.words import in_chunks

CHUNK = 1 << 20
UNDETERMINED = "und"


class PieceModel(NamedTuple):
    """Languages, and for each piece of the vocabulary its probability in each."""

    languages: list[str]
    probability: np.ndarray


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 2000, smoothing: float = 0.1, folder: str | None = None) -> PieceModel:
    """Estimate piece probabilities from about `per_language` texts of each language.

    The sample is drawn by a hash of the text.  Rows without text or language
    are ignored.  The vocabulary's own segmentation gives the counts.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    with open(vocabulary_file(folder), "rb") as file:
        model = file.read()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        for batch in (chunk for whole in batches for chunk in in_chunks(whole, "text", CHUNK)):
            lang = np.array(batch.column("lang").to_pylist(), object)
            for name in set(lang):
                texts = batch.column("text").filter(pa.array(lang == name)).to_pylist()
                number = np.bincount(np.concatenate([np.zeros(0, np.int64), *pieces.encode(texts, num_threads=1)]).astype(np.int64), minlength=1)
                seen = np.flatnonzero(number)
                yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "piece": pa.array(seen), "n": pa.array(number[seen])})

    found = []
    if languages:
        share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))))
        drawn = rows.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        found = drawn.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    counts = np.full((Vocabulary(vocabulary_file(folder)).size, len(languages)), smoothing)
    for row in found:
        counts[row["piece"], languages.index(row["lang"])] += row["n"]
    return PieceModel(languages, counts / counts.sum(axis=0))


def log_likelihoods(texts: pa.Array, vocabulary: Vocabulary, probability: np.ndarray) -> np.ndarray:
    """Log-probability of each text under each column of piece probabilities."""
    segments = distinct_segments(texts, blanks=False)
    cuts = vocabulary.cuts(segments)
    forward, scale, block = forward_sums(cuts, probability)
    ends = np.log(forward[cuts.end]) + scale[block[cuts.end]]
    return np.stack([np.bincount(segments.word_text, ends[segments.word_segment, k], minlength=len(texts)) for k in range(probability.shape[1])], axis=1)


def identified(docs: DataFrame, model: PieceModel, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Add `language` and `confidence` (0 to 1) to every row; columns of those names are replaced.

    Texts that are NULL or hold no letter get `und` and confidence 0, as do
    all texts if the model knows no language.  Confidence is the language's
    share of the text's likelihood over all known languages.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("language", "confidence")
    if not model.languages:
        return rows.withColumns({"language": F.lit(UNDETERMINED), "confidence": F.lit(0.0)})
    path = vocabulary_file(folder)

    def predict(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, (languages, probability) = Vocabulary(path), held.value
        for texts in series:
            names, scores = [], []
            for chunk in in_chunks(pa.record_batch({"text": texts}), "text", CHUNK):
                fit = log_likelihoods(chunk.column("text"), vocabulary, probability)
                best = fit.argmax(axis=1)
                names += [languages[i] for i in best]
                scores.append(1 / np.exp(fit - fit.max(axis=1, keepdims=True)).sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["language", "confidence"])

    # Declared so that Spark predicts once for each row, however often the result is used.
    guess = F.arrow_udf(predict, "language string, confidence double").asNondeterministic()
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (
        rows.withColumn("language", guess(F.when(lettered, F.col(text_col))))
        .withColumn("confidence", F.when(lettered, F.col("language.confidence")).otherwise(0.0))
        .withColumn("language", F.when(lettered, F.col("language.language")).otherwise(UNDETERMINED))
    )
