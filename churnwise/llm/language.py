"""Language identification by compression with per-language dictionaries.

Each language has a zstandard raw-content dictionary made of sample texts. A
text is compressed once with each dictionary; the language whose dictionary
gives the smallest size is predicted. Sizes are whole bytes, so languages often tie on
short texts; then the text is compressed again after several passages of each
language. Where the runner-up is still almost as small, the prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Code for a text without letters.
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_LEAD_INS, _LEAD_IN_BYTES = 16, 400
_NEUTRAL = b" 012"  # what any text adds to a passage, whatever its language
_BLOCK = 4096  # characters compressed at a time, so that a dictionary counts equally all through a long text


class CompressionClassifier:
    """Predicts the language whose dictionary compresses a text best."""

    def __init__(self, samples: dict[str, str], min_margin: float, level: int = 6) -> None:
        self.min_margin, self.compressors, self.fine = min_margin, {}, {}
        plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        for language, sample in sorted(samples.items()):
            data = sample.lower().encode("utf-8", "replace")
            content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors[language] = zstandard.ZstdCompressor(level=level, dict_data=content, **plain)
            # Slower, but it also uses matches of three bytes, most of what short texts share with a sample.
            thorough = zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters.from_level(
                    19, source_size=_BLOCK, dict_size=len(data), min_match=3, strategy=zstandard.STRATEGY_BTULTRA2, **plain))
            lead_ins = [data[at:at + _LEAD_IN_BYTES] for at in range(0, len(data), len(data) // _LEAD_INS + 1)]
            self.fine[language] = thorough, lead_ins, sum(len(thorough.compress(x + _NEUTRAL)) for x in lead_ins)

    def _growth(self, language: str, blocks: list[bytes]) -> float:
        """Bytes that the text adds to a passage of the language, on average, beyond what any text adds."""
        thorough, lead_ins, alone = self.fine[language]
        return max(sum(len(thorough.compress(x + b" " + b)) for b in blocks for x in lead_ins) - len(blocks) * alone, 1) / len(lead_ins)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, relative margin to the runner-up (0 to 1), and whether the prediction is accepted."""
        if not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        text = text.lower()
        blocks = [text[at:at + _BLOCK].encode("utf-8", "replace") for at in range(0, len(text), _BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), language) for language, c in self.compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        margin = 1 - sizes[0][0] / sizes[1][0]
        if margin < self.min_margin:
            sizes = sorted((self._growth(language, blocks), language) for language in self.compressors)
            margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], margin, margin >= self.min_margin


def fit_samples(labelled: DataFrame, language_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                texts: int = 40, chars: int = 800, most_languages: int = 500) -> dict[str, str]:
    """A bounded sample of text for each language: ``texts`` rows, of each a passage of ``chars`` characters.

    Rows and the places of their passages are chosen by a hash of the id, so reruns agree. Rows with a null
    language or text are not used. At most ``most_languages`` languages are
    accepted, which bounds what the driver and the tasks hold.
    """
    h = F.xxhash64(F.col(id_col).cast("string"))
    start = 1 + F.pmod(h, F.greatest(F.char_length(text_col) - chars, F.lit(0)) + 1)
    rows = labelled.select(F.col(language_col).alias("lang"), F.substring(F.col(text_col), start.cast("int"), F.lit(chars)).alias("text"),
                           h.alias("h")).where("lang is not null and trim(text) <> ''")
    if rows.select("lang").distinct().limit(most_languages + 1).count() > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))).where(F.col("n") <= texts)
    out: dict[str, list[str]] = {}
    for row in first.orderBy("lang", "n").collect():
        out.setdefault(row["lang"], []).append(row["text"])
    return {language: "\n".join(sample) for language, sample in out.items()}


def identify_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text",
                      min_margin: float = 0.002) -> Column:
    """Prediction for a text column: a struct of ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the relative size by which the best language wins; of languages
    that tie throughout, the first in the alphabet is predicted and not accepted. A
    null text or one without letters gives ``und``, score 0, and is not accepted.
    An empty table gives no rows.
    """
    if not samples:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(samples, min_margin)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(docs[text_col].cast("string"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_languages(docs: DataFrame) -> dict[str, str]:
    """Dictionaries from the labelled documents outside the held-out fifth."""
    return fit_samples(docs.where(~_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by a checksum of their id, is never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = docs.select("doc_id", _held_out().alias("held_out"), identify_language(docs, learn_languages(docs)).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.accepted")
