"""Licence statements in documents, found by the digest of their canonical text.

A text is made canonical by lower case, dropped copyright lines, one spelling for
words that licences spell in several ways, and single spaces for punctuation and
white space. Equal digests then mean the same licence text. Whole documents, their
paragraphs and their single lines are looked up, so a licence is also found above
source code or in a comment. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.license_texts import FULL_TEXTS, NOTICES, PASSAGES
from stridewise.operators.star import MAX_BROADCAST_ROWS, bounded_broadcast

# Spellings that licence texts use for the same word: variant, common form
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("authorisation", "authorization"),
    ("authorised", "authorized"), ("centre", "center"), ("favour", "favor"), ("honour", "honor"),
    ("noncommercial", "non commercial"), ("organisation", "organization"), ("percent", "per cent"),
    ("recognise", "recognize"), ("utilisation", "utilization"), ("whilst", "while"), ("https", "http"),
]
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright|\(c\)|©)[^\n]*\b(?:1[0-9]{3}|2[0-9]{3}|holders?\b|owners?\b)[^\n]*$"

# Blank lines in canonical text; the second form keeps a numbered list with the text before it
GAPS = (r"\n *\n[\n ]*+", r"\n *\n[\n ]*+(?![0-9]{1,2} )")


def canonical(text: Column) -> Column:
    """Canonical words of ``text``, keeping its line breaks."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), F.lit(" "))
    for variant, common in SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(common))
    return plain


def digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Table (license_id, digest) of the built-in licence texts or of ``texts``."""
    rows = spark.createDataFrame(texts or NOTICES + PASSAGES + FULL_TEXTS, "license_id string, text string")
    return rows.select("license_id", digest(canonical(F.col("text"))).alias("digest")).distinct()


def find_licenses(documents: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """Licences of each document: doc_id, license_id, n_lines, whole_document.

    n_lines counts the lines that state the licence by themselves, so it is 0 for one
    that only longer paragraphs state; whole_document tells that the text is nothing
    but that licence. Rows with the same doc_id are counted
    together. Documents without a known licence text have no row, nor have NULL
    and empty texts.
    """
    known = bounded_broadcast(known, MAX_BROADCAST_ROWS, known.count())
    texts = documents.select("doc_id", canonical(F.col(text_col)).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(line) != "")
    paragraphs = F.filter(F.array_union(*[F.split("_text", gap) for gap in GAPS]),
                          lambda part: F.contains(F.btrim(part, F.lit(" \n")), F.lit("\n")))
    texts = texts.withColumn("_lines", lines).withColumn("_paragraphs", paragraphs)

    def unit(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), digest(text).alias("digest"))

    units = F.concat(F.array(unit("document", F.col("_text"))), F.transform("_lines", lambda x: unit("line", x)),
                     F.transform("_paragraphs", lambda x: unit("paragraph", x)))
    found = (texts.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*")
                  .join(known, "digest"))
    return (found.groupBy("doc_id", "license_id")
                 .agg(F.count_if(F.col("kind") == "line").alias("n_lines"),
                      F.bool_or(F.col("kind") == "document").alias("whole_document")))
