"""The operators applied to a folder of tables: documents, labels and pages.

Every job takes ``(spark, root)`` and reads whole tables and whole texts.
Labels are learned from a part of the ids only, so that the rest, marked
``held_out``, can tell how well a model does on texts it has not seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .language import UNKNOWN, fit_languages, identify_language
from .near_duplicates import near_duplicate_groups, without_near_duplicates
from .extraction import extract_main_text
from .fingerprints import fingerprint_documents
from .packing import pack_documents
from .quality import fit_quality, score_quality
from .quality_rules import fit_rules, judge_quality
from .text import labelled_texts
from .tokens import token_digests
from .toxicity import ToxicityModel, fit_toxicity, score_toxicity
from .urls import filter_urls
from .window_packing import pack_windows

# Texts that a classifier learns from, at most.
MOST_EXAMPLES = 20_000
SCORE_OF_ONE = 0.3
# Cosines with a language's prototype below this say that a text is in none of the languages.
LEAST_LIKENESS = 0.02
# Hosts with their subdomains, a path's beginning and the verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def in_fold(parts: int, part: int) -> Column:
    """Whether a document's id falls into one of ``parts`` equal parts; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= SCORE_OF_ONE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is a good one, learned from four fifths of the labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    examples = labelled_texts(documents, labels.where(~in_fold(5, 0)), "quality", MOST_EXAMPLES)
    return _judged(score_quality(documents, fit_quality(examples), ["doc_id"]), in_fold(5, 0))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A toxicity model learned from three quarters of the labels."""
    return fit_toxicity(labelled_texts(documents, labels.where(~in_fold(4, 2)), "toxic", MOST_EXAMPLES))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic."""
    documents = read_table(spark, root, "documents")
    model = toxicity_model(documents, read_table(spark, root, "labels"))
    return _judged(score_toxicity(documents, model, ["doc_id"]), in_fold(4, 2))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name one."""
    documents = read_table(spark, root, "documents")
    model = fit_languages(documents.where(~in_fold(5, 0)))
    found = identify_language(documents, model, ["doc_id"])
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id of its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of a few permitted lengths."""
    return pack_documents(read_table(spark, root, "documents"))


def _model(file: str | None, name: str) -> bytes:
    """A tokenizer's bytes, which go to the tasks, by default from the folder that TOKENIZER_DIR names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenized(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    model = _model(model_file, "piece_bpe_32k.model")
    return token_digests(read_table(spark, root, "documents"), model, ["doc_id"])


def packed_windows(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as tokens in windows of 2,048, with a checksum of each piece's ids."""
    packed = pack_windows(read_table(spark, root, "documents"), _model(tokenizer_file, "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def _kept(documents: DataFrame, score: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows of ``documents`` whose score meets ``keep``, with their own columns only.

    Rows travel as one struct, so a column of theirs may have a score's name.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("text").alias("scored_text"))
    return score(rows).where(keep).select("row.*")


def keep_known_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those unlike every language that the documents name."""
    model = fit_languages(documents.where(~in_fold(5, 0)))
    return _kept(documents, lambda rows: identify_language(rows, model, ["row"], "scored_text"),
                 (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LIKENESS))


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that are judged toxic."""
    model = toxicity_model(documents, read_table(spark, root, "labels"))
    return _kept(documents, lambda rows: score_toxicity(rows, model, ["row"], "scored_text"),
                 F.col("score") < SCORE_OF_ONE)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(documents)


def pack(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(documents)


def ruled_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts for each document, whether base rules reject it, and the trees' verdict."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    trees = fit_rules(labelled_texts(documents, labels, "quality", MOST_EXAMPLES))
    return judge_quality(documents, trees, ["doc_id"])


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed rules or else by its characters."""
    return filter_urls(read_table(spark, root, "pages"), URL_RULES, ["page_id"])


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return fingerprint_documents(read_table(spark, root, "documents"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    found = extract_main_text(read_table(spark, root, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
