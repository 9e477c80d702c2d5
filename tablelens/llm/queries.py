"""Jobs over a folder of corpus tables, each a function of ``(spark, data_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.divergence import source_divergence
from tablelens.llm.filters import audit_filters, document_failures
from tablelens.llm.language import fit_language_model, identify_language
from tablelens.llm.mixing import mixing_rates
from tablelens.llm.packing import pack_sequences
from tablelens.llm.pages import extract_main_text, fit_page_model
from tablelens.llm.passages import remove_repeated_passages

from tablelens.llm.quality import fit_quality_model, score_quality
from tablelens.llm.shingles import similar_text_groups
from tablelens.llm.slack_packing import pack_tokens
from tablelens.llm.suffix_tree import score_texts
from tablelens.llm.vectors import near_duplicate_vectors, top_products
from tablelens.llm.words import count_words

#: Share of words that each language is to have in a training mix.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(rows: int) -> Column:
    """Fold of ``rows`` that a document's id puts it in."""
    return F.crc32(F.col("doc_id").cast("string")) % rows


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 35-word passages found elsewhere: counts, and a digest of its words."""
    done = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their four-word runs."""
    return similar_text_groups(table(spark, data_dir, "documents"), size=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from the language tags of three folds in four."""
    documents = table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = fit_language_model(documents.where(~held_out), sample_rows=3000)
    named = identify_language(documents.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels of two folds in three."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = fit_quality_model(documents.join(labels, "doc_id"), sample_rows=8000)
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packing_rows(documents: DataFrame, group: Column) -> DataFrame:
    """Columns that packing needs: id, words with one separator each text, source and duplicate group."""
    rows = documents.select("doc_id", "source", group.cast("long").alias("duplicate_group"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = count_words(batch["text"])
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(np.where(words > 0, words + 1, 0)))

    return rows.mapInArrow(count, rows.drop("text").schema.add("n_tokens", "long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in training sequences of 2048 words, no two of one source or near-duplicate group together."""
    documents = table(spark, data_dir, "documents")
    groups = similar_text_groups(documents, size=5, percent=80).groupBy("doc_id").agg(F.min("component_id").alias("duplicate_group"))
    rows = packing_rows(documents, F.lit(None)).drop("duplicate_group").join(groups, "doc_id", "left")
    return pack_sequences(rows, capacity=2048)


def language_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which to take each document so that languages reach their target shares of words."""
    documents = table(spark, data_dir, "documents")
    return mixing_rates(documents, documents, LANGUAGE_TARGETS, domain="lang")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each document, learnt from nine folds in ten."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (fold(10) != 0).alias("learn"))
    scored = score_texts(documents)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the greatest inner product for every hundredth embedding."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"), least=0.95)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_page_model(pages)).select("page_id", "url", "text", "n_chars")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order in which they can run."""
    rows = document_failures(table(spark, data_dir, "documents"))
    # Counted first, so that an id or source with very many rows is no hot key of the join.
    rows = rows.groupBy("doc_id", "source", *"ABCDE").agg(F.count("*").alias("row_count"))
    marks = [F.max(F.col(name) == 1).alias(name) for name in ("quality", "toxic")]
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(*marks)
    rows = rows.join(labels, "doc_id", "left")
    audited = audit_filters(rows, {name: F.col(name) for name in "ABCDE"}, F.col("source"), {"good": F.col("quality"), "toxic": F.col("toxic")})
    return audited.drop("filter")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in wording, and the terms typical of each."""
    return source_divergence(table(spark, data_dir, "documents"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token of the documents in sequences of 1024, with a digest of each piece.

    The vocabulary is ``byte_bpe_50k`` in the folder that TOKENIZER_DIR names.
    """
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()
    packed = pack_tokens(table(spark, data_dir, "documents"), ranks)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
