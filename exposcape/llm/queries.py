"""Jobs over the stored document, label, page and benchmark tables.

Each takes ``(spark, base_dir)`` with the tables as ``<base_dir>/<name>.parquet``
and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcape.llm import (
    bpe, collocations, decontamination, language, licences, quality_classifier, quality_rules, simhash, spelling, substrings, token_files,
    toxicity, urls,
)
from exposcape.llm.common import crc32_fold
from exposcape.session import scratch_path
from exposcape.sources.tables import read_table


def judge_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the adaptive quality verdict of every document."""
    docs = read_table(spark, base_dir, "documents")
    return quality_rules.judge(docs, carry=["doc_id"]).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def check_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, base_dir, "documents"))


def store_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place and checksum read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path)
    return token_files.token_file_checksums(spark.read.parquet(path))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def score_toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document; a quarter of the documents is held out from learning."""
    docs, held_out = read_table(spark, base_dir, "documents"), crc32_fold(F.col("doc_id"), 4) == 2
    scores = toxicity.score_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document from its text; a fifth of the documents is held out from learning."""
    docs, held_out = read_table(spark, base_dir, "documents"), crc32_fold(F.col("doc_id"), 5) == 0
    found = language.identify_languages(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


#: Hosts and path starts whose pages are wanted or not; the longest fitting rule decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, by rule or by what the ruled URLs teach."""
    judged = urls.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("doc.page_id", "host", "path", "rule", "verdict")


def find_licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence that a document's text grants, with the place of its notice."""
    return licences.find_licences(read_table(spark, base_dir, "documents"))


def classify_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learned quality score of every document and whether it is kept."""
    return quality_classifier.classify(read_table(spark, base_dir, "documents"))


def mine_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together far more often than apart."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


#: One in this many pairs of document and word loses a letter, which puts known misspellings into the corpus.
MISSPELT_SHARE = 31


def group_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of seven letters or more with the frequent form that it may be a misspelling of."""
    return spelling.spelling_variants(read_table(spark, base_dir, "documents"), drop_share=MISSPELT_SHARE)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of what stays."""
    found = substrings.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
