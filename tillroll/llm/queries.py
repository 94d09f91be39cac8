"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import fresh_dir
from tillroll.llm.common import table
from tillroll.llm.alignment import align_tokenizers, byte_vocabulary, piece_vocabulary
from tillroll.llm.archives import archived_pages, read_archive, write_archive
from tillroll.llm.exact_dedup import exact_groups
from tillroll.llm.fingerprint import compare_versions, edited, with_next_text
from tillroll.llm.language import fit, identify
from tillroll.llm.mixing import mix
from tillroll.llm.near_dedup import near_groups
from tillroll.llm.packing import pack
from tillroll.llm.phrases import mine_phrases
from tillroll.llm.surrogates import pseudonymise
from tillroll.llm.token_files import read_tokens, write_tokens
from tillroll.llm.token_spans import rank_file, section_tokens
from tillroll.llm.tokens import tokenizer_json
from tillroll.llm.url_filter import judge, url_parts

END_ID = 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words in a host's name that put it on the block list.
BLOCKED_NAMES = ("adult", "ads", "bets", "casino", "pills", "spam")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a version whose last half comes from the next document."""
    texts = with_next_text(table(spark, folder, "documents"))
    versions = texts.withColumn("edited_text", edited(F.col("text"), F.col("next_text")))
    return compare_versions(versions).withColumnRenamed("id", "doc_id")


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a length bucket and a token-budget batch."""
    return pack(table(spark, folder, "documents"), tokenizer_json())


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    path = fresh_dir(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_json(), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in a sequence that mixes sources by the square root of their sizes."""
    return mix(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str, blocked_names: tuple[str, ...] = BLOCKED_NAMES) -> DataFrame:
    """Judge every page's url by the rules, then by the corpus's hosts that have a blocked name in theirs."""
    pages = table(spark, folder, "pages")
    host = url_parts(F.col("url"))[0]
    blocked = pages.select(host.alias("host")).where(
        F.col("host").rlike(r"(^|[.-])(" + "|".join(blocked_names) + r")([.-]|$)")).distinct()
    return judge(pages, URL_RULES, blocked)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return near_groups(table(spark, folder, "documents"), width=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document from its text, declared language and source."""
    docs = table(spark, folder, "documents")
    return identify(docs, fit(docs), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup language, address suffix and host."""
    host = url_parts(F.col("url"))[0]
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    markup = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1), F.lit(""))
    pages = table(spark, folder, "pages").select(
        "page_id", visible.alias("text"), markup.alias("markup"), host.alias("host"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"))
    return identify(pages, fit(table(spark, folder, "documents")), id_col="page_id", declared=F.col("markup"),
                    host=F.col("host"), suffix=F.col("suffix"))


def private_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data and secrets in every document; the key comes from ``spark.tillroll.surrogateKey``."""
    return pseudonymise(table(spark, folder, "documents"), spark.conf.get("spark.tillroll.surrogateKey", "unset"))


def paragraph_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every paragraph of every document."""
    return section_tokens(table(spark, folder, "documents"), rank_file())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical texts; the largest id stays."""
    docs = table(spark, folder, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_groups(docs, carry=("text_sha256",))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two public tokenizers match in every document."""
    return align_tokenizers(table(spark, folder, "documents"), byte_vocabulary(), piece_vocabulary())


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a web archive, read it back, and describe each page's record."""
    path = fresh_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    return archived_pages(read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
