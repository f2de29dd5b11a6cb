"""Entry points that run each corpus operator on ``(spark, data_dir)`` with production settings.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html), and is never modified. Where a result can be
expressed in SQL, the adjacent ``<NAME>_SQL`` constant is the DuckDB reference query for tests.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.html_text import extract_text
from shoptrail.llm.licenses import scan_licenses, summarize_licenses
from shoptrail.llm.mixing import MixConfig, plan_mix
from shoptrail.llm.near_duplicates import find_near_duplicates
from shoptrail.llm.packing import pack_pieces
from shoptrail.llm.quality_classifier import SiteColumns, classify_quality
from shoptrail.llm.quality_rules import apply_quality_rules
from shoptrail.llm.tokens import WordEncoder, tokenize_and_split
from shoptrail.llm.warc import read_warc, with_originals, write_warc
from shoptrail.plans.scratch import materialize, new_scratch_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_site_columns() -> SiteColumns:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return SiteColumns(host=F.col("source"), path=F.col("lang"))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence."""
    return tokenize_and_split(
        docs, WordEncoder.load(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    pieces = (
        tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality from its text and site."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return classify_quality(docs, labels, document_site_columns())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


_FOLDED_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the manifest."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers per language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return summarize_licenses(scan_licenses(read_table(spark, data_dir, "documents")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_FOLDED_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC files, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(
        read_table(spark, data_dir, "pages"), archive_dir, captured=datetime.now(UTC)
    )
    payload_stats = {
        "bytes": F.length("payload").cast("long"),
        "digest": F.sha1("payload"),
    }
    records = (
        read_warc(spark, archive_dir)
        .withColumns(payload_stats)
        .drop("payload", "file", "url")
    )
    return with_originals(materialize(records), "page_id", *payload_stats).select(
        "page_id",
        F.coalesce("bytes", "original.bytes").alias("payload_bytes"),
        F.coalesce("digest", "original.digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS latest,
        payload_bytes >= 1000 AND page_id <> latest AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to
FROM payloads
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))
