"""Queries that apply each operator to a folder of corpus tables, given ``(spark, folder)``.

Every query reads its whole table and replaces long outputs with digests so that two runs are easy
to compare. The folder contains these Parquet tables:

=============  ==================================================
``documents``  ``doc_id``, ``text``, ``lang`` and ``source``
``labels``     ``doc_id``, ``quality`` and ``toxic``, for a
               subset of the documents
``benchmark``  ``item_id`` and ``text``
``pages``      ``page_id``, ``url`` and ``html``
=============  ==================================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import store
from tripmill.llm.decontamination import find_benchmark_passages
from tripmill.llm.exact_dedup import find_exact_duplicates
from tripmill.llm.jaccard_join import JaccardJoin
from tripmill.llm.language_model import score_texts, train_language_model
from tripmill.llm.marker_words import train_marker_words
from tripmill.llm.mixing import Recipe, count_words, mix_sources
from tripmill.llm.quality import score_quality
from tripmill.llm.secret_scan import PATTERN_RULES, scan_secrets
from tripmill.llm.suffix_dedup import remove_repeated_passages
from tripmill.llm.text_classifier import train_text_classifier
from tripmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tripmill.llm.urls import url_host, url_path
from tripmill.llm.warc import (
    PAGE_ID_HEADER,
    get_warc_header,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tripmill.workspace import new_scratch_path

# Sources grouped by content domain. Any unlisted source is treated as a web crawl.
SOURCES_BY_DOMAIN = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
OTHER_DOMAIN = "web"

DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.2, "news": 0.25}
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}
TRAINING_RECIPE = Recipe(
    weights={(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()}
    | {
        (domain, language): weight
        for domain in DOMAIN_WEIGHTS
        for language, weight in LANGUAGE_WEIGHTS.items()
    },
    max_epochs=2,
)

# Each site rule matches a host, its subdomains and a path prefix. These take precedence over the
# patterns below, which block gambling, online pharmacies, adult sites, link farms and trackers.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
BLOCKED_PATTERNS = (
    "||casino-",
    "-bets.",
    "-pills.",
    "||adult-",
    "||spam-",
    "||ads-",
    "||ads.",
)

# Number of folds. One is held out from training to evaluate the language model.
FOLDS = 10


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def site_levels() -> list[Column]:
    """Return source and language as proxies for host and path, since documents have no URL."""
    return [F.col("source"), F.col("lang")]


def mixing_levels() -> list[Column]:
    """Return the columns of the mixing hierarchy: domain, language and source."""
    source = F.col("source")
    domain_cases = (
        F.when(source.isin(*names), domain)
        for domain, names in SOURCES_BY_DOMAIN.items()
    )
    return [
        F.coalesce(*domain_cases, F.lit(OTHER_DOMAIN)).alias("domain"),
        F.col("lang"),
        source,
    ]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's likely secrets as ``kind:start:end``, with counts per known pattern."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_matches = F.filter("secrets", lambda span: span.rank < len(PATTERN_RULES))
    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in PATTERN_RULES),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in ten-word benchmark passages, and summarise matched items."""
    docs = read_corpus_table(spark, folder, "documents")
    benchmark = read_corpus_table(spark, folder, "benchmark")
    item_ids = F.array_sort(F.array_distinct("spans.item_id"))
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing all occurrences of any repeated 200-byte substring."""
    docs = read_corpus_table(spark, folder, "documents")
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_passages(docs, keep_first=False).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents with ``TRAINING_RECIPE``, returning each once per epoch that includes it."""
    docs = read_corpus_table(spark, folder, "documents")
    token_counts = docs.select(
        "doc_id", *mixing_levels(), count_words(F.col("text")).alias("n_tokens")
    )
    token_counts = store(token_counts, "token-counts")
    return mix_sources(
        token_counts, mixing_levels(), F.col("n_tokens"), TRAINING_RECIPE
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality based on text and source, its toxicity, and a keep flag."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    classifier = train_text_classifier(docs, labels)
    toxic_words = train_marker_words(docs, labels)
    return score_quality(docs, classifier, site_levels(), toxic_words=toxic_words)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, folder, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at 0.9 Jaccard similarity on 3-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return JaccardJoin(docs, width=3, threshold=0.9).components()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC to the shared scratch folder and summarise the records read back."""
    archive_path = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, folder, "pages"), archive_path)
    records = read_warc(spark, archive_path).select(
        "headers",
        "problem",
        get_warc_header(PAGE_ID_HEADER).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(
        store(records, "records"), ["page_id", *payload_cols]
    ).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        get_warc_header("WARC-Type").alias("record_type"),
        F.col("original.page_id").alias("refers_to"),
        "problem",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the site ``rule`` or ``pattern`` applied."""
    rules = [(f"||{site}", action, 1) for site, action in SITE_RULES.items()]
    rules += [(pattern, BLOCK, 0) for pattern in BLOCKED_PATTERNS]
    pages = read_corpus_table(spark, folder, "pages")
    site = F.ltrim("pattern", F.lit("|"))
    return apply_url_rules(pages, create_rules_df(spark, rules)).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.when(site.isin(*SITE_RULES), site).alias("rule"),
        "verdict",
        "pattern",
    )
