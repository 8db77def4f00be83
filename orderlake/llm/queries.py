"""The corpus jobs: each takes ``(spark, data_dir)`` and applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    decontamination,
    packing,
    page_text,
    personal_data,
    quality,
    repeated_lines,
    repeated_substrings,
    simhash,
    token_alignment,
    url_filter,
    vector_search,
    whitening,
)
from orderlake.llm.storage import read_table
from orderlake.llm.url_filter import Rule

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in 2,048-token training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), packing.default_tokenizer(), 2048)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~_held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out():
    """A third of the documents by checksum of their id; the model never sees their labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows of 13 words found in every document."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.find_contamination(docs, items, size=13)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and passages, of 20 words or more, that occurred earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"), min_words=20, passages=True)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows most similar to every twentieth embedding, by inner product of whole-number vectors."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return vector_search.nearest(vectors, "vec_id % 20 = 0", k=20)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row each.

    Entries become whole numbers (64ths, moved up by a million), so that each
    row's distance from the mean is exact.
    """
    embeddings = read_table(spark, data_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    vectors = embeddings.select("vec_id", whole.alias("vector"))
    fitted = whitening.fit_whitening(vectors, components=32)
    n = F.lit(fitted.count).cast("long")
    off = F.zip_with("vector", F.lit(fitted.sums).cast("array<long>"), lambda x, total: n * x - total)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    rows = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(fitted.whitened(F.col("vector"))).alias("at", "whitened"))
    explained = F.lit([float(v / fitted.total_variance) for v in fitted.variances]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary overlap in every document."""
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), token_alignment.TokenizerFiles.in_folder())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page by its url."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once all 200-byte strings that occur twice in the corpus are gone."""
    return repeated_substrings.remove_repeated_substrings(read_table(spark, data_dir, "documents"), length=200)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds mail addresses, IP addresses, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.learn_field(docs)).alias("f")).select("doc_id", "f.*")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
