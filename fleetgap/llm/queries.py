"""The operators applied to whole stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgap.llm import (
    decontamination,
    line_dedup,
    packing,
    personal_data,
    simhash,
    text_pieces,
    token_counts,
    toxicity,
    url_filter,
    web_archive,
    whitening,
)
from fleetgap.sources.storage import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it is over 512 tokens."""
    definition = text_pieces.tokenizer_file("byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), definition, limit=512)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    definition = text_pieces.tokenizer_file("word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), definition, capacity=2048, end_id=0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: 4-word shingles, 4 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark in runs of 13 words."""
    found = decontamination.benchmark_overlap(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13
    )
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "longest_match",
        "spans",
    )


def _held_out(key: str = "doc_id") -> Column:
    """One key in five, whose labels no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, by a model fitted on four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.filter(~_held_out()))
    return toxicity.score_texts(docs, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, less the passages of 35 words or more that an earlier one has."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"), min_words=35)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and places of the base kinds, places of all."""
    base = [kind.name for kind in personal_data.BASE_KINDS]
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_base = F.filter("spans", lambda span: span["rank"] < len(base))
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(places(of_base), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the character models."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in web archives and report what reading them back gives."""
    pages = _table(spark, folder, "pages")
    archives = fresh_dir(spark, "web-archives")
    web_archive.write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    return web_archive.read_archives(spark, archives, with_payload=False).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "valid",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's 32 leading components, whitened, with how well the whitening fits.

    Entries are counted in 64ths first, so that sums are exact. ``deviation`` is the squared
    distance from the mean times the squared number of embeddings; NULL if too large for a long.
    """
    usable = whitening.usable_vectors(_table(spark, folder, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    usable = usable.select("vec_id", steps.alias("steps"))
    model = whitening.fit(usable, "steps", components=32)
    whitened = whitening.whiten(usable, "steps", model)
    error = whitening.identity_error(whitened, model)

    def add_square(total: Column, difference: Column) -> Column:
        return F.try_add(total, F.try_multiply(difference, difference))

    n = F.lit(model.n).cast("long")
    differences = F.zip_with("steps", F.lit(model.sums), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    explained = F.lit(model.variances / (model.total_variance or 1.0))
    return whitened.select(
        "vec_id",
        F.aggregate(differences, F.lit(0).cast("long"), add_square).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
