"""Row-level reports that run each operator on a corpus directory with its production settings.

A corpus directory holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``embeddings`` (vec_id, embedding, label), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn,
role, text). Reports replace long results with digests, so that two runs are cheap to compare.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from roadsieve.llm import chat
from roadsieve.llm.decontamination import mark_contamination
from roadsieve.llm.embedding_dedup import mark_similar_vectors
from roadsieve.llm.line_dedup import dedupe_lines
from roadsieve.llm.mixing import MAX_PATTERNS, MixPlan, mix_sources
from roadsieve.llm.order_minhash import mark_near_duplicates
from roadsieve.llm.repeats import remove_repeats
from roadsieve.llm.secret_scan import scan_secrets
from roadsieve.llm.token_counts import count_tokens
from roadsieve.llm.toxicity import ToxicityModel, fit_toxicity
from roadsieve.session import local_table, materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Secret kinds that get their own count column and are included in the digest.
BASE_SECRET_KINDS = ("assign", "access", "hex")


def corpus_table(spark: SparkSession, corpus_path: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_path}/{name}.parquet")


def repeated_substrings(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report removals per document after deduplicating 100-byte substrings, keeping first occurrences."""
    spans = col("removed_spans")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(corpus_table(spark, corpus_path, "documents")).select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is retained."""
    return mark_near_duplicates(corpus_table(spark, corpus_path, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def document_tokens(
    spark: SparkSession, corpus_path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        corpus_table(spark, corpus_path, "documents"),
        TOKENIZER_FILE,
        tokenizer_dir=tokenizer_dir,
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", _n_bytes(), "n_tokens", over_limit, "n_whole")


def deduplicated_lines(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report each document's text after removing lines within edit distance 1 of an earlier line."""
    removed_lines = col("removed_lines")
    return dedupe_lines(corpus_table(spark, corpus_path, "documents")).select(
        "doc_id",
        col("n_lines").cast("long"),
        F.size(removed_lines).cast("long").alias("n_removed"),
        F.size(array_remove(removed_lines["edits"], 0)).cast("long").alias("n_near"),
        "text",
    )


def embedding_components(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report each vector's same-label link count (cosine similarity threshold 0.98) and connected component."""
    components = mark_similar_vectors(corpus_table(spark, corpus_path, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` split."""
    docs = corpus_table(spark, corpus_path, "documents")
    scored = train_toxicity_model(
        docs, corpus_table(spark, corpus_path, "labels")
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the model used by ``toxicity_scores``, excluding held-out labels."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def secret_spans(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report each document's secrets, treating documents as repositories and sources as their owners.

    ``spans`` lists every candidate under its own kind, plus a span of kind ``live`` for each one with that verdict.
    Spans of the base kinds cover the full match, so an assignment's span starts at the keyword.
    """
    docs = corpus_table(spark, corpus_path, "documents")
    scanned = scan_secrets(
        docs, repository_col="doc_id", owner_col="source", whole_assignments=True
    )

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_span(kind: Column, secret: Column) -> Column:
        return concat_ws(":", kind, secret["start"], secret["end"])

    def build_entries(secret: Column, index: Column) -> Column:
        live_span = when(secret["verdict"] == "live", format_span(lit("live"), secret))
        entries = (
            (index, format_span(secret["kind"], secret)),
            (index + F.size("secrets"), live_span),
        )
        return array(
            *(
                struct(secret["start"], rank.alias("rank"), text.alias("text"))
                for rank, text in entries
            )
        )

    base_spans = transform(
        filter_secrets("kind", *BASE_SECRET_KINDS), lambda s: format_span(s["kind"], s)
    )
    all_spans = array_distinct(
        array_sort(flatten(transform("secrets", build_entries)))["text"]
    )
    verdicts = ("live", "example", "shared")
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(array_join(base_spans, ","), 256).alias("base_sha256"),
        array_join(all_spans, ",").alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in verdicts
        ),
    )


def source_mix(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix the same size as the corpus."""
    docs = corpus_table(spark, corpus_path, "documents")
    mix = build_weighted_mix(
        materialize(docs.select("doc_id", "source", word_count().alias("size"))),
        col("size"),
    )
    plan_rows = [
        (source, size, mix.targets[source]) for source, size in mix.sizes.items()
    ]
    plan_df = local_table(
        spark, plan_rows, "planned string, source_size long, target double"
    )
    sampled_words = (col("size") * F.size("draws")).alias("taken")
    return mix.rows.join(
        broadcast(plan_df), col("source").eqNullSafe(col("planned"))
    ).select("doc_id", "size", "source_size", "target", sampled_words, "source")


def build_weighted_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Build the mix for ``source_mix``, cycling ``SOURCE_WEIGHTS`` over the sources sorted by name, nulls last."""
    source_rows = (
        docs.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .take(MAX_PATTERNS + 1)
    )
    weights = dict(zip((row.source for row in source_rows), cycle(SOURCE_WEIGHTS)))
    return mix_sources(
        docs, weights, sources=array("source"), size=size, key=col("doc_id")
    )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return zeroifnull(regexp_count("text", lit(r"\S+"))).cast("long")


def compute_conversation_digests(turns: DataFrame, **options: int) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the formatted windows alone.

    Computing a digest collects a whole conversation into one row, which ``chat.format_chats`` itself never does.
    """

    def extract_target(span: Column) -> Column:
        return chat.unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    new_turns = F.filter(
        chat.parse_turns(col("text")), lambda _, index: index >= col("n_repeated")
    )
    window = struct(
        "section",
        "part",
        transform(new_turns, format_turn).alias("lines"),
        transform("loss_spans", extract_target).alias("targets"),
    )
    lines = flatten("windows.lines")
    loss_text = array_join(flatten("windows.targets"), "")
    return (
        chat.format_chats(turns, **options)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(window)).alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size(lines).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def benchmark_overlap(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Report how many of each document's words are covered by a benchmark 13-gram, and which items match."""
    docs, benchmark = (
        corpus_table(spark, corpus_path, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _n_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long").alias("n_bytes")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
